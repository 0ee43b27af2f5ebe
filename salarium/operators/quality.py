"""Data-quality views of the operational salary table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.schemas import SALARY_FIELDS


# Reference SQL (DuckDB) over ``salary_records`` and ``prediction_log``.
SOURCE_ROW_COUNT_SQL = """
SELECT 'salary_records' AS table_name, count(*) AS row_count FROM salary_records
UNION ALL
SELECT 'prediction_log' AS table_name, count(*) AS row_count FROM prediction_log
"""

REPEATED_SALARY_RECORDS_SQL = """
SELECT min(record_id) AS first_record_id,
       work_year, experience_level, employment_type, job_title, salary,
       salary_currency, salary_in_usd, employee_residence, remote_ratio,
       company_location, company_size,
       count(*) AS copies
FROM salary_records
GROUP BY ALL
HAVING count(*) >= 2
"""


def _quality_sql() -> str:
    from salarium.schemas import SALARY_TABLE_TYPES

    parts = []
    for c in SALARY_FIELDS:
        kind = SALARY_TABLE_TYPES[c].typeName()
        nan = f"count(*) FILTER (WHERE isnan({c}))" if kind == "double" else "0"
        empty = f"count(*) FILTER (WHERE {c} = '')" if kind == "string" else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS total_rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
            f"{nan} AS nan_rows, {empty} AS empty_rows FROM salary_records"
        )
    return "\nUNION ALL\n".join(parts)


SALARY_QUALITY_REPORT_SQL = _quality_sql()


def quality_report(salaries: DataFrame, columns=None) -> DataFrame:
    """NULL, NaN and '' counts per column, from one scan and one global aggregate.

    NaN is only counted for floating columns and '' only for text columns
    (values of white space only are not empty).
    """
    columns = list(columns or SALARY_FIELDS)
    types = {f.name: f.dataType for f in salaries.schema.fields}
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in columns:
        dtype = types[c]
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        nan = F.count_if(F.isnan(c)) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"{c}__nan"))
        empty = F.count_if(F.col(c) == F.lit("")) if isinstance(dtype, T.StringType) else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"{c}__empty"))
    wide = salaries.select(*columns).agg(*aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__null`, `{c}__nan`, `{c}__empty`" for c in columns
    )
    return wide.selectExpr(
        "total_rows",
        f"stack({len(columns)}, {stacked}) AS (column_name, null_rows, nan_rows, empty_rows)",
    ).select(
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("nan_rows").cast("bigint").alias("nan_rows"),
        F.col("empty_rows").cast("bigint").alias("empty_rows"),
    )


def repeated_records(salaries: DataFrame, columns=None, id_col: str = "record_id") -> DataFrame:
    """Groups of two or more rows equal in ``columns`` (NULL = NULL, NaN = NaN).

    Rows are first counted by a hash of their values, and only those whose hash
    repeats are compared in full, so that no task holds all distinct rows of
    its input.  Both the hash and Spark's grouping treat NULLs and NaNs as equal.
    """
    columns = list(columns or SALARY_FIELDS)
    hashed = salaries.select(id_col, *columns, F.xxhash64(*columns).alias("_hash"))
    # Dealt by hash before they are counted: a task then counts a share of the hashes, however large its file was.
    hashes = hashed.select("_hash").repartition("_hash").groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        hashed.join(hashes.where("_rows >= 2"), "_hash", "left_semi")
        .groupBy(*columns)
        .agg(F.min(id_col).alias("first_record_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("first_record_id", *columns, "copies")
    )


def row_counts(tables: dict) -> DataFrame:
    """One (table_name, row_count) row per named DataFrame; all rows count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) of ``salary_outliers``, over the clean views of ``cleaning.with_clean_views``.
SALARY_OUTLIERS_SQL = """
SELECT record_id, job_title, salary_in_usd, q1, q3, title_jobs,
       count(*) OVER (PARTITION BY job_title) AS title_outliers
FROM clean_salaries JOIN (
    SELECT job_title, quantile_cont(CAST(salary_in_usd AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(salary_in_usd AS DOUBLE), 0.75) AS q3, count(*) AS title_jobs
    FROM clean_salaries GROUP BY job_title
) USING (job_title)
WHERE salary_in_usd < q1 - 3 * (q3 - q1) OR salary_in_usd > q3 + 3 * (q3 - q1)
"""


def salary_outliers(clean: DataFrame) -> DataFrame:
    """Cleaned records whose USD salary lies over three interquartile ranges outside their title's quartiles.

    The quartiles are exact, interpolated between neighbours.  Each task counts
    a title's equal salaries before the shuffle, so a very common title sends
    its distinct salaries, not its rows.
    """
    quartiles = F.percentile("salary_in_usd", F.array(F.lit(0.25), F.lit(0.75)))
    titles = clean.groupBy("job_title").agg(quartiles.alias("q"), F.count(F.lit(1)).alias("title_jobs"))
    titles = titles.select("job_title", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"), "title_jobs")
    reach = 3 * (F.col("q3") - F.col("q1"))
    outliers = (
        clean.select("record_id", "job_title", "salary_in_usd")
        .join(titles, "job_title")
        .where((F.col("salary_in_usd") < F.col("q1") - reach) | (F.col("salary_in_usd") > F.col("q3") + reach))
    )
    counts = outliers.groupBy("job_title").agg(F.count(F.lit(1)).alias("title_outliers"))
    return outliers.join(counts, "job_title").select(
        "record_id", "job_title", "salary_in_usd", "q1", "q3", "title_jobs", "title_outliers"
    )
