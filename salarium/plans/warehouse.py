"""Refreshing warehouse tables from snapshots, matching columns by name.

Loading by name ignores case, drops snapshot columns the target lacks, fills
target columns the snapshot lacks with NULL and converts values to the
target type (fractions round half away from zero into integer columns, as a
database load does).  Each target is replaced in full from its own snapshot,
reading every part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.operators.cleaning import with_clean_views
from salarium.plans.daily_etl import ALL_DATA, PREDICTIONS, SUMMARY
from salarium.plans.storage import RowCounts
from salarium.schemas import (
    WAREHOUSE_PREDICTION_SCHEMA,
    WAREHOUSE_SALARY_SCHEMA,
    WAREHOUSE_SUMMARY_SCHEMA,
)

SALARY_TABLE = "salary_data_snowflake"
SUMMARY_TABLE = "transformed_salary_data"
PREDICTION_TABLE = "prediction_data"

# Snapshot and column layout of each warehouse target.
TARGETS = {
    SALARY_TABLE: (ALL_DATA, WAREHOUSE_SALARY_SCHEMA),
    SUMMARY_TABLE: (SUMMARY, WAREHOUSE_SUMMARY_SCHEMA),
    PREDICTION_TABLE: (PREDICTIONS, WAREHOUSE_PREDICTION_SCHEMA),
}

# Reference SQL (DuckDB) of the refreshed warehouse tables, over the clean
# views of ``cleaning.with_clean_views``.  ``round`` on a double rounds half
# away from zero in DuckDB, as the load does.
WAREHOUSE_SALARIES_SQL = """
SELECT work_year, experience_level, employment_type, job_title, salary,
       salary_currency, CAST(salary_in_usd AS DOUBLE) AS salary_in_usd,
       employee_residence, CAST(round(remote_ratio) AS BIGINT) AS remote_ratio,
       company_location, company_size
FROM clean_salaries
"""

WAREHOUSE_PREDICTIONS_SQL = """
SELECT work_year, experience_level, employment_type, job_title,
       employee_residence, company_location, predicted_salary
FROM clean_predictions
"""



def with_warehouse_views(sql: str) -> str:
    """Prefix reference SQL with the refreshed salary and prediction tables as CTEs."""
    return with_clean_views(
        f", {SALARY_TABLE} AS ({WAREHOUSE_SALARIES_SQL}), {PREDICTION_TABLE} AS ({WAREHOUSE_PREDICTIONS_SQL})\n"
        + sql.replace("WITH ", ", ", 1)
    )


# What each snapshot is made from, by its name in the daily run's row counts.
_SOURCES = {ALL_DATA: "salaries", SUMMARY: ALL_DATA, PREDICTIONS: "log"}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def conform_by_name(df: DataFrame, target: T.StructType) -> DataFrame:
    """Reshape ``df`` to ``target``: columns by case-insensitive name, target types."""
    by_lower = {}
    for field in df.schema.fields:
        by_lower.setdefault(field.name.lower(), field)
    cols = []
    for field in target.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(f"`{source.name}`")
        if isinstance(field.dataType, _INTEGRAL) and isinstance(source.dataType, _FRACTIONAL):
            value = F.round(value, 0)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet part file of a snapshot folder."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)


def replace_table(df: DataFrame, table_dir: str, table_name: str | None = None) -> None:
    """Replace a warehouse table's contents with ``df``.

    With ``table_name`` the folder is also registered in the session catalog
    as an external Parquet table of that name, so it can be queried by name.
    """
    writer = df.write.mode("overwrite")
    if table_name:
        writer.format("parquet").option("path", table_dir).saveAsTable(table_name)
    else:
        writer.parquet(table_dir)


def load_table(
    spark: SparkSession,
    snapshot_dir: str,
    target: T.StructType,
    table_dir: str,
    table_name: str | None = None,
    counts: RowCounts | None = None,
) -> DataFrame:
    """Full refresh of one warehouse table from one snapshot; returns the table read back.

    ``counts``, if given, then has the rows loaded, under the table's folder.
    """
    rows = conform_by_name(read_snapshot(spark, snapshot_dir), target)
    replace_table(counts.of(table_dir, rows) if counts else rows, table_dir, table_name)
    return spark.read.schema(target).parquet(table_dir)


def load_warehouse(
    spark: SparkSession, snapshots: dict, warehouse_dir: str, counts: RowCounts, register: bool = False
) -> DataFrame:
    """Refresh all three targets; one count row per target.

    ``snapshots`` maps snapshot name to folder, and ``counts`` is what the
    daily run counted while it wrote them; the loaded rows are counted in the
    same way.  With ``register`` the targets are also catalog tables under
    their names.
    """
    rows = []
    for table, (snapshot, schema) in TARGETS.items():
        table_dir = f"{warehouse_dir.rstrip('/')}/{table}"
        load_table(spark, snapshots[snapshot], schema, table_dir, table if register else None, counts)
        rows.append((table, counts[_SOURCES[snapshot]], counts[snapshot], counts[table_dir]))
    return spark.createDataFrame(rows, "table_name string, source_rows long, snapshot_rows long, loaded_rows long")
