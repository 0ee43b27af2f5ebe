"""Daily snapshots kept up to date from newly loaded rows, without reading the old ones.

Every load of the salary table becomes a part of its own in two tables: its
clean rows (the all-data snapshot), and what they add to the summary.  Sums and
counts of parts add up to those of the whole table, so a run reads the new
loads only and merges small aggregates.  A load counts as taken once its
summary part is there, which is written last: a run that broke off is simply
run again and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.operators.cleaning import clean_salaries
from salarium.plans.storage import path_exists
from salarium.schemas import SALARY_FIELDS

#: Part of the rows that the table held before its first recorded load.
STANDING = "standing"

PARTIAL_SCHEMA = T.StructType([
    T.StructField("experience_level", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("company_size", T.StringType()),
    T.StructField("usd_sum", T.DecimalType(38, 0)),
    T.StructField("remote_sum", T.DoubleType()),
    T.StructField("jobs", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("first_record", T.LongType()),
    T.StructField("load", T.StringType()),
])

# Reference SQL (DuckDB) of the summary snapshot after all loads, over ``salary_records`` and ``salary_loads``.
INCREMENTAL_SUMMARY_SQL = """
WITH rows AS (
    SELECT NULL AS loaded_at, * FROM salary_records
    UNION ALL BY NAME
    SELECT * FROM salary_loads
)
SELECT experience_level, job_title, avg(trunc(salary_in_usd)) AS average_salary, avg(remote_ratio) AS remote_ratio_mean,
       count(*) AS total_jobs, arg_min(company_size, (loaded_at IS NOT NULL, record_id)) AS company_size,
       max(loaded_at) AS last_loaded_at
FROM rows
WHERE work_year IS NOT NULL AND experience_level IS NOT NULL AND employment_type IS NOT NULL
  AND job_title IS NOT NULL AND salary IS NOT NULL AND salary_currency IS NOT NULL AND salary_in_usd IS NOT NULL
  AND employee_residence IS NOT NULL AND remote_ratio IS NOT NULL AND company_location IS NOT NULL
  AND company_size IS NOT NULL AND NOT isnan(salary) AND NOT isnan(salary_in_usd)
  AND abs(trunc(salary_in_usd)) < 9223372036854775808.0
GROUP BY experience_level, job_title
"""


def _replace_parts(rows: DataFrame, folder: str) -> None:
    """Write the parts that column ``load`` names; other parts of the table stay."""
    # Each part gets few files, and a large one several tasks.
    writer = rows.hint("rebalance", "load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("load").parquet(folder)


def _summary_parts(spark: SparkSession, out_dir: str) -> DataFrame:
    if not path_exists(spark, f"{out_dir}/summary_parts"):
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    return spark.read.schema(PARTIAL_SCHEMA).parquet(f"{out_dir}/summary_parts")


def _new_loads(rows: DataFrame, out_dir: str) -> list[int | None]:
    """Times (microseconds) of the loads in ``rows`` that the snapshots lack; a table has one load a day at most."""
    taken = _summary_parts(rows.sparkSession, out_dir).select("loaded_at")
    found = rows.select("loaded_at").distinct().exceptAll(taken.distinct())
    return [row[0] for row in found.select(F.unix_micros("loaded_at")).collect()]


def take_loads(rows: DataFrame, out_dir: str) -> DataFrame:
    """Bring the snapshots in ``out_dir`` up to date with the loads of ``rows``; return the summary snapshot.

    ``rows`` has ``record_id``, ``loaded_at`` and the salary columns.  The rows
    of a load share ``loaded_at``, which is null for rows from before the first
    load.  Only loads that the snapshots lack are read, so a second run changes
    nothing; how many loads a run takes, and in which order, changes nothing
    either.
    """
    spark = rows.sparkSession
    new = _new_loads(rows, out_dir)
    if new:
        times = [F.timestamp_micros(F.lit(time)) for time in new if time is not None]
        chosen = F.col("loaded_at").isin(times) if times else F.lit(False)
        clean = clean_salaries(rows.where(chosen | F.col("loaded_at").isNull() if None in new else chosen))
        load = F.coalesce(F.unix_micros("loaded_at").cast("string"), F.lit(STANDING))
        _replace_parts(clean.withColumn("load", load), f"{out_dir}/all_data")
        schema = T.StructType([*clean.schema.fields, T.StructField("load", T.StringType())])
        names = [STANDING if time is None else str(time) for time in new]
        written = spark.read.schema(schema).parquet(f"{out_dir}/all_data")
        partial = written.where(F.col("load").isin(names)).groupBy("experience_level", "job_title", "company_size", "load")
        _replace_parts(
            partial.agg(
                F.sum(F.col("salary_in_usd").cast("decimal(20,0)")).cast("decimal(38,0)").alias("usd_sum"),
                F.sum("remote_ratio").alias("remote_sum"),
                F.count(F.lit(1)).alias("jobs"),
                F.max("loaded_at").alias("loaded_at"),
                F.min("record_id").alias("first_record"),
            ),
            f"{out_dir}/summary_parts",
        )
        summary_of_parts(_summary_parts(spark, out_dir)).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def summary_of_parts(parts: DataFrame) -> DataFrame:
    """The summary of all loads; a group's company size comes from its first record."""
    first = F.struct(F.col("loaded_at").isNotNull(), "first_record")
    return parts.groupBy("experience_level", "job_title").agg(
        (F.sum("usd_sum").cast("double") / F.sum("jobs")).alias("average_salary"),
        (F.sum("remote_sum") / F.sum("jobs")).alias("remote_ratio_mean"),
        F.sum("jobs").alias("total_jobs"),
        F.min_by("company_size", first).alias("company_size"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
