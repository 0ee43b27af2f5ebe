"""The daily batch: clean both source tables, summarise, write three snapshots.

Snapshots (each replaced on every run, one folder per dataset):

* ``all_data``: cleaned salaries;
* ``summary``: the salary summary, computed from the written ``all_data``
  so both salary outputs describe the same rows;
* ``predictions``: the cleaned prediction log.

Salary problems fail the run before anything is written; an empty prediction
log fails it after both salary snapshots are written.  Errors are raised,
never swallowed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.operators.cleaning import (
    EmptyInputError,
    clean_predictions,
    clean_salaries,
    salary_is_complete,
)
from salarium.operators.summary import salary_summary
from salarium.plans.storage import RowCounts
from salarium.sources.tables import PREDICTION_LOG, SALARY_RECORDS

ALL_DATA = "all_data"
SUMMARY = "summary"
PREDICTIONS = "predictions"


def snapshot_paths(out_dir: str) -> dict:
    out_dir = out_dir.rstrip("/")
    return {name: f"{out_dir}/{name}" for name in (ALL_DATA, SUMMARY, PREDICTIONS)}


def input_checks(salaries: DataFrame, log: DataFrame) -> DataFrame:
    """The three input checks with their row counts; raises on the first failure.

    Salary rows and complete salary rows are counted in one scan.
    """
    spark = salaries.sparkSession
    counts = salaries.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(salary_is_complete()).alias("complete")
    ).first()
    n_log = log.agg(F.count(F.lit(1))).first()[0]
    rows = [
        ("salaries_present", int(counts["n"])),
        ("complete_salaries_present", int(counts["complete"])),
        ("predictions_present", int(n_log)),
    ]
    for name, n in rows:
        if n <= 0:
            raise EmptyInputError(f"input check failed: {name}")
    schema = T.StructType(
        [
            T.StructField("check_name", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("passed", T.BooleanType()),
        ]
    )
    return spark.createDataFrame([(name, n, n > 0) for name, n in rows], schema)


def run_daily_etl(salaries: DataFrame, log: DataFrame, out_dir: str, counts: RowCounts | None = None) -> DataFrame:
    """Write the three snapshots under ``out_dir``; return the summary read back.

    ``counts`` then has the rows of ``salaries``, ``log`` and each snapshot.
    """
    spark: SparkSession = salaries.sparkSession
    counts = counts or RowCounts()
    paths = snapshot_paths(out_dir)
    # One probe in the usual case: complete rows imply a non-empty table.
    if clean_salaries(salaries).isEmpty():
        if salaries.isEmpty():
            raise EmptyInputError("salary table is empty")
        raise EmptyInputError("salary table has no complete row")
    clean = clean_salaries(counts.of("salaries", salaries))
    counts.of(ALL_DATA, clean).write.mode("overwrite").parquet(paths[ALL_DATA])
    written = spark.read.schema(clean.schema).parquet(paths[ALL_DATA])
    counts.of(SUMMARY, salary_summary(written)).write.mode("overwrite").parquet(paths[SUMMARY])
    if log.isEmpty():
        raise EmptyInputError("prediction log is empty")
    predictions = clean_predictions(counts.of("log", log))
    counts.of(PREDICTIONS, predictions).write.mode("overwrite").parquet(paths[PREDICTIONS])
    return spark.read.parquet(paths[SUMMARY])


def write_snapshot(spark: SparkSession, snapshot: str, read: Callable[[str], DataFrame], out_dir: str) -> str:
    """Write one snapshot from its own source table, which ``read`` gives by name; return its path."""
    path = snapshot_paths(out_dir)[snapshot]
    if snapshot == PREDICTIONS:
        rows = clean_predictions(read(PREDICTION_LOG))
    else:
        rows = clean_salaries(read(SALARY_RECORDS))
        rows = salary_summary(rows) if snapshot == SUMMARY else rows
    rows.write.mode("overwrite").parquet(path)
    return path
