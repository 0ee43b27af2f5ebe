"""Batch prediction service: validate, featurise, score and log requests.

Each request gets a score or an error.  Valid requests are appended to the
prediction log with their raw values (not the normalised features) and the
score.  Results are written once and the log append is derived from the
written results, so the request parsing runs a single time.

The log is a folder of Parquet files.  Every run or stream micro-batch appends
by writing a folder of its own with overwrite, so a retried run replaces its
rows instead of logging them twice, and rows that others logged stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators.features import request_features
from salarium.operators.model import score
from salarium.operators.validation import request_error, stored_value
from salarium.schemas import PREDICTION_LOG_SCHEMA, REQUEST_FIELDS
from salarium.sources.requests import parse_requests


def score_requests(
    requests: DataFrame, encoders: DataFrame, countries: DataFrame, weights: DataFrame
) -> DataFrame:
    """request_id, predicted_salary, error and the stored log values of each request."""
    parsed = parse_requests(requests, keep_kinds=True)
    checked = parsed.select(
        "request_id",
        request_error().alias("error"),
        *[stored_value(f).alias(f"log_{f}") for f in REQUEST_FIELDS],
        *REQUEST_FIELDS,
    )
    log_cols = [f"log_{f}" for f in REQUEST_FIELDS]
    features = request_features(checked, encoders, countries, keep=["error", *log_cols])
    scored = score(features, weights)
    return scored.select(
        "request_id",
        F.when(F.col("error").isNull(), F.col("predicted_salary")).alias("predicted_salary"),
        "error",
        *[F.col(f"log_{f}").alias(f) for f in REQUEST_FIELDS],
    )


def log_rows(results: DataFrame, with_request_id: bool = False) -> DataFrame:
    """Log rows for the requests without error."""
    cols = (["request_id"] if with_request_id else []) + [
        F.col(f.name).cast(f.dataType).alias(f.name) for f in PREDICTION_LOG_SCHEMA.fields
    ]
    return results.filter(F.col("error").isNull()).select(*cols)


def append_log(results: DataFrame, log_dir: str, run_id: int | str) -> None:
    """Append the valid requests of one run (idempotent for the same ``run_id``).

    Writing the run's folder creates the log when it is absent, also when
    the run has no valid request.
    """
    log_rows(results).write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/ingest_run={run_id}")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All logged predictions, whoever stored them, in the log's columns."""
    return spark.read.schema(PREDICTION_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(log_dir)


def run_prediction_service(
    requests: DataFrame,
    encoders: DataFrame,
    countries: DataFrame,
    weights: DataFrame,
    results_dir: str,
    log_dir: str,
    run_id: int | str | None = None,
) -> DataFrame:
    """Score every request, write results, append valid ones to the log; return results.

    ``run_id`` names this run's folder in the log; a retry with the same id
    replaces it.  By default every run has a new id.
    """
    spark = requests.sparkSession
    run_id = uuid.uuid4().hex if run_id is None else run_id
    score_requests(requests, encoders, countries, weights).write.mode("overwrite").parquet(results_dir)
    results = spark.read.parquet(results_dir)
    append_log(results, log_dir, run_id)
    return results
