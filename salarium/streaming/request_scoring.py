"""Scoring prediction requests as they arrive on a stream.

Each micro-batch is validated and scored with the batch service's code; the
results and the log rows of valid requests go into folders named by stream and
batch, with overwrite; what the log held before, or others add, stays.  With the stream checkpoint
this logs every valid request exactly once, also when a batch is replayed
after a failure or the stream restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salarium.plans.prediction_service import log_rows, score_requests
from salarium.plans.storage import batch_folder
from salarium.schemas import REQUEST_SCHEMA
from salarium.sources.topic import FILES_PER_BATCH


class ScoreRequestBatch:
    def __init__(self, encoders: DataFrame, countries: DataFrame, weights: DataFrame,
                 results_dir: str, log_dir: str):
        self.encoders, self.countries, self.weights = encoders, countries, weights
        self.results_dir = results_dir.rstrip("/")
        self.log_dir = log_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        results = score_requests(batch, self.encoders, self.countries, self.weights)
        own = batch_folder(batch.sparkSession, batch_id)
        results = results.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            results.write.mode("overwrite").parquet(f"{self.results_dir}/{own}")
            log_rows(results).write.mode("overwrite").parquet(f"{self.log_dir}/{own}")
        finally:
            results.unpersist()


def read_request_stream(spark: SparkSession, folder: str, file_pattern: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def start_request_scoring(
    requests: DataFrame,
    encoders: DataFrame,
    countries: DataFrame,
    weights: DataFrame,
    results_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = requests.writeStream.foreachBatch(
        ScoreRequestBatch(encoders, countries, weights, results_dir, log_dir)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
