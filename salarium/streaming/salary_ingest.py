"""Streaming ingest of the salary topic into the operational salary table.

Each micro-batch is decoded and typed; accepted messages are appended to the
salary table and rejected ones to a quarantine table with their raw payload
and reason.  Bad messages never stop the stream.

Exactly once, across restarts and replays:

* the stream's checkpoint records which source data each batch covered;
* every batch writes into folders named by stream and batch, with overwrite,
  so a replayed batch replaces its earlier partial output and nothing else:
  rows that the table held before, or that other streams append, stay;
* redelivered copies of a message (same topic_partition and msg_offset) are
  removed within the batch and against all keys stored outside its folders, so
  a stream that starts again without its checkpoint adds nothing twice;
* the tables are laid out by range of offsets, and a batch lists and reads only
  the ranges that it meets, however old the tables are.

Optionally each batch also writes partial summary aggregates, from which the
salary summary over everything ingested so far is merged (see
``merge_partials``); no unbounded streaming state is kept.
"""

from __future__ import annotations

from collections import Counter

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salarium.operators.cleaning import salary_is_complete
from salarium.operators.coercion import KEY, coerce_decoded, decode_messages
from salarium.plans.storage import RowCounts, batch_folder, path_exists
from salarium.schemas import SALARY_FIELDS, SOURCE_SCHEMAS
from salarium.sources.topic import HEADERS_COLUMN, MESSAGE_SCHEMA

KEY_SCHEMA = T.StructType(
    [T.StructField("topic_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType())]
)


#: Offsets of each topic partition that one folder of the salary table and the quarantine spans.
OFFSETS_PER_RANGE = 1 << 22

_RANGE = f"floor(msg_offset / {OFFSETS_PER_RANGE})"

QUARANTINE_SCHEMA = T.StructType([
    *KEY_SCHEMA.fields,
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("raw_value", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
])


def stored_keys(spark: SparkSession, folders: list[str], messages: DataFrame, but: str | None = None) -> DataFrame:
    """Keys of the messages in ``folders`` that may repeat some of ``messages``, leaving out the part named ``but``.

    Only the offset ranges that ``messages`` meet are listed, and only their key columns are read.
    """
    ranges = [row[0] for row in messages.selectExpr(_RANGE).distinct().collect()]
    met = [f"{folder}/offset_range={number}" for folder in folders for number in ranges]
    found = [folder for folder in met if path_exists(spark, folder)]
    if not found:
        return spark.createDataFrame([], KEY_SCHEMA)
    keys = spark.read.schema(KEY_SCHEMA).option("recursiveFileLookup", "true").parquet(*found)
    return keys.where(~F.col("_metadata.file_path").contains(f"/{but}/")).select(*KEY) if but else keys


def append_by_range(rows: DataFrame, folder: str, part: str) -> None:
    """Add keyed ``rows`` to the table in ``folder`` as its ``part``, 'name=value/...'; writing a part again replaces it."""
    names = dict(level.split("=", 1) for level in part.split("/"))
    placed = rows.withColumns({"offset_range": F.expr(_RANGE)} | {name: F.lit(value) for name, value in names.items()})
    writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("offset_range", *names).parquet(folder)


def summary_partials(accepted: DataFrame) -> DataFrame:
    """Per-batch partial aggregates of the salary summary over clean accepted rows."""
    clean = accepted.filter(salary_is_complete()).select(
        "experience_level",
        "job_title",
        F.col("salary_in_usd").try_cast("bigint").alias("salary_in_usd"),
        F.col("remote_ratio").cast("double").alias("remote_ratio"),
        "company_size",
        F.struct("msg_ts", "topic_partition", "msg_offset").alias("order_key"),
    )
    return clean.groupBy("experience_level", "job_title").agg(
        F.sum(F.col("salary_in_usd").cast("decimal(20,0)")).alias("usd_sum"),
        F.sum("remote_ratio").alias("remote_sum"),
        F.count(F.lit(1)).alias("n"),
        F.min("order_key").alias("order_key"),
        F.min_by("company_size", "order_key").alias("company_size"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Salary summary from the partial aggregates of all batches."""
    return partials.groupBy("experience_level", "job_title").agg(
        (F.sum("usd_sum").cast("double") / F.sum("n")).alias("average_salary"),
        (F.sum("remote_sum") / F.sum("n")).alias("remote_ratio_mean"),
        F.sum("n").cast("bigint").alias("total_jobs"),
        F.min_by("company_size", "order_key").alias("company_size"),
    )


class SalaryIngestBatch:
    """``foreachBatch`` writer: salary table, quarantine and optional summary partials."""

    def __init__(self, table_dir: str, quarantine_dir: str, partials_dir: str | None = None,
                 header_columns: list[str] | None = None, taken: Counter | None = None):
        self.table_dir = table_dir.rstrip("/")
        self.quarantine_dir = quarantine_dir.rstrip("/")
        self.partials_dir = partials_dir.rstrip("/") if partials_dir else None
        self.header_columns = list(header_columns or [])
        self.taken = taken if taken is not None else Counter()

    def _with_headers(self, df: DataFrame) -> DataFrame:
        if not self.header_columns:
            return df
        from salarium.sources.topic import header_value

        return df.withColumns({name: header_value(name) for name in self.header_columns})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = MESSAGE_SCHEMA.fieldNames() + ([HEADERS_COLUMN] if HEADERS_COLUMN in batch.columns else [])
        distinct = self._with_headers(batch.select(*cols).distinct())
        extra = ["msg_ts", "msg_value", *self.header_columns]
        coerced = coerce_decoded(decode_messages(distinct, extra), extra)
        own = batch_folder(spark, batch_id)
        earlier = stored_keys(spark, [self.table_dir, self.quarantine_dir], batch, but=own)
        fresh = coerced.join(earlier, KEY, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        counts = RowCounts()
        try:
            accepted = fresh.filter(F.col("accepted"))
            stored = accepted.select(*KEY, *self.header_columns, *SALARY_FIELDS)
            append_by_range(counts.of("accepted", stored), self.table_dir, own)
            rejected = fresh.filter(~F.col("accepted")).select(
                *KEY, "msg_ts", F.col("msg_value").alias("raw_value"), "reject_reason"
            )
            append_by_range(counts.of("rejected", rejected), self.quarantine_dir, own)
            self.taken.update({name: counts[name] for name in ("accepted", "rejected")})
            if self.partials_dir:
                summary_partials(accepted).write.mode("overwrite").parquet(
                    f"{self.partials_dir}/{own}"
                )
        finally:
            fresh.unpersist()


def start_salary_ingest(
    messages: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    partials_dir: str | None = None,
    header_columns: list[str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    taken: Counter | None = None,
) -> StreamingQuery:
    """Start the ingest of a message stream; by default it drains what is available and stops.

    ``taken`` counts the messages ``accepted`` and ``rejected`` as batches are stored.
    """
    writer = messages.writeStream.foreachBatch(
        SalaryIngestBatch(table_dir, quarantine_dir, partials_dir, header_columns, taken)
    ).option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(
    spark: SparkSession, table_dir: str, header_columns: list[str] | None = None, record_ids: bool = False
) -> DataFrame:
    """All rows of a salary table that streams append to, also those it held before.

    Message keys and ``header_columns`` are null in rows that no stream stored;
    these have a record_id instead, which ``record_ids`` adds.
    """
    types = {field.name: field for field in SOURCE_SCHEMAS["salary_records"].fields}
    headers = [T.StructField(name, T.StringType()) for name in header_columns or []]
    ids = [types["record_id"]] if record_ids else []
    schema = T.StructType([*ids, *KEY_SCHEMA.fields, *headers, *(types[name] for name in SALARY_FIELDS)])
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table_dir)


def read_quarantine(spark: SparkSession, quarantine_dir: str, table_dir: str) -> DataFrame:
    """Rejected messages that the salary table does not hold: one stays in quarantine until it enters the table."""
    rows = spark.read.schema(QUARANTINE_SCHEMA).option("recursiveFileLookup", "true").parquet(quarantine_dir)
    return rows.join(stored_keys(spark, [table_dir], rows), KEY, "left_anti")
