"""The salary topic: reading and publishing messages.

Messages have the layout a topic log dump holds: ``topic_partition``,
``msg_offset``, ``msg_ts``, ``msg_key`` and ``msg_value`` (UTF-8 JSON bytes).
A (topic_partition, msg_offset) pair identifies a message; redelivered copies
repeat it.  Two back ends share that layout:

* a Kafka topic (``format('kafka')``), whose columns are renamed to it;
* a folder of Parquet files (a file-backed topic or a log dump), read as a
  batch or as a stream with ``readStream``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.plans.storage import child_names, create_file, delete_own
from salarium.schemas import MESSAGE_SCHEMA

#: Files and Kafka messages that one micro-batch takes at most, so that a long
#: backlog is drained in batches that executors can hold.
FILES_PER_BATCH = 256
MESSAGES_PER_BATCH = 20_000_000

HEADERS_COLUMN = "msg_headers"
HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)
MESSAGE_WITH_HEADERS_SCHEMA = T.StructType(
    MESSAGE_SCHEMA.fields + [T.StructField(HEADERS_COLUMN, HEADERS_TYPE)]
)


def kafka_messages(df: DataFrame) -> DataFrame:
    """Kafka source rows (topic, partition, offset, key, value, timestamp, headers) as messages."""
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        *([F.col("headers").alias(HEADERS_COLUMN)] if "headers" in df.columns else []),
    )


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Subscribe to ``topic`` from its earliest offset as a stream of messages."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
        .option("maxOffsetsPerTrigger", MESSAGES_PER_BATCH)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return kafka_messages(reader.load())


def read_message_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    with_headers: bool = False,
) -> DataFrame:
    """Stream the message files of ``folder`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(MESSAGE_WITH_HEADERS_SCHEMA if with_headers else MESSAGE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset).

    Redelivered copies are equal in every column, so a plain ``distinct``
    removes them with a hash aggregate on the row (no sort of string or
    binary buffers).
    """
    return messages.select(*[c for c in MESSAGE_SCHEMA.fieldNames()]).distinct()


#: Offsets are handed out in blocks of this size.
OFFSETS_PER_BLOCK = 1 << 20


def _claim_blocks(spark: SparkSession, topic_dir: str, count: int) -> list[int]:
    """Numbers of ``count`` blocks of offsets that no other publisher gets.

    A block belongs to whoever creates its file; numbers only grow.
    """
    claims = f"{topic_dir}/_blocks"
    following = max(map(int, child_names(spark, claims)), default=-1) + 1
    claimed: list[int] = []
    while len(claimed) < count:
        if create_file(spark, f"{claims}/{following}"):
            claimed.append(following)
        following += 1
    return claimed


def publish_to_folder(messages: DataFrame, topic_dir: str, partitions: int = 6) -> None:
    """Append messages to a file-backed topic, as an unkeyed producer would.

    ``messages`` carries ``msg_value`` and optionally ``msg_headers``.  They are
    spread over ``partitions`` topic partitions, and their offsets are unique
    within the topic, also if several publishers append at once.  The messages
    are written once to be counted, and then with their offsets as one segment,
    which commits as one job: all are there when this returns.
    """
    spark = messages.sparkSession
    topic_dir = topic_dir.rstrip("/")
    headers = [HEADERS_COLUMN] if HEADERS_COLUMN in messages.columns else []
    staged = f"{topic_dir}/_staged/{uuid.uuid4().hex}"
    messages.select(F.col("msg_value").cast("binary").alias("msg_value"), *headers).write.parquet(staged)
    rows = spark.read.parquet(staged).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    # One row for each file: few enough for a single window.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    total = files.agg(F.sum("rows")).first()[0] or 0
    blocks = _claim_blocks(spark, topic_dir, max(1, -(-total // OFFSETS_PER_BLOCK)))
    number = F.col("start") + F.col("row")
    block = F.element_at(F.array(*map(F.lit, blocks)), (F.floor(number / OFFSETS_PER_BLOCK) + 1).cast("int"))
    rows.join(starts, "file").select(
        (number % partitions).cast("int").alias("topic_partition"),
        (block.cast("long") * OFFSETS_PER_BLOCK + number % OFFSETS_PER_BLOCK).alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"),
        F.lit(None).cast("binary").alias("msg_key"),
        "msg_value",
        *headers,
    ).write.parquet(f"{topic_dir}/segment={blocks[0]}")
    delete_own(spark, staged)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send one unkeyed message per row to a Kafka topic."""
    cols = [F.lit(None).cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value")]
    if HEADERS_COLUMN in messages.columns:
        cols.append(F.col(HEADERS_COLUMN).alias("headers"))
    (
        messages.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def header_value(name: str):
    """Text of message header ``name`` (NULL when absent)."""
    matches = F.filter(F.col(HEADERS_COLUMN), lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matches, F.lit(1))["value"].cast("string")
