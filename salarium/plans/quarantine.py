"""Replaying the quarantine: messages whose numbers are only badly written enter the salary table after all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions.numbers import sql_string
from salarium.operators.coercion import KEY, coerce_decoded, decode_messages, typed_sql
from salarium.schemas import SALARY_FIELDS, SALARY_TABLE_TYPES
from salarium.streaming.salary_ingest import append_by_range, read_quarantine

#: A decimal number whose whole part is written in thousands.
THOUSANDS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

#: A fraction of zeros at the end of a number.
ZERO_FRACTION = r"(?<=[0-9])\.0+\z"


def repaired_sql(name: str) -> str:
    """SQL: the text of a salary field, rewritten if it is a number that only its writing keeps from being typed.

    Spaces around it go, and nothing at all becomes NULL.  Commas go where they
    part the whole number into thousands, and whole numbers lose a fraction of zeros.
    """
    kind = SALARY_TABLE_TYPES[name].typeName()
    if kind == "string":
        return name
    text = f"trim({name})"
    number = f"CASE WHEN {text} RLIKE {sql_string(THOUSANDS)} THEN replace({text}, ',', '') ELSE {text} END"
    if kind == "integer":
        number = f"regexp_replace({number}, {sql_string(ZERO_FRACTION)}, '')"
    return f"CASE WHEN {typed_sql(name)} IS NOT NULL THEN {name} WHEN {text} <> '' THEN {number} END"


def repaired_messages(quarantined: DataFrame) -> DataFrame:
    """Each quarantined message with ``repaired`` and its typed fields, which are NULL if it cannot be repaired."""
    extra = ["reason"]
    messages = quarantined.select(*KEY, F.col("raw_value").alias("msg_value"), F.col("reject_reason").alias("reason"))
    rewritten = decode_messages(messages, extra).selectExpr(
        *KEY, *extra, "status", *(f"{repaired_sql(name)} AS {name}" for name in SALARY_FIELDS)
    )
    return coerce_decoded(rewritten, extra).select(
        *KEY, F.col("reason").alias("reject_reason"), F.col("accepted").alias("repaired"), *SALARY_FIELDS
    )


def replay_quarantine(spark: SparkSession, quarantine_dir: str, table_dir: str, report_dir: str) -> DataFrame:
    """Move what can be repaired from the quarantine to the salary table; return one row per message that was in quarantine.

    A message is in quarantine as long as the salary table does not hold it, so
    storing it there is the whole move: a run that breaks off neither loses nor
    doubles a message, and a second run finds only those that stay.  The result
    is kept in ``report_dir``, a new folder.
    """
    repaired_messages(read_quarantine(spark, quarantine_dir, table_dir)).write.parquet(report_dir)
    report = spark.read.parquet(report_dir)
    moved = report.where("repaired").select(*KEY, *SALARY_FIELDS)
    append_by_range(moved, table_dir, f"ingest_stream=replay/ingest_batch={uuid.uuid4().hex}")
    return report
