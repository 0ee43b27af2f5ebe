"""Decoding and typing salary topic messages.

Every message ends up either accepted, with the eleven fields typed as the
operational salary table stores them, or rejected with a reason:
'invalid_json', 'not_object' or 'bad_value:<first failing column>'.  The
functions are per-row projections, so they serve a batch dump and a
micro-batch of a stream alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.json_fields import STATUS_OK, json_object_fields
from salarium.functions.numbers import double_sql, int_sql
from salarium.schemas import SALARY_FIELDS, SALARY_TABLE_TYPES
from salarium.sources.topic import distinct_messages

KEY = ["topic_partition", "msg_offset"]


def decode_messages(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Key columns, ``status`` and the eleven fields as text, plus ``extra`` columns."""
    extra = list(extra or [])
    j = json_object_fields(F.col("msg_value"), SALARY_FIELDS, with_kinds=False).alias("j")
    return messages.select(*KEY, *extra, j).select(
        *KEY, *extra, F.col("j.status").alias("status"), *[F.col(f"j.{f}").alias(f) for f in SALARY_FIELDS]
    )


def typed_sql(name: str) -> str:
    """SQL: a field's text in its type of the salary table, NULL if it does not fit."""
    kind = SALARY_TABLE_TYPES[name].typeName()
    if kind == "integer":
        return int_sql(name)
    if kind == "double":
        return double_sql(name)
    return name


def coerce_decoded(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type decoded messages; adds ``accepted`` and ``reject_reason``.

    A typed value that is NULL while its text is not marks a bad value; the
    first such column in table order names the reason.  Typed columns are
    NULL in rejected rows.  Written as SQL expressions, so the projection is
    built in a couple of calls however many columns it has.
    """
    extra = [f"`{c}`" for c in (extra or [])]
    typed = {f: typed_sql(f) for f in SALARY_FIELDS}
    bad = " ".join(
        f"WHEN {f} IS NOT NULL AND ({typed[f]}) IS NULL THEN 'bad_value:{f}'"
        for f in SALARY_FIELDS
        if SALARY_TABLE_TYPES[f].typeName() != "string"
    )
    reason = f"CASE WHEN status <> '{STATUS_OK}' THEN status {bad} END"
    with_reason = decoded.selectExpr(
        *KEY, *extra, f"{reason} AS reject_reason", *[f"{typed[f]} AS {f}" for f in SALARY_FIELDS]
    )
    return with_reason.selectExpr(
        *KEY,
        *extra,
        "reject_reason IS NULL AS accepted",
        "reject_reason",
        *[f"CASE WHEN reject_reason IS NULL THEN {f} END AS {f}" for f in SALARY_FIELDS],
    )


def decode_distinct(messages: DataFrame) -> DataFrame:
    """decode_salary_messages: one decoded row per distinct message."""
    return decode_messages(distinct_messages(messages))


def coerce_distinct(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """coerce_salary_messages: one typed row per distinct message."""
    return coerce_decoded(decode_messages(distinct_messages(messages), extra), extra)


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Rejected distinct messages with timestamp, raw payload and reason."""
    distinct = distinct_messages(messages)
    coerced = coerce_decoded(decode_messages(distinct, ["msg_ts", "msg_value"]), ["msg_ts", "msg_value"])
    return coerced.filter(~F.col("accepted")).select(
        *KEY, "msg_ts", F.col("msg_value").alias("raw_value"), "reject_reason"
    )


def accepted_rows(coerced: DataFrame, extra: list[str] | None = None) -> DataFrame:
    extra = list(extra or [])
    return coerced.filter(F.col("accepted")).select(*KEY, *extra, *SALARY_FIELDS)


def outcome_counts(coerced: DataFrame) -> DataFrame:
    """Distinct messages per outcome: 'accepted' or the reject reason."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return coerced.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))
