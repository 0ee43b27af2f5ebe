"""Prediction requests: raw JSON bodies to the eight request fields.

The same function serves a batch table and a stream of requests, since it is
a per-row projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.json_fields import STATUS_OK, json_object_fields, missing_fields
from salarium.schemas import REQUEST_FIELDS


def parse_requests(requests: DataFrame, keep_kinds: bool = False) -> DataFrame:
    """One row per request: request_id, received_at, is_object, missing_fields, eight fields.

    ``is_object`` is true for a body holding exactly one strict JSON object.
    Field texts follow ``json_object_fields``; ``missing_fields`` lists absent
    keys in request order (an explicit null is present).  Non-object bodies
    have NULL in every other column.  With ``keep_kinds`` the JSON type of
    each field is kept in a ``kinds`` array for validation.
    """
    parsed = requests.select(
        "request_id", "received_at", json_object_fields(F.col("body"), REQUEST_FIELDS).alias("j")
    )
    is_object = F.col("j.status") == F.lit(STATUS_OK)
    cols = [
        "request_id",
        "received_at",
        is_object.alias("is_object"),
        F.when(is_object, missing_fields("j.kinds", REQUEST_FIELDS)).alias("missing_fields"),
        *[F.col(f"j.{f}").alias(f) for f in REQUEST_FIELDS],
    ]
    if keep_kinds:
        cols.append(F.col("j.kinds").alias("kinds"))
    return parsed.select(*cols)


def object_requests(parsed: DataFrame) -> DataFrame:
    """Requests whose body is a JSON object."""
    return parsed.filter(F.col("is_object"))
