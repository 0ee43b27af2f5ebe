"""Strict JSON object decoding into named text fields.

Spark's JSON readers accept trailing text after the object and rewrite number
literals (``50.0`` reads back as ``50``), which would change what the salary
ingest accepts.  This module decodes with Python's strict parser inside an
Arrow-batched pandas UDF and keeps every number exactly as written.  Only the
tokenising happens in Python; typing, validation, dedup and aggregation stay
in Spark expressions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.functions.shipping import ship_with_tasks

STATUS_OK = "ok"
STATUS_INVALID_JSON = "invalid_json"
STATUS_NOT_OBJECT = "not_object"


class _Number(str):
    """A JSON number kept as the text it was written as."""


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


_DECODERS: dict = {}


def _decoder() -> json.JSONDecoder:
    # Built on first use in each process: the decoder's C scanner cannot be pickled.
    if "strict" not in _DECODERS:
        _DECODERS["strict"] = json.JSONDecoder(
            parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant, strict=True
        )
    return _DECODERS["strict"]


def _compact(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if value is True:
        return "true"
    if value is False:
        return "false"
    if value is None:
        return "null"
    if isinstance(value, dict):
        return "{" + ",".join(_compact(k) + ":" + _compact(v) for k, v in value.items()) + "}"
    return "[" + ",".join(_compact(v) for v in value) + "]"


def _clean_surrogates(text):
    # "\ud800" is valid JSON syntax but cannot be stored as UTF-8 text.
    if text is None:
        return None
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def decode_object(raw, fields):
    """Decode one payload; returns (status, texts, kinds) for ``fields``.

    ``kinds`` holds the JSON type of each field ('string', 'number',
    'boolean', 'null', 'object', 'array'), or None when the key is absent.
    Non-object or invalid payloads give None texts and kinds.
    """
    n = len(fields)
    if raw is None:
        return STATUS_INVALID_JSON, [None] * n, [None] * n
    if isinstance(raw, (bytes, bytearray, memoryview)):
        try:
            raw = bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            return STATUS_INVALID_JSON, [None] * n, [None] * n
    try:
        doc = _decoder().decode(raw)
    except (ValueError, RecursionError):
        return STATUS_INVALID_JSON, [None] * n, [None] * n
    if type(doc) is not dict:
        return STATUS_NOT_OBJECT, [None] * n, [None] * n
    texts = [None] * n
    kinds = [None] * n
    for i, name in enumerate(fields):
        if name not in doc:
            continue
        value = doc[name]
        kind = type(value)
        if kind is str:
            texts[i], kinds[i] = value, "string"
        elif kind is _Number:
            texts[i], kinds[i] = str(value), "number"
        elif value is None:
            kinds[i] = "null"
        elif kind is bool:
            texts[i], kinds[i] = ("true" if value else "false"), "boolean"
        else:
            texts[i], kinds[i] = _compact(value), ("object" if kind is dict else "array")
    if "\\u" in raw:
        texts = [_clean_surrogates(t) for t in texts]
    return STATUS_OK, texts, kinds


def json_object_fields(payload: Column, fields: list[str], with_kinds: bool = True) -> Column:
    """Struct column: ``status``, one text column per field, and ``kinds``.

    ``status`` is 'ok', 'invalid_json' (not UTF-8 or not strict JSON) or
    'not_object'.  Field texts: a JSON string's text, a number as written,
    ``true``/``false``, compact JSON for objects and arrays, NULL for null or
    absent keys.  ``kinds`` lists each field's JSON type, NULL when absent;
    without ``with_kinds`` it is left out, which keeps it off the Arrow
    transfer back from Python.
    """
    ship_with_tasks(__name__)
    fields = list(fields)
    out_type = T.StructType(
        [T.StructField("status", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in fields]
        + ([T.StructField("kinds", T.ArrayType(T.StringType()))] if with_kinds else [])
    )

    @F.pandas_udf(out_type)
    def _decode(raws: pd.Series) -> pd.DataFrame:
        statuses, columns, kinds = [], [[] for _ in fields], []
        for raw in raws:
            status, texts, row_kinds = decode_object(raw, fields)
            statuses.append(status)
            for column, text in zip(columns, texts):
                column.append(text)
            kinds.append(row_kinds if status == STATUS_OK else None)
        data = {"status": statuses}
        for name, column in zip(fields, columns):
            data[name] = column
        if with_kinds:
            data["kinds"] = kinds
        return pd.DataFrame(data)

    # Marked nondeterministic only so the optimizer never copies the call
    # into a pushed-down filter, which would decode every payload twice.
    return _decode.asNondeterministic()(payload)


def missing_fields(kinds: str, fields: list[str]) -> Column:
    """Array of the field names whose kind is NULL (absent), in list order.

    ``kinds`` names the kinds column (SQL), e.g. ``j.kinds``.
    """
    names = ", ".join(f"'{f}'" for f in fields)
    return F.expr(
        f"filter(zip_with(array({names}), {kinds}, (n, k) -> CASE WHEN k IS NULL THEN n END), "
        f"n -> n IS NOT NULL)"
    )
