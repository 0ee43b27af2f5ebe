"""Validation of prediction requests against what the prediction log can store.

Checks run in order and the first failure wins:

1. the body is not a JSON object: ``Invalid JSON``;
2. a required key is absent: ``Missing field: <first absent key>``;
3. a value the log cannot store: ``Invalid value: <first such field>``;
4. ``work_year`` is null: ``Missing value: work_year``.

INT fields store JSON numbers rounded half away from zero, or signed-integer
text, within 32-bit range; text fields store at most 100 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.functions.numbers import stored_int_sql
from salarium.schemas import LOG_TEXT_LIMIT, REQUEST_FIELDS, REQUEST_INT_FIELDS

INVALID_JSON = "Invalid JSON"


def _kind(field: str) -> str:
    return f"kinds[{REQUEST_FIELDS.index(field)}]"


def stored_value_sql(field: str) -> str:
    """SQL: value of ``field`` as the prediction log stores it (NULL when not storable)."""
    if field in REQUEST_INT_FIELDS:
        return stored_int_sql(field, _kind(field))
    return field


def stored_value(field: str) -> Column:
    return F.expr(stored_value_sql(field))


def _storable_sql(field: str) -> str:
    if field in REQUEST_INT_FIELDS:
        return f"({field} IS NULL OR ({stored_value_sql(field)}) IS NOT NULL)"
    return f"({field} IS NULL OR char_length({field}) <= {LOG_TEXT_LIMIT})"


def request_error_sql() -> str:
    """SQL: error text of a parsed request (with ``kinds``), NULL when valid."""
    terms = [f"WHEN NOT is_object THEN '{INVALID_JSON}'"]
    terms += [f"WHEN array_contains(missing_fields, '{f}') THEN 'Missing field: {f}'" for f in REQUEST_FIELDS]
    terms += [f"WHEN NOT {_storable_sql(f)} THEN 'Invalid value: {f}'" for f in REQUEST_FIELDS]
    terms.append("WHEN work_year IS NULL THEN 'Missing value: work_year'")
    return "CASE " + " ".join(terms) + " END"


def request_error() -> Column:
    return F.expr(request_error_sql())


def validate(parsed: DataFrame) -> DataFrame:
    """request_id and error for every parsed request (parsed with ``keep_kinds``)."""
    return parsed.select("request_id", request_error().alias("error"))


def error_counts(validated: DataFrame) -> DataFrame:
    return validated.groupBy("error").agg(F.count(F.lit(1)).alias("requests"))
