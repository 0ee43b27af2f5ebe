"""Parsing number text with explicit grammars.

Casting text straight to a number is too lenient for the ingest rules
(``'50d'`` casts to 50.0) and ANSI mode throws on bad input, so each parser
checks the text against a grammar first and then uses ``try_cast``.  All of
this stays in JVM expressions.  The grammars also come as SQL text over a
named column, so a whole projection can be built in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: a $ would also match before a final line break.
# Optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Special double spellings the ingest accepts, in any case.
SPECIAL_DOUBLE_PATTERN = r"^(?i)(nan|-?infinity)\z"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def trim_spaces(text: Column) -> Column:
    """Strip leading and trailing space characters (not tabs or newlines)."""
    return F.trim(text)


def parse_int(text: Column) -> Column:
    """32-bit integer from text that, spaces trimmed, is a sign and digits; else NULL."""
    t = trim_spaces(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_bigint(text: Column) -> Column:
    """64-bit integer from signed-integer text (spaces trimmed); else NULL."""
    t = trim_spaces(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_decimal_double(text: Column) -> Column:
    """Double from decimal-number text (spaces trimmed); NaN/Infinity text gives NULL."""
    t = trim_spaces(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_double(text: Column) -> Column:
    """Double from decimal-number text or NaN/Infinity/-Infinity in any case; else NULL."""
    t = trim_spaces(text)
    return F.when(
        t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_DOUBLE_PATTERN), t.try_cast("double")
    )


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def int_sql(col: str) -> str:
    """SQL form of ``parse_int`` over column ``col``."""
    return f"CASE WHEN trim({col}) RLIKE {sql_string(INTEGER_PATTERN)} THEN try_cast(trim({col}) AS INT) END"


def double_sql(col: str) -> str:
    """SQL form of ``parse_double`` over column ``col``."""
    return (
        f"CASE WHEN trim({col}) RLIKE {sql_string(DECIMAL_PATTERN)} "
        f"OR trim({col}) RLIKE {sql_string(SPECIAL_DOUBLE_PATTERN)} "
        f"THEN try_cast(trim({col}) AS DOUBLE) END"
    )


def stored_int_sql(col: str, kind: str) -> str:
    """SQL: the INT a database column would store for a request value, or NULL.

    ``kind`` is SQL for the value's JSON type.  JSON numbers are rounded half
    away from zero; text must be a signed integer after trimming spaces; both
    must fit 32 bits.
    """
    number = f"round(try_cast({col} AS DOUBLE), 0)"
    return (
        f"CASE WHEN {kind} = 'number' THEN "
        f"CASE WHEN {number} BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST({number} AS INT) END "
        f"WHEN {kind} = 'string' THEN {int_sql(col)} END"
    )
