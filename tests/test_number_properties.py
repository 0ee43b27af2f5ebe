"""Property tests of the number grammars against Python's own parsing."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salarium.functions.categories import remote_category, remote_ratio_number
from salarium.functions.numbers import double_sql, int_sql, parse_double, parse_int

NUMBERISH = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.from_regex(r"\A ?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})? ?\Z"),
    st.sampled_from(["", " ", "abc", "1,200", "50d", "0x10", "NaN", "-Infinity", "inf", "+7", "٣"]),
    st.text(max_size=6),
)


def _py_int(t):
    t = t.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31:
        return int(t)
    return None


def _py_double(t):
    t = t.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) or re.fullmatch(
        r"(?i)(nan|-?infinity)", t
    ):
        return float(t)
    return None


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBERISH, min_size=50, max_size=200))
def test_grammars_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i",
        parse_int(F.col("t")).alias("as_int"),
        parse_double(F.col("t")).alias("as_double"),
        F.expr(int_sql("t")).alias("sql_int"),
        F.expr(double_sql("t")).alias("sql_double"),
        remote_ratio_number(F.col("t")).alias("ratio"),
    ).withColumn("cat", remote_category(F.col("ratio"))).collect()
    for r in rows:
        t = texts[r.i]
        assert _same(r.as_int, _py_int(t)), t
        assert _same(r.as_double, _py_double(t)), t
        assert _same(r.sql_int, _py_int(t)) and _same(r.sql_double, _py_double(t)), t
        d = _py_double(t)
        ratio = 0.0 if d is None or math.isnan(d) or t.strip(" ").lower().lstrip("+-") in ("nan", "infinity") else d
        assert _same(r.ratio, ratio), t
        expected_cat = next((n for lo, hi, n in ((-1, 0, "Onsite"), (0, 50, "Hybrid"), (50, 100, "Remote"))
                             if lo < ratio <= hi), None)
        assert r.cat == expected_cat, t


def test_line_breaks_and_signed_infinity_are_no_numbers(spark):
    from pyspark.sql import functions as F

    from salarium.functions.numbers import parse_double, parse_int

    rows = spark.createDataFrame([("2024\n",), ("5.0\n",), ("+Infinity",), ("-Infinity",), (" 7 ",)], "t string")
    got = rows.select(parse_int(F.col("t")), parse_double(F.col("t"))).collect()
    assert [tuple(row) for row in got] == [(None, None), (None, None), (None, None), (None, float("-inf")), (7, 7.0)]


def test_salaries_beyond_bigint_are_dropped(spark):
    from salarium.operators.cleaning import USD_FITS_BIGINT

    rows = spark.createDataFrame([(2.0**63,), (-(2.0**63),), (float("inf"),), (1.5,)], "salary_in_usd double")
    assert [row[0] for row in rows.where(USD_FITS_BIGINT).collect()] == [-(2.0**63), 1.5]
