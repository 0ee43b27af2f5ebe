"""Feature rules on hand-built rows (every mapping, bin edge and odd value)."""

from pyspark.sql import functions as F

from salarium.functions.categories import (
    company_region,
    label_encode,
    normalize_categories,
    remote_category,
    remote_ratio_number,
    residence_iso3,
)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_categories(spark):
    rows = [
        ("EN", "Full-time", "m"),
        ("MI", "Part-time", "S"),
        ("SE", "Freelance", "l"),
        ("EX", "Contract", None),
        ("se", "ft", "XL"),
        ("Senior", "full-time", "m"),
        ("XX", "Internship", ""),
        (" SE", None, "straße"),
    ]
    df = spark.createDataFrame(rows, "experience_level string, employment_type string, company_size string")
    out = [tuple(r) for r in normalize_categories(df).collect()]
    assert out == [
        ("ENTRY", "FT", "M"),
        ("MID", "PT", "S"),
        ("SENIOR", "FL", "L"),
        ("EXECUTIVE", "CT", None),
        ("SE", "FT", "XL"),
        ("SENIOR", "FULL-TIME", "M"),
        ("XX", "INTERNSHIP", ""),
        (" SE", None, "STRASSE"),
    ]


def test_remote_ratio_and_bins(spark):
    texts = ["-0.5", "0", "0.5", "50", "50.5", "100", "-1", "101", "abc", "", "NaN", None, " 25 ", "1e400", "50d"]
    numbers = _one_col(spark, texts, remote_ratio_number)
    assert numbers[:8] == [-0.5, 0.0, 0.5, 50.0, 50.5, 100.0, -1.0, 101.0]
    assert numbers[8:12] == [0.0, 0.0, 0.0, 0.0]
    assert numbers[12] == 25.0 and numbers[13] == float("inf") and numbers[14] == 0.0
    cats = _one_col(spark, numbers, remote_category, "double")
    assert cats == ["Onsite", "Onsite", "Hybrid", "Hybrid", "Remote", "Remote", None, None,
                    "Onsite", "Onsite", "Onsite", "Onsite", "Hybrid", None, "Onsite"]


def test_company_region(spark):
    locs = ["US", "CA", "GB", "FR", "DE", "ES", "IT", "IN", "CN", "AU", "BR", "JP", "NL", "us", "", None, " US"]
    assert _one_col(spark, locs, company_region) == (
        ["North America"] * 2 + ["Europe"] * 5 + ["Asia-Pacific"] * 2 + ["Oceania", "South America"] + ["Other"] * 6
    )


def test_residence_iso3_ignores_case_not_spaces(spark):
    countries = spark.createDataFrame(
        [("US", "USA", "United States"), ("GB", "GBR", "United Kingdom")], "alpha2 string, alpha3 string, country_name string"
    )
    df = spark.createDataFrame(
        [(i, v) for i, v in enumerate(["US", "GB", "gb", "UK", "ZZ", None, " GB", "USA", ""])],
        "i int, employee_residence string",
    )
    out = [r.employee_residence_iso3 for r in residence_iso3(df, countries).orderBy("i").collect()]
    assert out == ["USA", "GBR", "GBR", None, None, None, None, None, None]


def test_label_encode_unseen_is_minus_one(spark):
    enc = spark.createDataFrame(
        [("experience_level", "ENTRY", 0), ("experience_level", "SENIOR", 3), ("company_location", "US", 10)],
        "column_name string, value string, code int",
    )
    df = spark.createDataFrame(
        [("SENIOR", "US", "FT"), ("SE", "us", "PT"), (None, None, None)],
        "experience_level string, company_location string, employment_type string",
    )
    out = [tuple(r) for r in label_encode(df, enc).collect()]
    # employment_type has no encoder rows, so it keeps its values.
    assert out == [(3, 10, "FT"), (-1, -1, "PT"), (-1, -1, None)]


def test_label_encode_takes_the_smallest_code_of_a_repeated_value(spark):
    enc = spark.createDataFrame(
        [("company_size", "L", 0), ("company_size", "M", 1), ("company_size", "M", 2)],
        "column_name string, value string, code int",
    )
    df = spark.createDataFrame([("M",), ("XL",), (None,), ("M",)], "company_size string")
    out = [r[0] for r in label_encode(df, enc, ["company_size"]).collect()]
    assert sorted(out) == [-1, -1, 1, 1]


def test_literal_map_keeps_awkward_text(spark):
    from salarium.functions.categories import literal_map

    # Keys made up for the test: quotes, backslashes, line breaks and non-Latin text.
    mapping = {"it's": "a\\b", 'say "x"': "line\nbreak", "naïve": "日本", "": "empty", "\\'": "'"}
    df = spark.createDataFrame([(k,) for k in mapping] + [("missing",)], "k string")
    got = {r.k: r.v for r in df.select("k", F.try_element_at(literal_map(mapping), F.col("k")).alias("v")).collect()}
    assert got == dict(mapping, missing=None)
    codes = spark.range(1).select(F.try_element_at(literal_map({"a": 3, "b": -1}), F.lit("a")).alias("c")).first()
    assert codes.c == 3
