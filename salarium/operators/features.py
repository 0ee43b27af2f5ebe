"""Model features for prediction requests and for salary records.

The steps run in a fixed order: country code, category normalisation,
remote ratio and its bin, company region (from the raw location) and label
encoding.  They are column expressions, so the same code serves a batch
table and a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.categories import (
    company_region,
    label_encode,
    normalize_categories,
    remote_category,
    remote_ratio_number,
    residence_iso3,
)
from salarium.functions.numbers import parse_bigint

REQUEST_FEATURE_COLUMNS = [
    "request_id",
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "employee_residence",
    "employee_residence_iso3",
    "remote_ratio",
    "remote_category",
    "company_location",
    "company_region",
    "company_size",
]


def request_features(
    parsed: DataFrame, encoders: DataFrame, countries: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Feature row per parsed request (fields as text); ``keep`` columns ride along."""
    keep = list(keep or [])
    df = parsed.select(
        "request_id",
        *keep,
        parse_bigint(F.col("work_year")).alias("work_year"),
        "experience_level",
        "employment_type",
        "job_title",
        "employee_residence",
        remote_ratio_number(F.col("remote_ratio")).alias("remote_ratio"),
        "company_location",
        "company_size",
    )
    return encode_features(df, encoders, countries).select(*REQUEST_FEATURE_COLUMNS, *keep)


def encode_features(df: DataFrame, encoders: DataFrame, countries: DataFrame) -> DataFrame:
    """Add country code, remote bin and region; normalise and encode categories.

    Expects numeric ``work_year`` and ``remote_ratio`` and raw text categories.
    """
    df = residence_iso3(df, countries)
    df = normalize_categories(df)
    df = df.withColumns(
        {
            "remote_category": remote_category(F.col("remote_ratio")),
            "company_region": company_region(F.col("company_location")),
        }
    )
    return label_encode(df, encoders)


def salary_record_features(
    clean: DataFrame, encoders: DataFrame, countries: DataFrame, keep: dict | None = None
) -> DataFrame:
    """Features of cleaned salary records, with the truncated USD salary as label.

    ``keep`` maps output names to clean columns carried along unchanged
    (for example the raw experience level for per-level error reports).
    """
    keep = dict(keep or {})
    df = clean.select(
        "record_id",
        *[F.col(src).alias(name) for name, src in keep.items()],
        "work_year",
        "experience_level",
        "employment_type",
        "company_size",
        "company_location",
        F.col("remote_ratio").cast("double").alias("remote_ratio"),
        "employee_residence",
        F.col("salary_in_usd").alias("label"),
    )
    return encode_features(df, encoders, countries).select(
        "record_id",
        "work_year",
        "experience_level",
        "employment_type",
        "company_size",
        "company_location",
        "remote_ratio",
        "remote_category",
        "company_region",
        "employee_residence_iso3",
        "label",
        *keep,
    )


def logged_request_features(log: DataFrame, encoders: DataFrame, keep: dict | None = None) -> DataFrame:
    """Model inputs of logged predictions, taken as requests (no country lookup needed).

    ``keep`` maps output names to log columns carried along unchanged.
    """
    keep = dict(keep or {})
    df = normalize_categories(
        log.select(
            *[F.col(src).alias(name) for name, src in keep.items()],
            F.col("work_year").cast("bigint").alias("work_year"),
            "experience_level",
            "employment_type",
            "company_size",
            "company_location",
            F.coalesce(F.col("remote_ratio").cast("double"), F.lit(0.0)).alias("remote_ratio"),
        )
    )
    return label_encode(df, encoders)
