"""Category normalisation, remote-work bins, regions and dimension lookups.

Fixed mappings are column expressions (literal maps and ``when`` chains), so
they run inside whole-stage codegen.  Dimension tables (country codes, label
encoders) are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.functions.numbers import parse_decimal_double, sql_string

# Experience level abbreviations and the category names the model uses.
EXPERIENCE_LABELS = {"EN": "Entry", "MI": "Mid", "SE": "Senior", "EX": "Executive"}

# Employment type names and their two-letter codes.
EMPLOYMENT_CODES = {"Full-time": "FT", "Part-time": "PT", "Freelance": "FL", "Contract": "CT"}

# Company location (ISO alpha-2, exact match) to world region; anything else is "Other".
REGIONS = {
    "US": "North America",
    "CA": "North America",
    "GB": "Europe",
    "FR": "Europe",
    "DE": "Europe",
    "IN": "Asia-Pacific",
    "CN": "Asia-Pacific",
    "ES": "Europe",
    "IT": "Europe",
    "AU": "Oceania",
    "BR": "South America",
}
OTHER_REGION = "Other"

# Remote-work bins, right-closed: (-1, 0] Onsite, (0, 50] Hybrid, (50, 100] Remote.
REMOTE_BINS = [(-1.0, 0.0, "Onsite"), (0.0, 50.0, "Hybrid"), (50.0, 100.0, "Remote")]


def sql_literal(value) -> str:
    """A Spark SQL literal for a string, integer or float value."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}L" if not -(2**31) <= value < 2**31 else str(value)
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    return sql_string(str(value))


def literal_map(mapping: dict) -> Column:
    """A map literal, written as one SQL expression (one call however many entries)."""
    entries = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in mapping.items())
    return F.expr(f"map({entries})")


def _replace(col: Column, mapping: dict) -> Column:
    """Exact-match replacement; unmatched values (and NULL) pass through."""
    return F.coalesce(F.try_element_at(literal_map(mapping), col), col)


def experience_label(col: Column) -> Column:
    return _replace(col, EXPERIENCE_LABELS)


def employment_code(col: Column) -> Column:
    return _replace(col, EMPLOYMENT_CODES)


def normalize_experience(col: Column) -> Column:
    """'SE' gives 'SENIOR', 'Senior' gives 'SENIOR', 'se' gives 'SE'."""
    return F.upper(experience_label(col))


def normalize_employment(col: Column) -> Column:
    """'Full-time' gives 'FT', 'ft' gives 'FT', 'full-time' gives 'FULL-TIME'."""
    return F.upper(employment_code(col))


def normalize_company_size(col: Column) -> Column:
    return F.upper(col)


def normalize_categories(df: DataFrame) -> DataFrame:
    """Normalise experience level, employment type and company size in place."""
    return df.withColumns(
        {
            "experience_level": normalize_experience(F.col("experience_level")),
            "employment_type": normalize_employment(F.col("employment_type")),
            "company_size": normalize_company_size(F.col("company_size")),
        }
    )


def remote_ratio_number(text: Column) -> Column:
    """Remote ratio from request text; unparsable, NaN, '' or NULL give 0."""
    return F.coalesce(parse_decimal_double(text), F.lit(0.0))


def remote_category(ratio: Column) -> Column:
    """Right-closed bins; values outside (-1, 100] (and NaN) give NULL."""
    expr = None
    for low, high, label in REMOTE_BINS:
        cond = (ratio > F.lit(low)) & (ratio <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def company_region(location: Column) -> Column:
    return F.coalesce(F.try_element_at(literal_map(REGIONS), location), F.lit(OTHER_REGION))


def lookup(df: DataFrame, key: Column, dim: DataFrame, dim_key: str, dim_value: str, out: str) -> DataFrame:
    """Many-to-one left lookup of ``key`` in ``dim`` into column ``out``.

    The dimension has one value per key, the smallest if it repeats one, so the
    row count of ``df`` stays.  Spark broadcasts it if its size allows.
    """
    tmp_key, tmp_value = f"__lookup_key_{out}", f"__lookup_val_{out}"
    right = dim.groupBy(F.col(dim_key).alias(tmp_key)).agg(F.min(dim_value).alias(tmp_value))
    joined = df.withColumn(tmp_key, key).join(right, tmp_key, "left")
    return joined.withColumn(out, F.col(tmp_value)).drop(tmp_key, tmp_value)


def residence_iso3(df: DataFrame, countries: DataFrame, col: str = "employee_residence",
                   out: str = "employee_residence_iso3") -> DataFrame:
    """Alpha-3 code for an alpha-2 value matched ignoring case, no trimming."""
    dim = countries.select(F.upper("alpha2").alias("alpha2"), "alpha3")
    return lookup(df, F.upper(F.col(col)), dim, "alpha2", "alpha3", out)


def label_encode(df: DataFrame, encoders: DataFrame, columns=None) -> DataFrame:
    """Replace category columns by stored integer codes; unseen or NULL gives -1.

    ``encoders`` has columns (column_name, value, code).  Columns without any
    encoder row keep their values.
    """
    from salarium.schemas import ENCODED_COLUMNS

    columns = list(columns or ENCODED_COLUMNS)
    named = encoders.filter(F.col("column_name").isin(columns) & F.col("value").isNotNull())
    known = {row["column_name"] for row in named.select("column_name").distinct().collect()}
    for c in columns:
        if c in known:
            df = lookup(df, F.col(c), named.filter(F.col("column_name") == c), "value", "code", f"__code_{c}")
            df = df.withColumn(c, F.coalesce(f"__code_{c}", F.lit(-1)).cast("int")).drop(f"__code_{c}")
    return df
