"""Finding wrongly converted salaries by their implied exchange rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.operators.ranks import exact_medians, with_group_row

# Reference SQL (DuckDB) of ``stray_rates`` over ``salary_records`` and ``salary_loads`` together.
CURRENCY_RATE_CHECK_SQL = """
WITH rates AS (
    SELECT record_id, loaded_at, salary_currency, salary, CAST(trunc(salary_in_usd) AS BIGINT) AS salary_in_usd,
           CASE WHEN salary <> 0 THEN trunc(salary_in_usd) / salary END AS usd_rate
    FROM (SELECT NULL AS loaded_at, * FROM salary_records UNION ALL BY NAME SELECT * FROM salary_loads)
    WHERE work_year IS NOT NULL AND experience_level IS NOT NULL AND employment_type IS NOT NULL
      AND job_title IS NOT NULL AND salary IS NOT NULL AND salary_currency IS NOT NULL AND salary_in_usd IS NOT NULL
      AND employee_residence IS NOT NULL AND remote_ratio IS NOT NULL AND company_location IS NOT NULL
      AND company_size IS NOT NULL AND NOT isnan(salary) AND NOT isnan(salary_in_usd)
      AND abs(trunc(salary_in_usd)) < 9223372036854775808.0
), medians AS (
    SELECT salary_currency, median(usd_rate) AS median_rate FROM rates GROUP BY salary_currency
)
SELECT record_id, loaded_at, salary_currency, salary, salary_in_usd, usd_rate, median_rate
FROM rates JOIN medians USING (salary_currency)
WHERE abs(usd_rate - median_rate) > abs(median_rate) / 4 OR (salary = 0 AND salary_in_usd <> 0)
"""


def stray_rates(clean: DataFrame) -> DataFrame:
    """Records whose rate of US dollars to local money is over a quarter away from their currency's median rate.

    A record with a local salary of 0 has no rate and counts if its salary in
    dollars is not 0.  ``clean`` has ``record_id``, ``loaded_at`` and cleaned
    salaries.  Currencies are told apart by their exact text.
    """
    rated = clean.select(
        "record_id", "loaded_at", "salary_currency", "salary", "salary_in_usd",
        F.expr("CASE WHEN salary <> 0 THEN salary_in_usd / salary END").alias("usd_rate"),
    )
    medians = exact_medians(rated, "salary_currency", "usd_rate").withColumnRenamed("median", "median_rate")
    strays = F.abs(F.col("usd_rate") - F.col("median_rate")) > F.abs("median_rate") / 4
    unconverted = (F.col("salary") == 0) & (F.col("salary_in_usd") != 0)
    placed = with_group_row(rated, medians, "salary_currency", "record_id", "left")
    return placed.where(strays | unconverted).select(*rated.columns, "median_rate")
