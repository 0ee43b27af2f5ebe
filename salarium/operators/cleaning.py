"""Daily clean step: complete rows only, cast to snapshot types.

Completeness is written as explicit ``IS NOT NULL`` terms rather than
``dropna`` so the predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.schemas import CLEAN_PREDICTION_SCHEMA, PREDICTION_LOG_SCHEMA, SALARY_FIELDS


def _all_not_null(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


# The cast alone would turn 2^63 into the largest BIGINT.
USD_FITS_BIGINT = "salary_in_usd >= -9223372036854775808D AND salary_in_usd < 9223372036854775808D"

# The clean step's row condition: no NULL in the eleven salary columns, no
# NaN in salary or salary_in_usd, and salary_in_usd truncated toward zero
# fits BIGINT (infinities do not).
SALARY_COMPLETE_EXPR = " AND ".join(
    [f"{c} IS NOT NULL" for c in SALARY_FIELDS]
    + ["NOT isnan(salary)", "NOT isnan(salary_in_usd)", USD_FITS_BIGINT]
)

# Snapshot column types of the clean step; text columns pass through.
CLEAN_SALARY_EXPRS = [
    "CAST(work_year AS BIGINT) AS work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "CAST(salary AS DOUBLE) AS salary",
    "salary_currency",
    "try_cast(salary_in_usd AS BIGINT) AS salary_in_usd",
    "employee_residence",
    "CAST(remote_ratio AS DOUBLE) AS remote_ratio",
    "company_location",
    "company_size",
]


def salary_is_complete() -> Column:
    """A salary row the clean step keeps (see ``SALARY_COMPLETE_EXPR``)."""
    return F.expr(SALARY_COMPLETE_EXPR)


def clean_salaries(salaries: DataFrame) -> DataFrame:
    """Complete salary rows in all-data snapshot types; text untouched, repeats kept.

    ``record_id`` and ``loaded_at``, where there are any, stay.
    """
    ids = {"record_id": "CAST(record_id AS BIGINT) AS record_id", "loaded_at": "loaded_at"}
    kept = [expression for name, expression in ids.items() if name in salaries.columns]
    return salaries.filter(salary_is_complete()).selectExpr(*kept, *CLEAN_SALARY_EXPRS)


def clean_predictions(log: DataFrame) -> DataFrame:
    """Complete prediction-log rows in prediction snapshot order and types."""
    complete = _all_not_null(PREDICTION_LOG_SCHEMA.fieldNames()) & ~F.isnan("predicted_salary")
    return log.filter(complete).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_PREDICTION_SCHEMA.fields]
    )


# Reference SQL (DuckDB) for the clean step over the source table
# ``salary_records``.  DuckDB's BIGINT cast rounds, so the value is truncated
# first; the range test keeps values whose truncation fits BIGINT.
CLEAN_SALARIES_SQL = """
SELECT record_id,
       CAST(work_year AS BIGINT) AS work_year,
       experience_level, employment_type, job_title,
       CAST(salary AS DOUBLE) AS salary,
       salary_currency,
       CAST(trunc(salary_in_usd) AS BIGINT) AS salary_in_usd,
       employee_residence,
       CAST(remote_ratio AS DOUBLE) AS remote_ratio,
       company_location, company_size
FROM salary_records
WHERE work_year IS NOT NULL AND experience_level IS NOT NULL
  AND employment_type IS NOT NULL AND job_title IS NOT NULL
  AND salary IS NOT NULL AND salary_currency IS NOT NULL
  AND salary_in_usd IS NOT NULL AND employee_residence IS NOT NULL
  AND remote_ratio IS NOT NULL AND company_location IS NOT NULL
  AND company_size IS NOT NULL
  AND NOT isnan(salary) AND NOT isnan(salary_in_usd)
  AND trunc(salary_in_usd) >= -9223372036854775808.0
  AND trunc(salary_in_usd) < 9223372036854775808.0
"""

# Reference SQL (DuckDB) for the cleaned prediction log.
CLEAN_PREDICTIONS_SQL = """
SELECT CAST(work_year AS BIGINT) AS work_year,
       experience_level, employment_type, job_title,
       CAST(remote_ratio AS DOUBLE) AS remote_ratio,
       employee_residence, company_location, company_size,
       predicted_salary
FROM prediction_log
WHERE work_year IS NOT NULL AND experience_level IS NOT NULL
  AND employment_type IS NOT NULL AND job_title IS NOT NULL
  AND employee_residence IS NOT NULL AND remote_ratio IS NOT NULL
  AND company_location IS NOT NULL AND company_size IS NOT NULL
  AND predicted_salary IS NOT NULL AND NOT isnan(predicted_salary)
"""


def with_clean_views(sql: str) -> str:
    """Prefix reference SQL with the clean salary and prediction views as CTEs."""
    return (
        f"WITH clean_salaries AS ({CLEAN_SALARIES_SQL}),\n"
        f"clean_predictions AS ({CLEAN_PREDICTIONS_SQL})\n{sql}"
    )


class EmptyInputError(ValueError):
    """Raised when a daily-run input has no rows to work on."""
