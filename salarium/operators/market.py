"""Where predicted salaries stand among observed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.categories import normalize_experience
from salarium.operators.ranks import running_sum

#: US dollars that one part of a title's salaries spans while they are ranked.
USD_PER_PART = 1000

# Reference SQL (DuckDB) of ``market_position`` over the warehouse tables.
MARKET_POSITION_SQL = """
WITH level(name, label) AS (VALUES ('EN', 'ENTRY'), ('MI', 'MID'), ('SE', 'SENIOR'), ('EX', 'EXECUTIVE')),
jobs AS (
    SELECT coalesce(label, upper(experience_level)) AS level, job_title, CAST(salary_in_usd AS DOUBLE) AS usd, count(*) AS n
    FROM salary_data_snowflake LEFT JOIN level ON experience_level = name GROUP BY ALL
), asked AS (
    SELECT DISTINCT experience_level, coalesce(label, upper(experience_level)) AS level, job_title, predicted_salary
    FROM prediction_data LEFT JOIN level ON experience_level = name
), placed AS (
    SELECT a.experience_level, a.job_title, a.predicted_salary, coalesce(sum(n), 0) AS comparable_jobs,
           coalesce(sum(n) FILTER (WHERE usd < predicted_salary), 0) / sum(n) AS share_below
    FROM asked a LEFT JOIN jobs j ON a.level = j.level AND a.job_title = j.job_title
    GROUP BY ALL
)
SELECT p.*, comparable_jobs, share_below
FROM prediction_data p JOIN placed USING (experience_level, job_title, predicted_salary)
"""


def market_position(predictions: DataFrame, salaries: DataFrame) -> DataFrame:
    """Add to each prediction how many observed salaries share its level and title, and which share of them lies below it.

    Levels are compared as the model spells them, titles by their exact text.
    Predicted and observed salaries are ranked together, equal ones as one row,
    so no prediction meets the rows of its title one by one.  ``share_below``
    is null without comparable salaries.
    """
    level = normalize_experience(F.col("experience_level")).alias("_level")
    group = ["_level", "job_title"]
    observed = salaries.groupBy(level, "job_title", F.col("salary_in_usd").cast("double").alias("usd")).agg(
        F.count(F.lit(1)).alias("jobs")
    )
    asked = predictions.select(level, "job_title", F.col("predicted_salary").alias("usd")).distinct()
    # The parts keep the order of salaries, however far out these are.
    part = F.floor(F.greatest(F.least("usd", F.lit(1e15)), F.lit(-1e15)) / USD_PER_PART)
    together = observed.unionByName(asked.withColumn("jobs", F.lit(0).cast("long"))).withColumn("part", part)
    below = running_sum(together, group, "part", ["usd", "jobs"], "jobs", "below").where("jobs = 0")
    totals = observed.groupBy(*group).agg(F.sum("jobs").alias("comparable_jobs"))
    placed = below.join(totals, group, "left").select(
        *group, F.col("usd").alias("predicted_salary"), "comparable_jobs", (F.col("below") / F.col("comparable_jobs")).alias("share_below")
    )
    return (
        predictions.withColumn("_level", level)
        .join(placed, [*group, "predicted_salary"])
        .select(*predictions.columns, F.coalesce("comparable_jobs", F.lit(0)).cast("long").alias("comparable_jobs"), "share_below")
    )
