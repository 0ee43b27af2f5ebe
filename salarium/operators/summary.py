"""Aggregations over cleaned salaries and predictions.

Each summary is one ``groupBy`` with partial (map-side) aggregation, so a hot
group such as one very common job title is pre-aggregated in every task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.categories import (
    company_region,
    normalize_experience,
    remote_category,
    residence_iso3,
)

# Reference SQL (DuckDB) of the summaries below, written over the views
# ``clean_salaries`` and ``clean_predictions`` (see ``cleaning.with_clean_views``).
SALARY_SUMMARY_SQL = """
SELECT experience_level, job_title,
       avg(salary_in_usd) AS average_salary,
       avg(remote_ratio) AS remote_ratio_mean,
       count(*) AS total_jobs,
       arg_min(company_size, record_id) AS company_size
FROM clean_salaries
GROUP BY experience_level, job_title
"""


SALARY_BY_YEAR_AND_LEVEL_SQL = """
SELECT work_year, experience_level,
       avg(salary_in_usd) AS average_salary,
       avg(remote_ratio) AS remote_ratio_mean,
       count(*) AS total_jobs
FROM clean_salaries
GROUP BY work_year, experience_level
"""

REMOTE_MIX_BY_LEVEL_SQL = """
SELECT experience_level, remote_category, count(*) AS total_jobs,
       count(*) / sum(count(*)) OVER (PARTITION BY experience_level) AS share
FROM (SELECT experience_level,
             CASE WHEN remote_ratio > -1 AND remote_ratio <= 0 THEN 'Onsite'
                  WHEN remote_ratio > 0 AND remote_ratio <= 50 THEN 'Hybrid'
                  WHEN remote_ratio > 50 AND remote_ratio <= 100 THEN 'Remote' END AS remote_category
      FROM clean_salaries)
GROUP BY experience_level, remote_category
"""

SALARY_BY_COMPANY_REGION_SQL = """
SELECT CASE WHEN company_location IN ('US', 'CA') THEN 'North America'
            WHEN company_location IN ('GB', 'FR', 'DE', 'ES', 'IT') THEN 'Europe'
            WHEN company_location IN ('IN', 'CN') THEN 'Asia-Pacific'
            WHEN company_location = 'AU' THEN 'Oceania'
            WHEN company_location = 'BR' THEN 'South America'
            ELSE 'Other' END AS company_region,
       experience_level,
       avg(salary_in_usd) AS average_salary,
       count(*) AS total_jobs
FROM clean_salaries
GROUP BY 1, 2
"""

SALARY_BY_RESIDENCE_COUNTRY_SQL = """
SELECT c.alpha3 AS employee_residence_iso3,
       avg(s.salary_in_usd) AS average_salary,
       count(*) AS total_jobs
FROM clean_salaries s
LEFT JOIN country_codes c ON upper(s.employee_residence) = upper(c.alpha2)
GROUP BY 1
"""

PREDICTION_SUMMARY_SQL = """
SELECT experience_level, job_title,
       avg(predicted_salary) AS average_predicted_salary,
       avg(remote_ratio) AS remote_ratio_mean,
       count(*) AS total_predictions
FROM clean_predictions
GROUP BY experience_level, job_title
"""

# Normalised experience level as a SQL expression over column experience_level.
_NORMALIZED_LEVEL = """upper(CASE experience_level WHEN 'EN' THEN 'Entry' WHEN 'MI' THEN 'Mid'
                     WHEN 'SE' THEN 'Senior' WHEN 'EX' THEN 'Executive'
                     ELSE experience_level END)"""

PREDICTION_DRIFT_BY_GROUP_SQL = f"""
SELECT coalesce(p.level, o.level) AS experience_level,
       p.avg_predicted, o.avg_observed,
       coalesce(p.predictions, 0) AS predictions,
       coalesce(o.jobs, 0) AS jobs,
       p.avg_predicted - o.avg_observed AS drift
FROM (SELECT {_NORMALIZED_LEVEL} AS level,
             avg(predicted_salary) AS avg_predicted, count(*) AS predictions
      FROM clean_predictions GROUP BY 1) p
FULL OUTER JOIN
     (SELECT {_NORMALIZED_LEVEL} AS level,
             avg(salary_in_usd) AS avg_observed, count(*) AS jobs
      FROM clean_salaries GROUP BY 1) o
ON p.level IS NOT DISTINCT FROM o.level
"""


SALARY_BY_CURRENCY_SQL = """
SELECT salary_currency,
       count(*) AS total_jobs,
       avg(salary) AS average_local_salary,
       avg(salary_in_usd) AS average_salary,
       sum(CAST(salary_in_usd AS DOUBLE)) / nullif(sum(salary), 0) AS usd_per_unit
FROM clean_salaries
GROUP BY salary_currency
"""

TOP_PAID_TITLES_SQL = """
SELECT experience_level, job_title, average_salary, total_jobs, pay_rank
FROM (SELECT experience_level, job_title,
             avg(salary_in_usd) AS average_salary, count(*) AS total_jobs,
             rank() OVER (PARTITION BY experience_level
                          ORDER BY avg(salary_in_usd) DESC) AS pay_rank
      FROM clean_salaries
      GROUP BY experience_level, job_title
      HAVING count(*) >= 5)
WHERE pay_rank <= 10
"""


SALARY_TREND_BY_YEAR_SQL = """
SELECT experience_level, work_year, average_salary, total_jobs,
       previous_average_salary,
       CASE WHEN previous_average_salary <> 0
            THEN (average_salary - previous_average_salary) / previous_average_salary END AS change
FROM (SELECT experience_level, work_year, avg(salary_in_usd) AS average_salary, count(*) AS total_jobs,
             lag(avg(salary_in_usd)) OVER (PARTITION BY experience_level ORDER BY work_year)
               AS previous_average_salary
      FROM clean_salaries
      GROUP BY experience_level, work_year)
"""


def salary_summary(clean: DataFrame, order_col: str | None = "record_id") -> DataFrame:
    """Mean truncated USD salary, mean remote ratio, row count and a company size.

    One row per exact (experience_level, job_title).  ``company_size`` comes
    from the group's row with the smallest ``order_col`` (rows without an
    order value rank last).

    Two phases: a hash aggregate by (level, title, company_size) reduces the
    rows to sums, counts and the smallest order value per size; only those
    partials meet the string-valued ``min_by``, which Spark runs as a sort
    aggregate.  Salaries are summed as decimals, so their means do not depend
    on the order of rows, however many there are.
    """
    order = (
        F.coalesce(F.col(order_col), F.lit(2**63 - 1))
        if order_col and order_col in clean.columns
        else F.lit(0)
    )
    partial = clean.groupBy("experience_level", "job_title", "company_size").agg(
        F.sum(F.col("salary_in_usd").cast("decimal(20,0)")).alias("usd_sum"),
        F.sum(F.col("remote_ratio").cast("double")).alias("remote_sum"),
        F.count(F.lit(1)).alias("n"),
        F.min(order).alias("first_order"),
    )
    return partial.groupBy("experience_level", "job_title").agg(
        (F.sum("usd_sum").cast("double") / F.sum("n")).alias("average_salary"),
        (F.sum("remote_sum") / F.sum("n")).alias("remote_ratio_mean"),
        F.sum("n").cast("bigint").alias("total_jobs"),
        F.min_by("company_size", "first_order").alias("company_size"),
    )


def salary_by_year_and_level(clean: DataFrame) -> DataFrame:
    return clean.groupBy("work_year", "experience_level").agg(
        F.avg("salary_in_usd").alias("average_salary"),
        F.avg("remote_ratio").alias("remote_ratio_mean"),
        F.count(F.lit(1)).alias("total_jobs"),
    )


def remote_mix_by_level(clean: DataFrame) -> DataFrame:
    """Jobs and share per (experience_level, remote_category); NULL category counts too.

    Level totals come from a second aggregation over the small per-category
    result, not from a window over the rows.
    """
    per_cat = clean.groupBy(
        "experience_level", remote_category(F.col("remote_ratio")).alias("remote_category")
    ).agg(F.count(F.lit(1)).alias("total_jobs")).alias("c")
    totals = (
        per_cat.groupBy(F.col("experience_level").alias("level"))
        .agg(F.sum("total_jobs").alias("level_jobs"))
        .alias("t")
    )
    return per_cat.join(totals, F.col("c.experience_level").eqNullSafe(F.col("t.level"))).select(
        F.col("c.experience_level").alias("experience_level"),
        "remote_category",
        "total_jobs",
        (F.col("total_jobs") / F.col("level_jobs")).alias("share"),
    )


def salary_by_company_region(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        company_region(F.col("company_location")).alias("company_region"), "experience_level"
    ).agg(F.avg("salary_in_usd").alias("average_salary"), F.count(F.lit(1)).alias("total_jobs"))


def salary_by_residence_country(clean: DataFrame, countries: DataFrame) -> DataFrame:
    coded = residence_iso3(clean.select("employee_residence", "salary_in_usd"), countries)
    return coded.groupBy("employee_residence_iso3").agg(
        F.avg("salary_in_usd").alias("average_salary"), F.count(F.lit(1)).alias("total_jobs")
    )


def prediction_summary(clean_predictions: DataFrame) -> DataFrame:
    return clean_predictions.groupBy("experience_level", "job_title").agg(
        F.avg("predicted_salary").alias("average_predicted_salary"),
        F.avg("remote_ratio").alias("remote_ratio_mean"),
        F.count(F.lit(1)).alias("total_predictions"),
    )


def prediction_drift_by_group(clean_predictions: DataFrame, clean: DataFrame) -> DataFrame:
    """Mean predicted vs. mean observed salary per normalised experience level.

    Both sides are aggregated first; only the small per-level results meet in
    a full outer join.
    """
    pred = clean_predictions.groupBy(
        normalize_experience(F.col("experience_level")).alias("experience_level")
    ).agg(F.avg("predicted_salary").alias("avg_predicted"), F.count(F.lit(1)).alias("predictions"))
    obs = clean.groupBy(
        normalize_experience(F.col("experience_level")).alias("experience_level")
    ).agg(F.avg("salary_in_usd").alias("avg_observed"), F.count(F.lit(1)).alias("jobs"))
    joined = pred.join(obs, pred.experience_level.eqNullSafe(obs.experience_level), "full_outer")
    return joined.select(
        F.coalesce(pred.experience_level, obs.experience_level).alias("experience_level"),
        "avg_predicted",
        "avg_observed",
        F.coalesce("predictions", F.lit(0)).cast("bigint").alias("predictions"),
        F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
        (F.col("avg_predicted") - F.col("avg_observed")).alias("drift"),
    )


# Relative standard deviation of the distinct-title sketch (HyperLogLog++);
# 1 % keeps every estimate well inside a 5 % error bound.
DISTINCT_TITLES_RSD = 0.01


def approx_distinct_titles(clean: DataFrame, rsd: float = DISTINCT_TITLES_RSD) -> DataFrame:
    return clean.groupBy("experience_level").agg(
        F.approx_count_distinct("job_title", rsd).cast("double").alias("distinct_titles"),
        F.count(F.lit(1)).alias("rows"),
    )


# Accuracy of the quantile sketch: rank error is at most rows / accuracy,
# far inside a 1 % rank bound.
QUANTILE_ACCURACY = 10000


def approx_salary_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("salary_in_usd", [0.25, 0.5, 0.75], accuracy)
    return (
        clean.groupBy("experience_level")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "experience_level",
            "rows",
            F.col("q")[0].cast("bigint").alias("p25"),
            F.col("q")[1].cast("bigint").alias("p50"),
            F.col("q")[2].cast("bigint").alias("p75"),
        )
    )


def salary_by_currency(clean: DataFrame) -> DataFrame:
    """Jobs, mean local salary, mean USD salary and the implied USD rate per currency.

    ``usd_per_unit`` is total USD over total local salary, a check of the
    conversion each record carries (NULL when local salaries sum to 0).
    """
    return clean.groupBy("salary_currency").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.avg("salary").alias("average_local_salary"),
        F.avg("salary_in_usd").alias("average_salary"),
        (
            F.sum(F.col("salary_in_usd").cast("double"))
            / F.when(F.sum("salary") != 0, F.sum("salary"))
        ).alias("usd_per_unit"),
    )


# Titles need this many jobs to enter the ranking, and each level keeps this many ranks.
TOP_TITLES_MIN_JOBS = 5
TOP_TITLES_PER_LEVEL = 10
# Hash buckets per level for the first ranking stage.
TOP_TITLES_BUCKETS = 64


def top_paid_titles(clean: DataFrame, min_jobs: int = TOP_TITLES_MIN_JOBS,
                    top: int = TOP_TITLES_PER_LEVEL, buckets: int = TOP_TITLES_BUCKETS) -> DataFrame:
    """Best-paid titles per experience level: a top-k report over the title summary.

    Ranks (ties share a rank) are exact but computed in two stages so no task
    sorts a whole level: titles are first ranked within (level, hash bucket)
    and only those ranked within ``top`` there survive, which always includes
    the level's true top ``top``; the survivors are then ranked per level.
    """
    from pyspark.sql import Window

    per_title = (
        clean.groupBy("experience_level", "job_title")
        .agg(F.avg("salary_in_usd").alias("average_salary"), F.count(F.lit(1)).alias("total_jobs"))
        .filter(F.col("total_jobs") >= min_jobs)
        .withColumn("bucket", F.pmod(F.xxhash64("job_title"), F.lit(buckets)))
    )
    by_pay = F.col("average_salary").desc()
    local = Window.partitionBy("experience_level", "bucket").orderBy(by_pay)
    candidates = per_title.withColumn("local_rank", F.rank().over(local)).filter(
        F.col("local_rank") <= top
    )
    overall = Window.partitionBy("experience_level").orderBy(by_pay)
    return candidates.withColumn("pay_rank", F.rank().over(overall)).filter(F.col("pay_rank") <= top).select(
        "experience_level", "job_title", "average_salary", "total_jobs", F.col("pay_rank").cast("bigint")
    )


def salary_trend_by_year(clean: DataFrame) -> DataFrame:
    """Mean USD salary per level and work year, with the level's previous year and the change.

    ``previous_average_salary`` is the mean of the level's closest earlier
    work year present; ``change`` is the relative change from it (NULL for a
    level's first year or a zero previous mean).  The window runs over the
    per-year aggregates, one row per level and year.
    """
    from pyspark.sql import Window

    per_year = clean.groupBy("experience_level", "work_year").agg(
        F.avg("salary_in_usd").alias("average_salary"), F.count(F.lit(1)).alias("total_jobs")
    )
    w = Window.partitionBy("experience_level").orderBy("work_year")
    prev = F.lag("average_salary").over(w)
    return per_year.withColumn("previous_average_salary", prev).withColumn(
        "change",
        F.when(
            F.col("previous_average_salary") != 0,
            (F.col("average_salary") - F.col("previous_average_salary")) / F.col("previous_average_salary"),
        ),
    )
