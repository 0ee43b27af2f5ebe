"""Queries with an exact SQL statement, checked against DuckDB on the same tables."""

import pytest
from compare import assert_same_rows, duckdb_rows

from salarium import jobs
from salarium.operators.cleaning import CLEAN_PREDICTIONS_SQL, CLEAN_SALARIES_SQL, with_clean_views
from salarium.operators.currency import CURRENCY_RATE_CHECK_SQL
from salarium.operators.market import MARKET_POSITION_SQL
from salarium.operators.quality import (
    REPEATED_SALARY_RECORDS_SQL,
    SALARY_OUTLIERS_SQL,
    SALARY_QUALITY_REPORT_SQL,
    SOURCE_ROW_COUNT_SQL,
)
from salarium.operators.resent import RESENT_REQUESTS_SQL
from salarium.operators.summary import (
    PREDICTION_DRIFT_BY_GROUP_SQL,
    PREDICTION_SUMMARY_SQL,
    REMOTE_MIX_BY_LEVEL_SQL,
    SALARY_BY_COMPANY_REGION_SQL,
    SALARY_BY_CURRENCY_SQL,
    SALARY_BY_RESIDENCE_COUNTRY_SQL,
    SALARY_BY_YEAR_AND_LEVEL_SQL,
    SALARY_SUMMARY_SQL,
    SALARY_TREND_BY_YEAR_SQL,
    TOP_PAID_TITLES_SQL,
)
from salarium.plans.incremental_etl import INCREMENTAL_SUMMARY_SQL
from salarium.plans.warehouse import WAREHOUSE_PREDICTIONS_SQL, WAREHOUSE_SALARIES_SQL, with_warehouse_views

TABLES = ["salary_records", "salary_loads", "prediction_log", "country_codes", "prediction_requests"]

CASES = [
    (jobs.clean_salaries, CLEAN_SALARIES_SQL),
    (jobs.clean_predictions, CLEAN_PREDICTIONS_SQL),
    (jobs.salary_summary, with_clean_views(SALARY_SUMMARY_SQL)),
    (jobs.daily_salary_etl, with_clean_views(SALARY_SUMMARY_SQL)),
    (jobs.salary_by_year_and_level, with_clean_views(SALARY_BY_YEAR_AND_LEVEL_SQL)),
    (jobs.remote_mix_by_level, with_clean_views(REMOTE_MIX_BY_LEVEL_SQL)),
    (jobs.salary_by_company_region, with_clean_views(SALARY_BY_COMPANY_REGION_SQL)),
    (jobs.salary_by_residence_country, with_clean_views(SALARY_BY_RESIDENCE_COUNTRY_SQL)),
    (jobs.prediction_summary, with_clean_views(PREDICTION_SUMMARY_SQL)),
    (jobs.prediction_drift_by_group, with_clean_views(PREDICTION_DRIFT_BY_GROUP_SQL)),
    (jobs.source_row_count, SOURCE_ROW_COUNT_SQL),
    (jobs.repeated_salary_records, REPEATED_SALARY_RECORDS_SQL),
    (jobs.salary_quality_report, SALARY_QUALITY_REPORT_SQL),
    (jobs.load_warehouse_salaries, with_clean_views(WAREHOUSE_SALARIES_SQL)),
    (jobs.load_warehouse_predictions, with_clean_views(WAREHOUSE_PREDICTIONS_SQL)),
    (jobs.salary_outliers, with_clean_views(SALARY_OUTLIERS_SQL)),
    (jobs.resent_prediction_requests, RESENT_REQUESTS_SQL),
    (jobs.salary_by_currency, with_clean_views(SALARY_BY_CURRENCY_SQL)),
    (jobs.top_paid_titles, with_clean_views(TOP_PAID_TITLES_SQL)),
    (jobs.salary_trend_by_year, with_clean_views(SALARY_TREND_BY_YEAR_SQL)),
    (jobs.incremental_salary_etl, INCREMENTAL_SUMMARY_SQL),
    (jobs.currency_rate_check, CURRENCY_RATE_CHECK_SQL),
    (jobs.prediction_market_position, with_warehouse_views(MARKET_POSITION_SQL)),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    cols, ref = duckdb_rows(data_dir, sql, TABLES)
    assert_same_rows([tuple(r) for r in df.collect()], df.columns, ref, cols, job.__name__)


def test_summary_totals_equal_clean_rows(spark, odd):
    clean = jobs.clean_salaries(spark, odd).count()
    total = jobs.salary_summary(spark, odd).agg({"total_jobs": "sum"}).first()[0]
    assert total == clean


def test_summary_survives_repartition(spark, odd):
    from salarium.operators.cleaning import clean_salaries
    from salarium.operators.summary import salary_summary
    from salarium.sources.tables import read_table

    base = sorted(map(tuple, jobs.salary_summary(spark, odd).collect()), key=repr)
    shuffled = salary_summary(clean_salaries(read_table(spark, odd, "salary_records").repartition(7)))
    assert sorted(map(tuple, shuffled.collect()), key=repr) == base


def test_top_titles_two_stage_equals_single_window(spark, odd):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from salarium.operators.summary import top_paid_titles

    clean = jobs.clean_salaries(spark, odd)
    per_title = (
        clean.groupBy("experience_level", "job_title")
        .agg(F.avg("salary_in_usd").alias("average_salary"), F.count(F.lit(1)).alias("total_jobs"))
        .filter("total_jobs >= 2")
    )
    w = Window.partitionBy("experience_level").orderBy(F.col("average_salary").desc())
    direct = per_title.withColumn("pay_rank", F.rank().over(w)).filter("pay_rank <= 3")
    staged = top_paid_titles(clean, min_jobs=2, top=3, buckets=4)
    cols = ["experience_level", "job_title", "pay_rank"]
    assert sorted(map(tuple, staged.select(*cols).collect())) == sorted(map(tuple, direct.select(*cols).collect()))
