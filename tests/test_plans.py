"""Physical-plan properties the jobs rely on at scale."""

from salarium import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.clean_salaries(spark, sf001))
    assert "PushedFilters: [IsNotNull(work_year)" in plan


def test_salary_features_stay_in_the_jvm(spark, sf001):
    for job in (jobs.featurize_salary_records, jobs.score_salary_records, jobs.salary_by_residence_country):
        plan = _plan(job(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_request_body_is_decoded_once(spark, sf001):
    for job in (jobs.predict_salary, jobs.prepare_features, jobs.validate_prediction_requests):
        assert _plan(job(spark, sf001)).count("ArrowEvalPython") == 1, job.__name__


def test_summary_hash_aggregates_the_rows(spark, sf001):
    plan = _plan(jobs.salary_summary(spark, sf001))
    lines = plan.split("\n")
    scan_side = [line for line in lines if "Aggregate" in line][-1]
    assert "HashAggregate" in scan_side
    assert "ReadSchema: struct<record_id:bigint,work_year:int" in plan


def test_summary_mean_is_exact_beyond_double_precision(spark):
    from salarium.operators.summary import salary_summary

    # Made-up salaries: added up as doubles, the ones would vanish beside 2 ** 60.
    rows = [(i, "SE", "Analyst", "M", usd, 0.0) for i, usd in enumerate([2**60, *[1] * 98, -(2**60)])]
    columns = "record_id long, experience_level string, job_title string, company_size string, salary_in_usd long, remote_ratio double"
    assert salary_summary(spark.createDataFrame(rows, columns).coalesce(1)).first()["average_salary"] == 0.98


def test_only_repeated_hashes_are_compared_in_full(spark):
    from salarium.operators.quality import repeated_records

    nan = float("nan")
    rows = [(1, "a", nan), (2, "a", nan), (3, None, 0.0), (4, None, -0.0), (5, "b", 1.0), (6, "a", None)]
    repeated = repeated_records(spark.createDataFrame(rows, "record_id long, name string, x double"), ["name", "x"])
    assert sorted((row["first_record_id"], row["copies"]) for row in repeated.collect()) == [(1, 2), (3, 2)]
    lines = repeated._jdf.queryExecution().optimizedPlan().toString().splitlines()
    whole = next(at for at, line in enumerate(lines) if "Aggregate [name" in line)
    assert any("LeftSemi" in line for line in lines[whole:])
