"""Snapshots, loading by column name, and the daily run's failure rules."""

import pytest
from pyspark.sql import functions as F

from salarium import jobs
from salarium.operators.cleaning import EmptyInputError
from salarium.plans.daily_etl import input_checks, run_daily_etl, snapshot_paths
from salarium.plans.warehouse import conform_by_name, load_table
from salarium.schemas import PREDICTION_LOG_SCHEMA, WAREHOUSE_SALARY_SCHEMA, WAREHOUSE_SUMMARY_SCHEMA
from salarium.sources.tables import read_table


def test_conform_by_name_ignores_case_and_rounds(spark):
    df = spark.createDataFrame(
        [(1, "T", 2.5, -2.5, "x")], "WORK_YEAR bigint, JOB_TITLE string, remote_ratio double, salary double, extra string"
    )
    out = conform_by_name(df, WAREHOUSE_SALARY_SCHEMA).first()
    assert out.job_title == "T" and out.work_year == 1 and out.remote_ratio == 3 and out.salary == -2.5
    assert out.company_size is None and "extra" not in out.asDict()


def test_summary_load_has_null_employment_type(spark, odd):
    loaded = jobs.load_warehouse_summary(spark, odd)
    assert loaded.columns == WAREHOUSE_SUMMARY_SCHEMA.fieldNames()
    assert loaded.filter(F.col("employment_type").isNotNull()).count() == 0
    assert loaded.count() == jobs.salary_summary(spark, odd).count()


def test_load_reads_every_part_and_replaces(spark, odd, tmp_dir):
    clean = jobs.clean_salaries(spark, odd)
    clean.repartition(3).write.parquet(f"{tmp_dir}/snap")
    target = f"{tmp_dir}/wh"
    load_table(spark, f"{tmp_dir}/snap", WAREHOUSE_SALARY_SCHEMA, target)
    again = load_table(spark, f"{tmp_dir}/snap", WAREHOUSE_SALARY_SCHEMA, target)
    assert again.count() == clean.count()


def test_load_warehouse_counts(spark, odd):
    rows = {r.table_name: r for r in jobs.load_warehouse(spark, odd).collect()}
    salaries = read_table(spark, odd, "salary_records").count()
    clean = jobs.clean_salaries(spark, odd).count()
    assert rows["salary_data_snowflake"].source_rows == salaries
    assert rows["salary_data_snowflake"].snapshot_rows == clean == rows["salary_data_snowflake"].loaded_rows
    assert rows["transformed_salary_data"].source_rows == clean
    assert rows["prediction_data"].source_rows == read_table(spark, odd, "prediction_log").count()
    for r in rows.values():
        assert r.snapshot_rows == r.loaded_rows


def test_truncated_mean_and_empty_title(spark, tmp_dir):
    cols = "record_id bigint, work_year int, experience_level string, employment_type string, job_title string, " \
           "salary double, salary_currency string, salary_in_usd double, employee_residence string, " \
           "remote_ratio int, company_location string, company_size string"
    # Salary rows made up for the test: fractional, NaN, infinite and missing values.
    rows = [
        (1, 2024, "SE", "FT", "T", 1.0, "USD", 100.9, "US", 0, "US", "M"),
        (2, 2024, "SE", "FT", "T", 1.0, "USD", 201.9, "US", 100, "US", "S"),
        (3, 2024, "SE", "FT", "", 1.0, "USD", -0.5, "US", 0, "US", "L"),
        (4, 2024, "SE", "FT", "T", float("nan"), "USD", 5.0, "US", 0, "US", "L"),
        (5, 2024, "SE", "FT", "T", 1.0, "USD", float("inf"), "US", 0, "US", "L"),
        (6, 2024, "SE", "FT", "T", 1.0, None, 5.0, "US", 0, "US", "L"),
    ]
    salaries = spark.createDataFrame(rows, cols)
    log = spark.createDataFrame([(2024, "SE", "FT", "T", "US", 0, "US", "M", 1.0)], PREDICTION_LOG_SCHEMA)
    summary = {r.job_title: r for r in run_daily_etl(salaries, log, tmp_dir).collect()}
    assert summary["T"].average_salary == 150.5 and summary["T"].total_jobs == 2
    assert summary["T"].company_size == "M" and summary["T"].remote_ratio_mean == 50.0
    assert summary[""].average_salary == 0.0
    again = {r.job_title: tuple(r) for r in run_daily_etl(salaries, log, tmp_dir).collect()}
    assert again == {k: tuple(v) for k, v in summary.items()}


def test_empty_inputs_fail(spark, tmp_dir):
    cols = "record_id bigint, work_year int, experience_level string, employment_type string, job_title string, " \
           "salary double, salary_currency string, salary_in_usd double, employee_residence string, " \
           "remote_ratio int, company_location string, company_size string"
    empty_log = spark.createDataFrame([], PREDICTION_LOG_SCHEMA)
    with pytest.raises(EmptyInputError):
        run_daily_etl(spark.createDataFrame([], cols), empty_log, tmp_dir)
    incomplete = spark.createDataFrame([(1, 2024, None, "FT", "T", 1.0, "USD", 1.0, "US", 0, "US", "M")], cols)
    with pytest.raises(EmptyInputError):
        run_daily_etl(incomplete, empty_log, tmp_dir)
    complete = spark.createDataFrame([(1, 2024, "SE", "FT", "T", 1.0, "USD", 1.0, "US", 0, "US", "M")], cols)
    with pytest.raises(EmptyInputError, match="prediction"):
        run_daily_etl(complete, empty_log, tmp_dir)
    # Both salary snapshots were written before the prediction check failed.
    paths = snapshot_paths(tmp_dir)
    assert spark.read.parquet(paths["all_data"]).count() == 1
    assert spark.read.parquet(paths["summary"]).count() == 1
    with pytest.raises(EmptyInputError, match="predictions_present"):
        input_checks(complete, empty_log)


def test_input_checks_pass(spark, odd):
    rows = {r.check_name: r for r in jobs.require_nonempty_inputs(spark, odd).collect()}
    assert all(r.passed for r in rows.values())
    assert rows["complete_salaries_present"].row_count == jobs.clean_salaries(spark, odd).count()


def test_daily_refresh_counts_each_message_once(spark, odd):
    refreshed = jobs.daily_refresh(spark, odd)
    ingested = jobs.ingest_salary_stream(spark, odd)
    from salarium.operators.cleaning import clean_salaries

    extra = clean_salaries(ingested.withColumn("record_id", F.lit(None).cast("bigint"))).count()
    assert refreshed.agg(F.sum("total_jobs")).first()[0] == jobs.clean_salaries(spark, odd).count() + extra
    assert refreshed.filter(F.col("employment_type").isNotNull()).count() == 0


def test_name_by_position_checks_width(spark):
    from salarium.schemas import PREDICTION_LOG_SCHEMA
    from salarium.sources.tables import name_by_position

    raw = spark.createDataFrame([(2024, "SE", "FT", "T", "US", 0, "US", "M", 1.0)])
    named = name_by_position(raw, PREDICTION_LOG_SCHEMA.fieldNames())
    assert named.columns == PREDICTION_LOG_SCHEMA.fieldNames()
    with pytest.raises(ValueError):
        name_by_position(raw.drop("_1"), PREDICTION_LOG_SCHEMA.fieldNames())


def test_prediction_log_append_is_idempotent_per_run(spark, odd, tmp_dir):
    from salarium.plans.prediction_service import read_log, run_prediction_service

    def run(run_id):
        return run_prediction_service(
            read_table(spark, odd, "prediction_requests"),
            read_table(spark, odd, "label_encoders"),
            read_table(spark, odd, "country_codes"),
            read_table(spark, odd, "model_weights"),
            f"{tmp_dir}/results_{run_id}",
            f"{tmp_dir}/log",
            run_id=run_id,
        )

    valid = run(1).filter("error IS NULL").count()
    assert read_log(spark, f"{tmp_dir}/log").count() == valid
    run(1)
    assert read_log(spark, f"{tmp_dir}/log").count() == valid
    run(2)
    assert read_log(spark, f"{tmp_dir}/log").count() == 2 * valid


def test_registered_warehouse_tables(spark, odd, tmp_dir):
    from salarium.plans.storage import RowCounts
    from salarium.plans.warehouse import load_warehouse

    written = RowCounts()
    run_daily_etl(read_table(spark, odd, "salary_records"), read_table(spark, odd, "prediction_log"), f"{tmp_dir}/snap", written)
    counts = {r.table_name: r.loaded_rows for r in load_warehouse(
        spark, snapshot_paths(f"{tmp_dir}/snap"), f"{tmp_dir}/wh", written, register=True).collect()}
    for name, n in counts.items():
        assert spark.table(name).count() == n


def test_log_is_created_even_without_valid_requests(spark, tmp_dir):
    from salarium.plans.prediction_service import append_log, read_log

    results = spark.createDataFrame([(1, None, "Invalid JSON")], "request_id bigint, predicted_salary double, error string")
    for f in PREDICTION_LOG_SCHEMA.fields[:-1]:
        results = results.withColumn(f.name, F.lit(None).cast(f.dataType))
    append_log(results, f"{tmp_dir}/log", run_id=7)
    assert read_log(spark, f"{tmp_dir}/log").count() == 0
