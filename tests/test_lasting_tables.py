"""Tables that outlive a run: the daily refresh, incremental snapshots, the quarantine and the stored model."""

import json

import pytest
from pyspark.sql import functions as F

from salarium import jobs
from salarium.operators.coercion import coerce_distinct
from salarium.plans import incremental_etl, model_store
from salarium.plans.daily_refresh import open_store, read_warehouse_table, run_daily_refresh
from salarium.plans.quarantine import replay_quarantine
from salarium.plans.warehouse import SUMMARY_TABLE
from salarium.schemas import SALARY_FIELDS
from salarium.sources.tables import read_table
from salarium.sources.topic import read_message_stream
from salarium.streaming import salary_ingest
from salarium.streaming.salary_ingest import SalaryIngestBatch, read_ingested, read_quarantine


def _rows(frame):
    return sorted(map(repr, frame.collect()))


def test_refresh_goes_on_where_the_last_one_stopped(spark, odd, tmp_dir):
    messages, log = read_table(spark, odd, "salary_messages"), read_table(spark, odd, "prediction_log")
    salaries = read_table(spark, odd, "salary_records")
    open_store(salaries, f"{tmp_dir}/store")
    counts = []
    for arrived in (messages.where("msg_offset < 300"), messages.where("msg_offset >= 200"), None):
        if arrived is not None:
            arrived.write.mode("append").parquet(f"{tmp_dir}/topic")
        counts.append(run_daily_refresh(read_message_stream(spark, f"{tmp_dir}/topic"), log, f"{tmp_dir}/store"))
    typed = coerce_distinct(messages)
    assert counts[0]["consumed"] == typed.where("msg_offset < 300").count()
    assert counts[0]["consumed"] + counts[1]["consumed"] == typed.count()
    assert counts[0]["rejected"] + counts[1]["rejected"] == typed.where("not accepted").count()
    assert counts[1]["salary_rows"] == salaries.count() + typed.where("accepted").count()
    assert counts[2] == counts[1] | {"consumed": 0, "accepted": 0, "rejected": 0}
    summary = ["experience_level", "job_title", "average_salary", "total_jobs"]
    lasting = read_warehouse_table(spark, f"{tmp_dir}/store", SUMMARY_TABLE).select(*summary)
    assert _rows(lasting) == _rows(jobs.daily_refresh(spark, odd).select(*summary))


def test_a_batch_reads_only_the_offset_ranges_it_meets(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(salary_ingest, "_RANGE", "floor(msg_offset / 10)")
    payload = json.dumps(dict.fromkeys(SALARY_FIELDS, "1")).encode()

    def batch(*offsets):
        rows = [(0, offset, None, None, payload) for offset in offsets]
        return spark.createDataFrame(rows, salary_ingest.MESSAGE_SCHEMA)

    writer = SalaryIngestBatch(f"{tmp_dir}/t", f"{tmp_dir}/q")
    writer(batch(1, 2, 11, 35), 0)
    keys = salary_ingest.stored_keys(spark, [f"{tmp_dir}/t"], batch(12, 39, 99))
    assert sorted(row["msg_offset"] for row in keys.collect()) == [11, 35]
    writer(batch(2, 12, 35, 36), 1)
    writer(batch(2, 12, 35, 36), 1)
    assert sorted(row["msg_offset"] for row in read_ingested(spark, f"{tmp_dir}/t").collect()) == [1, 2, 11, 12, 35, 36]
    assert writer.taken["accepted"] == 8 and writer.taken["rejected"] == 0


def test_incremental_snapshots_equal_a_full_build_however_loads_arrive(spark, odd, tmp_dir):
    loads = read_table(spark, odd, "salary_loads")
    standing = read_table(spark, odd, "salary_records").withColumn("loaded_at", F.lit(None).cast("timestamp"))
    middle = loads.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    late, early = loads.where(F.col("loaded_at") > middle), loads.where(F.col("loaded_at") <= middle)
    for arrived in (standing, late, early, loads):
        summary = incremental_etl.take_loads(arrived, f"{tmp_dir}/s")
    assert _rows(summary) == _rows(jobs.incremental_salary_etl(spark, odd))
    everything = spark.read.parquet(f"{tmp_dir}/s/all_data")
    assert everything.count() == summary.agg(F.sum("total_jobs")).first()[0]


def test_a_load_that_broke_off_is_taken_again(spark, odd, tmp_dir, monkeypatch):
    loads = read_table(spark, odd, "salary_loads")
    with monkeypatch.context() as broken:
        broken.setattr(incremental_etl.F, "min", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_etl.take_loads(loads, f"{tmp_dir}/s")
    assert spark.read.parquet(f"{tmp_dir}/s/all_data").count() > 0
    summary = incremental_etl.take_loads(loads, f"{tmp_dir}/s")
    assert spark.read.parquet(f"{tmp_dir}/s/all_data").count() == summary.agg(F.sum("total_jobs")).first()[0]


#: Badly written numbers made up for the test, and what each becomes as work_year (INT) and as salary (DOUBLE).
NUMBERS = [
    ("1,200", 1200, 1200.0), (" 2023.0 ", 2023, 2023.0), ("2,023.00", 2023, 2023.0), ("", None, None), ("  ", None, None),
    ("12,00", "bad", "bad"), ("abc", "bad", "bad"), ("$90000", "bad", "bad"), ("2023.5", "bad", 2023.5), ("1,234,567.5", "bad", 1234567.5),
    ("1,200.5,3", "bad", "bad"), ("-1,000", -1000, -1000.0), ("9,999,999,999", "bad", 9999999999.0), (",100", "bad", "bad"), ("0,100", 100, 100.0),
]


def test_replay_moves_what_can_be_repaired(spark, tmp_dir):
    plain = dict.fromkeys(SALARY_FIELDS, "7")
    payloads = [json.dumps(plain | {name: text}) for text, *_ in NUMBERS for name in ("work_year", "salary")]
    payloads += ["[1]", "{cut", json.dumps(plain | {"salary": "1,000", "remote_ratio": "half"})]
    rows = [(i % 3, i, None, None, payload.encode()) for i, payload in enumerate(payloads)]
    SalaryIngestBatch(f"{tmp_dir}/t", f"{tmp_dir}/q")(spark.createDataFrame(rows, salary_ingest.MESSAGE_SCHEMA), 0)
    accepted = read_ingested(spark, f"{tmp_dir}/t").count()
    before = {row["msg_offset"]: row for row in read_quarantine(spark, f"{tmp_dir}/q", f"{tmp_dir}/t").collect()}
    report = {row["msg_offset"]: row for row in replay_quarantine(spark, f"{tmp_dir}/q", f"{tmp_dir}/t", f"{tmp_dir}/r1").collect()}
    assert before.keys() == report.keys()
    table = {row["msg_offset"]: row for row in read_ingested(spark, f"{tmp_dir}/t").collect()}
    for i, (text, *wanted) in enumerate(NUMBERS):
        for j, (name, value) in enumerate(zip(("work_year", "salary"), wanted)):
            at = 2 * i + j
            assert (at in table) == (value != "bad"), text
            assert at not in table or table[at][name] == value, text
            assert at not in report or report[at]["repaired"] == (value != "bad")
    repaired = [at for at, row in report.items() if row["repaired"]]
    assert len(table) == accepted + len(repaired) and all(report[at][name] is None for at in report if at not in repaired for name in SALARY_FIELDS)
    left = {row["msg_offset"]: row for row in read_quarantine(spark, f"{tmp_dir}/q", f"{tmp_dir}/t").collect()}
    assert left == {at: row for at, row in before.items() if at not in repaired}
    again = replay_quarantine(spark, f"{tmp_dir}/q", f"{tmp_dir}/t", f"{tmp_dir}/r2")
    assert again.count() == len(left) and again.where("repaired").count() == 0
    assert read_ingested(spark, f"{tmp_dir}/t").count() == len(table)


def test_only_a_better_model_is_stored(spark, odd, tmp_dir):
    features = jobs.featurize_salary_records(spark, odd)
    model_store.store_model(read_table(spark, odd, "model_weights"), f"{tmp_dir}/m")
    first = {row["model"]: row for row in model_store.retrain(features, f"{tmp_dir}/m").collect()}
    assert first["candidate"]["chosen"] == (first["candidate"]["rmse"] < first["stored"]["rmse"]) != first["stored"]["chosen"]
    assert first["candidate"]["jobs"] == first["stored"]["jobs"] == features.where("record_id % 5 = 0").count()
    kept = _rows(model_store.stored_model(spark, f"{tmp_dir}/m"))
    # The candidate of a second run is the stored model itself: a tie, which keeps the stored one.
    second = {row["model"]: row for row in model_store.retrain(features, f"{tmp_dir}/m").collect()}
    assert second["stored"]["rmse"] == min(row["rmse"] for row in first.values())
    assert second["stored"]["chosen"] or second["candidate"]["rmse"] < second["stored"]["rmse"]
    assert not second["stored"]["chosen"] or _rows(model_store.stored_model(spark, f"{tmp_dir}/m")) == kept
