"""Streams give the batch results, and restarts neither repeat nor lose rows."""

from pyspark.sql import functions as F

from salarium import jobs
from salarium.operators.cleaning import clean_salaries, salary_is_complete
from salarium.operators.coercion import accepted_rows, coerce_distinct, quarantine_rows
from salarium.operators.summary import salary_summary
from salarium.schemas import SALARY_FIELDS
from salarium.sources.tables import read_table
from salarium.sources.topic import read_message_stream
from salarium.streaming.salary_ingest import merge_partials, read_ingested, start_salary_ingest


def _value(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df, cols):
    return sorted((tuple(_value(r[c]) for c in cols) for r in df.collect()), key=repr)


KEYED = ["topic_partition", "msg_offset", *SALARY_FIELDS]


def test_stream_equals_batch(spark, odd):
    batch = accepted_rows(coerce_distinct(read_table(spark, odd, "salary_messages")))
    streamed = jobs.ingest_salary_stream(spark, odd)
    assert _rows(streamed, KEYED) == _rows(batch, KEYED)


def test_restart_mid_stream_and_again(spark, odd, tmp_dir):
    msgs = read_table(spark, odd, "salary_messages")
    landing = f"{tmp_dir}/landing"
    # Several files, with redelivered copies spread over different files.
    msgs.repartition(5).write.parquet(landing)
    out = f"{tmp_dir}/out"

    def run(max_batches=None):
        stream = read_message_stream(spark, landing, max_files_per_trigger=1)
        q = start_salary_ingest(stream, f"{out}/t", f"{out}/q", f"{out}/c", partials_dir=f"{out}/p")
        if max_batches is None:
            q.awaitTermination()
        else:
            while q.isActive and len([p for p in q.recentProgress if p["numInputRows"] > 0]) < max_batches:
                pass
            q.stop()

    run(max_batches=1)
    run()
    before = read_ingested(spark, f"{out}/t").count()
    run()
    table = read_ingested(spark, f"{out}/t")
    assert table.count() == before
    expected = accepted_rows(coerce_distinct(msgs))
    assert _rows(table, KEYED) == _rows(expected, KEYED)
    q_rows = spark.read.parquet(f"{out}/q")
    assert _rows(q_rows, ["topic_partition", "msg_offset", "reject_reason"]) == _rows(
        quarantine_rows(msgs), ["topic_partition", "msg_offset", "reject_reason"]
    )
    merged = merge_partials(spark.read.parquet(f"{out}/p"))
    cols = ["experience_level", "job_title", "total_jobs"]
    clean = clean_salaries(expected.withColumn("record_id", F.lit(None).cast("bigint")))
    assert _rows(merged, cols) == _rows(salary_summary(clean), cols)


def test_streaming_summary_company_size_from_earliest_message(spark, odd):
    msgs = read_table(spark, odd, "salary_messages")
    typed = coerce_distinct(msgs, ["msg_ts"]).filter("accepted")
    clean = typed.filter(salary_is_complete())
    first = clean.groupBy("experience_level", "job_title").agg(
        F.min_by("company_size", F.struct("msg_ts", "topic_partition", "msg_offset")).alias("company_size"),
        F.count(F.lit(1)).alias("total_jobs"),
    )
    got = jobs.streaming_salary_summary(spark, odd)
    cols = ["experience_level", "job_title", "company_size", "total_jobs"]
    assert _rows(got, cols) == _rows(first, cols)


def test_stream_scoring_equals_batch(spark, odd):
    streamed = jobs.stream_score_prediction_requests(spark, odd)
    batch = jobs.score_prediction_requests(spark, odd)
    cols = ["request_id", "predicted_salary", "error"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_stream_scoring_logs_each_valid_request_once(spark, odd, tmp_dir):
    from salarium.plans.prediction_service import read_log
    from salarium.streaming.request_scoring import read_request_stream, start_request_scoring

    landing = f"{tmp_dir}/requests"
    read_table(spark, odd, "prediction_requests").repartition(3).write.parquet(landing)

    def run():
        q = start_request_scoring(
            read_request_stream(spark, landing),
            read_table(spark, odd, "label_encoders"),
            read_table(spark, odd, "country_codes"),
            read_table(spark, odd, "model_weights"),
            f"{tmp_dir}/results",
            f"{tmp_dir}/log",
            f"{tmp_dir}/checkpoint",
        )
        q.awaitTermination()

    run()
    run()
    results = spark.read.parquet(f"{tmp_dir}/results")
    valid = results.filter("error IS NULL").count()
    assert results.count() == read_table(spark, odd, "prediction_requests").count()
    assert read_log(spark, f"{tmp_dir}/log").count() == valid


def test_table_as_directory_streams_all_parts(spark, odd, tmp_dir):
    from salarium.sources.tables import stream_location

    data_dir = f"{tmp_dir}/data"
    read_table(spark, odd, "salary_messages").repartition(3).write.parquet(f"{data_dir}/salary_messages.parquet")
    assert stream_location(spark, data_dir, "salary_messages") == (f"{data_dir}/salary_messages.parquet", None)
    assert stream_location(spark, odd, "salary_messages") == (odd.rstrip("/"), "salary_messages.parquet")
    streamed = jobs.ingest_salary_stream(spark, data_dir)
    batch = accepted_rows(coerce_distinct(read_table(spark, odd, "salary_messages")))
    assert _rows(streamed, KEYED) == _rows(batch, KEYED)


def _kafka_rows(spark, payloads, start=0):
    # Rows shaped like Kafka source output, made up for the test.
    rows = [("salaries", p % 3, start + i, None, v, None) for i, (p, v) in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    ).withColumn("timestamp", F.current_timestamp())


def test_batch_replay_and_redelivery_store_each_message_once(spark, tmp_dir):
    import json

    from salarium.sources.topic import kafka_messages
    from salarium.streaming.salary_ingest import SalaryIngestBatch

    good = {f: "1" for f in SALARY_FIELDS}
    payloads = [(i, json.dumps(dict(good, job_title=f"T{i}")).encode()) for i in range(6)] + [(6, b"{bad")]
    batch0 = kafka_messages(_kafka_rows(spark, payloads))
    writer = SalaryIngestBatch(f"{tmp_dir}/t", f"{tmp_dir}/q")
    writer(batch0, 0)
    writer(batch0, 0)  # a replayed batch replaces its own output
    redelivered = batch0.filter("msg_offset < 3")
    writer(redelivered, 1)  # copies of stored messages add nothing
    table = read_ingested(spark, f"{tmp_dir}/t")
    assert table.count() == 6
    assert table.select("topic_partition", "msg_offset").distinct().count() == 6
    quarantine = spark.read.parquet(f"{tmp_dir}/q")
    assert [r.reject_reason for r in quarantine.collect()] == ["invalid_json"]
    writer(batch0.filter("msg_offset = 6"), 2)
    assert spark.read.parquet(f"{tmp_dir}/q").count() == 1
    # A later, unrelated batch, then a late copy of an early message.
    later = kafka_messages(_kafka_rows(spark, [(0, json.dumps(good).encode())], start=100))
    writer(later, 3)
    writer(batch0.filter("msg_offset = 1"), 4)
    assert read_ingested(spark, f"{tmp_dir}/t").count() == 7


def _message(spark, offset, title="T", partition=0):
    import json

    from salarium.sources.topic import kafka_messages

    payload = json.dumps({f: "1" for f in SALARY_FIELDS} | {"job_title": title}).encode()
    return kafka_messages(_kafka_rows(spark, [(partition, payload)], start=offset))


def test_ingest_keeps_the_rows_of_a_standing_table(spark, odd, tmp_dir):
    before = read_table(spark, odd, "salary_records")
    before.write.parquet(f"{tmp_dir}/t")
    landing = f"{tmp_dir}/landing"
    messages = read_table(spark, odd, "salary_messages")
    messages.repartition(3).write.parquet(landing)
    accepted = accepted_rows(coerce_distinct(messages)).count()
    # Each run has a new checkpoint, so the second one reads everything again.
    for checkpoint in ("c1", "c2"):
        stream = read_message_stream(spark, landing, max_files_per_trigger=1)
        start_salary_ingest(stream, f"{tmp_dir}/t", f"{tmp_dir}/q", f"{tmp_dir}/{checkpoint}").awaitTermination()
        assert read_ingested(spark, f"{tmp_dir}/t").count() == before.count() + accepted


def test_two_streams_append_to_one_table(spark, tmp_dir):
    for name, offset in (("a", 0), ("b", 100)):
        _message(spark, offset, name).write.parquet(f"{tmp_dir}/{name}")
        stream = read_message_stream(spark, f"{tmp_dir}/{name}")
        start_salary_ingest(stream, f"{tmp_dir}/t", f"{tmp_dir}/q", f"{tmp_dir}/c{name}").awaitTermination()
    assert {row["job_title"] for row in read_ingested(spark, f"{tmp_dir}/t").collect()} == {"a", "b"}


def test_prediction_log_keeps_standing_rows(spark, odd, tmp_dir):
    from salarium.plans.prediction_service import read_log
    from salarium.streaming.request_scoring import read_request_stream, start_request_scoring

    before = read_table(spark, odd, "prediction_log")
    before.write.parquet(f"{tmp_dir}/log")
    read_table(spark, odd, "prediction_requests").write.parquet(f"{tmp_dir}/requests")
    dims = [read_table(spark, odd, name) for name in ("label_encoders", "country_codes", "model_weights")]
    counts = []
    for run in ("1", "2"):
        stream = read_request_stream(spark, f"{tmp_dir}/requests")
        start_request_scoring(stream, *dims, f"{tmp_dir}/r{run}", f"{tmp_dir}/log", f"{tmp_dir}/c{run}").awaitTermination()
        counts.append(read_log(spark, f"{tmp_dir}/log").count() - before.count())
    assert counts[0] > 0 and counts[1] == 2 * counts[0]
