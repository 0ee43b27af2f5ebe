"""Named jobs over a data folder of source tables.

Each function takes a session and the folder holding the source tables
(``salary_records``, ``salary_messages``, ``salary_files``,
``prediction_requests``, ``prediction_log``, ``label_encoders``,
``model_weights``, ``country_codes``) and returns a DataFrame.  Jobs that
write (snapshots, warehouse tables, topics, streams, logs) put their output
in a fresh run folder under the session's checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions.categories import (
    company_region as region_of,
    label_encode,
    normalize_categories,
    remote_category,
    remote_ratio_number,
    residence_iso3 as iso3_of,
)
from salarium.operators import cleaning, coercion, currency, features, market, model, quality, resent, summary, validation
from salarium.plans import (
    daily_etl,
    daily_refresh as refresh,
    incremental_etl,
    model_store,
    prediction_service,
    quarantine,
    warehouse,
)
from salarium.plans.storage import RowCounts
from salarium.schemas import SALARY_FIELDS
from salarium.session import run_dir
from salarium.sources import csv_files, topic
from salarium.sources.requests import object_requests, parse_requests
from salarium.sources.tables import (
    COUNTRY_CODES,
    LABEL_ENCODERS,
    MODEL_WEIGHTS,
    PREDICTION_LOG,
    PREDICTION_REQUESTS,
    SALARY_FILES,
    SALARY_LOADS,
    SALARY_MESSAGES,
    SALARY_RECORDS,
    read_table,
    stream_location,
)
from salarium.streaming import request_scoring, salary_ingest


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_salaries(read_table(spark, data_dir, SALARY_RECORDS))


def _clean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_predictions(read_table(spark, data_dir, PREDICTION_LOG))


def _object_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return object_requests(parse_requests(read_table(spark, data_dir, PREDICTION_REQUESTS)))


# --- daily clean step and summaries -------------------------------------------------


def clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned salary rows (the all-data snapshot's contents)."""
    return _clean(spark, data_dir)


def clean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prediction-log rows (the prediction snapshot's contents)."""
    return _clean_predictions(spark, data_dir)


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary, mean remote ratio, count and company size per level and title."""
    return summary.salary_summary(_clean(spark, data_dir))


def salary_by_year_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.salary_by_year_and_level(_clean(spark, data_dir))


def remote_mix_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.remote_mix_by_level(_clean(spark, data_dir))


def salary_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean local and USD salary per currency, with the implied conversion rate."""
    return summary.salary_by_currency(_clean(spark, data_dir))


def salary_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of the mean USD salary per experience level."""
    return summary.salary_trend_by_year(_clean(spark, data_dir))


def top_paid_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-paid titles (with at least five jobs) per experience level."""
    return summary.top_paid_titles(_clean(spark, data_dir))


def salary_by_company_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.salary_by_company_region(_clean(spark, data_dir))


def salary_by_residence_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.salary_by_residence_country(
        _clean(spark, data_dir), read_table(spark, data_dir, COUNTRY_CODES)
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.prediction_summary(_clean_predictions(spark, data_dir))


def prediction_drift_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.prediction_drift_by_group(_clean_predictions(spark, data_dir), _clean(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_distinct_titles(_clean(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_salary_quantiles(_clean(spark, data_dir))


def salary_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(read_table(spark, data_dir, SALARY_RECORDS))


def repeated_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_records(read_table(spark, data_dir, SALARY_RECORDS))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records far outside their job title's interquartile range."""
    return quality.salary_outliers(_clean(spark, data_dir))


def source_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_counts(
        {
            SALARY_RECORDS: read_table(spark, data_dir, SALARY_RECORDS),
            PREDICTION_LOG: read_table(spark, data_dir, PREDICTION_LOG),
        }
    )


def require_nonempty_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input checks of the daily run; raises when one fails."""
    return daily_etl.input_checks(
        read_table(spark, data_dir, SALARY_RECORDS), read_table(spark, data_dir, PREDICTION_LOG)
    )


# --- daily run and warehouse ----------------------------------------------------------


def daily_salary_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three snapshots; return the summary read back from its snapshot."""
    salaries, log = read_table(spark, data_dir, SALARY_RECORDS), read_table(spark, data_dir, PREDICTION_LOG)
    return daily_etl.run_daily_etl(salaries, log, run_dir(spark, "daily_salary_etl"))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL, refresh the three warehouse tables, report row counts."""
    out, counts = run_dir(spark, "load_warehouse"), RowCounts()
    salaries, log = read_table(spark, data_dir, SALARY_RECORDS), read_table(spark, data_dir, PREDICTION_LOG)
    daily_etl.run_daily_etl(salaries, log, out, counts)
    return warehouse.load_warehouse(spark, daily_etl.snapshot_paths(out), f"{out}/warehouse", counts)


def incremental_salary_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshots from the salary table, then bring them up to date with the rows loaded since."""
    out = run_dir(spark, "incremental_salary_etl")
    standing = read_table(spark, data_dir, SALARY_RECORDS).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    incremental_etl.take_loads(standing, out)
    return incremental_etl.take_loads(read_table(spark, data_dir, SALARY_LOADS), out)


def currency_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose implied exchange rate strays from their currency's median, over the table and its later loads."""
    standing = read_table(spark, data_dir, SALARY_RECORDS).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    rows = standing.unionByName(read_table(spark, data_dir, SALARY_LOADS))
    return currency.stray_rates(cleaning.clean_salaries(rows))


def _load_one(spark: SparkSession, data_dir: str, table: str, name: str | None = None) -> DataFrame:
    """Refresh one warehouse table from the snapshot it needs, built from that snapshot's own source.

    With ``name`` it is also a catalog table.
    """
    out = run_dir(spark, "load_warehouse_table")
    snapshot, schema = warehouse.TARGETS[table]
    path = daily_etl.write_snapshot(spark, snapshot, lambda name: read_table(spark, data_dir, name), out)
    return warehouse.load_table(spark, path, schema, f"{out}/warehouse/{table}", name)


def load_warehouse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, warehouse.SALARY_TABLE)


def load_warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, warehouse.SUMMARY_TABLE)


def load_warehouse_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, warehouse.PREDICTION_TABLE)


def prediction_market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse's salary and prediction tables, and place each prediction among comparable salaries."""
    for table in (warehouse.SALARY_TABLE, warehouse.PREDICTION_TABLE):
        _load_one(spark, data_dir, table, table)
    return market.market_position(spark.table(warehouse.PREDICTION_TABLE), spark.table(warehouse.SALARY_TABLE))


# --- request features and scoring ---------------------------------------------------------


def read_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, data_dir, PREDICTION_REQUESTS))


def normalize_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = _object_requests(spark, data_dir)
    return normalize_categories(
        reqs.select("request_id", "experience_level", "employment_type", "company_size")
    )


def remote_work_category(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = _object_requests(spark, data_dir).select(
        "request_id", remote_ratio_number(F.col("remote_ratio")).alias("remote_ratio")
    )
    return reqs.withColumn("remote_category", remote_category(F.col("remote_ratio")))


def residence_iso3(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = _object_requests(spark, data_dir).select("request_id", "employee_residence")
    return iso3_of(reqs, read_table(spark, data_dir, COUNTRY_CODES))


def company_region(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = _object_requests(spark, data_dir).select("request_id", "company_location")
    return reqs.withColumn("company_region", region_of(F.col("company_location")))


def encode_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = normalize_categories(
        _object_requests(spark, data_dir).select(
            "request_id", "experience_level", "employment_type", "company_size", "company_location"
        )
    )
    return label_encode(reqs, read_table(spark, data_dir, LABEL_ENCODERS))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.request_features(
        _object_requests(spark, data_dir),
        read_table(spark, data_dir, LABEL_ENCODERS),
        read_table(spark, data_dir, COUNTRY_CODES),
    )


def predict_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = prepare_features(spark, data_dir)
    return model.score(feats, read_table(spark, data_dir, MODEL_WEIGHTS)).select(
        "request_id", "predicted_salary"
    )


def validate_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate(
        parse_requests(read_table(spark, data_dir, PREDICTION_REQUESTS), keep_kinds=True)
    )


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.error_counts(validate_prediction_requests(spark, data_dir))


def _service(spark: SparkSession, data_dir: str):
    out = run_dir(spark, "prediction_service")
    results = prediction_service.run_prediction_service(
        read_table(spark, data_dir, PREDICTION_REQUESTS),
        read_table(spark, data_dir, LABEL_ENCODERS),
        read_table(spark, data_dir, COUNTRY_CODES),
        read_table(spark, data_dir, MODEL_WEIGHTS),
        f"{out}/results",
        f"{out}/prediction_log",
    )
    return out, results


def score_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score and log every request; one score or error per request."""
    return _service(spark, data_dir)[1].select("request_id", "predicted_salary", "error")


def resent_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose exact body the service had received seconds before."""
    return resent.resent_requests(read_table(spark, data_dir, PREDICTION_REQUESTS))


def log_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows appended for the valid requests, with their request ids."""
    return prediction_service.log_rows(_service(spark, data_dir)[1], with_request_id=True)


def rescore_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, PREDICTION_LOG)
    weights = read_table(spark, data_dir, MODEL_WEIGHTS)
    encoders = read_table(spark, data_dir, LABEL_ENCODERS)
    logged = log.columns
    feats = features.logged_request_features(log, encoders, keep={f"__raw_{c}": c for c in logged})
    intercept, coef = model.load_weights(weights, [c for c in feats.columns if c in model.MODEL_FEATURES])
    rescored = feats.select(
        *[F.col(f"__raw_{c}").alias(c) for c in logged],
        model.linear_score(intercept, coef).alias("rescored_salary"),
    )
    return rescored.withColumn("difference", F.col("rescored_salary") - F.col("predicted_salary"))


# --- model over salary records -------------------------------------------------------------


def featurize_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.salary_record_features(
        _clean(spark, data_dir),
        read_table(spark, data_dir, LABEL_ENCODERS),
        read_table(spark, data_dir, COUNTRY_CODES),
    )


def score_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.score_records(
        featurize_salary_records(spark, data_dir), read_table(spark, data_dir, MODEL_WEIGHTS)
    )


def model_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features.salary_record_features(
        _clean(spark, data_dir),
        read_table(spark, data_dir, LABEL_ENCODERS),
        read_table(spark, data_dir, COUNTRY_CODES),
        keep={"stored_level": "experience_level"},
    )
    scored = model.score_records(feats, read_table(spark, data_dir, MODEL_WEIGHTS), keep=["stored_level"])
    return model.error_by_group(
        scored.withColumnRenamed("stored_level", "experience_level"), "experience_level"
    )


def evaluate_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.evaluate(score_salary_records(spark, data_dir))


def fit_label_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.fit_encoders(_clean(spark, data_dir))


def train_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.train_linear(featurize_salary_records(spark, data_dir))


def retrain_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the stored model and keep the better one, judged on records held out from training."""
    store = run_dir(spark, "retrain_salary_model")
    model_store.store_model(read_table(spark, data_dir, MODEL_WEIGHTS), store)
    return model_store.retrain(featurize_salary_records(spark, data_dir), store)


# --- CSV exports and the salary topic ---------------------------------------------------------


def read_salary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.bind_salary_fields(
        csv_files.csv_records(read_table(spark, data_dir, SALARY_FILES))
    )


def _publish(spark: SparkSession, data_dir: str, topic_dir: str) -> None:
    records = csv_files.csv_records(read_table(spark, data_dir, SALARY_FILES))
    messages = records.select(
        csv_files.record_json(F.col("header"), F.col("fields")).alias("msg_value"),
        F.array(
            F.struct(F.lit("file_name").alias("key"), F.col("file_name").cast("binary").alias("value")),
            F.struct(
                F.lit("record_no").alias("key"), F.col("record_no").cast("string").cast("binary").alias("value")
            ),
        ).alias(topic.HEADERS_COLUMN),
    )
    topic.publish_to_folder(messages, topic_dir)


def publish_salary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per CSV record to a file-backed topic; return them read back."""
    topic_dir = f"{run_dir(spark, 'publish_salary_csv')}/topic"
    _publish(spark, data_dir, topic_dir)
    published = spark.read.parquet(topic_dir)
    return published.select(
        topic.header_value("file_name").alias("file_name"),
        topic.header_value("record_no").cast("bigint").alias("record_no"),
        F.col("msg_value").cast("string").alias("msg_value"),
    )


def decode_salary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return coercion.decode_distinct(read_table(spark, data_dir, SALARY_MESSAGES))


def coerce_salary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return coercion.coerce_distinct(read_table(spark, data_dir, SALARY_MESSAGES))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return coercion.quarantine_rows(read_table(spark, data_dir, SALARY_MESSAGES))


def ingest_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return coercion.outcome_counts(coercion.coerce_distinct(read_table(spark, data_dir, SALARY_MESSAGES)))


def _ingest_stream(spark: SparkSession, stream: DataFrame, out: str, partials: bool = False,
                   header_columns=None) -> None:
    query = salary_ingest.start_salary_ingest(
        stream,
        f"{out}/salary_table",
        f"{out}/quarantine",
        f"{out}/checkpoint",
        partials_dir=f"{out}/summary_partials" if partials else None,
        header_columns=header_columns,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"salary ingest stream failed: {query.exception()}")


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, pattern = stream_location(spark, data_dir, SALARY_MESSAGES)
    return topic.read_message_stream(spark, folder, file_pattern=pattern)


def ingest_salary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the salary topic into the salary table (and quarantine); return the table."""
    out = run_dir(spark, "ingest_salary_stream")
    _ingest_stream(spark, _message_stream(spark, data_dir), out)
    return salary_ingest.read_ingested(spark, f"{out}/salary_table")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then move messages from the quarantine to the salary table whose numbers can be repaired."""
    out = run_dir(spark, "replay_quarantine")
    _ingest_stream(spark, _message_stream(spark, data_dir), out)
    return quarantine.replay_quarantine(spark, f"{out}/quarantine", f"{out}/salary_table", f"{out}/replay")


def streaming_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary summary maintained over the topic stream from per-batch partial aggregates."""
    out = run_dir(spark, "streaming_salary_summary")
    _ingest_stream(spark, _message_stream(spark, data_dir), out, partials=True)
    return salary_ingest.merge_partials(spark.read.parquet(f"{out}/summary_partials"))


def ingest_salary_csv_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV exports through the topic into the salary table; one row per accepted record."""
    out = run_dir(spark, "ingest_salary_csv_end_to_end")
    _publish(spark, data_dir, f"{out}/topic")
    stream = topic.read_message_stream(spark, f"{out}/topic", with_headers=True)
    _ingest_stream(spark, stream, out, header_columns=["file_name", "record_no"])
    table = salary_ingest.read_ingested(spark, f"{out}/salary_table", ["file_name", "record_no"])
    return table.select(
        "file_name", F.col("record_no").cast("bigint").alias("record_no"), *SALARY_FIELDS
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain new topic messages, run the daily ETL over the grown salary table, refresh the warehouse.

    Returns the refreshed warehouse summary table.
    """
    store = run_dir(spark, "daily_refresh")
    refresh.open_store(read_table(spark, data_dir, SALARY_RECORDS), store)
    refresh.run_daily_refresh(_message_stream(spark, data_dir), read_table(spark, data_dir, PREDICTION_LOG), store)
    return refresh.read_warehouse_table(spark, store, warehouse.SUMMARY_TABLE)


def stream_score_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests read as a stream; each valid one is logged exactly once."""
    out = run_dir(spark, "stream_score_prediction_requests")
    folder, pattern = stream_location(spark, data_dir, PREDICTION_REQUESTS)
    stream = request_scoring.read_request_stream(spark, folder, file_pattern=pattern)
    query = request_scoring.start_request_scoring(
        stream,
        read_table(spark, data_dir, LABEL_ENCODERS),
        read_table(spark, data_dir, COUNTRY_CODES),
        read_table(spark, data_dir, MODEL_WEIGHTS),
        f"{out}/results",
        f"{out}/prediction_log",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"request scoring stream failed: {query.exception()}")
    return spark.read.parquet(f"{out}/results").select("request_id", "predicted_salary", "error")
