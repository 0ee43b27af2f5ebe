"""Column lists and schemas shared by the jobs.

Every schema is explicit; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven salary fields, in table order (CSV header, topic payload, salary table).
SALARY_FIELDS = [
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "salary",
    "salary_currency",
    "salary_in_usd",
    "employee_residence",
    "remote_ratio",
    "company_location",
    "company_size",
]

# The eight fields a prediction request must carry, in validation order.
REQUEST_FIELDS = [
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "employee_residence",
    "remote_ratio",
    "company_location",
    "company_size",
]

# Request fields stored as INT in the prediction log; the rest are text.
REQUEST_INT_FIELDS = ["work_year", "remote_ratio"]
REQUEST_TEXT_FIELDS = [f for f in REQUEST_FIELDS if f not in REQUEST_INT_FIELDS]

# Longest text the prediction log stores per field (VARCHAR(100)).
LOG_TEXT_LIMIT = 100

# Category columns replaced by label-encoder codes, in encoding order.
ENCODED_COLUMNS = ["experience_level", "employment_type", "company_size", "company_location"]

# Model features a stored linear model may weight.
MODEL_FEATURES = ENCODED_COLUMNS + ["work_year", "remote_ratio"]

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()


def _struct(pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


# Operational salary table, typed as the ingest stores it.
SALARY_TABLE_TYPES = {
    "work_year": _I,
    "experience_level": _S,
    "employment_type": _S,
    "job_title": _S,
    "salary": _D,
    "salary_currency": _S,
    "salary_in_usd": _D,
    "employee_residence": _S,
    "remote_ratio": _I,
    "company_location": _S,
    "company_size": _S,
}

# All-data snapshot: cleaned salaries.
CLEAN_SALARY_SCHEMA = _struct(
    [
        ("record_id", _L),
        ("work_year", _L),
        ("experience_level", _S),
        ("employment_type", _S),
        ("job_title", _S),
        ("salary", _D),
        ("salary_currency", _S),
        ("salary_in_usd", _L),
        ("employee_residence", _S),
        ("remote_ratio", _D),
        ("company_location", _S),
        ("company_size", _S),
    ]
)

# Prediction log as stored by the scoring service.
PREDICTION_LOG_SCHEMA = _struct(
    [
        ("work_year", _I),
        ("experience_level", _S),
        ("employment_type", _S),
        ("job_title", _S),
        ("employee_residence", _S),
        ("remote_ratio", _I),
        ("company_location", _S),
        ("company_size", _S),
        ("predicted_salary", _D),
    ]
)

# Prediction snapshot: cleaned log, remote_ratio moved ahead of employee_residence.
CLEAN_PREDICTION_SCHEMA = _struct(
    [
        ("work_year", _L),
        ("experience_level", _S),
        ("employment_type", _S),
        ("job_title", _S),
        ("remote_ratio", _D),
        ("employee_residence", _S),
        ("company_location", _S),
        ("company_size", _S),
        ("predicted_salary", _D),
    ]
)

SUMMARY_SCHEMA = _struct(
    [
        ("experience_level", _S),
        ("job_title", _S),
        ("average_salary", _D),
        ("remote_ratio_mean", _D),
        ("total_jobs", _L),
        ("company_size", _S),
    ]
)

# Warehouse targets, loaded from the snapshots by column name.
WAREHOUSE_SALARY_SCHEMA = _struct(
    [
        ("work_year", _L),
        ("experience_level", _S),
        ("employment_type", _S),
        ("job_title", _S),
        ("salary", _D),
        ("salary_currency", _S),
        ("salary_in_usd", _D),
        ("employee_residence", _S),
        ("remote_ratio", _L),
        ("company_location", _S),
        ("company_size", _S),
    ]
)

WAREHOUSE_SUMMARY_SCHEMA = _struct(
    [
        ("experience_level", _S),
        ("employment_type", _S),
        ("job_title", _S),
        ("average_salary", _D),
        ("remote_ratio_mean", _D),
        ("total_jobs", _L),
        ("company_size", _S),
    ]
)

WAREHOUSE_PREDICTION_SCHEMA = _struct(
    [
        ("work_year", _L),
        ("experience_level", _S),
        ("employment_type", _S),
        ("job_title", _S),
        ("employee_residence", _S),
        ("company_location", _S),
        ("predicted_salary", _D),
    ]
)

# Topic messages as a log dump or a file-backed topic holds them.
MESSAGE_SCHEMA = _struct(
    [
        ("topic_partition", _I),
        ("msg_offset", _L),
        ("msg_ts", T.TimestampType()),
        ("msg_key", T.BinaryType()),
        ("msg_value", T.BinaryType()),
    ]
)

REQUEST_SCHEMA = _struct(
    [("request_id", _L), ("received_at", T.TimestampType()), ("body", _S)]
)


# Source tables as stored, by table name.
SOURCE_SCHEMAS = {
    "salary_records": T.StructType(
        [T.StructField("record_id", _L)]
        + [T.StructField(name, SALARY_TABLE_TYPES[name]) for name in SALARY_FIELDS]
    ),
    "salary_loads": T.StructType(
        [T.StructField("record_id", _L), T.StructField("loaded_at", T.TimestampType())]
        + [T.StructField(name, SALARY_TABLE_TYPES[name]) for name in SALARY_FIELDS]
    ),
    "salary_messages": MESSAGE_SCHEMA,
    "salary_files": _struct([("file_name", _S), ("content", _S)]),
    "prediction_requests": REQUEST_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "label_encoders": _struct([("column_name", _S), ("value", _S), ("code", _I)]),
    "model_weights": _struct([("feature", _S), ("weight", _D)]),
    "country_codes": _struct([("alpha2", _S), ("alpha3", _S), ("country_name", _S)]),
}
