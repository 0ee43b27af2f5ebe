"""Request parsing and validation: hand-made bodies and a brute-force check on the tables."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from salarium import jobs
from salarium.operators.validation import validate
from salarium.schemas import REQUEST_FIELDS
from salarium.sources.requests import parse_requests


def _requests(spark, bodies):
    rows = [(i, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, body string")
    from pyspark.sql import functions as F

    return df.withColumn("received_at", F.current_timestamp())


# A request made up for the test; cases below vary one field at a time.
FULL = {
    "work_year": 2023, "experience_level": "SE", "employment_type": "Full-time", "job_title": "Data Scientist",
    "employee_residence": "US", "remote_ratio": 100, "company_location": "US", "company_size": "M",
}


def _body(**changes):
    d = dict(FULL)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def test_parse_texts_and_missing(spark):
    # Request bodies made up for the test, some deliberately malformed.
    bodies = [
        '  {"work_year": 2023.50, "job_title": {"a": [1, 2.0]}, "remote_ratio": true, "company_size": null} ',
        '{"a": 1} trailing',
        "{'work_year': 1}",
        "[1]",
        "",
        '{"work_year": NaN}',
        '{"work_year": 1, "work_year": 2}',
    ]
    rows = {r.request_id: r for r in parse_requests(_requests(spark, bodies)).collect()}
    first = rows[0]
    assert first.is_object
    assert first.work_year == "2023.50"
    assert first.job_title == '{"a":[1,2.0]}'
    assert first.remote_ratio == "true"
    assert first.company_size is None
    assert first.missing_fields == [
        "experience_level", "employment_type", "employee_residence", "company_location"
    ]
    for i in range(1, 6):
        assert rows[i].is_object is False and rows[i].missing_fields is None and rows[i].work_year is None
    assert rows[6].is_object and rows[6].work_year == "2"


def test_validation_order_and_values(spark):
    cases = [
        (_body(), None),
        ("not json", "Invalid JSON"),
        (_body(job_title=..., company_size=...), "Missing field: job_title"),
        (_body(job_title=None), None),
        (_body(job_title="x" * 100), None),
        (_body(job_title="x" * 101), "Invalid value: job_title"),
        (_body(remote_ratio="abc"), "Invalid value: remote_ratio"),
        (_body(remote_ratio=""), "Invalid value: remote_ratio"),
        (_body(remote_ratio="NaN"), "Invalid value: remote_ratio"),
        (_body(remote_ratio=0.5), None),
        (_body(remote_ratio=" 25 "), None),
        (_body(remote_ratio="0.5"), "Invalid value: remote_ratio"),
        (_body(work_year=None), "Missing value: work_year"),
        (_body(work_year=None, remote_ratio="abc"), "Invalid value: remote_ratio"),
        (_body(work_year=2**31), "Invalid value: work_year"),
        (_body(work_year="2023"), None),
        ("[1, 2]", "Invalid JSON"),
    ]
    df = parse_requests(_requests(spark, [c[0] for c in cases]), keep_kinds=True)
    got = {r.request_id: r.error for r in validate(df).collect()}
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]


class _Num(str):
    """Marks a JSON number, keeping its text."""


def _reject(constant):
    raise ValueError(constant)


def _brute_text(v):
    if isinstance(v, str):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _brute_int(v):
    if isinstance(v, _Num):
        r = Decimal(str(v)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return int(r) if -(2**31) <= r <= 2**31 - 1 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip(" ")):
        r = int(v.strip(" "))
        return r if -(2**31) <= r <= 2**31 - 1 else None
    return None


def _brute_error(body):
    """Validation written directly from the rules, one request at a time."""
    try:
        doc = json.loads(body, parse_float=_Num, parse_int=_Num, parse_constant=_reject)
    except ValueError:
        return "Invalid JSON"
    if not isinstance(doc, dict):
        return "Invalid JSON"
    for f in REQUEST_FIELDS:
        if f not in doc:
            return f"Missing field: {f}"
    for f in REQUEST_FIELDS:
        v = doc[f]
        if v is None:
            continue
        if f in ("work_year", "remote_ratio"):
            if _brute_int(v) is None:
                return f"Invalid value: {f}"
        elif len(_brute_text(v)) > 100:
            return f"Invalid value: {f}"
    if doc["work_year"] is None:
        return "Missing value: work_year"
    return None


def test_validation_matches_brute_force(spark, odd):
    from salarium.sources.tables import read_table

    reqs = read_table(spark, odd, "prediction_requests")
    bodies = {r.request_id: r.body for r in reqs.select("request_id", "body").collect()}
    got = {r.request_id: r.error for r in jobs.validate_prediction_requests(spark, odd).collect()}
    assert set(got) == set(bodies)
    wrong = [(i, bodies[i], got[i], _brute_error(bodies[i])) for i in bodies if got[i] != _brute_error(bodies[i])]
    assert not wrong, wrong[:5]


def test_error_summary_counts_all_requests(spark, odd):
    from salarium.sources.tables import read_table

    total = jobs.request_error_summary(spark, odd).agg({"requests": "sum"}).first()[0]
    assert total == read_table(spark, odd, "prediction_requests").count()


@pytest.mark.parametrize("name", ["normalize_request_categories", "remote_work_category", "residence_iso3",
                                  "company_region", "encode_request_categories", "prepare_features", "predict_salary"])
def test_one_row_per_object_request(spark, odd, name):
    parsed = jobs.read_prediction_requests(spark, odd)
    n_obj = parsed.filter("is_object").count()
    df = getattr(jobs, name)(spark, odd)
    assert df.count() == n_obj
    assert df.select("request_id").distinct().count() == n_obj


def test_fixture_model_score(spark, sf001):
    from salarium.operators.features import request_features
    from salarium.operators.model import score
    from salarium.sources.tables import read_table

    df = parse_requests(_requests(spark, [_body()]))
    feats = request_features(df, read_table(spark, sf001, "label_encoders"), read_table(spark, sf001, "country_codes"))
    assert score(feats, read_table(spark, sf001, "model_weights")).first().predicted_salary == 139250.0
