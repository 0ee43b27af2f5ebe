"""Request feature jobs against a row-by-row Python version of the rules, over the odd tables."""

import json
import math
import re

import pytest

from salarium import jobs
from salarium.schemas import REQUEST_FIELDS
from salarium.sources.tables import read_table

EXPERIENCE = {"EN": "Entry", "MI": "Mid", "SE": "Senior", "EX": "Executive"}
EMPLOYMENT = {"Full-time": "FT", "Part-time": "PT", "Freelance": "FL", "Contract": "CT"}
REGION = {"US": "North America", "CA": "North America", "GB": "Europe", "FR": "Europe", "DE": "Europe",
          "ES": "Europe", "IT": "Europe", "IN": "Asia-Pacific", "CN": "Asia-Pacific", "AU": "Oceania",
          "BR": "South America"}


class _Num(str):
    pass


def _reject(c):
    raise ValueError(c)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _fields(body):
    try:
        doc = json.loads(body, parse_float=_Num, parse_int=_Num, parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    return {f: _text(doc.get(f)) for f in REQUEST_FIELDS}


def _upper(v):
    return None if v is None else v.upper()


def _remote(t):
    if t is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t.strip(" ")):
        return float(t.strip(" "))
    return 0.0


def _bin(r):
    for lo, hi, name in ((-1, 0, "Onsite"), (0, 50, "Hybrid"), (50, 100, "Remote")):
        if lo < r <= hi:
            return name
    return None


def _year(t):
    if t is not None and re.fullmatch(r"[+-]?[0-9]+", t.strip(" ")):
        v = int(t.strip(" "))
        return v if -(2**63) <= v < 2**63 else None
    return None


@pytest.fixture(scope="module")
def expected(spark, odd):
    enc = {}
    for r in read_table(spark, odd, "label_encoders").collect():
        enc.setdefault(r.column_name, {})[r.value] = r.code
    iso = {r.alpha2.upper(): r.alpha3 for r in read_table(spark, odd, "country_codes").collect()}
    weights = {r.feature: r.weight for r in read_table(spark, odd, "model_weights").collect()}
    out = {}
    for r in read_table(spark, odd, "prediction_requests").collect():
        f = _fields(r.body)
        if f is None:
            continue
        level = _upper(EXPERIENCE.get(f["experience_level"], f["experience_level"]))
        employment = _upper(EMPLOYMENT.get(f["employment_type"], f["employment_type"]))
        size = _upper(f["company_size"])
        remote = _remote(f["remote_ratio"])
        row = {
            "experience_level_norm": level,
            "employment_type_norm": employment,
            "company_size_norm": size,
            "remote_ratio": remote,
            "remote_category": _bin(remote),
            "employee_residence_iso3": None if f["employee_residence"] is None else iso.get(f["employee_residence"].upper()),
            "company_region": REGION.get(f["company_location"], "Other"),
            "work_year": _year(f["work_year"]),
        }
        codes = {
            "experience_level": enc.get("experience_level", {}).get(level, -1),
            "employment_type": enc.get("employment_type", {}).get(employment, -1),
            "company_size": enc.get("company_size", {}).get(size, -1),
            "company_location": enc.get("company_location", {}).get(f["company_location"], -1),
        }
        row["codes"] = codes
        if row["work_year"] is None:
            row["predicted_salary"] = None
        else:
            values = dict(codes, work_year=row["work_year"], remote_ratio=remote)
            row["predicted_salary"] = weights.get("intercept", 0.0) + sum(
                w * values[k] for k, w in weights.items() if k in values
            )
        out[r.request_id] = row
    return out


def test_normalized_categories(spark, odd, expected):
    got = {r.request_id: r for r in jobs.normalize_request_categories(spark, odd).collect()}
    assert set(got) == set(expected)
    for i, e in expected.items():
        assert (got[i].experience_level, got[i].employment_type, got[i].company_size) == (
            e["experience_level_norm"], e["employment_type_norm"], e["company_size_norm"]), i


def test_prepare_features(spark, odd, expected):
    got = {r.request_id: r for r in jobs.prepare_features(spark, odd).collect()}
    assert set(got) == set(expected)
    for i, e in expected.items():
        g = got[i]
        assert g.work_year == e["work_year"], i
        assert g.remote_ratio == e["remote_ratio"] or (math.isinf(g.remote_ratio) and math.isinf(e["remote_ratio"])), i
        assert g.remote_category == e["remote_category"], i
        assert g.employee_residence_iso3 == e["employee_residence_iso3"], i
        assert g.company_region == e["company_region"], i
        assert {c: g[c] for c in e["codes"]} == e["codes"], i


def test_predict_salary(spark, odd, expected):
    got = {r.request_id: r.predicted_salary for r in jobs.predict_salary(spark, odd).collect()}
    assert set(got) == set(expected)
    for i, e in expected.items():
        if e["predicted_salary"] is None:
            assert got[i] is None, i
        else:
            assert math.isclose(got[i], e["predicted_salary"], rel_tol=1e-9, abs_tol=1e-6), i


def test_read_prediction_requests_texts(spark, odd):
    bodies = {r.request_id: r.body for r in read_table(spark, odd, "prediction_requests").collect()}
    got = {r.request_id: r for r in jobs.read_prediction_requests(spark, odd).collect()}
    assert set(got) == set(bodies)
    for i, body in bodies.items():
        f = _fields(body)
        g = got[i]
        if f is None:
            assert g.is_object is False and g.missing_fields is None, i
            continue
        doc = json.loads(body, parse_float=_Num, parse_int=_Num)
        assert g.is_object, i
        assert g.missing_fields == [k for k in REQUEST_FIELDS if k not in doc], i
        assert {k: g[k] for k in REQUEST_FIELDS} == f, i


def test_decode_salary_messages_texts(spark, odd):
    from salarium.schemas import SALARY_FIELDS

    raw = {(r.topic_partition, r.msg_offset): r.msg_value for r in read_table(spark, odd, "salary_messages").collect()}
    got = {(r.topic_partition, r.msg_offset): r for r in jobs.decode_salary_messages(spark, odd).collect()}
    assert set(got) == set(raw)
    for k, value in raw.items():
        try:
            doc = json.loads(bytes(value).decode("utf-8"), parse_float=_Num, parse_int=_Num, parse_constant=_reject)
            status = "ok" if isinstance(doc, dict) else "not_object"
        except (UnicodeDecodeError, ValueError):
            status, doc = "invalid_json", None
        assert got[k].status == status, k
        texts = {f: _text(doc.get(f)) if status == "ok" else None for f in SALARY_FIELDS}
        assert {f: got[k][f] for f in SALARY_FIELDS} == texts, k
