"""Salary-record features, scores and errors, log re-scoring and logged rows, against Python versions."""

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from salarium import jobs
from salarium.schemas import REQUEST_FIELDS, SALARY_FIELDS
from salarium.sources.tables import read_table

EXPERIENCE = {"EN": "Entry", "MI": "Mid", "SE": "Senior", "EX": "Executive"}
EMPLOYMENT = {"Full-time": "FT", "Part-time": "PT", "Freelance": "FL", "Contract": "CT"}


def _norm(column, v):
    if v is None:
        return None
    if column == "experience_level":
        return EXPERIENCE.get(v, v).upper()
    if column == "employment_type":
        return EMPLOYMENT.get(v, v).upper()
    if column == "company_size":
        return v.upper()
    return v


@pytest.fixture(scope="module")
def model(spark, odd):
    enc = {}
    for r in read_table(spark, odd, "label_encoders").collect():
        enc.setdefault(r.column_name, {})[r.value] = r.code
    weights = {r.feature: r.weight for r in read_table(spark, odd, "model_weights").collect()}
    return enc, weights


def _score(enc, weights, values):
    codes = {c: enc.get(c, {}).get(_norm(c, values[c]), -1) for c in
             ("experience_level", "employment_type", "company_size", "company_location")}
    if values["work_year"] is None:
        return None, codes
    x = dict(codes, work_year=values["work_year"], remote_ratio=values["remote_ratio"])
    return weights.get("intercept", 0.0) + sum(w * x[k] for k, w in weights.items() if k in x), codes


def test_salary_record_scores_and_errors(spark, odd, model):
    enc, weights = model
    clean = {r.record_id: r for r in jobs.clean_salaries(spark, odd).collect()}
    scored = {r.record_id: r for r in jobs.score_salary_records(spark, odd).collect()}
    feats = {r.record_id: r for r in jobs.featurize_salary_records(spark, odd).collect()}
    assert set(scored) == set(clean) == set(feats)
    per_level = {}
    for rid, c in clean.items():
        predicted, codes = _score(enc, weights, c.asDict())
        assert {k: feats[rid][k] for k in codes} == codes
        assert feats[rid].label == c.salary_in_usd
        assert math.isclose(scored[rid].predicted_salary, predicted, rel_tol=1e-12, abs_tol=1e-6)
        residual = predicted - c.salary_in_usd
        assert math.isclose(scored[rid].residual, residual, rel_tol=1e-9, abs_tol=1e-6)
        per_level.setdefault(c.experience_level, []).append(residual)
    got = {r.experience_level: r for r in jobs.model_error_by_group(spark, odd).collect()}
    assert set(got) == set(per_level)
    for level, rs in per_level.items():
        g = got[level]
        assert g.jobs == len(rs)
        assert math.isclose(g.mean_error, sum(rs) / len(rs), rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(g.mean_abs_error, sum(abs(r) for r in rs) / len(rs), rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(g.rmse, math.sqrt(sum(r * r for r in rs) / len(rs)), rel_tol=1e-9, abs_tol=1e-6)


def test_rescore_log(spark, odd, model):
    enc, weights = model
    log = read_table(spark, odd, "prediction_log").collect()
    got = jobs.rescore_prediction_log(spark, odd).collect()
    assert len(got) == len(log)
    expected = []
    for r in log:
        v = r.asDict()
        v["remote_ratio"] = 0.0 if v["remote_ratio"] is None else float(v["remote_ratio"])
        rescored, _ = _score(enc, weights, v)
        expected.append((tuple(r), rescored))

    def key(t):
        return repr(t[0])

    for (row, want), g in zip(sorted(expected, key=key), sorted(
            ((tuple(g[:9]), g.rescored_salary) for g in got), key=key)):
        assert row == g[0]
        assert (want is None and g[1] is None) or math.isclose(g[1], want, rel_tol=1e-12, abs_tol=1e-6)


class _Num(str):
    pass


def _stored_int(v):
    if v is None:
        return None
    if isinstance(v, _Num):
        return int(Decimal(str(v)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return int(v.strip(" "))


def test_logged_rows_are_the_raw_valid_requests(spark, odd):
    bodies = {r.request_id: r.body for r in read_table(spark, odd, "prediction_requests").collect()}
    errors = {r.request_id: r.error for r in jobs.validate_prediction_requests(spark, odd).collect()}
    logged = {r.request_id: r for r in jobs.log_predictions(spark, odd).collect()}
    assert set(logged) == {i for i, e in errors.items() if e is None}
    for i, row in logged.items():
        doc = json.loads(bodies[i], parse_float=_Num, parse_int=_Num)
        for f in REQUEST_FIELDS:
            v = doc[f]
            if f in ("work_year", "remote_ratio"):
                assert row[f] == _stored_int(v), (i, f)
            else:
                text = None if v is None else (str(v) if isinstance(v, str) else json.dumps(v))
                if isinstance(v, bool):
                    text = "true" if v else "false"
                assert row[f] == text, (i, f)


def test_csv_end_to_end_matches_parse_then_type(spark, odd):
    import csv
    import io

    files = {r.file_name: r.content for r in read_table(spark, odd, "salary_files").collect()}
    expected = {}
    for name, content in files.items():
        reader = csv.DictReader(io.StringIO(content.replace("\r\n", "\n"), newline=""))
        for n, rec in enumerate(reader, start=1):
            typed, ok = {}, True
            for f in SALARY_FIELDS:
                v = rec.get(f)
                t = None if v is None else v.strip(" ")
                if f in ("work_year", "remote_ratio") and v is not None:
                    ok = ok and bool(re.fullmatch(r"[+-]?[0-9]+", t)) and -(2**31) <= int(t) < 2**31
                    typed[f] = int(t) if ok else None
                elif f in ("salary", "salary_in_usd") and v is not None:
                    good = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) or re.fullmatch(
                        r"(?i)(nan|-?infinity)", t)
                    ok = ok and bool(good)
                    typed[f] = float(t) if good else None
                else:
                    typed[f] = v
            if ok:
                expected[(name, n)] = typed
    got = {(r.file_name, r.record_no): r for r in jobs.ingest_salary_csv_end_to_end(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, want in expected.items():
        for f in SALARY_FIELDS:
            a, b = got[k][f], want[f]
            assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (k, f)
