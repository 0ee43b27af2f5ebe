"""Topic message decoding and typing: hand-made payloads and a brute-force check."""

import json
import math
import re

from pyspark.sql import functions as F

from salarium import jobs
from salarium.operators.coercion import coerce_distinct, decode_distinct, outcome_counts, quarantine_rows
from salarium.schemas import MESSAGE_SCHEMA, SALARY_FIELDS


def _messages(spark, payloads):
    rows = [(0, i, None, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA.simpleString().replace("struct<", "").rstrip(">")
                               .replace(":", " "))
    return df.withColumn("msg_ts", F.current_timestamp())


GOOD = {f: "1" for f in SALARY_FIELDS} | {"work_year": "2024", "salary": "82000", "salary_in_usd": "82000.5"}


def _enc(d):
    return json.dumps(d).encode()


def test_decode_and_coerce_cases(spark):
    # Payloads made up for the test, several deliberately broken (cut short,
    # invalid UTF-8, single-quoted) to exercise the reject reasons.
    payloads = [
        _enc(GOOD),
        _enc({}),
        _enc(GOOD | {"extra": "x", "salary": "SALARY"}).replace(b'"SALARY"', b"1.50"),
        b"[1]",
        b"null",
        b"{oops",
        b"",
        b"\xff\xfe{}",
        b"{'a': 1}",
        _enc(GOOD | {"work_year": "abc"}),
        _enc(GOOD | {"remote_ratio": "50.0"}),
        _enc(GOOD | {"salary": "1,200"}),
        _enc(GOOD | {"salary": " NaN ", "salary_in_usd": "-infinity"}),
        _enc(GOOD | {"work_year": " 2023 ", "remote_ratio": "+7"}),
        _enc(GOOD | {"remote_ratio": "", "salary": "abc"}),
        _enc(GOOD | {"job_title": "  Data é  ", "company_size": None}),
    ]
    msgs = _messages(spark, payloads)
    dec = {r.msg_offset: r for r in decode_distinct(msgs).collect()}
    assert dec[0].status == "ok" and dec[1].status == "ok" and dec[1].work_year is None
    assert dec[2].salary == "1.50"
    assert [dec[i].status for i in (3, 4)] == ["not_object", "not_object"]
    assert [dec[i].status for i in (5, 6, 7, 8)] == ["invalid_json"] * 4
    co = {r.msg_offset: r for r in coerce_distinct(msgs).collect()}
    assert co[0].accepted and co[0].work_year == 2024 and co[0].salary_in_usd == 82000.5
    assert co[1].accepted and all(co[1][f] is None for f in SALARY_FIELDS)
    assert co[3].reject_reason == "not_object" and co[5].reject_reason == "invalid_json"
    assert co[9].reject_reason == "bad_value:work_year" and co[9].work_year is None
    assert co[10].reject_reason == "bad_value:remote_ratio"
    assert co[11].reject_reason == "bad_value:salary"
    assert co[12].accepted and math.isnan(co[12].salary) and co[12].salary_in_usd == float("-inf")
    assert co[13].accepted and co[13].work_year == 2023 and co[13].remote_ratio == 7
    assert co[14].reject_reason == "bad_value:salary"
    assert co[15].accepted and co[15].job_title == "  Data é  " and co[15].company_size is None


def _brute_reason(raw):
    try:
        doc = json.loads(bytes(raw).decode("utf-8"), parse_float=str, parse_int=str,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return "invalid_json"
    if not isinstance(doc, dict):
        return "not_object"
    for f in SALARY_FIELDS:
        v = doc.get(f)
        if v is None:
            continue
        text = v if isinstance(v, str) else json.dumps(v)
        t = text.strip(" ")
        if f in ("work_year", "remote_ratio"):
            if not (re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31):
                return f"bad_value:{f}"
        elif f in ("salary", "salary_in_usd"):
            number = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t)
            special = re.fullmatch(r"(?i)(nan|-?infinity)", t)
            if not (number or special):
                return f"bad_value:{f}"
    return None


def test_coerce_matches_brute_force(spark, odd):
    from salarium.sources.tables import read_table

    msgs = read_table(spark, odd, "salary_messages")
    raw = {(r.topic_partition, r.msg_offset): r.msg_value for r in msgs.collect()}
    got = {(r.topic_partition, r.msg_offset): r.reject_reason for r in jobs.coerce_salary_messages(spark, odd).collect()}
    assert set(got) == set(raw)
    wrong = [(k, raw[k], got[k]) for k in raw if got[k] != _brute_reason(raw[k])]
    assert not wrong, wrong[:5]


def test_outcomes_cover_distinct_messages(spark, odd):
    from salarium.sources.tables import read_table

    msgs = read_table(spark, odd, "salary_messages")
    distinct = msgs.select("topic_partition", "msg_offset").distinct().count()
    assert jobs.ingest_reject_summary(spark, odd).agg({"messages": "sum"}).first()[0] == distinct
    quarantined = quarantine_rows(msgs).count()
    accepted = outcome_counts(coerce_distinct(msgs)).filter("outcome = 'accepted'").first().messages
    assert quarantined + accepted == distinct
