"""Round-trip properties: CSV exports and JSON payloads written by Python read back exactly."""

import csv
import io
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salarium.functions.json_fields import json_object_fields
from salarium.schemas import SALARY_FIELDS
from salarium.sources.csv_files import bind_salary_fields, csv_records

# Field text made up for the test, biased towards CSV and JSON special characters.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\'\\é日') + ["\t"]), max_size=8)

PROPERTY = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROPERTY
@given(
    st.lists(st.lists(FIELD, min_size=len(SALARY_FIELDS), max_size=len(SALARY_FIELDS)), min_size=1, max_size=30),
    st.permutations(SALARY_FIELDS),
)
def test_csv_roundtrip(spark, records, header):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\r\n")
    writer.writerow(header)
    for r in records:
        writer.writerow(r)
    content = buffer.getvalue()
    files = spark.createDataFrame([("f.csv", content)], "file_name string, content string")
    got = {r.record_no: r for r in bind_salary_fields(csv_records(files)).collect()}
    # A record whose only field is empty is written as a blank line, which is not a record.
    expected = [r for r in records if any(field != "" for field in r) or len(r) > 1]
    assert sorted(got) == list(range(1, len(expected) + 1))
    for i, r in enumerate(expected, start=1):
        want = {name: value.replace("\r\n", "\n") for name, value in zip(header, r)}
        assert {f: got[i][f] for f in SALARY_FIELDS} == want


VALUE = st.one_of(
    FIELD,
    st.integers(min_value=-(10**12), max_value=10**12),
    st.booleans(),
    st.none(),
    st.lists(st.integers(min_value=0, max_value=9), max_size=3),
)


@PROPERTY
@given(st.lists(st.dictionaries(st.sampled_from(SALARY_FIELDS + ["extra"]), VALUE), min_size=1, max_size=40))
def test_json_roundtrip(spark, docs):
    payloads = [json.dumps(d, ensure_ascii=bool(i % 2)) for i, d in enumerate(docs)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string")
    rows = df.select("i", json_object_fields(F.col("p"), SALARY_FIELDS).alias("j")).collect()
    for r in rows:
        d = docs[r.i]
        assert r.j.status == "ok"
        for n, f in enumerate(SALARY_FIELDS):
            v = d.get(f)
            if isinstance(v, bool):
                want = "true" if v else "false"
            elif isinstance(v, (int, list)):
                want = json.dumps(v, separators=(",", ":"))
            else:
                want = v
            assert r.j[f] == want, (f, d)
            assert (r.j.kinds[n] is None) == (f not in d)
