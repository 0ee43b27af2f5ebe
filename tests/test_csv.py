"""CSV exports: parsing by header and publishing records as JSON messages."""

import csv
import io
import json

from salarium import jobs
from salarium.schemas import SALARY_FIELDS
from salarium.sources.csv_files import bind_salary_fields, csv_records, record_json
from pyspark.sql import functions as F

# Made-up export: shuffled header with an extra column, CRLF line ends, a
# quoted comma, doubled quotes, a quoted line break, a blank line, a short
# record and a long record.
EXPORT = (
    "job_title,work_year,salary,source_note,company_size\r\n"
    '"Analyst, Data",2024,100,note,M\r\n'
    '"Say ""hi""",2023,200,x,S\r\n'
    "\r\n"
    '"Multi\r\nline",2022,,y,L\r\n'
    "Short,2021\r\n"
    "Long,2020,1,n,M,extra1,extra2\r\n"
)


def _files(spark, content=EXPORT):
    return spark.createDataFrame([("a.csv", content)], "file_name string, content string")


def test_bind_by_header(spark):
    rows = {r.record_no: r for r in bind_salary_fields(csv_records(_files(spark))).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].job_title == "Analyst, Data" and rows[1].work_year == "2024" and rows[1].company_size == "M"
    assert rows[2].job_title == 'Say "hi"'
    assert rows[3].job_title == "Multi\nline" and rows[3].salary == ""
    assert rows[4].salary is None and rows[4].company_size is None
    assert rows[5].company_size == "M"
    assert all(rows[1][f] is None for f in ("salary_currency", "remote_ratio", "company_location"))


def _dict_reader_messages(content):
    reader = csv.DictReader(io.StringIO(content.replace("\r\n", "\n"), newline=""))
    return [json.loads(json.dumps(row)) for row in reader]


def test_publish_json_matches_dict_reader(spark):
    recs = csv_records(_files(spark)).select("record_no", record_json(F.col("header"), F.col("fields")).alias("j"))
    got = [json.loads(r.j) for r in recs.orderBy("record_no").collect()]
    assert got == _dict_reader_messages(EXPORT)


def test_tables_match_dict_reader(spark, odd):
    from salarium.sources.tables import read_table

    files = {r.file_name: r.content for r in read_table(spark, odd, "salary_files").collect()}
    parsed = jobs.read_salary_csv(spark, odd).collect()
    expected = {}
    for name, content in files.items():
        for i, row in enumerate(_dict_reader_messages(content), start=1):
            expected[(name, i)] = tuple(row.get(f) for f in SALARY_FIELDS)
    got = {(r.file_name, r.record_no): tuple(r[f] for f in SALARY_FIELDS) for r in parsed}
    assert got == expected


def test_published_messages_match_dict_reader(spark, odd):
    from salarium.sources.tables import read_table

    files = {r.file_name: r.content for r in read_table(spark, odd, "salary_files").collect()}
    got = {(r.file_name, r.record_no): json.loads(r.msg_value) for r in jobs.publish_salary_csv(spark, odd).collect()}
    expected = {}
    for name, content in files.items():
        for i, row in enumerate(_dict_reader_messages(content), start=1):
            expected[(name, i)] = row
    assert got == expected


def test_landed_folder_reads_each_file_whole(spark, tmp_dir):
    from salarium.sources.csv_files import landed_files

    with open(f"{tmp_dir}/export_a.csv", "w", newline="") as fh:
        fh.write(EXPORT)
    with open(f"{tmp_dir}/export_b.csv", "w", newline="") as fh:
        fh.write("work_year,job_title\n2024,Solo\n")
    with open(f"{tmp_dir}/notes.txt", "w") as fh:
        fh.write("not an export")
    files = landed_files(spark, tmp_dir)
    rows = bind_salary_fields(csv_records(files)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    assert sorted(by_file) == ["export_a.csv", "export_b.csv"]
    assert len(by_file["export_a.csv"]) == 5 and by_file["export_b.csv"][0].job_title == "Solo"


def test_publish_appends_with_fresh_offsets(spark, tmp_dir):
    from salarium.schemas import MESSAGE_SCHEMA
    from salarium.sources.topic import publish_to_folder

    msgs = spark.createDataFrame([(f'{{"n": "{i}"}}',) for i in range(50)], "msg_value string").repartition(4)
    publish_to_folder(msgs, f"{tmp_dir}/topic")
    publish_to_folder(msgs, f"{tmp_dir}/topic")
    topic = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{tmp_dir}/topic")
    assert topic.count() == 100
    assert topic.select("topic_partition", "msg_offset").distinct().count() == 100
    assert topic.filter("msg_key IS NOT NULL").count() == 0


def test_long_fields_open_quotes_and_lone_carriage_returns():
    from salarium.sources.csv_files import split_records

    long = "x" * 200_000
    text = f'a,b\n{long},1\ntwo\rparts,2\n"never closed,3\n' + "y" * 150_000
    rows = [row for _, _, row in split_records(text)]
    assert rows[0] == [long, "1"]
    assert rows[1] == ["two\rparts", "2"]
    assert len(rows) == 3 and rows[2][0].startswith("never closed,3\ny")


def test_publishers_at_once_lose_nothing(spark, tmp_dir, monkeypatch):
    from concurrent.futures import ThreadPoolExecutor

    from salarium.sources import topic

    monkeypatch.setattr(topic, "OFFSETS_PER_BLOCK", 16)
    texts = [[f"{publisher}:{i}" for i in range(50 + publisher)] for publisher in range(4)]

    def publish(values):
        messages = spark.createDataFrame([(value.encode(),) for value in values], "msg_value binary").repartition(3)
        topic.publish_to_folder(messages, f"{tmp_dir}/topic")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(publish, texts))
    publish([])
    found = spark.read.parquet(f"{tmp_dir}/topic").collect()
    assert sorted(bytes(row["msg_value"]).decode() for row in found) == sorted(sum(texts, []))
    assert len({row["msg_offset"] for row in found}) == len(found)


def test_records_are_handed_on_in_small_batches(monkeypatch):
    import pyarrow as pa

    from salarium.sources import csv_files

    monkeypatch.setattr(csv_files, "CHARS_PER_BATCH", 1000)
    content = "a,b\n" + "".join(f"{i},x\n" for i in range(500))
    files = pa.RecordBatch.from_pydict({"file_name": ["one", "none", "two"], "content": [content, None, content]})
    found = list(csv_files._tokenise([files, files]))
    assert max(batch.num_rows for batch in found) < 60
    rows = [(row["file_name"], row["record_no"], row["fields"]) for batch in found for row in batch.to_pylist()]
    assert rows == [(name, i + 1, [str(i), "x"]) for name in ("one", "two") for i in range(500)] * 2
