"""Landed CSV exports: one file per row of a (file_name, content) table.

Each file carries its own header, may use CRLF line ends and may quote fields
holding commas, quotes or line breaks.  Tokenising runs per file inside
``mapInArrow`` with Python's ``csv`` reader, so files parse in parallel on
the executors; binding fields to columns by header name, typing and
publishing are Spark expressions on the exploded records.
"""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.functions.shipping import ship_with_tasks
from salarium.schemas import SALARY_FIELDS

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)
_RECORD_TYPES = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())]


def split_records(text: str):
    """Yield (header, record_no, fields) for every non-blank record of one file.

    CRLF line ends (also inside quoted fields) read as LF; a lone CR is text.  The first
    non-blank record is the header; record numbers count records, not lines.
    """
    if text is None:
        return
    text = text.replace("\r\n", "\n")
    # Python's reader would end a record at a lone CR, so another character stands in for it.
    stand_in = next(char for char in map(chr, range(0xE000, 0x110000)) if char not in text)
    # A field may be as long as the file, as after a quote that is never closed.
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    reader = csv.reader(io.StringIO(text.replace("\r", stand_in), newline="\n"))
    header = None
    record_no = 0
    for row in reader:
        if not row:
            continue
        row = [field.replace(stand_in, "\r") for field in row]
        if header is None:
            header = row
            continue
        record_no += 1
        yield header, record_no, row


#: Characters of headers and fields that a task hands on at a time, so that its memory does not follow the number of files.
CHARS_PER_BATCH = 4_000_000


def _tokenise(batches):
    held: list[tuple] = []
    size = 0

    def batch():
        columns = [pa.array(column, kind) for column, kind in zip(zip(*held), _RECORD_TYPES)]
        held.clear()
        return pa.RecordBatch.from_arrays(columns, RECORD_SCHEMA.names)

    for files in batches:
        for name, content in zip(files.column("file_name"), files.column("content")):
            name = name.as_py()
            for header, record_no, row in split_records(content.as_py()):
                held.append((name, record_no, header, row))
                # A field costs memory even if it is empty.
                size += sum(map(len, header)) + sum(map(len, row)) + 8 * (len(header) + len(row))
                if size >= CHARS_PER_BATCH:
                    size = 0
                    yield batch()
    if held:
        yield batch()


def landed_files(spark, folder: str, pattern: str = "*.csv") -> DataFrame:
    """(file_name, content) for every CSV file landed in ``folder``.

    Spark reads each file whole as one row, in parallel across files; the
    name comes from the file metadata column.
    """
    whole = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    return whole.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )


def csv_records(files: DataFrame) -> DataFrame:
    """One row per CSV record: file_name, record_no, header, fields (all text)."""
    ship_with_tasks(__name__)
    return files.select("file_name", "content").mapInArrow(_tokenise, RECORD_SCHEMA)


def field_by_name(name: str) -> Column:
    """The record's field under header column ``name``; NULL when absent or short."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def bind_salary_fields(records: DataFrame) -> DataFrame:
    """Bind the eleven salary columns by exact header name; extra columns are dropped."""
    return records.select(
        "file_name", "record_no", *[field_by_name(c).alias(c) for c in SALARY_FIELDS]
    )


def record_json(header: Column, fields: Column) -> Column:
    """JSON object text of one CSV record, keyed by its header.

    Every header column becomes a key holding the field as a JSON string, or
    null when the record is short.  Surplus fields go under the key "null" as
    an array of strings.
    """
    n = F.size(header)
    values = F.transform(header, lambda _, i: F.try_element_at(fields, (i + 1).cast("int")))
    entries = F.arrays_zip(header.alias("k"), values.alias("v"))
    body = F.concat_ws(
        ",",
        F.transform(
            entries,
            lambda e: F.concat(
                F.to_json(F.array(e["k"])).substr(F.lit(2), F.length(F.to_json(F.array(e["k"]))) - 2),
                F.lit(":"),
                F.coalesce(
                    F.to_json(F.array(e["v"])).substr(
                        F.lit(2), F.length(F.to_json(F.array(e["v"]))) - 2
                    ),
                    F.lit("null"),
                ),
            ),
        ),
    )
    surplus = F.slice(fields, n + 1, F.greatest(F.size(fields) - n, F.lit(1)))
    extra = F.when(F.size(fields) > n, F.concat(F.lit(',"null":'), F.to_json(surplus))).otherwise(
        F.lit("")
    )
    return F.concat(F.lit("{"), body, extra, F.lit("}"))
