"""Comparing a Spark result with expected rows as multisets.

Doubles compare with a relative tolerance; NaN equals NaN; column order of
the expected rows follow the Spark result's column names.
"""

from __future__ import annotations

import math
from datetime import datetime

import duckdb


def duckdb_rows(data_dir: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, datetime) and value.tzinfo:
        # Spark gives timestamps in local time without a zone.
        return ("v", value.astimezone().replace(tzinfo=None))
    return ("v", value)


def _key(row):
    return tuple((k[0], k[1] if k[0] != "f" else round(k[1], 3)) if len(k) > 1 else k for k in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "f" and b[0] == "v" and isinstance(b[1], int):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if b[0] == "f" and a[0] == "v" and isinstance(a[1], int):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols, label=""):
    """Multiset equality of two row lists, matching columns by name."""
    idx = [ref_cols.index(c) for c in spark_cols]
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    right = sorted(
        (tuple(_norm(r[i]) for i in idx) for r in ref_rows), key=lambda r: repr(_key(r))
    )
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} expected rows"
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{label}: row {a} != {b}"
