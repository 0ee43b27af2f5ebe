"""Intermediate tables in the shared folder of the session's checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salarium.session import run_dir

#: Parquet settings for rows of many megabytes.  By default a task holds at least a hundred rows
#: before it writes any, along with a dictionary of them and each group's lowest and highest value.
LARGE_ROWS = {
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def stored(frame: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``frame`` as a Parquet table in a new shared folder and read it back.

    Later steps then start from files that survive a lost executor, and what
    made them does not run again.  With ``large_rows`` tasks write and read one row at a time.
    """
    path = f"{run_dir(frame.sparkSession, name)}/table"
    frame.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
