"""The whole daily run on lasting tables: take new messages, write the snapshots, refresh the warehouse.

A store is a folder that outlives the runs:

* ``salary_table``: the operational salary table; a new store starts with the
  rows given to ``open_store``;
* ``quarantine``: rejected messages;
* ``checkpoint``: the position in the topic, from which the next run goes on;
* ``snapshots`` and ``warehouse``: replaced by every run.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from salarium.plans import daily_etl, warehouse
from salarium.plans.storage import RowCounts
from salarium.schemas import SALARY_FIELDS, SOURCE_SCHEMAS
from salarium.streaming.salary_ingest import read_ingested, start_salary_ingest


def open_store(salaries: DataFrame, store: str) -> None:
    """Begin a store whose salary table holds ``salaries``."""
    salaries.select(*SOURCE_SCHEMAS["salary_records"].fieldNames()).write.parquet(f"{store}/salary_table/standing")


def run_daily_refresh(messages: DataFrame, log: DataFrame, store: str) -> dict[str, int]:
    """One daily run; returns its row counts.

    ``messages`` is a stream over the topic, of which only messages that no
    earlier run of this store took are consumed; then it stops.  Rejected ones
    go to the quarantine.  Snapshots and warehouse tables are built from the
    whole salary table and from ``log``.  Any error fails the run, and the next
    run goes on from what was stored.

    ``consumed``, ``accepted`` and ``rejected`` count this run's messages;
    ``salary_rows``, ``clean_rows`` and ``summary_rows`` the rows of the salary
    table and of the warehouse's salary and summary tables afterwards.
    """
    spark = log.sparkSession
    taken: Counter = Counter(accepted=0, rejected=0)
    query = start_salary_ingest(messages, f"{store}/salary_table", f"{store}/quarantine", f"{store}/checkpoint", taken=taken)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"salary ingest stream failed: {query.exception()}")
    salaries = read_ingested(spark, f"{store}/salary_table", record_ids=True).select("record_id", *SALARY_FIELDS)
    rows = RowCounts()
    daily_etl.run_daily_etl(salaries, log, f"{store}/snapshots", rows)
    loaded = warehouse.load_warehouse(spark, daily_etl.snapshot_paths(f"{store}/snapshots"), f"{store}/warehouse", rows)
    tables = {row["table_name"]: row["loaded_rows"] for row in loaded.collect()}
    return {
        "consumed": sum(taken.values()),
        **taken,
        "salary_rows": rows["salaries"],
        "clean_rows": tables[warehouse.SALARY_TABLE],
        "summary_rows": tables[warehouse.SUMMARY_TABLE],
    }


def read_warehouse_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A warehouse table as the last run left it."""
    return spark.read.schema(warehouse.TARGETS[table][1]).parquet(f"{store}/warehouse/{table}")
