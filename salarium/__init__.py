"""Spark-native job-salary analytics.

Ingests salary records from CSV exports and a message topic, cleans and
summarises them, publishes Parquet snapshots, refreshes warehouse tables by
column name, and builds features for and scores salary predictions in batch or
as a stream.  Every job is a DataFrame plan; see ``salarium.jobs`` for the
named jobs that read a folder of source tables.
"""

__version__ = "0.1.0"
