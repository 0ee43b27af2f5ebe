"""Reading the source tables of a data folder.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``,
a file or a directory of part files).  Reads are lazy; column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALARY_RECORDS = "salary_records"
SALARY_LOADS = "salary_loads"
SALARY_MESSAGES = "salary_messages"
SALARY_FILES = "salary_files"
PREDICTION_REQUESTS = "prediction_requests"
PREDICTION_LOG = "prediction_log"
LABEL_ENCODERS = "label_encoders"
MODEL_WEIGHTS = "model_weights"
COUNTRY_CODES = "country_codes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when it has one."""
    from salarium.schemas import SOURCE_SCHEMAS

    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file pattern) to read table ``name`` as a file stream.

    A table stored as a directory of part files streams from that directory;
    a table stored as one file streams from the data folder, filtered to that
    file's name.
    """
    from salarium.plans.storage import is_directory

    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return path, None
    return data_dir.rstrip("/"), f"{name}.parquet"


def name_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position, as rows fetched without names need.

    A width other than ``len(names)`` is an error rather than a silent
    misalignment.
    """
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}")
    return df.toDF(*names)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table over JDBC, split into parallel range partitions.

    With a numeric ``partition_column`` and its bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one full fetch.
    Credentials come from ``properties``; none are built in.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
