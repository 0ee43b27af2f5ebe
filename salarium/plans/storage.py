"""Small helpers for folders on the cluster file system (via Hadoop's FileSystem)."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists; of several callers at once, one gets True."""
    fs, p = _fs_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system looks first and creates later, and two callers may both succeed.
        fs.mkdirs(p.getParent())
        return bool(spark.sparkContext._jvm.java.io.File(p.toUri().getPath()).createNewFile())
    try:
        return bool(fs.createNewFile(p))
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


class RowCounts:
    """Row counts taken while a job reads or writes the rows, so that no table is scanned again to count it."""

    def __init__(self):
        self._observed: dict[str, Observation] = {}

    def of(self, name: str, frame: DataFrame) -> DataFrame:
        """``frame``, whose rows are counted as ``name`` by the next action on it."""
        self._observed[name] = Observation()
        return frame.observe(self._observed[name], F.count(F.lit(1)).alias("rows"))

    def __getitem__(self, name: str) -> int:
        return self._observed[name].get.get("rows", 0)


def batch_folder(spark: SparkSession, batch_id: int) -> str:
    """Folder, below a table, of one micro-batch of the running stream.

    A stream keeps its id across restarts from its checkpoint, so a replayed
    batch finds its own folder again and never another stream's.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    return f"ingest_stream={stream}/ingest_batch={batch_id}"
