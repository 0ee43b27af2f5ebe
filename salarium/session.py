"""Session helpers: building a session and finding shared working storage.

Jobs that write snapshots, streams or warehouse tables need a folder every
executor can reach.  They take it from the session's ``spark.checkpoint.dir``,
the shared folder a cluster names for checkpoints.  Only a local session with
no such setting gets a fresh temporary folder, so tests and single-machine
runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "salarium", master: str | None = None, **conf) -> SparkSession:
    """Return a session with the settings these jobs assume (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Bound each Arrow batch sent to Python by bytes as well as rows:
        # landed CSV exports travel one whole file per row.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        # PySpark otherwise records a Python call site for every Column
        # operation, a few milliseconds each while plans are built.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_local_roots: dict[str, str] = {}


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's ``spark.checkpoint.dir``, or None when it is unset."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    return value.rstrip("/") if value else None


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and Spark runs in local
    mode, one temporary folder is created per application and used as the
    RDD checkpoint folder too; on a cluster an unset value is an error, since
    a machine-local folder would not be visible to other executors.
    """
    root = configured_checkpoint_dir(spark)
    if root:
        return root
    sc = spark.sparkContext
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors"
        )
    app = sc.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="salarium-")
        sc.setCheckpointDir(os.path.join(_local_roots[app], "rdd"))
    return _local_roots[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/salarium/{job}/{uuid.uuid4().hex}"
