"""Session helpers: a tuned local session for tests and tools, and the shared
checkpoint folder used to cut lineage in iterative and streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tallyframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    UTC session time zone, adaptive execution with skew-join splitting and
    partition coalescing, Arrow for pandas transfer and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from the session.

    Uses the context's checkpoint folder, else the ``spark.checkpoint.dir``
    setting, else a ``_checkpoints`` folder under the SQL warehouse. On a
    cluster, a warehouse on the driver's own disk is refused, since executors
    can't reach it. The chosen folder is installed on the context so
    ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and (warehouse.startswith("file:") or "://" not in warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df):
    """Write ``df`` once as a Parquet table in the shared checkpoint folder
    and return the table read back, so later steps and iterations do not
    replay the whole plan.

    One write job computes the plan once (an eager ``checkpoint()`` runs it
    twice: to count the rows, then to save them), and reading the files
    back sizes the partitions by bytes and gives adaptive execution the
    real size of the table.
    """
    spark = df.sparkSession
    path = join_path(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def join_path(base: str, *parts: str) -> str:
    """Join URI-style or local paths without touching the file system."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out
