"""Table sinks.

Published tables live under a warehouse root taken from the session: the
``spark.tallyframe.warehouse`` setting when given, else Spark's SQL
warehouse folder where executors can reach it. Writes overwrite the whole table (or, with partition
columns, only the partitions present in the new data), so rerunning a job
over the same input leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import checkpoint_root, join_path

WAREHOUSE_KEY = "spark.tallyframe.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Folder of published tables and models, which all executors share.

    On a cluster, a warehouse folder without a store's scheme may lie on the
    driver's own disk; tables then go under the checkpoint folder.
    """
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if root:
        return root
    root = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local") and (root.startswith("file:") or "://" not in root):
        return join_path(checkpoint_root(spark), "warehouse")
    return root


def publish(df: DataFrame, name: str, partition_by: list[str] | None = None,
            root: str | None = None, dynamic_overwrite: bool = False) -> DataFrame:
    """Write ``df`` as Parquet table ``name`` and return the table as read back.

    Reading back cuts the lineage, so callers continue from the stored
    table rather than recomputing the plan.
    """
    spark = df.sparkSession
    path = join_path(root or warehouse_root(spark), name)
    if partition_by:
        # Co-locate each partition value in few tasks (few files per folder)
        # while adaptive execution still splits a value that is too large.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic_overwrite:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    return out.select(*df.columns)
