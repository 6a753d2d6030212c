"""Monthly transfer activity per customer, kept current by merging batches of
deliveries into a stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.functions.dates import utc_month
from tallyframe.plans.transfers import clean_transfers_of
from tallyframe.session import cut_lineage
from tallyframe.sources.store import Change, TableStore, open_store
from tallyframe.sources.tables import read_table

ACTIVITY_SCHEMA = (StructType().add("customer_id", "long").add("month", "date").add("n_transfers", "long")
                   .add("amount", "decimal(24,2)").add("max_amount", "decimal(14,2)").add("last_event_ts", "timestamp"))
COUNTED_SCHEMA = StructType().add("transfer_id", "long").add("month", "date")
#: Deliveries that arrived before this time form the first batch.
SECOND_BATCH_FROM = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def stored_activity(store: TableStore, months: list[dt.date] | None = None) -> DataFrame:
    return store.read("activity", ACTIVITY_SCHEMA, "month", months)


def merge_activity(store: TableStore, deliveries: DataFrame, batch: str) -> None:
    """Merge a batch of raw deliveries into the stored activity.

    The store also keeps the ids of all counted transfers by month, so a
    transfer counts once, in whichever batches it is delivered, and merging
    a batch again changes nothing. Only the months that the batch touches
    are read and written, however long the history is.
    """
    incoming = cut_lineage(clean_transfers_of(deliveries).select(
        "transfer_id", "customer_id", "event_ts", "amount", utc_month(F.col("event_ts")).alias("month")))
    touched = [row["month"] for row in incoming.select("month").distinct().collect()]
    counted = store.read("counted_transfers", COUNTED_SCHEMA, "month", touched)
    new = cut_lineage(incoming.join(counted, ["month", "transfer_id"], "left_anti"))
    changed = [row["month"] for row in new.select("month").distinct().collect()]
    added = new.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum("amount").cast("decimal(24,2)").alias("amount"),
        F.max("amount").alias("max_amount"), F.max("event_ts").alias("last_event_ts"))
    merged = stored_activity(store, changed).unionByName(added).groupBy("customer_id", "month").agg(
        F.sum("n_transfers").alias("n_transfers"), F.sum("amount").cast("decimal(24,2)").alias("amount"),
        F.max("max_amount").alias("max_amount"), F.max("last_event_ts").alias("last_event_ts"))
    store.merge(batch, [Change("activity", merged, "month"),
                        Change("counted_transfers", new.select(*COUNTED_SCHEMA.fieldNames()), "month", adds=True)])


def refresh_activity(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Activity table after merging the deliveries up to November 2024 and then the later ones."""
    store = open_store(spark, "customer_activity", store_dir)
    deliveries = read_table(spark, base_dir, "transfers")
    early = F.col("ingest_ts") < F.lit(SECOND_BATCH_FROM)
    merge_activity(store, deliveries.where(early), "until 2024-11")
    merge_activity(store, deliveries.where(~early), "from 2024-12")
    return stored_activity(store)


ACTIVITY_SQL = """
WITH t AS (
  SELECT transfer_id, any_value(customer_id) AS customer_id, any_value(event_ts) AS event_ts, any_value(amount) AS amount
  FROM transfers WHERE amount > 0 AND currency IN ('MXN', 'USD') AND event_ts <= ingest_ts GROUP BY transfer_id)
SELECT customer_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, count(*) AS n_transfers,
       sum(amount) AS amount, max(amount) AS max_amount, max(event_ts) AS last_event_ts
FROM t GROUP BY ALL
"""
