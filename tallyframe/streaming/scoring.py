"""Real-time fraud scores from the saved hybrid model.

Velocity is measured on arrival: a transfer is compared with those of its
customer that had arrived before it. What had arrived is kept in the job's
store, as the arrivals of each day and one running total per customer, so a
micro-batch reads the last days and the totals, not the whole history.
Scores, arrivals and totals of a micro-batch are published together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.functions.dates import utc_date
from tallyframe.operators.picking import pick_one
from tallyframe.plans.customers import current_holders
from tallyframe.plans.fraud import MONEY, VELOCITY_WINDOWS, with_earlier
from tallyframe.plans.fraud_models import HYBRID_COLUMNS, HYBRID_MODEL, hybrid_classifier, hybrid_inputs
from tallyframe.plans.modeling import load_model, positive_probability
from tallyframe.session import cut_lineage
from tallyframe.sources.store import Change, TableStore
from tallyframe.sources.tables import read_stream
from tallyframe.streaming.sinks import run_available, stream_dirs

SCORE_SCHEMA = (StructType().add("transfer_id", "long").add("customer_id", "long").add("event_ts", "timestamp")
                .add("p_fraud", "double").add("event_date", "date"))
ARRIVAL_SCHEMA = (StructType().add("transfer_id", "long").add("customer_id", "long").add("ingest_ts", "timestamp")
                  .add("amount", "decimal(14,2)").add("city", "string").add("arrival_date", "date"))
TOTAL_SCHEMA = (StructType().add("customer_id", "long").add("n_before", "long").add("amount_before", "decimal(24,2)")
                .add("last_arrival", "timestamp").add("last_city", "string").add("bucket", "integer"))
#: Parts of the customer totals; a micro-batch rewrites those of its customers.
BUCKETS = 32


def _days(rows: DataFrame, column: str, earlier: int = 0) -> list[dt.date]:
    found = [row[0] for row in rows.select(column).distinct().collect()]
    return sorted({day - dt.timedelta(days=k) for day in found for k in range(earlier + 1)})


def arrival_velocity(new: DataFrame, recent: DataFrame, totals: DataFrame) -> DataFrame:
    """Velocity features of ``new`` transfers by time of arrival.

    ``recent`` holds the arrivals of at least the day before them, ``totals``
    what each customer had sent before this batch.
    """
    columns = ["transfer_id", "customer_id", "amount", "city", F.unix_micros("ingest_ts").alias("m")]
    # The totals hold the recent arrivals already.
    arrived = new.select(*columns, F.lit(True).alias("counts")).unionByName(recent.select(*columns, F.lit(False).alias("counts")))
    before = totals.select("customer_id", F.col("n_before").alias("n_stored"), F.col("amount_before").alias("amount_stored"), "last_arrival", "last_city")
    n_earlier = F.coalesce("n_stored", F.lit(0)) + F.col("n_before")
    earlier = (F.coalesce("amount_stored", F.lit(0)) + F.col("amount_before")).cast("double")
    # Where no earlier transfer arrived lately, the last one before this batch counts.
    quiet = F.col("prev").isNull()
    gap = F.when(quiet, F.greatest(F.col("m") - F.unix_micros("last_arrival"), F.lit(0))).otherwise(F.col("m") - F.col("prev.m"))
    return with_earlier(arrived).where("counts").join(before, "customer_id", "left").select(
        "transfer_id", "customer_id", *[F.col(f"n_{w}").cast("bigint").alias(f"n_{w}") if kind == "n" else F.col(f"amt_{w}").cast(MONEY).alias(f"amt_{w}")
                                        for w in VELOCITY_WINDOWS for kind in ("n", "amt")],
        (gap / 1e6).alias("secs_since_prev"),
        F.try_divide(F.col("amount").cast("double"), F.try_divide(earlier, n_earlier)).alias("amount_ratio"),
        (F.col("city") != F.when(quiet, F.col("last_city")).otherwise(F.col("prev.city"))).alias("city_changed"))


def _grown(totals: DataFrame, new: DataFrame) -> DataFrame:
    """Totals of the customers after their ``new`` transfers."""
    added = new.select("customer_id", F.lit(1).cast("long").alias("n_before"), F.col("amount").cast("decimal(24,2)").alias("amount_before"),
                       F.col("ingest_ts").alias("last_arrival"), F.col("city").alias("last_city"), "bucket")
    last = F.struct("last_arrival", "last_city")
    return totals.unionByName(added).groupBy("customer_id", "bucket").agg(
        F.sum("n_before").alias("n_before"), F.sum("amount_before").cast("decimal(24,2)").alias("amount_before"), F.max(last).alias("last")
    ).select("customer_id", "n_before", "amount_before", "last.*", "bucket")


def score_arrivals(store: TableStore, batch: DataFrame, segments: DataFrame, model: PipelineModel, name: str) -> None:
    """Score the transfers of ``batch`` that were not scored before; nothing if the batch ``name`` was merged already."""
    if store.has_merged(name):
        return
    once = cut_lineage(pick_one(batch, ["transfer_id"], ["ingest_ts"], carry=["ingest_ts", *HYBRID_COLUMNS]).withColumns({
        "event_date": utc_date(F.col("event_ts")), "arrival_date": utc_date(F.col("ingest_ts")),
        "bucket": F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")}))
    scored = store.read("scores", SCORE_SCHEMA, "event_date", _days(once, "event_date"))
    new = once if scored.isEmpty() else cut_lineage(
        once.join(scored.select("event_date", "transfer_id"), ["event_date", "transfer_id"], "left_anti"))
    recent = store.read("arrivals", ARRIVAL_SCHEMA, "arrival_date", _days(new, "arrival_date", earlier=1))
    buckets = [row["bucket"] for row in new.select("bucket").distinct().collect()]
    totals = store.read("customers", TOTAL_SCHEMA, "bucket", buckets)
    velocity = arrival_velocity(new, recent, totals).join(segments, "customer_id", "left").drop("customer_id")
    rows = new.join(velocity, "transfer_id")
    inputs = hybrid_inputs(rows, ["transfer_id", "customer_id", "event_ts", "event_date"])
    scores = positive_probability(model, inputs, ["transfer_id", "customer_id", "event_ts", "event_date"], "p_fraud")
    store.merge(name, [
        Change("scores", scores.select(*SCORE_SCHEMA.fieldNames()), "event_date", adds=True),
        Change("arrivals", new.select(*ARRIVAL_SCHEMA.fieldNames()), "arrival_date", adds=True),
        Change("customers", _grown(totals, new), "bucket")])


def stream_hybrid_score(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each arriving transfer once with the saved hybrid model, from its
    note, amount, velocity on arrival and the customer's current segment.
    Only where no model is stored yet is one fitted and saved first."""
    model = load_model(spark, HYBRID_MODEL)
    if model is None:
        hybrid_classifier(spark, base_dir)
        model = load_model(spark, HYBRID_MODEL)
    dirs = stream_dirs(spark, "stream_hybrid_score", run_dir)
    segments = cut_lineage(current_holders(spark, base_dir).select("customer_id", "segment"))
    stream = read_stream(spark, base_dir, "transfers", max_files_per_trigger)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        score_arrivals(TableStore(batch.sparkSession, dirs["output"]), batch, segments, model, str(epoch_id))

    run_available(stream.writeStream.foreachBatch(sink), dirs["checkpoint"])
    return TableStore(spark, dirs["output"]).read("scores", SCORE_SCHEMA, "event_date").drop("event_date")
