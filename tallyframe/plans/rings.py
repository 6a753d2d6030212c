"""Groups of customers connected through shared devices, for fraud investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.density import components
from tallyframe.plans.transfers import LABEL_TRANSACTIONS_SQL, labelled_transfers
from tallyframe.session import cut_lineage
from tallyframe.sources.tables import read_table


def fraud_rings_of(enrolments: DataFrame, labelled: DataFrame) -> DataFrame:
    """Ring, its size, its shared devices and its confirmed fraud, per customer in a ring.

    A device links all its customers to the one with the lowest id, so one
    that a third of the customers share costs a link for each of them and
    no pairs.
    """
    used = cut_lineage(enrolments.where("device_id is not null and customer_id is not null").select("device_id", "customer_id").distinct())
    shared = cut_lineage(used.groupBy("device_id").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
                         .where("first < last").select("device_id", "first"))
    links = used.join(shared, "device_id").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    rings = cut_lineage(components(links.select(F.col("a").alias("node")).distinct(), links.where("a <> b")).select(
        F.col("node").alias("customer_id"), F.col("label").alias("ring_id")))
    devices = shared.join(rings, F.col("first") == F.col("customer_id")).groupBy("ring_id").agg(F.count("*").alias("ring_devices"))
    fraud = labelled.where("fraud = 1").groupBy("customer_id").agg(F.count("*").alias("n_fraud"))
    sums = rings.join(fraud, "customer_id", "left").groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.coalesce(F.sum("n_fraud"), F.lit(0)).alias("ring_fraud"))
    return rings.join(sums, "ring_id").join(devices, "ring_id").select("customer_id", "ring_id", "ring_size", "ring_devices", "ring_fraud")


def fraud_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rings of customers who share enrolled devices, with the fraud confirmed in each."""
    return fraud_rings_of(read_table(spark, base_dir, "device_enrolments"), labelled_transfers(spark, base_dir))


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE u AS (SELECT DISTINCT device_id, customer_id FROM device_enrolments WHERE device_id IS NOT NULL),
l AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM u a JOIN u b USING (device_id) WHERE a.customer_id <> b.customer_id),
reach(a, b) AS (SELECT a, b FROM l UNION SELECT reach.a, l.b FROM reach JOIN l ON reach.b = l.a),
r AS (SELECT a AS customer_id, least(a, min(b)) AS ring_id FROM reach GROUP BY a),
d AS (SELECT ring_id, device_id FROM u JOIN r USING (customer_id) GROUP BY ALL HAVING count(*) > 1),
f AS (SELECT ring_id, count(*) AS n FROM ({LABEL_TRANSACTIONS_SQL}) JOIN r USING (customer_id) WHERE fraud = 1 GROUP BY ring_id)
SELECT customer_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size,
       (SELECT count(*) FROM d WHERE d.ring_id = r.ring_id) AS ring_devices, coalesce(f.n, 0) AS ring_fraud
FROM r LEFT JOIN f USING (ring_id)
"""
