"""Cross-selling: the next product for each customer, from what customers with
the same products hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.predicates import clean_lower
from tallyframe.operators.picking import pick_one
from tallyframe.session import cut_lineage
from tallyframe.sources.tables import read_table


def customer_baskets(versions: DataFrame) -> DataFrame:
    """``customer_id`` and the sorted ``basket`` of products in the customer's latest rows."""
    items = versions.select("customer_id", "updated_ts", F.explode_outer("products").alias("product"))
    product = clean_lower(F.col("product"))
    # Sets are collected map-side, so repeated rows of one customer stay small.
    held = items.groupBy("customer_id", "updated_ts").agg(F.sort_array(F.collect_set(F.when(product != "", product))).alias("basket"))
    return pick_one(held, ["customer_id"], ["updated_ts"], highest=True, carry=["basket"])


def cross_sell_offers_of(versions: DataFrame) -> DataFrame:
    """Best offer per customer by association rules between products.

    Rules and offers are worked out for distinct baskets, weighted by their
    number of customers, and then joined to the customers: there are far
    fewer baskets than customers.
    """
    customers = cut_lineage(customer_baskets(versions))
    baskets = cut_lineage(customers.groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    held = baskets.select("basket", "n", F.explode("basket").alias("because"))
    pairs = held.select("n", "because", F.explode("basket").alias("product")).groupBy("because", "product").agg(F.sum("n").alias("n_both"))
    single = pairs.where("because = product").select("because", F.col("n_both").alias("n_because"))
    rules = pairs.where("because <> product").join(single, "because").select(
        "because", "product", (F.col("n_both") / F.col("n_because")).alias("confidence"))
    best = F.struct((-F.col("confidence")).alias("c"), "product", "because")
    suited = held.join(rules, "because").where(~F.array_contains("basket", F.col("product"))).groupBy("basket").agg(F.min(best).alias("offer"))

    totals = baskets.agg(F.sum("n").alias("n"), F.max(F.size("basket")).alias("largest")).first()
    popular = single.orderBy(F.desc("n_because"), "because").first()
    if popular is None:
        return customers.limit(0).select("customer_id", F.lit("").alias("product"), F.lit(0.0).alias("confidence"), F.lit("").alias("because"))
    # Without a rule for a product outside the basket, the first missing product by name is offered; among one
    # name more than the largest basket holds there is one, if any product is missing.
    names = [row["because"] for row in single.orderBy("because").limit(totals["largest"] + 1).collect()]
    missing = F.get(F.array_except(F.array(*map(F.lit, names)), "basket"), F.lit(0))
    nothing = F.size("basket") == 0
    product = F.when(nothing, F.lit(popular["because"])).otherwise(F.coalesce("offer.product", missing))
    confidence = F.when(nothing, F.lit(popular["n_because"] / totals["n"])).otherwise(F.coalesce(-F.col("offer.c"), F.lit(0.0)))
    offers = baskets.join(suited, "basket", "left").withColumn("product", product).where(
        F.col("product").isNotNull()).select("basket", "product", confidence.alias("confidence"),
                                             F.coalesce("offer.because", F.get("basket", F.lit(0))).alias("because"))
    return customers.join(offers, "basket").select("customer_id", "product", "confidence", "because")


def cross_sell_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product to offer each customer next, with its confidence and the product that speaks for it."""
    return cross_sell_offers_of(read_table(spark, base_dir, "account_holders"))


CROSS_SELL_OFFERS_SQL = """
WITH l AS (SELECT customer_id, products FROM account_holders QUALIFY updated_ts = max(updated_ts) OVER (PARTITION BY customer_id)),
e AS (SELECT customer_id, unnest(products) AS p FROM l),
h AS (SELECT DISTINCT customer_id, lower(trim(p)) AS p FROM e WHERE trim(p) <> ''),
c AS (SELECT DISTINCT customer_id FROM l),
n AS (SELECT p, count(*) AS n FROM h GROUP BY p),
r AS (SELECT a.p AS h, b.p AS p, count(*) AS n FROM h a JOIN h b USING (customer_id) GROUP BY ALL),
g AS (
  SELECT c.customer_id, n.p AS product, h.p AS because,
         CASE WHEN h.p IS NULL THEN n.n / (SELECT count(*) FROM c) ELSE coalesce(r.n, 0) / nh.n END AS confidence
  FROM c CROSS JOIN n LEFT JOIN h ON h.customer_id = c.customer_id LEFT JOIN n nh ON nh.p = h.p LEFT JOIN r ON r.h = h.p AND r.p = n.p
  WHERE NOT EXISTS (SELECT 1 FROM h x WHERE x.customer_id = c.customer_id AND x.p = n.p))
SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product, because) = 1
"""
