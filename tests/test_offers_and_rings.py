"""Cross-selling offers and device rings against SQL and on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import offers, rings
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [(offers.cross_sell_offers, offers.CROSS_SELL_OFFERS_SQL), (rings.fraud_rings, rings.FRAUD_RINGS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_offers_of_odd_baskets(spark):
    t = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2)]
    rows = [(1, t[1], ["Card ", "loan"]), (1, t[0], ["old"]), (2, t[1], ["card"]), (2, t[1], ["fund", None, ""]), (3, t[1], []),
            (4, t[1], ["solo"]), (5, t[1], ["card", "fund", "loan", "solo"])]
    got = {r.customer_id: tuple(r)[1:] for r in offers.cross_sell_offers_of(
        spark.createDataFrame(rows, "customer_id long, updated_ts timestamp, products array<string>")).collect()}
    assert got == {1: ("fund", pytest.approx(2 / 3), "card"), 2: ("loan", pytest.approx(2 / 3), "card"), 3: ("card", 3 / 5, None),
                   4: ("card", 0.5, "solo")}
    lone = spark.createDataFrame([(1, t[0], ["b"]), (2, t[0], ["a"]), (3, t[0], None)], "customer_id long, updated_ts timestamp, products array<string>")
    assert {tuple(r) for r in offers.cross_sell_offers_of(lone).collect()} == {(1, "a", 0.0, "b"), (2, "b", 0.0, "a"), (3, "a", 1 / 3, None)}
    assert offers.cross_sell_offers_of(lone.where("customer_id = 3")).count() == 0


def test_a_shared_device_and_a_long_chain_are_rings(spark):
    hub = spark.range(5000).select(F.lit("hub").alias("device_id"), F.col("id").alias("customer_id"))
    chain = spark.range(10_000, 10_060).select(F.explode(F.array("id", F.col("id") + 1)).alias("customer_id"), F.concat(F.lit("c"), "id").alias("device_id"))
    single = spark.createDataFrame([("own", 90_000), ("own", 90_000), (None, 90_001), (None, 90_002)], "device_id string, customer_id long")
    fraud = spark.createDataFrame([(10_005, 1), (10_060, 1), (10_060, 0), (90_000, 1)], "customer_id long, fraud int")
    got = rings.fraud_rings_of(hub.unionByName(chain).unionByName(single), fraud)
    summary = {tuple(r) for r in got.drop("customer_id").distinct().collect()}
    assert summary == {(0, 5000, 1, 0), (10_000, 61, 60, 2)} and got.count() == 5061
