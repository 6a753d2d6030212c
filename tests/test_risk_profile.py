"""Customer risk profile: alert rules against a plain window version, and
the profile's keys and totals against its parts."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.plans import fraud, risk_profile
from tallyframe.plans.customers import current_holders
from tallyframe.sources.tables import read_table
from tests.oracle import duck


def _brute_alerts(spark, base):
    raw = read_table(spark, base, "transfers")
    first = Window.partitionBy("transfer_id").orderBy("ingest_ts")
    once = raw.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    holders = current_holders(spark, base).select("customer_id", "segment")
    hour = Window.partitionBy("customer_id").orderBy(F.unix_micros("event_ts")).rangeBetween(-(3_600_000_000 - 1), 0)
    scored = once.join(holders, "customer_id", "left").select(
        "transfer_id", fraud.fixed_model_score(fraud.LIVE_WEIGHTS).alias("s"), F.count(F.lit(1)).over(hour).alias("n"))
    return {r.transfer_id: r.reason for r in scored.select(
        "transfer_id", F.when(F.col("s") >= 0.5, "score").when(F.col("n") >= 5, "velocity").alias("reason")
    ).where(F.col("reason").isNotNull()).collect()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batch_alerts_equal_window_version(spark, data_root, which):
    base = f"{data_root}/{which}"
    got = fraud.fraud_alerts_of(read_table(spark, base, "transfers"), current_holders(spark, base))
    assert {r.transfer_id: r.reason for r in got.collect()} == _brute_alerts(spark, base)


def test_profile_rows_and_totals(spark, sf_small):
    out = risk_profile.customer_risk_profile(spark, sf_small).cache()
    holders = current_holders(spark, sf_small)
    assert out.count() == holders.count() == out.select("customer_id").distinct().count()
    alerts = fraud.fraud_alerts_of(read_table(spark, sf_small, "transfers"), holders)
    in_master = alerts.join(holders, "customer_id", "left_semi")
    assert out.agg(F.sum("n_alerts")).first()[0] == in_master.count()
    assert out.where((F.col("latest_pd") < 0) | (F.col("latest_pd") > 1)).count() == 0
    assert out.where(F.col("n_alerts") != F.col("n_score_alerts") + F.col("n_velocity_alerts")).count() == 0
    want = dict(duck(sf_small).execute(
        "SELECT customer_id, arg_max(app_id, (applied_ts, app_id)) FROM applicants GROUP BY customer_id").fetchall())
    got = {r.customer_id: r.latest_app_id for r in out.where(F.col("latest_app_id").isNotNull()).collect()}
    assert got == {k: v for k, v in want.items() if k in got}
    assert set(want) & {r.customer_id for r in holders.collect()} == set(got)
    out.unpersist()
