import pytest
from pyspark.sql import functions as F

from tallyframe.plans import rejects


def _turns(spark, rows):
    schema = ("contact_id bigint, turn int, app_id bigint, customer_id bigint, channel string, "
              "speaker string, turn_ts timestamp, text string, days_past_due int, "
              "balance_due double, sentiment string")
    return spark.createDataFrame(rows, schema)


def test_parceling_counts_per_band(spark, sf_small):
    approved, rejected = rejects._population(spark, sf_small)
    got = rejects.reject_parceling_of(approved, rejected)
    assert got.count() == rejected.count()
    rates = {r.band: r.rate for r in approved.groupBy("band").agg(F.avg("bad").alias("rate")).collect()}
    per = got.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("b")).collect()
    for r in per:
        if r.band in rates:
            assert r.b == int(r.n * min(1.0, 1.5 * rates[r.band]))
        else:
            assert r.b is None
    again = rejects.reject_parceling_of(approved.repartition(7), rejected.repartition(3))
    assert sorted(got.collect()) == sorted(again.collect())


def test_match_hand_case(spark):
    approved = spark.createDataFrame([(9, 0, 490, 450), (4, 1, 510, 500)],
                                     "app_id bigint, bad int, bureau_score int, band int")
    rejected = spark.createDataFrame([(1, 500, 500), (2, None, None), (3, 700, 700)],
                                     "app_id bigint, bureau_score int, band int")
    got = {r.app_id: (r.donor_id, r.distance, r.bad)
           for r in rejects.propensity_match_of(approved, rejected).collect()}
    assert got == {1: (4, 10, 1), 2: (None, None, None), 3: (None, None, None)}
