import math
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.ordered import trailing_totals
from tallyframe.plans import fraud, transfers
from tests.oracle import assert_same, duck, shuffles

CASES = [
    ("label_transactions", transfers.label_transactions, transfers.LABEL_TRANSACTIONS_SQL),
    ("velocity_features", fraud.velocity_features, fraud.VELOCITY_FEATURES_SQL),
    ("fraud_loss_summary", fraud.fraud_loss_summary, fraud.FRAUD_LOSS_SUMMARY_SQL),
    ("approx_distinct_devices", fraud.approx_distinct_devices, fraud.APPROX_DISTINCT_DEVICES_SQL),
    ("top_destination_accounts", fraud.top_destination_accounts, fraud.TOP_DESTINATION_ACCOUNTS_SQL),
    ("threshold_metrics", fraud.threshold_metrics, fraud.THRESHOLD_METRICS_SQL),
    ("champion_challenger", fraud.champion_challenger, fraud.CHAMPION_CHALLENGER_SQL),
    ("model_latency_daily", fraud.model_latency_daily, fraud.MODEL_LATENCY_DAILY_SQL),
    ("note_risk_terms", fraud.note_risk_terms, fraud.NOTE_RISK_TERMS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fraud_matches_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_velocity_with_tiny_chunks_equals_default(spark, sf_small):
    clean = transfers.clean_transfers(spark, sf_small)
    a = fraud.velocity_features_of(clean)
    b = fraud.velocity_features_of(clean, chunk_micros=60_000_000)
    assert sorted(a.collect()) == sorted(b.collect())


def test_quantiles_within_rank_bound(spark, sf_small):
    clean = transfers.clean_transfers(spark, sf_small)
    got = fraud.approx_amount_quantiles_of(clean).collect()
    amounts = {}
    for r in clean.select("channel", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.channel, []).append(r.a)
    for r in got:
        values = sorted(amounts[r.channel])
        n = len(values)
        assert r.amount_q in values
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.amount_q]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_oversample_counts(spark, sf_small):
    labelled = transfers.labelled_transfers(spark, sf_small)
    n1 = labelled.where("fraud = 1").count()
    n0 = labelled.where("fraud = 0").count()
    out = fraud.oversample_of(labelled)
    target = max(n1, int(0.25 * n0))
    assert out.where("fraud = 1").count() == target
    assert out.where("fraud = 0").count() == n0
    per = out.where("fraud = 1").groupBy("transfer_id").count().collect()
    assert {r["count"] for r in per} <= {target // n1, target // n1 + 1}
    again = fraud.oversample_of(labelled)
    assert sorted(out.collect()) == sorted(again.collect())


def test_velocity_deals_transfers_out_by_customer_once(spark, sf_tiny):
    # Once for each transfer's first delivery and once by customer and month; the other tables have one row a month.
    plan = fraud.velocity_features(spark, sf_tiny)
    assert shuffles(plan) <= 6 and plan.count() == transfers.clean_transfers(spark, sf_tiny).count()


def test_trailing_totals_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice("hhha"), rng.randrange(-5, 60), rng.randrange(9)) for k in range(150)]
    table = spark.createDataFrame(rows, "id int, who string, t long, v long")
    for span in (9, 10, 500):
        got = trailing_totals(table, ["who"], "t", {"short": ("v", 2), "long": ("v", 9)}, span)
        want = {(i, *(sum(v for _, w, s, v in rows if w == who and t - width <= s < t) for width in (2, 9))) for i, who, t, _ in rows}
        assert {(r.id, r.short, r.long) for r in got.collect()} == want
