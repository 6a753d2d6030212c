"""Real-time hybrid scores: each transfer once, by what had arrived before it, from the saved model."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import credit_models, fraud, fraud_models, transfers
from tallyframe.plans.modeling import load_model
from tallyframe.sources.tables import read_table
from tallyframe.streaming import scoring


@pytest.fixture(scope="module")
def saved_model(spark, data_root):
    fraud_models.hybrid_classifier(spark, f"{data_root}/sf0.1")


def test_velocity_on_arrival_ignores_later_arrivals(spark, sf_small):
    once = transfers.clean_transfers(spark, sf_small).where("customer_id <= 300")
    cut = F.lit("2024-06-15 12:00:00").cast("timestamp")
    before, new = once.where(F.col("ingest_ts") < cut), once.where(F.col("ingest_ts") >= cut).withColumn("bucket", F.lit(0))
    totals = scoring._grown(spark.createDataFrame([], scoring.TOTAL_SCHEMA), before.withColumn("bucket", F.lit(0))).drop("bucket")
    recent = before.where(F.col("ingest_ts") >= cut - F.expr("interval 2 days"))
    got = scoring.arrival_velocity(new, recent, totals)
    by_arrival = once.drop("event_ts").withColumnRenamed("ingest_ts", "event_ts")
    want = fraud.velocity_features_of(by_arrival).join(new.select("transfer_id"), "transfer_id").select(*got.columns)
    rounded = lambda df: sorted(([round(v, 6) if isinstance(v, float) else v for v in r] for r in df.collect()), key=str)
    assert rounded(got) == rounded(want) and got.count() > 100


def test_scores_rank_fraud_above_chance(spark, data_root, saved_model):
    base = f"{data_root}/sf0.1"
    scores = scoring.stream_hybrid_score(spark, base)
    labelled = transfers.labelled_transfers(spark, base).where(F.col("event_ts") >= F.lit(fraud_models.TRAIN_BEFORE))
    joined = scores.join(labelled.select("transfer_id", F.col("fraud").alias("label")), "transfer_id")
    assert credit_models.held_out_auc(joined, score="p_fraud") > 0.6


def test_no_model_is_found_where_none_is_stored(spark):
    assert load_model(spark, "never saved") is None
