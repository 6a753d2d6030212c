from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import conversation_models, credit_models, fraud_models, transfers
from tallyframe.sources.tables import read_table


def test_sentiment_beats_majority(spark, data_root):
    base = f"{data_root}/sf0.1"
    turns = read_table(spark, base, "collection_turns")
    preds, _, held, train = conversation_models.sentiment_classifier_of(turns)
    majority = Counter(r.label_text for r in train.select("label_text").collect()).most_common(1)[0][0]
    joined = held.select("contact_id", "turn", "label_text").join(preds, ["contact_id", "turn"]).collect()
    acc = sum(r.predicted == r.label_text for r in joined) / len(joined)
    base_acc = sum(r.label_text == majority for r in joined) / len(joined)
    assert acc > base_acc
    assert preds.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    texts = preds.join(conversation_models.customer_turns(turns).select("contact_id", "turn", "folded"),
                       ["contact_id", "turn"])
    assert texts.groupBy("folded").agg(F.countDistinct("predicted").alias("k")).where("k > 1").count() == 0


def test_payment_model_discriminates(spark, data_root):
    base = f"{data_root}/sf0.1"
    out = conversation_models.collections_payment_model(spark, base)
    design = conversation_models.payment_design(spark, base)
    held = design.where(F.col("label").isNotNull() & (F.col("outcome_month") >= F.lit(conversation_models.CURE_TRAIN_BEFORE)))
    joined = out.join(held.select("contact_id", "label"), "contact_id")
    assert credit_models.held_out_auc(joined, score="p_pay") > 0.6
    assert out.count() == design.count()
    firsts = out.join(design.select("contact_id", "outcome_month"), "contact_id").where("priority = 1")
    assert firsts.count() == design.select("outcome_month").distinct().count()


def test_hybrid_fraud_auc(spark, data_root):
    base = f"{data_root}/sf0.1"
    scores = fraud_models.hybrid_classifier(spark, base)
    labelled = transfers.labelled_transfers(spark, base).where(
        F.col("event_ts") >= F.lit(fraud_models.TRAIN_BEFORE))
    joined = scores.join(labelled.select("transfer_id", F.col("fraud").alias("label")), "transfer_id")
    assert credit_models.held_out_auc(joined, score="p_fraud") > 0.6
