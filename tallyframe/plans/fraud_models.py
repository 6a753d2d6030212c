"""Hybrid fraud model: note text signals joined to tabular velocity and
amount features, trained on transfers before October 2024."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import utc_hour
from tallyframe.functions.text import letter_tokens
from tallyframe.plans.customers import current_holders
from tallyframe.plans.fraud import oversample_of, velocity_features_of
from tallyframe.plans.modeling import fill_values, imputer, positive_probability, save_model
from tallyframe.plans.transfers import clean_transfers, label_transactions_of
from tallyframe.session import cut_lineage
from tallyframe.sources.tables import read_table

TRAIN_BEFORE = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
NOTE_FEATURES = 1 << 12
HYBRID_MODEL = "hybrid_fraud"
HYBRID_COLUMNS = ["customer_id", "event_ts", "amount", "city", "note", "channel", "device_id"]
HYBRID_NUMERIC = ["log_amount", "n_1h", "amt_1h", "n_24h", "amt_24h", "log_gap", "amount_ratio",
                  "city_changed", "night", "no_device", "no_segment"]


def hybrid_inputs(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Model inputs of transfers that carry their velocity features and the customer's segment, after the columns ``keep``."""
    as_double = lambda *names: [F.col(c).cast("double").alias(c) for c in names]
    return rows.select(
        *keep, F.log1p(F.col("amount").cast("double")).alias("log_amount"),
        *as_double("n_1h", "amt_1h", "n_24h", "amt_24h"), F.log1p(F.col("secs_since_prev")).alias("log_gap"),
        "amount_ratio", *as_double("city_changed"),
        utc_hour(F.col("event_ts")).between(1, 5).cast("double").alias("night"),
        F.col("device_id").isNull().cast("double").alias("no_device"),
        F.col("segment").isNull().cast("double").alias("no_segment"),
        "channel", letter_tokens(F.col("note")).alias("tokens"))


def hybrid_design(spark: SparkSession, base_dir: str) -> DataFrame:
    # The joins need the id anyway; said here, all of them share one de-duplicated table.
    clean = clean_transfers(spark, base_dir, HYBRID_COLUMNS).where(F.col("transfer_id").isNotNull())
    labelled = label_transactions_of(clean, read_table(spark, base_dir, "fraud_cases"), current_holders(spark, base_dir)).select(
        "transfer_id", F.col("fraud").cast("double").alias("label"), "segment")
    rows = clean.join(labelled, "transfer_id").join(velocity_features_of(clean).drop("customer_id"), "transfer_id")
    return cut_lineage(hybrid_inputs(rows, ["transfer_id", "event_ts", "label"]))


def hybrid_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud probability per transfer from note terms (TF-IDF) plus velocity
    and amount features; fraud rows of the training period are oversampled
    to one in five. The fitted model is saved."""
    design = hybrid_design(spark, base_dir)
    train = design.where(F.col("event_ts") < F.lit(TRAIN_BEFORE))
    counts = train.select("transfer_id", F.col("label").cast("int").alias("fraud"))
    # Only frauds are repeated, so only they are looked up: a small table, stored since every fitting step reads it.
    copies = cut_lineage(oversample_of(counts).where("fraud = 1").groupBy("transfer_id").agg(F.count(F.lit(1)).alias("_copies")))
    train = (train.join(copies, "transfer_id", "left")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1))))).drop("_copy", "_copies"))
    fills = fill_values(train, HYBRID_NUMERIC)
    pipeline = Pipeline(stages=[
        imputer(fills),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NOTE_FEATURES),
        IDF(inputCol="tf", outputCol="note_vec"),
        StringIndexer(inputCol="channel", outputCol="channel_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="channel_idx", outputCol="channel_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=[*HYBRID_NUMERIC, "channel_vec", "note_vec"], outputCol="features",
                        handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           elasticNetParam=0.5, maxIter=100),
    ])
    model = pipeline.fit(train)
    save_model(spark, model, HYBRID_MODEL)
    return positive_probability(model, design, ["transfer_id"], "p_fraud")
