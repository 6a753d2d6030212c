"""Models on collections conversations: turn sentiment and the
probability that a contacted delinquent customer pays.

TF-IDF features with a multinomial logistic model stand in for a
fine-tuned Spanish language model; tokenising, hashing and weighting all
run in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.predicates import clean_lower
from tallyframe.functions.text import TOKEN_PATTERN, fold_text
from tallyframe.operators.ordered import group_position
from tallyframe.plans.collections import (CUSTOMER, contact_outcomes_of, contact_summary_of,
                                          payment_promises_of, turns_once)
from tallyframe.plans.credit import applications, loan_status_current
from tallyframe.plans.modeling import SEED, fit_classifier, positive_probability, save_model
from tallyframe.session import cut_lineage
from tallyframe.sources.sinks import publish
from tallyframe.sources.tables import read_table

SENTIMENTS = ["positivo", "neutro", "negativo"]
TRAIN_SHARE = 8  # tenths of contacts used for training
HASH_FEATURES = 1 << 16


def customer_turns(turns: DataFrame) -> DataFrame:
    return (turns_once(turns).where(clean_lower(F.col("speaker")) == CUSTOMER)
            .where(F.col("text").isNotNull())
            .withColumn("folded", fold_text(F.col("text")))
            .withColumn("label_text", F.when(clean_lower(F.col("sentiment")).isin(SENTIMENTS),
                                             clean_lower(F.col("sentiment")))))


def in_training(contact) -> F.Column:
    """Repeatable 80% of contacts."""
    return F.pmod(F.xxhash64(contact), F.lit(10)) < TRAIN_SHARE


def sentiment_pipeline(labels: list[str]) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="folded", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=0.01, elasticNetParam=0.0, maxIter=100),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ])


def sentiment_classifier_of(turns: DataFrame):
    """Fit on labelled turns of the training contacts; label every customer
    turn. Returns (predictions, fitted model, held-out labelled rows)."""
    rows = customer_turns(turns)
    labelled = rows.where(F.col("label_text").isNotNull())
    train = labelled.where(in_training(F.col("contact_id")))
    labels = sorted(r.label_text for r in train.select("label_text").distinct().collect())
    model = sentiment_pipeline(labels).fit(train)
    predict_stages = model.stages[1:]
    out = rows
    for stage in predict_stages:
        out = stage.transform(out)
    preds = out.select("contact_id", "turn", "predicted",
                       F.array_max(vector_to_array("probability")).alias("confidence"))
    held = labelled.where(~in_training(F.col("contact_id")))
    return preds, model, held, train


def sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive, neutral or negative for every customer turn; saves the model."""
    preds, model, _, _ = sentiment_classifier_of(read_table(spark, base_dir, "collection_turns"))
    # The first stage encodes human labels, which rows to be scored lack.
    save_model(spark, PipelineModel(stages=model.stages[1:]), "sentiment_classifier")
    return preds


CURE_TRAIN_BEFORE = dt.date(2024, 7, 1)
PAY_NUMERIC = ["days_past_due", "balance_due", "n_turns", "n_promises", "promised", "negative_share",
               "bureau_score", "declared_income", "requested_amount", "term_months"]
PAY_CATEGORICAL = ["channel", "product"]


def payment_design(spark: SparkSession, base_dir: str) -> DataFrame:
    turns = read_table(spark, base_dir, "collection_turns")
    summary = contact_summary_of(turns)
    outcome = contact_outcomes_of(summary, loan_status_current(spark, base_dir))
    promises = payment_promises_of(turns)
    preds, _, _, _ = sentiment_classifier_of(turns)
    negative = preds.groupBy("contact_id").agg(
        F.avg((F.col("predicted") == "negativo").cast("double")).alias("negative_share"))
    apps = applications(spark, base_dir).select(
        "app_id", "bureau_score", "declared_income",
        F.col("requested_amount").cast("double").alias("requested_amount"), "term_months", "product")
    design = (summary.select("contact_id", "app_id", "channel", "n_turns", "days_past_due",
                             F.col("balance_due").cast("double").alias("balance_due"))
              .join(outcome.select("contact_id", "outcome_month", F.col("cured").alias("label")), "contact_id")
              .join(promises, "contact_id", "left").join(negative, "contact_id", "left")
              .join(apps, "app_id", "left")
              .withColumn("n_promises", F.coalesce("n_promises", F.lit(0)))
              .withColumn("promised", F.col("n_promises") > 0)
              .withColumn("promised", F.col("promised").cast("double")))
    return cut_lineage(design)


def collections_payment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of paying for every contact and its priority within the
    outcome month (1 = call first). Fitted on labelled contacts before
    2024-07; the model and the prioritised list are written."""
    design = payment_design(spark, base_dir)
    labelled = design.where(F.col("label").isNotNull())
    train = labelled.where(F.col("outcome_month") < F.lit(CURE_TRAIN_BEFORE))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                            elasticNetParam=0.5, maxIter=100)
    model = fit_classifier(train, PAY_NUMERIC, PAY_CATEGORICAL, lr)
    save_model(spark, model, "collections_payment_model")
    scored = positive_probability(model, design, ["contact_id", "outcome_month"], name="p_pay")
    ranked = group_position(scored, [F.col("outcome_month")], [-F.col("p_pay"), F.col("contact_id")],
                            name="_pos")
    out = ranked.select("contact_id", "p_pay", (F.col("_pos") + 1).cast("bigint").alias("priority"))
    return publish(out, "collections_priorities")
