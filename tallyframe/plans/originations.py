"""The deployed scorecard at work: decisions on new applications, and how loans
roll between arrears states afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.predicates import clean_lower
from tallyframe.operators.ordered import ordered_position
from tallyframe.plans.credit import CURRENT_LOAN_STATUS_SQL, applications, loan_status_current
from tallyframe.plans.credit_models import credit_design, elastic_net_scorecard
from tallyframe.plans.modeling import load_model, positive_probability
from tallyframe.session import cut_lineage
from tallyframe.sources.sinks import publish

#: First day of the applications that the deployed model decides on; it was developed on earlier ones.
DECIDED_FROM = dt.date(2024, 1, 1)


def credit_decisions_of(design: DataFrame, decisions: DataFrame, model: PipelineModel) -> DataFrame:
    """Approve as many applications as before, those with the lowest probability of default.

    ``decisions`` holds ``app_id`` and the incumbent ``old_approved`` of the
    applications to decide on, ``design`` their model inputs.
    """
    scored = cut_lineage(positive_probability(model, design.join(decisions, "app_id"), ["app_id", "old_approved"]))
    n_approved = scored.where("old_approved").count()
    ranked = ordered_position(scored, [F.col("pd"), F.col("app_id")], name="place")
    approve = F.col("place") < n_approved
    swap = (F.when(approve & ~F.col("old_approved"), "in").when(~approve & F.col("old_approved"), "out").otherwise("same"))
    return ranked.select("app_id", "pd", approve.alias("approve"), "old_approved", swap.alias("swap"))


def credit_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide the applications since 2024 with the saved scorecard; it is fitted first only where none is stored."""
    model = load_model(spark, "elastic_net_scorecard")
    if model is None:
        elastic_net_scorecard(spark, base_dir)
        model = load_model(spark, "elastic_net_scorecard")
    recent = applications(spark, base_dir).where((F.col("app_date") >= F.lit(DECIDED_FROM)) & (F.col("decision") != "cancelled"))
    design, _ = credit_design(spark, base_dir)
    return publish(credit_decisions_of(design, recent.select("app_id", F.col("approved").alias("old_approved")), model), "credit_decisions")


def roll_rates_of(status: DataFrame) -> DataFrame:
    """Share of the loans in each arrears state that are in each state one month later."""
    last = status.agg(F.max("snapshot_month")).first()[0]
    state = clean_lower(F.col("status"))
    following = F.lead(F.struct("snapshot_month", state.alias("status"))).over(Window.partitionBy("app_id").orderBy("snapshot_month"))
    moves = status.select("snapshot_month", state.alias("from_status"), "principal_balance", following.alias("next")).where(
        F.col("snapshot_month") < F.lit(last))
    reported = F.col("next.snapshot_month") == F.add_months("snapshot_month", 1)
    counts = moves.groupBy("snapshot_month", "from_status", F.when(reported, F.col("next.status")).otherwise("none").alias("to_status")).agg(
        F.count("*").alias("loans"), F.sum("principal_balance").cast("decimal(24,2)").alias("balance"))
    of_state = F.sum("loans").over(Window.partitionBy("snapshot_month", "from_status"))
    return counts.withColumn("rate", F.col("loans") / of_state)


def roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly movements of loans between arrears states, for provisioning."""
    return roll_rates_of(loan_status_current(spark, base_dir))


ROLL_RATES_SQL = f"""
WITH s AS (SELECT app_id, snapshot_month, lower(trim(status)) AS st, principal_balance FROM ({CURRENT_LOAN_STATUS_SQL})),
m AS (SELECT s.snapshot_month, s.st AS from_status, coalesce(n.st, 'none') AS to_status, s.principal_balance
      FROM s LEFT JOIN s n ON n.app_id = s.app_id AND n.snapshot_month = s.snapshot_month + INTERVAL 1 MONTH
      WHERE s.snapshot_month < (SELECT max(snapshot_month) FROM s)),
c AS (SELECT snapshot_month, from_status, to_status, count(*) AS loans, sum(principal_balance) AS balance FROM m GROUP BY ALL)
SELECT *, loans / sum(loans) OVER (PARTITION BY snapshot_month, from_status) AS rate FROM c
"""
