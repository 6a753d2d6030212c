"""One risk row per customer: credit, fraud and collections side by side.

The customer master is joined with the probability of default of the
customer's latest credit application (elastic-net scorecard), the fraud
alerts raised on the customer's transfers (the live model and the velocity
limit, as the alert stream applies them) and the payment probability and
call priority of the customer's latest collections contact. Each part is
reduced to at most one row per customer before the joins, so a customer
with a huge share of transfers or contacts costs one row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.picking import pick_one
from tallyframe.plans.collections import contact_summary_of
from tallyframe.plans.conversation_models import collections_payment_model
from tallyframe.plans.credit import applications
from tallyframe.plans.credit_models import elastic_net_scorecard
from tallyframe.plans.customers import current_holders
from tallyframe.plans.fraud import MONEY, fraud_alerts_of
from tallyframe.sources.tables import read_table


def customer_risk_profile_of(holders: DataFrame, apps: DataFrame, pd_scores: DataFrame,
                             alerts: DataFrame, contacts: DataFrame, priorities: DataFrame) -> DataFrame:
    """One row per customer of ``holders``.

    ``pd_scores`` has (app_id, pd); ``alerts`` has (customer_id, event_ts,
    amount, reason); ``contacts`` has (contact_id, customer_id, started_ts);
    ``priorities`` has (contact_id, p_pay, priority). The latest
    application and contact are those with the latest time, then the
    highest id.
    """
    latest_app = pick_one(apps, ["customer_id"], ["applied_ts", "app_id"], highest=True, carry=["app_id"])
    credit = latest_app.join(pd_scores.select("app_id", "pd"), "app_id", "left").select(
        "customer_id", F.col("app_id").alias("latest_app_id"), F.col("pd").alias("latest_pd"))
    fraud = alerts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_if(F.col("reason") == "score").alias("n_score_alerts"),
        F.count_if(F.col("reason") == "velocity").alias("n_velocity_alerts"),
        F.sum("amount").cast(MONEY).alias("alerted_amount"),
        F.max("event_ts").alias("last_alert_ts"))
    latest_contact = pick_one(contacts, ["customer_id"], ["started_ts", "contact_id"], highest=True,
                              carry=["contact_id"])
    collections = latest_contact.join(priorities.select("contact_id", "p_pay", "priority"),
                                      "contact_id", "left").select(
        "customer_id", F.col("contact_id").alias("latest_contact_id"), "p_pay",
        F.col("priority").alias("collections_priority"))
    zero = F.lit(0).cast("bigint")
    return (holders.select("customer_id", "segment")
            .join(credit, "customer_id", "left")
            .join(fraud, "customer_id", "left")
            .join(collections, "customer_id", "left")
            .select("customer_id", "segment", "latest_app_id", "latest_pd",
                    F.coalesce("n_alerts", zero).alias("n_alerts"),
                    F.coalesce("n_score_alerts", zero).alias("n_score_alerts"),
                    F.coalesce("n_velocity_alerts", zero).alias("n_velocity_alerts"),
                    F.coalesce("alerted_amount", F.lit(0).cast(MONEY)).alias("alerted_amount"),
                    "last_alert_ts", "latest_contact_id", "p_pay", "collections_priority"))


def customer_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit, fraud and collections risk of every current customer."""
    holders = current_holders(spark, base_dir)
    apps = applications(spark, base_dir).select("customer_id", "app_id", "applied_ts")
    contacts = contact_summary_of(read_table(spark, base_dir, "collection_turns")).select(
        "contact_id", "customer_id", "started_ts")
    return customer_risk_profile_of(
        holders, apps, elastic_net_scorecard(spark, base_dir),
        fraud_alerts_of(read_table(spark, base_dir, "transfers"), holders),
        contacts, collections_payment_model(spark, base_dir))
