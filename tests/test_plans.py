"""Physical plans of the batch jobs: no Cartesian product, no nested-loop
join and no Python UDF in the hot path."""

import pytest

from tallyframe.plans import (credit, fraud,
                               transfers)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_scans_prune_columns(spark, sf_tiny):
    plan = credit.outcome_window(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<app_id:bigint,snapshot_month:date,mob:int,days_past_due:int" in plan
    assert "decision_ts" not in plan


def test_alert_plan_has_no_pairs_or_python(spark, sf_tiny):
    from tallyframe.plans.customers import current_holders
    from tallyframe.sources.tables import read_table
    alerts = fraud.fraud_alerts_of(read_table(spark, sf_tiny, "transfers"), current_holders(spark, sf_tiny))
    plan = alerts._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word
