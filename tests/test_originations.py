import pytest

from tallyframe.plans import credit_models, originations
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roll_rates_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(originations.roll_rates(spark, base), duck(base), originations.ROLL_RATES_SQL)


def test_decisions_use_the_saved_scorecard(spark, sf_small, monkeypatch):
    scores = {r.app_id: r.pd for r in credit_models.elastic_net_scorecard(spark, sf_small).collect()}
    monkeypatch.setattr(originations, "elastic_net_scorecard", None)  # the saved model must do
    rows = originations.credit_decisions(spark, sf_small).toPandas()
    assert len(rows) > 100 and rows["app_id"].is_unique and all(abs(scores[a] - p) < 1e-9 for a, p in zip(rows["app_id"], rows["pd"]))
    assert rows["approve"].sum() == rows["old_approved"].sum() and (rows["swap"] == "in").sum() == (rows["swap"] == "out").sum() > 0
    best = rows.sort_values(["pd", "app_id"])["approve"].tolist()
    assert best == sorted(best, reverse=True)
