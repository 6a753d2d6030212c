import pytest

from tallyframe.operators.separation import separation
from tallyframe.plans import validation
from tests.oracle import assert_same, duck

CASES = [
    ("ks_statistic", validation.ks_statistic, validation.KS_STATISTIC_SQL),
    ("auc_gini", validation.auc_gini, validation.AUC_GINI_SQL),
    ("approval_tradeoff", validation.approval_tradeoff, validation.APPROVAL_TRADEOFF_SQL),
    ("cohort_backtest", validation.cohort_backtest, validation.COHORT_BACKTEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_validation_matches_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)


def _sep(spark, rows):
    df = spark.createDataFrame(rows, "g string, s double, y int")
    return separation(df, ["g"], "s", "y").collect()[0]


def test_hand_cases(spark):
    r = _sep(spark, [("a", 1.0, 0), ("a", 2.0, 1), ("a", 3.0, 0), ("a", 4.0, 1)])
    assert r.ks == pytest.approx(0.5) and r.auc == pytest.approx(0.75)
    r = _sep(spark, [("a", 5.0, 0), ("a", 5.0, 1), ("a", 5.0, 0), ("a", 5.0, 1)])
    assert r.ks == pytest.approx(0.0) and r.auc == pytest.approx(0.5)
    r = _sep(spark, [("a", 1.0, 1), ("a", 2.0, 1)])
    assert r.ks is None and r.auc is None and r.n == 2


def test_brute_force_auc(spark):
    import random
    rng = random.Random(3)
    rows = [("a", float(rng.randint(0, 300)), rng.randint(0, 1)) for _ in range(400)]
    bads = [s for _, s, y in rows if y == 1]
    goods = [s for _, s, y in rows if y == 0]
    want = sum((b > g) + 0.5 * (b == g) for b in bads for g in goods) / (len(bads) * len(goods))
    assert _sep(spark, rows).auc == pytest.approx(want)
