import pytest

from tallyframe.plans import history, predictors
from tests.oracle import assert_same, duck

CASES = [
    ("monthly_history", history.monthly_history, history.MONTHLY_HISTORY_SQL),
    ("entity_features", history.entity_features, history.ENTITY_FEATURES_SQL),
    ("series_features", history.series_features, history.SERIES_FEATURES_SQL),
    ("information_value", predictors.information_value, predictors.INFORMATION_VALUE_SQL),
    ("population_stability", predictors.population_stability, predictors.POPULATION_STABILITY_SQL),
    ("select_features", predictors.select_features, predictors.SELECT_FEATURES_SQL),
    ("score_drift_monthly", predictors.score_drift_monthly, predictors.SCORE_DRIFT_MONTHLY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_features_match_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name,job,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_features_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)


def test_psi_identical_samples_is_zero(spark, sf_small):
    from tallyframe.operators.binning import stability
    apps = history.applications(spark, sf_small)
    got = stability(apps, apps, predictors.FEATURE_EDGES).collect()
    assert all(abs(r.psi) < 1e-12 for r in got)


def test_entity_features_edges_equal_brute_force(spark):
    import datetime as dt
    import math
    import random

    day = dt.timedelta(days=1)
    base = dt.datetime(2022, 1, 1)
    rng = random.Random(4)
    apps = [(i, 1 if i < 30 else 2, base + dt.timedelta(days=rng.randint(0, 900), seconds=rng.randint(0, 86399)))
            for i in range(40)]  # customer 1 holds most applications
    hist = []
    for _, cust, t in apps[:10]:
        # Exactly at the application (never counts) and exactly one window back (counts).
        hist += [(cust, t, "m1", 1.0), (cust, t - 30 * day, "m1", 2.0), (cust, t - 365 * day, "m2", 3.0),
                 (cust, t - 365 * day - dt.timedelta(microseconds=1), "m2", 4.0)]
    for _ in range(600):
        hist.append((rng.choice([1, 1, 2, 3]), base + dt.timedelta(days=rng.randint(-400, 900), seconds=rng.randint(0, 86399)),
                     rng.choice(["m1", "m2"]), rng.choice([rng.uniform(-5, 5), float("nan"), None])))
    hist += hist[:20]  # exact repeats count once
    a_df = spark.createDataFrame(apps, "app_id long, customer_id long, applied_ts timestamp")
    h_df = spark.createDataFrame([(c, t, "bureau", m, v) for c, t, m, v in hist],
                                 "customer_id long, observed_ts timestamp, source string, metric string, value double")
    got = {(r.app_id, r.metric, r.window_days): r for r in history.entity_features_of(a_df, h_df).collect()}
    distinct = set((c, t, m, v if v is None or not math.isnan(v) else "nan") for c, t, m, v in hist)
    usable = [(c, t, m, v) for c, t, m, v in distinct if v is not None and v != "nan"]
    assert len(got) == len(apps) * 2 * 3
    for app_id, cust, t in apps:
        for m in ("m1", "m2"):
            for w in (30, 90, 365):
                inside = [(ts, v) for c, ts, mm, v in usable if c == cust and mm == m and t - w * day <= ts < t]
                r = got[(app_id, m, w)]
                assert r.n_obs == len(inside)
                if inside:
                    assert math.isclose(r.sum_value, sum(v for _, v in inside), abs_tol=1e-9)
                    assert r.max_value == max(v for _, v in inside)
                    assert r.days_since_last == (t - max(ts for ts, _ in inside)) // day
                else:
                    assert r.sum_value is None and r.max_value is None and r.days_since_last is None


def test_history_windows_are_sorted_one_at_a_time(spark, sf_tiny):
    # Each window runs below the union of their results, so that no task holds the rows of both.
    plan = history.entity_features(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Union") < plan.index("Window")


def _few_applications(spark):
    apps = spark.sql("SELECT id AS app_id, id % 7 AS customer_id, timestamp'2022-01-01' + make_dt_interval(id * 9) AS applied_ts FROM range(60)")
    rows = spark.sql("""SELECT id % 9 AS customer_id, timestamp'2021-06-01' + make_dt_interval(id * 2, id % 24) AS observed_ts, 'bureau' AS source,
                        concat('m', id % 3) AS metric, CASE WHEN id % 11 > 0 THEN id / 4D END AS value FROM range(400)""")
    return apps, rows


def test_wide_history_features_equal_the_long_ones(spark):
    apps, rows = _few_applications(spark)
    wide = history.entity_features_of(apps, rows, wide=True)
    plan = wide._jdf.queryExecution().executedPlan().toString()
    # Rows are dealt out by application once after the windows, and then stay in place.
    assert plan[:plan.index("Union")].count("Exchange") == 1
    got = {(r["app_id"], c): r[c] for r in wide.collect() for c in wide.columns[1:]}
    want = {(r["app_id"], f"{r['metric']}_{r['window_days']}_{v}"): r[v]
            for r in history.entity_features_of(apps, rows).collect() for v in history.HISTORY_VALUES}
    assert got == want and len(got) == 60 * 3 * 3 * 5 and any(v for (_, c), v in got.items() if c == "m1_30_n_obs")


def test_history_features_without_history(spark):
    apps, rows = _few_applications(spark)
    assert history.entity_features_of(apps, rows.limit(0)).count() == 0
    assert history.entity_features_of(apps, rows.limit(0), wide=True).columns == ["app_id"]


def test_tasks_of_history_features_follow_the_rows(spark, monkeypatch):
    apps, rows = _few_applications(spark)
    want = sorted(history.entity_features_of(apps, rows, wide=True).collect())
    monkeypatch.setattr(history, "ROWS_PER_TASK", 20, raising=False)
    wide = history.entity_features_of(apps, rows, wide=True)
    # 60 applications and 400 history rows.
    assert wide.rdd.getNumPartitions() == 23 and sorted(wide.collect(), key=lambda r: r.app_id) == want
