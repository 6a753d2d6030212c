import pytest
from pyspark.sql import functions as F

from tallyframe.plans import credit, credit_models


@pytest.fixture(scope="module")
def design(spark, sf_small):
    return credit_models.credit_design(spark, sf_small)


def _auc(spark, scores, sf_small):
    window = credit.development_window(spark, sf_small).where(
        F.col("app_date") >= F.lit(credit_models.HOLDOUT_FROM))
    joined = scores.join(window.select("app_id", F.col("bad").alias("label")), "app_id")
    return credit_models.held_out_auc(joined)


def test_elastic_net_scores_every_application(spark, sf_small):
    scores = credit_models.elastic_net_scorecard(spark, sf_small)
    apps = credit.applications(spark, sf_small)
    assert scores.count() == apps.count()
    assert scores.where((F.col("pd") < 0) | (F.col("pd") > 1) | F.col("pd").isNull()).count() == 0
    assert _auc(spark, scores, sf_small) > 0.6


def test_boosted_trees_repeatable(spark, data_root):
    # The held-out window of the smallest table sets holds a handful of bad
    # loans, so the discrimination bar is checked on the sf0.1 tables.
    base = f"{data_root}/sf0.1"
    first = credit_models.boosted_trees(spark, base)
    assert _auc(spark, first, base) > 0.6
    second = credit_models.boosted_trees(spark, base)
    a = {r.app_id: r.pd for r in first.collect()}
    b = {r.app_id: r.pd for r in second.collect()}
    assert a == b


def test_folds_disjoint_and_cover(spark, design):
    frame, numeric = design
    cv = credit_models.cross_validate_of(frame, numeric).collect()
    assert sorted(r.fold for r in cv) == list(range(5))
    assert sum(r.n for r in cv) == credit_models.development_rows(frame).count()
    folds = credit_models.development_rows(frame).select(
        "customer_id", credit_models.fold_of(F.col("customer_id")).alias("f")).distinct()
    assert folds.groupBy("customer_id").count().where("count > 1").count() == 0


def test_rolling_retrain_uses_mature_outcomes(spark, design):
    frame, numeric = design
    out = credit_models.rolling_retrain_of(frame, numeric).collect()
    assert len(out) == 12
    dev = credit_models.development_rows(frame)
    for r in out:
        n = dev.where(F.add_months("app_month", 13) <= F.lit(r.month)).count()
        assert r.n_train == n


def test_mlp_scores_thin_file_applicants(spark, data_root):
    base = f"{data_root}/sf0.1"
    scores = credit_models.mlp_classifier(spark, base)
    assert scores.where((F.col("pd") < 0) | (F.col("pd") > 1)).count() == 0
    assert _auc(spark, scores, base) > 0.5


def test_iterations_are_chosen_on_training_rows(spark):
    # Made-up rows: the label follows the first value, so a short run ranks them well.
    from pyspark.ml.functions import array_to_vector
    rows = spark.range(900).select(F.col("id").alias("customer_id"), (F.col("id") % 3 == 0).cast("double").alias("label"),
                                   array_to_vector(F.array((F.col("id") % 3 == 0).cast("double"), F.rand(5))).alias("scaled"))
    assert credit_models.pick_iterations(rows, 2, [1, 30]) == 30
    assert credit_models.pick_iterations(rows.where("label = 0"), 2, [7, 30]) == 7


def test_marginal_gini_ranks_a_planted_feature_first(spark, design):
    frame, _ = design
    planted = frame.withColumns({"planted": F.col("label") + F.pmod(F.xxhash64("app_id"), F.lit(5)) * 0.3,
                                 "noise": F.pmod(F.xxhash64("app_id", F.lit(1)), F.lit(1000))})
    rows = {r.candidate: r for r in credit_models.marginal_gini_of(planted, ["bureau_score", "declared_income", "planted", "noise"]).collect()}
    assert set(rows) == {"planted", "noise", "product", "channel"} and len({r.base_gini for r in rows.values()}) == 1
    assert rows["planted"].gain == max(r.gain for r in rows.values()) > 0.2
    assert all(abs(r.gini_with - r.base_gini - r.gain) < 1e-12 for r in rows.values())


def test_marginal_gini_takes_training_means_once(spark, monkeypatch):
    from tallyframe.plans import modeling
    # Made-up loans: income tells the bad ones, on both sides of the holdout date.
    rows = spark.sql("""SELECT id AS app_id, DATE'2023-01-01' + CAST(id AS int) AS app_date, CAST(id % 3 = 0 AS int) AS label, 600 + id % 7 AS bureau_score,
                        id % 3 + id % 5 / 2D AS declared_income, CASE WHEN id % 4 > 0 THEN id % 11 END AS other, 'a' AS product, 'b' AS channel FROM range(300)""")
    calls, means = [], modeling.fill_values
    for module in (modeling, credit_models):
        monkeypatch.setattr(module, "fill_values", lambda *a: calls.append(a) or means(*a), raising=False)
    found = credit_models.marginal_gini_of(rows, ["bureau_score", "declared_income", "other"]).collect()
    assert {r.candidate for r in found} == {"other", "product", "channel"} and len(calls) == 1


def test_folds_take_their_training_means_from_one_pass(spark, monkeypatch):
    from tallyframe.plans import modeling
    # Made-up loans: income tells the bad ones; one column has gaps and one has no value.
    rows = spark.sql("""SELECT id AS customer_id, CAST(id % 3 = 0 AS int) AS label, id % 3 + id % 5 / 2D AS income, CASE WHEN id % 4 > 0 THEN id % 11 END AS gaps,
                        CAST(NULL AS double) AS none, 'a' AS product, 'b' AS channel FROM range(300)""")
    numeric, calls, means = ["income", "gaps", "none"], [], modeling.fill_values
    folds = rows.withColumn("fold", credit_models.fold_of(F.col("customer_id")))
    for fold, found in modeling.fill_values_by_fold(folds, numeric).items():
        assert found == pytest.approx(means(folds.where(F.col("fold") != fold), numeric))
    monkeypatch.setattr(modeling, "fill_values", lambda *a: calls.append(a) or means(*a))
    assert [r.n for r in credit_models.cross_validate_of(rows, numeric).orderBy("fold").collect()] == [
        r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert not calls


def test_every_history_feature_is_a_model_input(spark, sf_small, design):
    from tallyframe.plans.history import entity_features
    series = entity_features(spark, sf_small).select("metric", "window_days").distinct().count()
    assert len(design[1]) == len(credit_models.BASE_NUMERIC) + series * 5


def test_scorecard_features_ignore_held_out_labels(spark, sf_small, design):
    frame = design[0].join(spark.read.parquet(f"{sf_small}/employers.parquet").select("employer_id", "headcount"), "employer_id", "left")
    held = F.col("app_date") >= F.lit(credit_models.HOLDOUT_FROM)
    changed = frame.withColumn("label", F.when(held, 1 - F.col("label")).otherwise(F.col("label")))
    chosen = credit_models.scorecard_attributes(frame)
    assert chosen and chosen == credit_models.scorecard_attributes(changed)
    report = credit_models.scorecard_development(spark, sf_small).collect()
    assert {r.period for r in report} == {"train", "holdout"} and all(set(chosen) <= set(r.features.split(",")) for r in report)


def test_tuning_ranks_by_mean_ks(spark, design):
    frame, numeric = design
    rows = credit_models.tune_model_of(frame, numeric).collect()
    assert sorted(r.trial for r in rows) == list(range(1, 10))
    best = min(rows, key=lambda r: r.rank)
    assert best.mean_ks == max(r.mean_ks for r in rows)


def test_saved_scorecard_scores_raw_rows(spark, sf_small):
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from tallyframe.plans.credit_models import credit_design, elastic_net_scorecard
    from tallyframe.plans.modeling import model_path
    want = {r.app_id: r.pd for r in elastic_net_scorecard(spark, sf_small).select("app_id", "pd").collect()}
    loaded = PipelineModel.load(model_path(spark, "elastic_net_scorecard"))
    rows = loaded.transform(credit_design(spark, sf_small)[0]).select("app_id", vector_to_array("probability")[1].alias("p"))
    got = dict(rows.where(~F.isnan("p")).collect())
    assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-9 for i in want)
