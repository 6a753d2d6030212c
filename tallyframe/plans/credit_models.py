"""Credit risk models: penalised logistic scorecard, boosted trees, a
neural model for thin-file applicants, grouped cross-validation, a
settings search, marginal Gini of candidate features, monthly rolling
retraining and the end-to-end scorecard build.

Training rows are development-window loans applied before 2023-06-01;
later development-window loans are held out.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.binning import stability, woe_iv
from tallyframe.operators.separation import separation
from tallyframe.plans.credit import (applications, loan_status_current, no_hit_population_of,
                                     outcome_window_of)
from tallyframe.plans.history import entity_features_of
from tallyframe.plans.modeling import (SEED, fill_values, fill_values_by_fold, fit_classifier, fit_features,
                                       positive_probability, save_model)
from tallyframe.plans.predictors import FEATURE_EDGES, STABILITY_SPLIT, select_features_of
from tallyframe.session import cut_lineage
from tallyframe.sources.sinks import publish
from tallyframe.sources.tables import read_table

HOLDOUT_FROM = dt.date(2023, 6, 1)
BASE_NUMERIC = ["bureau_score", "declared_income", "requested_amount", "term_months", "bureau_missing"]
CATEGORICAL = ["product", "channel"]
N_FOLDS = 5


def probability_chunk():
    """Scan chunks for probabilities: 1,024 equal-width score slices."""
    return F.floor(F.col("score") * 1024)


def credit_design(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """One row per application with label (development window only) and
    features: application attributes plus every history feature of each
    metric and look-back window. Returns the frame and its numeric columns.

    The frame is checkpointed, because every fit and score reads it again.
    """
    apps = cut_lineage(applications(spark, base_dir))
    status = loan_status_current(spark, base_dir)
    labels = outcome_window_of(apps, status).select("app_id", F.col("bad").alias("label"))
    wide = entity_features_of(apps, read_table(spark, base_dir, "credit_history"), wide=True)
    history_cols = [c for c in wide.columns if c != "app_id"]
    design = (apps.select("app_id", "customer_id", "app_date", "app_month", "product", "channel",
                          "employer_id", "bureau_score", "score_old", "declared_income",
                          F.col("requested_amount").cast("double").alias("requested_amount"),
                          "term_months", F.col("bureau_score").isNull().cast("double").alias("bureau_missing"))
              .join(labels, "app_id", "left").join(wide, "app_id", "left"))
    return cut_lineage(design), [*BASE_NUMERIC, *history_cols]


def development_rows(design: DataFrame) -> DataFrame:
    return design.where(F.col("label").isNotNull())


def split(design: DataFrame, holdout_from: dt.date = HOLDOUT_FROM) -> tuple[DataFrame, DataFrame]:
    dev = development_rows(design)
    return (dev.where(F.col("app_date") < F.lit(holdout_from)),
            dev.where(F.col("app_date") >= F.lit(holdout_from)))


def elastic_net(reg: float = 0.01, l1_mix: float = 0.5, weight_col: str | None = None):
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=l1_mix, maxIter=100, standardization=True)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr


def held_out_auc(scored: DataFrame, score: str = "pd", label: str = "label") -> float | None:
    row = separation(scored.withColumn("_whole", F.lit(1)), ["_whole"], score, label,
                     chunk=probability_chunk()).first()
    return None if row is None else row["auc"]


def coefficient_table(spark: SparkSession, model, sample: DataFrame) -> DataFrame:
    """Intercept and one coefficient per assembled feature slot."""
    from tallyframe.plans.modeling import vector_names
    lr = model.stages[-1]
    names = vector_names(model.transform(sample.limit(1)), "features")
    coefs = [float(c) for c in lr.coefficients.toArray()]
    rows = [("intercept", float(lr.intercept))] + list(zip(names, coefs))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def elastic_net_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalised logistic (L1 + L2) default model fitted on the development
    window before 2023-06-01; every application gets a probability of default.
    Saves the model and its coefficient table."""
    design, numeric = credit_design(spark, base_dir)
    train, _ = split(design)
    model = fit_classifier(train, numeric, CATEGORICAL, elastic_net())
    save_model(spark, model, "elastic_net_scorecard")
    publish(coefficient_table(spark, model, train), "elastic_net_coefficients")
    return positive_probability(model, design, ["app_id"])


def boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees (depth 4, rate 0.1, 100 trees, 80% row
    sampling, square root of the features sampled per split node, at least
    20 rows per leaf) standing in for XGBoost. Spark samples features per
    node, not per tree. Fixed seed, so reruns give the same scores."""
    design, numeric = credit_design(spark, base_dir)
    train, _ = split(design)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, stepSize=0.1,
                        maxIter=100, subsamplingRate=0.8, featureSubsetStrategy="sqrt",
                        minInstancesPerNode=20, seed=SEED)
    model = fit_classifier(train, numeric, CATEGORICAL, gbt)
    save_model(spark, model, "boosted_trees")
    return positive_probability(model, design, ["app_id"])


MLP_LAYERS = [128, 64, 32]
# MLlib's perceptron has no weight decay or dropout; a short L-BFGS run is
# its regularisation. Run to convergence, the network can memorise the
# repeated bad rows of the small thin-file population. How long it runs is
# settled by cross-validation on the training rows.
MLP_ITERATIONS = [5, 10, 20, 40]


def _perceptron(width: int, iterations: int):
    return MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=[width, *MLP_LAYERS, 2],
                                          maxIter=iterations, seed=SEED)


def pick_iterations(scaled: DataFrame, width: int, choices: list[int] = MLP_ITERATIONS, folds: int = 3) -> int:
    """The number of iterations with the highest AUC over customer-grouped
    folds of the training rows; the lowest of equal ones, and without both
    classes in every fold."""
    rows = cut_lineage(scaled.select("label", "scaled", F.pmod(F.xxhash64("customer_id"), F.lit(folds)).alias("fold")))

    def auc(iterations):
        parts = []
        for fold in range(folds):
            train = balance_classes(rows.where(F.col("fold") != fold))
            if train.select("label").distinct().count() < 2:
                return 0.0
            model = _perceptron(width, iterations).fit(train)
            parts.append(positive_probability(model, rows.where(F.col("fold") == fold), ["label"]))
        return held_out_auc(reduce(DataFrame.unionByName, parts)) or 0.0

    with ThreadPoolExecutor(max_workers=4) as pool:
        found = list(pool.map(auc, choices))
    return choices[found.index(max(found))]


def mlp_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed-forward network (hidden layers 128, 64, 32; sigmoid units and
    cross-entropy as MLlib provides) for applicants without history,
    trained on thin-file development rows with features scaled on the
    training rows only, stopped early (:func:`pick_iterations`) in place of
    weight decay. ReLU, dropout and focal loss are not available in
    MLlib."""
    design, numeric = credit_design(spark, base_dir)
    apps = applications(spark, base_dir)
    thin = no_hit_population_of(apps, read_table(spark, base_dir, "credit_history")).select("app_id")
    numeric = [c for c in numeric if c not in ("bureau_score", "bureau_missing")]
    # Stored, since every fit and the scores would search the history for these applicants again.
    rows = cut_lineage(design.join(thin, "app_id", "left_semi"))
    train, _ = split(rows)
    features, width = fit_features(train, numeric, CATEGORICAL)
    encoded = features.transform(train)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True,
                            withStd=True).fit(encoded)
    scaled = cut_lineage(scaler.transform(encoded).select("customer_id", "label", "scaled"))
    mlp = _perceptron(width, pick_iterations(scaled, width)).fit(balance_classes(scaled))
    model = PipelineModel(stages=[*features.stages, scaler, mlp])
    save_model(spark, model, "mlp_classifier")
    return positive_probability(model, rows, ["app_id"])


def balance_classes(train: DataFrame, label: str = "label") -> DataFrame:
    """Repeat bad rows about n_good / n_bad times; MLlib's network takes no
    class weights. Only the two class counts reach the driver."""
    counts = train.agg(F.count_if(F.col(label) == 1).alias("b"),
                       F.count_if(F.col(label) == 0).alias("g")).first()
    if not counts["b"]:
        return train
    copies = max(1, round(counts["g"] / counts["b"]))
    reps = F.when(F.col(label) == 1, F.lit(copies)).otherwise(F.lit(1))
    return train.withColumn("_copy", F.explode(F.sequence(F.lit(1), reps))).drop("_copy")


def fold_of(customer) -> F.Column:
    """Repeatable fold 0-4 from the customer id, so a customer's
    applications share one fold."""
    return F.pmod(F.xxhash64(customer), F.lit(N_FOLDS)).cast("int")


def _fold_scores(design, numeric, estimators: dict[str, object]) -> DataFrame:
    """Held-out scores of every estimator on every fold: (trial, fold, pd, label)."""
    # Stored without the other applications, which every fold would read again.
    dev = cut_lineage(development_rows(design).select("label", *numeric, *CATEGORICAL, fold_of(F.col("customer_id")).alias("fold")))
    fills = fill_values_by_fold(dev, numeric)

    def encode(fold):
        """Training and held-out rows, encoded as the fold's training rows say, once for all estimators."""
        features, _ = fit_features(dev.where(F.col("fold") != fold), numeric, CATEGORICAL, fills.get(fold))
        rows = cut_lineage(features.transform(dev).select("fold", "label", "features"))
        return rows.where(F.col("fold") != fold).persist(), rows.where(F.col("fold") == fold)

    def run(train, held, name, estimator):
        return positive_probability(estimator.fit(train), held, ["fold", "label"]).withColumn("trial", F.lit(name))

    # Fits are independent Spark jobs; submitting a few at once keeps executors busy.
    # They go fold by fold, so that the training rows of one or two folds are held at a time.
    parts = []
    with ThreadPoolExecutor(max_workers=4) as pool:
        encoded = list(pool.map(encode, range(N_FOLDS)))
        fits = [[pool.submit(run, *rows, *item) for item in estimators.items()] for rows in encoded]
        for (train, _), of_fold in zip(encoded, fits):
            parts += [fit.result() for fit in of_fold]
            train.unpersist()
    return reduce(DataFrame.unionByName, parts)


def cross_validate_of(design: DataFrame, numeric: list[str], estimator=None) -> DataFrame:
    scores = _fold_scores(design, numeric, {"model": estimator or elastic_net()})
    sep = separation(scores, ["fold"], "pd", "label", chunk=probability_chunk())
    return sep.select(F.col("fold").cast("int"), "n", "n_bad", "ks", "auc")


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS and AUC of the elastic-net model per customer-grouped fold."""
    design, numeric = credit_design(spark, base_dir)
    return cross_validate_of(design, numeric)


TUNE_REGS = [0.001, 0.01, 0.1]
TUNE_L1 = [0.0, 0.5, 1.0]


def tune_model_of(design: DataFrame, numeric: list[str]) -> DataFrame:
    trials = [(i + 1, reg, l1) for i, (reg, l1) in
              enumerate((r, m) for r in TUNE_REGS for m in TUNE_L1)]
    estimators = {str(t): elastic_net(reg, l1) for t, reg, l1 in trials}
    scores = _fold_scores(design, numeric, estimators)
    sep = separation(scores, ["trial", "fold"], "pd", "label", chunk=probability_chunk())
    per = sep.groupBy("trial").agg(F.avg("ks").alias("mean_ks"), F.avg("auc").alias("mean_auc"))
    grid = design.sparkSession.createDataFrame(
        [(str(t), t, reg, l1) for t, reg, l1 in trials], "trial string, t int, reg double, l1_mix double")
    # Nine trials: a whole-table window is fine.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("mean_ks"), "t"))
    return grid.join(per, "trial").select(F.col("t").alias("trial"), "reg", "l1_mix", "mean_ks",
                                          "mean_auc", rank.cast("int").alias("rank"))


def tune_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine elastic-net settings ranked by mean held-out KS over the folds."""
    design, numeric = credit_design(spark, base_dir)
    return tune_model_of(design, numeric)


MARGINAL_BASE = ["bureau_score", "declared_income"]


def marginal_gini_of(design: DataFrame, numeric: list[str]) -> DataFrame:
    train, held = split(design)
    spark = design.sparkSession
    fills = fill_values(train, list(dict.fromkeys([*MARGINAL_BASE, *numeric])))

    def gini(num, cat):
        model = fit_classifier(train, num, cat, elastic_net(), fills=fills)
        auc = held_out_auc(positive_probability(model, held, ["label"]))
        return None if auc is None else 2 * auc - 1

    base = gini(MARGINAL_BASE, [])
    candidates = [c for c in numeric if c not in MARGINAL_BASE] + CATEGORICAL

    def with_candidate(c):
        if c in CATEGORICAL:
            return c, gini(MARGINAL_BASE, [c])
        return c, gini([*MARGINAL_BASE, c], [])

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(with_candidate, candidates))
    out = [(c, base, g, None if g is None or base is None else g - base) for c, g in rows]
    return spark.createDataFrame(out, "candidate string, base_gini double, gini_with double, gain double")


def marginal_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out Gini each candidate feature adds to the bureau-and-income model."""
    design, numeric = credit_design(spark, base_dir)
    return marginal_gini_of(design, numeric)


RETRAIN_MONTHS = [dt.date(2023, m, 1) for m in range(1, 13)]


def rolling_retrain_of(design: DataFrame, numeric: list[str]) -> DataFrame:
    """Per month M: fit on development rows whose 12-month outcome was known
    by M (app_month + 13 months <= M), evaluate on rows of month M."""
    dev = development_rows(design)
    spark = design.sparkSession

    def run(month):
        train = dev.where(F.add_months("app_month", 13) <= F.lit(month))
        evaluate = dev.where(F.col("app_month") == F.lit(month))
        model = fit_classifier(train, numeric, CATEGORICAL, elastic_net())
        save_model(spark, model, f"rolling_retrain/{month.isoformat()}")
        scored = positive_probability(model, evaluate, ["label"]).withColumn("month", F.lit(month))
        return scored, train.count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(run, RETRAIN_MONTHS))
    scored = results[0][0]
    for part, _ in results[1:]:
        scored = scored.unionByName(part)
    n_train = spark.createDataFrame([(m, n) for m, (_, n) in zip(RETRAIN_MONTHS, results)],
                                    "month date, n_train bigint")
    sep = separation(scored, ["month"], "pd", "label", chunk=probability_chunk())
    return n_train.join(sep, "month", "left").select(
        "month", "n_train", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_eval"),
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad_eval"), "auc", "ks")


def rolling_retrain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retraining on mature outcomes, evaluated on each month of 2023."""
    design, numeric = credit_design(spark, base_dir)
    return rolling_retrain_of(design, numeric)


HEADCOUNT_EDGES = {"headcount": [50, 250, 1000, 5000]}
EMPLOYER_CATEGORIES = ["sector", "size_band"]


def scorecard_attributes(design: DataFrame) -> list[str]:
    """Application and employer attributes that predict default on the
    training rows and are stable over time, best first. Labels of held-out
    rows have no part in the choice."""
    edges = FEATURE_EDGES | HEADCOUNT_EDGES
    train, _ = split(design)
    before = F.col("app_date") < F.lit(STABILITY_SPLIT)
    kept = select_features_of(woe_iv(train, edges, "label"), stability(design.where(before), design.where(~before), edges))
    return [r.feature for r in kept.orderBy("rank").collect()]


def scorecard_development(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end scorecard build: development population, point-in-time
    features, screening of the application and employer attributes,
    elastic-net fit on the kept attributes plus history features, saved model
    and a validation report (volume, bad rate, KS, AUC and Gini on the
    training and held-out rows, overall and per product)."""
    design, numeric = credit_design(spark, base_dir)
    employers = read_table(spark, base_dir, "employers").select("employer_id", "headcount", *EMPLOYER_CATEGORIES)
    design = cut_lineage(design.join(employers, "employer_id", "left"))
    features = [*scorecard_attributes(design), "bureau_missing", *[c for c in numeric if c not in BASE_NUMERIC]]
    train, _ = split(design)
    model = fit_classifier(train, features, [*CATEGORICAL, *EMPLOYER_CATEGORIES], elastic_net())
    save_model(spark, model, "scorecard")
    scored = positive_probability(model, development_rows(design), ["product", "label", "app_date"])
    period = F.when(F.col("app_date") < F.lit(HOLDOUT_FROM), "train").otherwise("holdout")
    scored = scored.withColumn("period", period)
    per_product = separation(scored, ["period", "product"], "pd", "label", chunk=probability_chunk())
    overall = separation(scored.withColumn("product", F.lit("all")), ["period", "product"], "pd",
                         "label", chunk=probability_chunk())
    report = per_product.unionByName(overall)
    return report.select("period", "product", "n", "n_bad",
                         F.try_divide(F.col("n_bad").cast("double"), F.col("n").cast("double")).alias("bad_rate"),
                         "ks", "auc", (F.col("auc") * 2 - 1).alias("gini"),
                         F.lit(",".join(features)).alias("features"))
