"""Screening of scorecard predictors: weight of evidence and information
value, population stability between periods, the resulting feature
selection and the monthly drift of the application score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.binning import psi_from_counts, stability, woe_iv
from tallyframe.plans.credit import (CLEAN_APPLICATIONS_SQL, OUTCOME_WINDOW_SQL, applications,
                                     loan_status_current, outcome_window_of)

# Candidate features and their bin edges.
FEATURE_EDGES = {
    "bureau_score": [550, 600, 650, 700, 750],
    "score_old": [100, 200, 300],
    "declared_income": [10000, 20000, 40000, 80000],
    "requested_amount": [10000, 25000, 50000, 100000],
    "term_months": [12, 18, 24, 36],
}
STABILITY_SPLIT = dt.date(2023, 1, 1)
MIN_IV = 0.02
MAX_PSI = 0.25
TOP_K = 3
SCORE_BASE_YEAR = 2021
SCORE_BIN_WIDTH = 100
SCORE_TOP_BIN = 1000


def development_features(apps: DataFrame, status: DataFrame) -> DataFrame:
    return outcome_window_of(apps, status).select("app_id", "bad").join(apps, "app_id")


def information_value_of(dev: DataFrame) -> DataFrame:
    return woe_iv(dev, FEATURE_EDGES, "bad")


def information_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """WoE per bin and IV per candidate feature on the development window."""
    apps = applications(spark, base_dir)
    return information_value_of(development_features(apps, loan_status_current(spark, base_dir)))


def population_stability_of(apps: DataFrame, split: dt.date = STABILITY_SPLIT) -> DataFrame:
    base = apps.where(F.col("app_date") < F.lit(split))
    current = apps.where(F.col("app_date") >= F.lit(split))
    return stability(base, current, FEATURE_EDGES)


def population_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI of applicant attributes, before against from 2023-01-01."""
    return population_stability_of(applications(spark, base_dir))


def select_features_of(iv: DataFrame, psi: DataFrame, min_iv: float = MIN_IV,
                       max_psi: float = MAX_PSI, k: int = TOP_K) -> DataFrame:
    per_iv = iv.groupBy("feature").agg(F.first("iv").alias("iv"))
    per_psi = psi.groupBy("feature").agg(F.first("psi").alias("psi"))
    kept = (per_iv.join(per_psi, "feature", "left")
            .where((F.col("iv") >= min_iv) & F.coalesce(F.col("psi") < max_psi, F.lit(False))))
    # One row per candidate feature: a whole-table window is fine here.
    rank = F.row_number().over(Window.orderBy(F.desc("iv"), "feature"))
    return kept.select("feature", "iv", "psi", rank.cast("int").alias("rank")).where(
        F.col("rank") <= k)


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top predictive (IV >= 0.02) and stable (PSI < 0.25) features."""
    apps = applications(spark, base_dir)
    iv = information_value_of(development_features(apps, loan_status_current(spark, base_dir)))
    return select_features_of(iv, population_stability_of(apps))


def score_bin(score):
    """Lower edge of the score's 100-point bin: 0 to 900, an open bin from
    1000, and null for a missing score (a negative score counts in bin 0)."""
    edge = F.floor(score / SCORE_BIN_WIDTH) * SCORE_BIN_WIDTH
    return F.when(score.isNotNull(),
                  F.least(F.greatest(edge, F.lit(0)), F.lit(SCORE_TOP_BIN)).cast("int"))


def score_drift_monthly_of(apps: DataFrame) -> DataFrame:
    # A missing score is bin -1 here, so joins on the bin match it.
    scored = apps.select("app_month", F.year("app_date").alias("_year"), "score_old",
                         F.coalesce(score_bin(F.col("score_old")), F.lit(-1)).alias("bin"))
    base = (scored.where(F.col("_year") == SCORE_BASE_YEAR)
            .groupBy("bin").agg(F.count(F.lit(1)).alias("n_base")))
    first_month = dt.date(SCORE_BASE_YEAR, 1, 1)
    months = (scored.agg(F.max("app_month").alias("_last"))
              .select(F.explode(F.sequence(F.lit(first_month), F.col("_last"),
                                           F.expr("INTERVAL 1 MONTH"))).alias("app_month")))
    monthly = scored.where(F.col("app_month") >= F.lit(first_month))
    per_month = monthly.groupBy("app_month").agg(F.count(F.lit(1)).alias("n"),
                                                 F.avg("score_old").alias("mean_score"))
    current = monthly.groupBy("app_month", "bin").agg(F.count(F.lit(1)).alias("n_current"))
    # The base bins (at most a dozen by the binning rule) are listed into
    # every month, so the grid needs no join.
    base_bins = [r.bin for r in base.select("bin").collect()]
    grid = months.select("app_month", F.explode(
        F.array(*[F.lit(b).cast("int") for b in base_bins]) if base_bins
        else F.array().cast("array<int>")).alias("bin"))
    counts = (grid.join(current, ["app_month", "bin"], "full")
              .select("app_month", "bin", F.coalesce("n_current", F.lit(0)).alias("n_current")))
    base_counts = base.select("bin", F.col("n_base").alias("_nb"))
    counts = (counts.join(F.broadcast(base_counts), "bin", "left")
              .withColumn("n_base", F.coalesce("_nb", F.lit(0))).drop("_nb"))
    psi = psi_from_counts(counts, ["app_month"]).groupBy("app_month").agg(
        F.first("psi").alias("psi"))
    return (months.join(per_month, "app_month", "left").join(psi, "app_month", "left")
            .select("app_month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "mean_score", "psi"))


def score_drift_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly PSI of score_old against applications of 2021."""
    return score_drift_monthly_of(applications(spark, base_dir))


def _bins_sql(source: str, label_expr: str) -> str:
    parts = []
    for name, edges in FEATURE_EDGES.items():
        arr = "[" + ", ".join(f"{float(e)}" for e in edges) + "]"
        v = f"CAST({name} AS DOUBLE)"
        parts.append(f"""
  SELECT '{name}' AS feature, {label_expr} AS lab,
         CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL ELSE list_max(list_filter({arr}, lambda e: e <= {v})) END AS bin_low,
         CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL ELSE list_min(list_filter({arr}, lambda e: e > {v})) END AS bin_high,
         ({v} IS NULL OR isnan({v})) AS is_null
  FROM {source}""")
    return " UNION ALL ".join(parts)


_DEV_SQL = f"""(SELECT a.*, w.bad FROM ({OUTCOME_WINDOW_SQL}) w JOIN ({CLEAN_APPLICATIONS_SQL}) a USING (app_id))"""

INFORMATION_VALUE_SQL = f"""
WITH b AS ({_bins_sql(_DEV_SQL, 'bad')}),
c AS (SELECT feature, bin_low, bin_high, is_null, count(*) AS n,
             count(*) FILTER (WHERE lab = 1) AS n_bad, count(*) FILTER (WHERE lab = 0) AS n_good
      FROM b GROUP BY ALL),
s AS (SELECT *, (n_good + 0.5) / sum(n_good + 0.5) OVER (PARTITION BY feature) AS gs,
             (n_bad + 0.5) / sum(n_bad + 0.5) OVER (PARTITION BY feature) AS bs FROM c)
SELECT feature, bin_low, bin_high, is_null, n, n_bad, ln(gs / bs) AS woe,
       (gs - bs) * ln(gs / bs) AS iv_part, sum((gs - bs) * ln(gs / bs)) OVER (PARTITION BY feature) AS iv
FROM s
"""

_APPS_PERIOD = f"(SELECT *, app_date < DATE '{STABILITY_SPLIT}' AS is_base FROM ({CLEAN_APPLICATIONS_SQL}))"

POPULATION_STABILITY_SQL = f"""
WITH b AS ({_bins_sql(_APPS_PERIOD, 'is_base')}),
c AS (SELECT feature, bin_low, is_null, count(*) FILTER (WHERE lab) AS n_base,
             count(*) FILTER (WHERE NOT lab) AS n_current FROM b GROUP BY ALL),
s AS (SELECT *, (n_base + 0.5) / sum(n_base + 0.5) OVER (PARTITION BY feature) AS bs,
             (n_current + 0.5) / sum(n_current + 0.5) OVER (PARTITION BY feature) AS cs FROM c)
SELECT feature, bin_low, is_null, n_base, n_current, (cs - bs) * ln(cs / bs) AS psi_part,
       sum((cs - bs) * ln(cs / bs)) OVER (PARTITION BY feature) AS psi
FROM s
"""

SELECT_FEATURES_SQL = f"""
WITH i AS (SELECT DISTINCT feature, iv FROM ({INFORMATION_VALUE_SQL})),
p AS (SELECT DISTINCT feature, psi FROM ({POPULATION_STABILITY_SQL})),
k AS (SELECT i.feature, i.iv, p.psi FROM i LEFT JOIN p USING (feature)
      WHERE i.iv >= {MIN_IV} AND p.psi < {MAX_PSI})
SELECT * FROM (SELECT feature, iv, psi, row_number() OVER (ORDER BY iv DESC, feature)::INTEGER AS rank FROM k)
WHERE rank <= {TOP_K}
"""

SCORE_DRIFT_MONTHLY_SQL = f"""
WITH a AS (SELECT app_month, year(app_date) AS yr, score_old,
                  CASE WHEN score_old IS NOT NULL THEN least(greatest(floor(score_old / 100) * 100, 0), 1000)::INTEGER END AS bin
           FROM ({CLEAN_APPLICATIONS_SQL})),
base AS (SELECT bin, count(*) AS n_base FROM a WHERE yr = {SCORE_BASE_YEAR} GROUP BY bin),
months AS (SELECT unnest(range(DATE '{SCORE_BASE_YEAR}-01-01', (SELECT max(app_month) FROM a) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS app_month),
cur AS (SELECT app_month, bin, count(*) AS n_current FROM a WHERE app_month >= DATE '{SCORE_BASE_YEAR}-01-01' GROUP BY ALL),
grid AS (SELECT m.app_month, b.bin FROM months m, base b UNION SELECT app_month, bin FROM cur),
c AS (SELECT g.app_month, g.bin, coalesce(b.n_base, 0) AS n_base, coalesce(c.n_current, 0) AS n_current
      FROM grid g LEFT JOIN base b ON b.bin IS NOT DISTINCT FROM g.bin
      LEFT JOIN cur c ON c.app_month = g.app_month AND c.bin IS NOT DISTINCT FROM g.bin),
s AS (SELECT *, (n_base + 0.5) / sum(n_base + 0.5) OVER (PARTITION BY app_month) AS bs,
             (n_current + 0.5) / sum(n_current + 0.5) OVER (PARTITION BY app_month) AS cs FROM c),
p AS (SELECT app_month, sum((cs - bs) * ln(cs / bs)) AS psi FROM s GROUP BY app_month),
st AS (SELECT app_month, count(*) AS n, avg(score_old) AS mean_score FROM a GROUP BY app_month)
SELECT m.app_month, coalesce(st.n, 0) AS n, st.mean_score, p.psi
FROM months m LEFT JOIN st USING (app_month) LEFT JOIN p USING (app_month)
"""
