"""Validation of the credit score on the development window: KS, AUC and
Gini overall and per product, approval trade-off by cutoff and in-time /
out-of-time back-tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.stats import ratio
from tallyframe.operators.separation import score_counts, separation_from_counts
from tallyframe.plans.credit import OUTCOME_WINDOW_SQL, development_window

ALL = "all"
CUTOFFS = list(range(100, 1000, 100))
SPLIT_DATE = dt.date(2023, 1, 1)


def _with_all(counts: DataFrame, group_col: str, keys: list[str]) -> DataFrame:
    """Add an 'all' group by summing per-score counts over ``group_col``."""
    rolled = counts.groupBy(*keys, "score").agg(F.sum("n_bad").alias("n_bad"),
                                                F.sum("n_good").alias("n_good"))
    rolled = rolled.withColumn(group_col, F.lit(ALL))
    return counts.unionByName(rolled)


def separation_by_product(window: DataFrame, score: str = "score_old") -> DataFrame:
    counts = score_counts(window.withColumn("group_name", F.col("product")),
                          ["group_name"], score, "bad")
    return separation_from_counts(_with_all(counts, "group_name", []), ["group_name"])


def ks_statistic_of(window: DataFrame, score: str = "score_old") -> DataFrame:
    return separation_by_product(window, score).select("group_name", "n", "n_bad", "ks")


def ks_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS of score_old between bad and good loans, overall and per product."""
    return ks_statistic_of(development_window(spark, base_dir))


def auc_gini_of(window: DataFrame, score: str = "score_old") -> DataFrame:
    return separation_by_product(window, score).select(
        "group_name", "n", "n_bad", "auc", (F.col("auc") * 2 - 1).alias("gini"))


def auc_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC and Gini of score_old, overall and per product."""
    return auc_gini_of(development_window(spark, base_dir))


def approval_tradeoff_of(window: DataFrame, score: str = "score_old",
                         cutoffs: list[int] = CUTOFFS) -> DataFrame:
    s, bad = F.col(score), F.col("bad") == 1
    sums = window.agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(bad).alias("_bad"),
        *[F.count_if(s < c).alias(f"a{c}") for c in cutoffs],
        *[F.count_if((s < c) & bad).alias(f"b{c}") for c in cutoffs])
    cells = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.col(f"a{c}").alias("approved"),
                               F.col(f"b{c}").alias("_abad")) for c in cutoffs])
    per_cut = sums.select("_n", "_bad", F.inline(cells))
    return per_cut.select(
        F.col("cutoff").cast("int"), "approved",
        ratio(F.col("approved"), F.col("_n")).alias("approval_rate"),
        ratio(F.col("_abad"), F.col("approved")).alias("bad_rate"),
        (F.col("_bad") - F.col("_abad")).alias("bads_avoided"))


def approval_tradeoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval and bad rate when approving below each score cutoff."""
    return approval_tradeoff_of(development_window(spark, base_dir))


def cohort_backtest_of(window: DataFrame, split_date: dt.date = SPLIT_DATE,
                       score: str = "score_old") -> DataFrame:
    period = F.when(F.col("app_date") < F.lit(split_date), "in_time").otherwise("out_of_time")
    counts = score_counts(window.withColumn("period", period), ["period", "product"], score, "bad")
    sep = separation_from_counts(_with_all(counts, "product", ["period"]), ["period", "product"])
    return sep.select("period", "product", "n", "n_bad",
                      ratio(F.col("n_bad"), F.col("n")).alias("bad_rate"), "ks", "auc")


def cohort_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, bad rate, KS and AUC per period (split at 2023-01-01) and product."""
    return cohort_backtest_of(development_window(spark, base_dir))


def separation_sql(source: str, group_expr: str, group_name: str, score: str = "score_old",
                   label: str = "bad", extra_group: str = "") -> str:
    """Reference SQL for n, n_bad, ks and auc per group over ``source``."""
    g = f"{extra_group}, " if extra_group else ""
    part = f"PARTITION BY {g}{group_name}"
    return f"""SELECT * FROM (
WITH c AS (
  SELECT {g}{group_expr} AS {group_name}, {score} AS score,
         count(*) FILTER (WHERE {label} = 1) AS b, count(*) FILTER (WHERE {label} <> 1) AS gd
  FROM {source} WHERE {score} IS NOT NULL AND {label} IS NOT NULL GROUP BY ALL),
s AS (
  SELECT *, sum(b) OVER ({part} ORDER BY score) AS cb, sum(gd) OVER ({part} ORDER BY score) AS cg,
         sum(b) OVER ({part}) AS tb, sum(gd) OVER ({part}) AS tg FROM c)
SELECT {g}{group_name}, (max(tb) + max(tg))::BIGINT AS n, max(tb)::BIGINT AS n_bad,
       CASE WHEN max(tb) > 0 AND max(tg) > 0 THEN max(abs(cb / tb - cg / tg)) END AS ks,
       CASE WHEN max(tb) > 0 AND max(tg) > 0 THEN sum(b * (cg - gd + 0.5 * gd)) / (max(tb) * max(tg)) END AS auc
FROM s GROUP BY ALL)
"""


_WINDOW = f"({OUTCOME_WINDOW_SQL})"
_BY_PRODUCT = (f"({separation_sql(_WINDOW, 'product', 'group_name')} UNION ALL "
               f"{separation_sql(_WINDOW, chr(39) + ALL + chr(39), 'group_name')})")

KS_STATISTIC_SQL = f"SELECT group_name, n, n_bad, ks FROM {_BY_PRODUCT}"
AUC_GINI_SQL = f"SELECT group_name, n, n_bad, auc, 2 * auc - 1 AS gini FROM {_BY_PRODUCT}"

APPROVAL_TRADEOFF_SQL = f"""
SELECT c.cutoff::INTEGER AS cutoff, count(*) FILTER (WHERE w.score_old < c.cutoff) AS approved,
       count(*) FILTER (WHERE w.score_old < c.cutoff) / count(*) AS approval_rate,
       CASE WHEN count(*) FILTER (WHERE w.score_old < c.cutoff) > 0 THEN
         count(*) FILTER (WHERE w.score_old < c.cutoff AND w.bad = 1)
         / count(*) FILTER (WHERE w.score_old < c.cutoff) END AS bad_rate,
       count(*) FILTER (WHERE w.score_old >= c.cutoff AND w.bad = 1) AS bads_avoided
FROM {_WINDOW} w, (SELECT unnest(range(100, 1000, 100)) AS cutoff) c
GROUP BY c.cutoff
"""

_PERIOD = f"CASE WHEN app_date < DATE '{SPLIT_DATE}' THEN 'in_time' ELSE 'out_of_time' END"
_WITH_PERIOD = f"(SELECT *, {_PERIOD} AS period FROM {_WINDOW})"
COHORT_BACKTEST_SQL = f"""
SELECT period, product, n, n_bad, n_bad / n AS bad_rate, ks, auc FROM (
  {separation_sql(_WITH_PERIOD, 'product', 'product', extra_group='period')}
  UNION ALL
  {separation_sql(_WITH_PERIOD, chr(39) + ALL + chr(39), 'product', extra_group='period')})
"""
