"""Exact KS and ROC AUC of a score against a binary label, per group.

Rows are first counted per (group, distinct score), a map-side-combined
aggregate. Cumulative counts in score order then come from
:func:`running_totals`, which scans each group in score chunks, so neither
the number of rows nor a dominant group lands in one task.

Label 1 is the bad class and a higher score means more risk. Equal scores
move together: KS compares the two distribution functions only after all
rows of a score value, and AUC counts a bad-good tie as one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordered import running_totals


def score_counts(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    """Bad and good counts per group and distinct non-null score."""
    scored = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return scored.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("n_bad"),
        F.count_if(F.col(label) != 1).alias("n_good"))


def separation_from_counts(counts: DataFrame, group_cols: Sequence[str],
                           chunk: Column | None = None) -> DataFrame:
    """n, n_bad, ks and auc per group from per-score bad/good counts.

    ``chunk`` groups score values into scan chunks (default: the integer
    part of score / 64, which suits integer scores; pass a finer one such
    as ``floor(score * 1024)`` for probabilities).
    """
    groups = list(group_cols)
    if chunk is None:
        chunk = F.floor(F.col("score") / 64)
    cum = running_totals(counts, groups, "score", ["n_bad", "n_good"], chunk)
    totals = counts.groupBy(*groups).agg(F.sum("n_bad").alias("_b"), F.sum("n_good").alias("_g"))
    joined = cum.join(totals, groups)
    B = F.col("_b").cast("double")
    G = F.col("_g").cast("double")
    gap = F.abs(F.col("cum_n_bad") / B - F.col("cum_n_good") / G)
    below = F.col("cum_n_good") - F.col("n_good")
    pairs = F.col("n_bad") * (below + F.col("n_good") * F.lit(0.5))
    out = joined.groupBy(*groups).agg(
        F.first("_b").alias("n_bad"), F.first("_g").alias("_g"),
        F.max(F.when((B > 0) & (G > 0), gap)).alias("ks"),
        F.sum(pairs).alias("_pairs"))
    both = (F.col("n_bad") > 0) & (F.col("_g") > 0)
    auc = F.when(both, F.col("_pairs") / (F.col("n_bad") * F.col("_g")))
    return out.select(*groups, (F.col("n_bad") + F.col("_g")).cast("bigint").alias("n"),
                      F.col("n_bad").cast("bigint").alias("n_bad"),
                      F.when(both, F.col("ks")).alias("ks"), auc.alias("auc"))


def separation(df: DataFrame, group_cols: Sequence[str], score: str, label: str,
               chunk: Column | None = None) -> DataFrame:
    return separation_from_counts(score_counts(df, group_cols, score, label), group_cols, chunk)
