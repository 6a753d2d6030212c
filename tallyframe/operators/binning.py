"""Fixed-edge binning of several features in one pass, weight of evidence,
information value and population stability.

Bins are [low, high) with open ends: values below the first edge fall in a
bin with a null low end, values at or above the last edge in a bin with a
null high end. Null and NaN values form a separate null bin. Features are
unpivoted once and aggregated together, never one job per feature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Added to both counts of every observed bin before taking shares.
SMOOTHING = 0.5


def binned_long(df: DataFrame, edges: Mapping[str, Sequence[float]],
                keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``edges``' features into rows of (feature, bin_low, bin_high, is_null)."""
    items = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"),
                 F.array(*[F.lit(float(e)) for e in sorted(bounds)]).alias("edges"))
        for name, bounds in edges.items()])
    long = df.select(*keep, F.inline(items))
    is_null = F.col("value").isNull() | F.isnan("value")
    low = F.array_max(F.filter("edges", lambda e: e <= F.col("value")))
    high = F.array_min(F.filter("edges", lambda e: e > F.col("value")))
    return long.select(*keep, "feature",
                       F.when(~is_null, low).alias("bin_low"),
                       F.when(~is_null, high).alias("bin_high"),
                       is_null.alias("is_null"))


def woe_iv(df: DataFrame, edges: Mapping[str, Sequence[float]], label: str) -> DataFrame:
    """Weight of evidence per observed bin and information value per feature."""
    long = binned_long(df, edges, keep=[label])
    counts = long.groupBy("feature", "bin_low", "bin_high", "is_null").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_bad"),
        F.count_if(F.col(label) == 0).alias("n_good"))
    per_feature = Window.partitionBy("feature")
    good = F.col("n_good") + SMOOTHING
    bad = F.col("n_bad") + SMOOTHING
    good_share = good / F.sum(good).over(per_feature)
    bad_share = bad / F.sum(bad).over(per_feature)
    shares = counts.select("*", good_share.alias("_gs"), bad_share.alias("_bs"))
    woe = F.ln(F.col("_gs") / F.col("_bs"))
    parts = shares.select("feature", "bin_low", "bin_high", "is_null", "n", "n_bad",
                          woe.alias("woe"), ((F.col("_gs") - F.col("_bs")) * woe).alias("iv_part"))
    return parts.withColumn("iv", F.sum("iv_part").over(per_feature))


def stability(base: DataFrame, current: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Population stability index per feature on fixed bins (null bin included)."""
    tagged = (base.select(*edges.keys(), F.lit(True).alias("_base"))
              .unionByName(current.select(*edges.keys(), F.lit(False).alias("_base"))))
    long = binned_long(tagged, edges, keep=["_base"])
    counts = long.groupBy("feature", "bin_low", "is_null").agg(
        F.count_if(F.col("_base")).alias("n_base"), F.count_if(~F.col("_base")).alias("n_current"))
    return psi_from_counts(counts, ["feature"])


def psi_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """psi_part per bin and psi per group from n_base / n_current bin counts."""
    per_group = Window.partitionBy(*group_cols)
    b = F.col("n_base") + SMOOTHING
    c = F.col("n_current") + SMOOTHING
    b_share = b / F.sum(b).over(per_group)
    c_share = c / F.sum(c).over(per_group)
    part = (c_share - b_share) * F.ln(c_share / b_share)
    return counts.withColumn("psi_part", part).withColumn("psi", F.sum("psi_part").over(per_group))
