"""Reason codes of a linear risk model: each application's features ranked
by their contribution beta * (x - mean x)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.credit import CLEAN_APPLICATIONS_SQL, applications

# Coefficients of the reference linear model, per feature.
REASON_COEFFICIENTS = {
    "bureau_score": -0.01,
    "declared_income": -0.00002,
    "term_months": 0.02,
    "requested_amount": 0.000005,
}
TOP_REASONS = 3


def explain_scores_of(apps: DataFrame, coefficients: dict[str, float] = REASON_COEFFICIENTS,
                      k: int = TOP_REASONS) -> DataFrame:
    """Top ``k`` features per application by contribution, ties by name.

    Feature means are one small aggregate brought to the driver; the
    ranking is a per-row array sort, with no shuffle.
    """
    names = sorted(coefficients)
    means = apps.agg(*[F.avg(F.col(n).cast("double")).alias(n) for n in names]).first()
    items = []
    for n in names:
        x = F.col(n).cast("double")
        mean = means[n]
        contrib = (F.lit(0.0) if mean is None else
                   F.coalesce(F.lit(coefficients[n]) * (x - F.lit(mean)), F.lit(0.0)))
        items.append(F.struct((-contrib).alias("neg"), F.lit(n).alias("feature"),
                              contrib.alias("contribution")))
    top = F.slice(F.sort_array(F.array(*items)), 1, k)
    return apps.select("app_id", F.posexplode(top).alias("pos", "r")).select(
        "app_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.feature").alias("feature"),
        F.col("r.contribution").alias("contribution"))


def explain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three features adding most to each application's risk."""
    return explain_scores_of(applications(spark, base_dir))


def _explain_sql() -> str:
    a = f"({CLEAN_APPLICATIONS_SQL})"
    parts = []
    for n, b in sorted(REASON_COEFFICIENTS.items()):
        parts.append(f"SELECT app_id, '{n}' AS feature, "
                     f"coalesce({b} * ({n}::DOUBLE - (SELECT avg({n}::DOUBLE) FROM {a})), 0.0) AS contribution FROM {a}")
    union = " UNION ALL ".join(parts)
    return f"""
SELECT * FROM (
  SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY contribution DESC, feature)::INTEGER AS rank,
         feature, contribution FROM ({union})) WHERE rank <= {TOP_REASONS}
"""


EXPLAIN_SCORES_SQL = _explain_sql()
