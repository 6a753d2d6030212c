"""Reject inference: parcelling, reweighting and nearest-score matching of
rejected applicants to approved ones.

The population is the approved rows of the development window plus the
rejected applications of the same date window; cancelled ones are left
out. Score bands are 50 bureau points wide, with a separate band for a
missing bureau score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.asof import nearest_by_score
from tallyframe.operators.ordered import ordered_position
from tallyframe.operators.picking import pick_one
from tallyframe.plans.credit import (CLEAN_APPLICATIONS_SQL, OUTCOME_WINDOW_SQL, applications,
                                     loan_status_current, outcome_window_of, window_bounds)
from tallyframe.plans.modeling import fit_classifier, positive_probability
from tallyframe.session import cut_lineage

BAND_WIDTH = 50
PARCEL_FACTOR = 1.5
CALIPER = 10


def band(score):
    return (F.floor(score / BAND_WIDTH) * BAND_WIDTH).cast("int")


def reject_population(apps: DataFrame, status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(approved with bad, rejected) rows, both with band and bureau_score."""
    start, end = window_bounds()
    approved = outcome_window_of(apps, status).select("app_id", "bad").join(
        apps.select("app_id", "bureau_score"), "app_id")
    rejected = apps.where((F.col("decision") == "rejected") & (F.col("app_date") >= F.lit(start))
                          & (F.col("app_date") < F.lit(end))).select("app_id", "bureau_score")
    return (approved.withColumn("band", band(F.col("bureau_score"))),
            rejected.withColumn("band", band(F.col("bureau_score"))))


def _population(spark, base_dir):
    return reject_population(applications(spark, base_dir), loan_status_current(spark, base_dir))


def reject_parceling_of(approved: DataFrame, rejected: DataFrame,
                        factor: float = PARCEL_FACTOR) -> DataFrame:
    """Label floor(rejects * min(1, factor * approved bad rate)) rejects of
    each band bad, the first ones in hash order of app_id; a band without
    approved rows gives null labels.

    Ranks within a band come from one global ordered scan by (band, hash),
    shifted by each band's first position, so a band holding a third of
    all rejects is still numbered by many tasks.
    """
    rates = approved.groupBy("band").agg(F.avg("bad").alias("_rate"))
    key = [F.col("band").isNull(), F.coalesce(F.col("band"), F.lit(0)),
           F.xxhash64("app_id"), F.col("app_id")]
    ranked = ordered_position(rejected, key, name="_pos")
    per_band = ranked.groupBy("band").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    joined = ranked.join(per_band, ranked["band"].eqNullSafe(per_band["band"])).drop(per_band["band"])
    joined = joined.join(rates, joined["band"].eqNullSafe(rates["band"]), "left").drop(rates["band"])
    n_bad = F.floor(F.col("_n") * F.least(F.lit(1.0), F.col("_rate") * factor))
    bad = F.when(F.col("_rate").isNotNull(), ((F.col("_pos") - F.col("_start")) < n_bad).cast("int"))
    return joined.select("app_id", "band", bad.alias("bad"))


def reject_parceling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred bad/good labels of rejected applicants by parcelling."""
    return reject_parceling_of(*_population(spark, base_dir))


def reject_reweighting_of(approved: DataFrame, rejected: DataFrame) -> DataFrame:
    counts = (approved.select("band", F.lit(1).alias("_a"), F.lit(0).alias("_r"))
              .unionByName(rejected.select("band", F.lit(0).alias("_a"), F.lit(1).alias("_r")))
              .groupBy("band").agg(F.sum("_a").alias("_na"), F.sum("_r").alias("_nr")))
    joined = approved.join(counts, approved["band"].eqNullSafe(counts["band"])).drop(counts["band"])
    return joined.select("app_id", "band", "bad",
                         ((F.col("_na") + F.col("_nr")) / F.col("_na")).alias("weight"))


def reject_reweighting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights making approved applicants stand for all applicants of their band."""
    return reject_reweighting_of(*_population(spark, base_dir))


def propensity_match_of(approved: DataFrame, rejected: DataFrame, caliper: int = CALIPER) -> DataFrame:
    """Nearest approved applicant by bureau score within ``caliper`` points.

    Scores are integers, so the candidates of a reject are the approved
    rows at the 2 * caliper + 1 scores around it: one equi-join on score
    against one donor per score (the lowest app_id), exact without any
    pairwise comparison.
    """
    donors = pick_one(approved.where(F.col("bureau_score").isNotNull()), ["bureau_score"],
                      ["app_id"], carry=["app_id", "bad"])
    donors = donors.select(F.col("bureau_score").alias("_score"), F.col("app_id").alias("donor_id"),
                           F.col("bad").alias("_bad"))
    offsets = F.sequence(F.lit(-caliper), F.lit(caliper))
    probes = rejected.where(F.col("bureau_score").isNotNull()).select(
        "app_id", "bureau_score", F.explode(offsets).alias("_off"))
    probes = probes.withColumn("_score", F.col("bureau_score") + F.col("_off"))
    candidates = probes.join(donors, "_score")
    best = pick_one(candidates, ["app_id"], [F.abs("_off"), F.col("donor_id")],
                    carry=["donor_id", "_off", "_bad"])
    return (rejected.select("app_id").join(best, "app_id", "left")
            .select("app_id", "donor_id", F.abs("_off").cast("int").alias("distance"),
                    F.col("_bad").alias("bad")))


def propensity_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reject with the outcome of its nearest approved applicant by score."""
    return propensity_match_of(*_population(spark, base_dir))


PROPENSITY_NUMERIC = ["bureau_score", "declared_income", "requested_amount", "term_months"]


def approval_match_of(approved: DataFrame, rejected: DataFrame) -> DataFrame:
    """Match every reject to the approved applicant who was as likely to be approved.

    Both frames carry the application's attributes. The likelihood comes from
    a logistic model of the past decisions, so all attributes count, not one
    score, and every reject finds a donor.
    """
    columns = ["app_id", *PROPENSITY_NUMERIC, "product", "channel"]
    rows = cut_lineage(approved.select(*columns, F.lit(1.0).alias("label")).unionByName(
        rejected.select(*columns, F.lit(0.0).alias("label"))))
    model = fit_classifier(rows, PROPENSITY_NUMERIC, ["product", "channel"], LogisticRegression(regParam=0.01))
    scored = cut_lineage(positive_probability(model, rows, ["app_id", "label"], "propensity"))
    matched = nearest_by_score(scored.where("label = 0").drop("label"), scored.where("label = 1"), "app_id", "propensity")
    outcome = approved.select(F.col("app_id").alias("donor_id"), "bad")
    return matched.join(outcome, "donor_id", "left").select("app_id", "propensity", "donor_id", "distance", "bad")


def approval_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reject with the outcome of the approved applicant nearest in approval propensity."""
    apps = applications(spark, base_dir)
    approved, rejected = reject_population(apps, loan_status_current(spark, base_dir))
    return approval_match_of(apps.join(approved.select("app_id", "bad"), "app_id"), apps.join(rejected.select("app_id"), "app_id"))


_POP_SQL = f"""
WITH a AS ({CLEAN_APPLICATIONS_SQL}),
ap AS (SELECT w.app_id, w.bad, a.bureau_score, (floor(a.bureau_score / {BAND_WIDTH}) * {BAND_WIDTH})::INTEGER AS band
       FROM ({OUTCOME_WINDOW_SQL}) w JOIN a USING (app_id)),
rj AS (SELECT app_id, bureau_score, (floor(bureau_score / {BAND_WIDTH}) * {BAND_WIDTH})::INTEGER AS band FROM a
       WHERE decision = 'rejected' AND app_date >= DATE '{window_bounds()[0]}' AND app_date < DATE '{window_bounds()[1]}')
"""

REJECT_REWEIGHTING_SQL = _POP_SQL + """,
c AS (SELECT band, sum(na) AS na, sum(nr) AS nr FROM (
        SELECT band, 1 AS na, 0 AS nr FROM ap UNION ALL SELECT band, 0, 1 FROM rj) GROUP BY band)
SELECT ap.app_id, ap.band, ap.bad, (c.na + c.nr) / c.na AS weight
FROM ap JOIN c ON c.band IS NOT DISTINCT FROM ap.band
"""

PROPENSITY_MATCH_SQL = _POP_SQL + f""",
m AS (
  SELECT r.app_id, d.app_id AS donor_id, abs(d.bureau_score - r.bureau_score)::INTEGER AS distance, d.bad,
         row_number() OVER (PARTITION BY r.app_id ORDER BY abs(d.bureau_score - r.bureau_score), d.app_id) AS rn
  FROM rj r JOIN ap d ON abs(d.bureau_score - r.bureau_score) <= {CALIPER})
SELECT rj.app_id, m.donor_id, m.distance, m.bad FROM rj LEFT JOIN m ON m.app_id = rj.app_id AND m.rn = 1
"""
