"""Credit populations: clean applications, current loan performance, loan
outcomes, the model development window, thin-file applicants, vintage
curves and employer concentration.

A loan is bad when it reaches 90 or more days past due; its default month
on book (MOB) is the lowest MOB at which that happened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.functions.dates import utc_date
from tallyframe.functions.predicates import clean_lower
from tallyframe.functions.stats import ratio
from tallyframe.operators.picking import pick_one
from tallyframe.sources.schemas import SCHEMAS
from tallyframe.sources.sinks import publish
from tallyframe.sources.store import Change, TableStore, open_store
from tallyframe.sources.tables import read_table

AS_OF = dt.date(2025, 1, 1)
HORIZON_MONTHS = 12
WINDOW_MONTHS = 36
DEFAULT_DPD = 90
MAX_MOB = 24

APPLICATION_COLUMNS = ["app_id", "customer_id", "app_date", "app_month", "product", "channel",
                       "employer_id", "requested_amount", "term_months", "declared_income",
                       "bureau_score", "score_old", "decision", "approved"]


def clean_applications_of(applicants: DataFrame) -> DataFrame:
    """One row per app_id with normalised decision, UTC app_date and app_month.

    Repeated rows of an application are copies, so any one of them is kept.
    Keeps ``applied_ts`` for point-in-time joins.
    """
    once = applicants.dropDuplicates(["app_id"])
    decision = clean_lower(F.col("decision"))
    return once.select(
        "app_id", "customer_id", "applied_ts",
        utc_date(F.col("applied_ts")).alias("app_date"),
        F.trunc(utc_date(F.col("applied_ts")), "MM").alias("app_month"),
        "product", "channel", "employer_id", "requested_amount", "term_months",
        "declared_income", "bureau_score", "score_old",
        decision.alias("decision"),
        F.coalesce(decision == "approved", F.lit(False)).alias("approved"))


def applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_applications_of(read_table(spark, base_dir, "applicants"))


def clean_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean application table, written and read back."""
    return publish(applications(spark, base_dir).select(*APPLICATION_COLUMNS), "applications")


LOAN_KEY = ["app_id", "snapshot_month"]
LOAN_COLUMNS = ["app_id", "snapshot_month", "mob", "days_past_due", "status",
                "principal_balance", "paid_amount", "reported_ts"]
STATUS_SCHEMA = StructType([*(SCHEMAS["loan_status"][c] for c in LOAN_COLUMNS), StructField("n_reports", LongType())])


def _report_order():
    return [F.col("reported_ts"), F.col("days_past_due").isNotNull(),
            F.coalesce(F.col("days_past_due"), F.lit(0))]


def merge_loan_reports(current: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Merge raw reports into a current-status table.

    Per loan month, the report with the latest reported_ts wins (ties to the
    larger days_past_due, nulls lowest) and n_reports adds up. The merge is
    associative and commutative, so batches may arrive in any order.
    """
    incoming = reports.select(*LOAN_COLUMNS, F.lit(1).cast("bigint").alias("n_reports"))
    merged = incoming if current is None else current.select(*LOAN_COLUMNS, "n_reports").unionByName(incoming)
    return pick_one(merged, LOAN_KEY, _report_order(), highest=True,
                    carry=[c for c in LOAN_COLUMNS if c not in LOAN_KEY],
                    extra_aggs=[F.sum("n_reports").alias("n_reports")])


def loan_status_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_loan_reports(None, read_table(spark, base_dir, "loan_status"))


def merge_stored_status(store: TableStore, reports: DataFrame, batch: str) -> None:
    """Merge a batch of reports into the stored table; a batch that is already in it counts once.

    Only the snapshot months that the batch reports on are read and written.
    """
    if store.has_merged(batch):
        return
    months = [row["snapshot_month"] for row in reports.select("snapshot_month").distinct().collect()]
    stored = store.read("loan_status", STATUS_SCHEMA, "snapshot_month", months)
    store.merge(batch, [Change("loan_status", merge_loan_reports(stored, reports), "snapshot_month")])


def current_loan_status(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the monthly reports into the stored table of each loan month's latest restatement and return it.

    ``store_dir`` names the store to merge into; by default a new one is made.
    """
    store = open_store(spark, "current_loan_status", store_dir)
    merge_stored_status(store, read_table(spark, base_dir, "loan_status"), base_dir)
    return store.read("loan_status", STATUS_SCHEMA, "snapshot_month")


def loan_performance(status: DataFrame) -> DataFrame:
    """Per loan: default MOB (lowest MOB at 90+ days, null days ignored) and
    the highest MOB reported."""
    return status.groupBy("app_id").agg(
        F.min(F.when(F.col("days_past_due") >= DEFAULT_DPD, F.col("mob"))).alias("default_mob"),
        F.max("mob").alias("max_mob_seen"))


def loan_outcomes_of(apps: DataFrame, status: DataFrame, as_of: dt.date = AS_OF,
                     horizon: int = HORIZON_MONTHS) -> DataFrame:
    approved = apps.where(F.col("approved")).select("app_id", "app_month")
    perf = loan_performance(status)
    mature = F.add_months(F.col("app_month"), horizon + 1) <= F.lit(as_of)
    bad = (F.when(F.col("default_mob") <= horizon, F.lit(1))
           .when(mature, F.lit(0)))
    return (approved.join(perf, "app_id", "left")
            .select("app_id", "app_month", F.col("max_mob_seen").cast("int"),
                    F.col("default_mob").cast("int"), mature.alias("mature"),
                    bad.cast("int").alias("bad")))


def loan_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad/good label of every approved loan; immature loans not yet bad are null."""
    return loan_outcomes_of(applications(spark, base_dir), loan_status_current(spark, base_dir))


def window_bounds(as_of: dt.date = AS_OF, months: int = WINDOW_MONTHS,
                  horizon: int = HORIZON_MONTHS) -> tuple[dt.date, dt.date]:
    def shift(d, m):
        y, mo = divmod(d.year * 12 + d.month - 1 - m, 12)
        return dt.date(y, mo + 1, 1)
    return shift(as_of, horizon + months), shift(as_of, horizon)


def outcome_window_of(apps: DataFrame, status: DataFrame, as_of: dt.date = AS_OF,
                      months: int = WINDOW_MONTHS, horizon: int = HORIZON_MONTHS) -> DataFrame:
    start, end = window_bounds(as_of, months, horizon)
    approved = apps.where(F.col("approved") & (F.col("app_date") >= F.lit(start))
                          & (F.col("app_date") < F.lit(end)))
    perf = loan_performance(status)
    bad = F.coalesce((F.col("default_mob") <= horizon).cast("int"), F.lit(0))
    return (approved.join(perf, "app_id", "left")
            .select("app_id", "customer_id", "app_date", "product", "score_old",
                    F.col("default_mob").cast("int"), bad.alias("bad")))


def development_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcome_window_of(applications(spark, base_dir), loan_status_current(spark, base_dir))


def outcome_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved applications of the observation window, labelled by 90+ days
    past due within 12 months on book."""
    return development_window(spark, base_dir)


def no_hit_population_of(apps: DataFrame, history: DataFrame) -> DataFrame:
    """Applications with no history row of the customer strictly before applied_ts.

    History is first reduced to each customer's earliest observation
    (a partial aggregate), so a customer with a huge history costs one row.
    """
    first_seen = history.groupBy("customer_id").agg(F.min("observed_ts").alias("first_seen"))
    return (apps.join(first_seen, "customer_id", "left")
            .where(F.col("first_seen").isNull() | (F.col("first_seen") >= F.col("applied_ts")))
            .select("app_id", "customer_id", "app_date", "decision",
                    F.col("bureau_score").isNull().alias("bureau_missing")))


def no_hit_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thin-file applications: no recorded history before applying."""
    return no_hit_population_of(applications(spark, base_dir),
                                read_table(spark, base_dir, "credit_history"))


def vintage_cells(outcomes: DataFrame, group_cols: list[str], max_mob: int = MAX_MOB,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Cumulative bad counts per quarterly cohort (and ``group_cols``) and MOB.

    One aggregation pass computes all MOBs as conditional counts; cells the
    cohort's last month could not yet have reached by ``as_of`` are dropped.
    """
    cohort = F.trunc(F.col("app_month"), "quarter").alias("cohort")
    counts = outcomes.groupBy(*group_cols, cohort).agg(
        F.count(F.lit(1)).alias("loans"),
        *[F.count_if(F.col("default_mob") <= m).alias(f"b{m}") for m in range(1, max_mob + 1)])
    cells = F.array(*[F.struct(F.lit(m).alias("mob"), F.col(f"b{m}").alias("bad_cum"))
                      for m in range(1, max_mob + 1)])
    out = counts.select(*group_cols, "cohort", "loans", F.inline(cells))
    observable = F.add_months(F.col("cohort"), F.col("mob") + 2) < F.lit(as_of)
    return out.where(observable).select(
        *group_cols, "cohort", F.col("mob").cast("int"), "loans", "bad_cum",
        ratio(F.col("bad_cum"), F.col("loans")).alias("bad_rate"))


def approved_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = applications(spark, base_dir)
    outcomes = loan_outcomes_of(apps, loan_status_current(spark, base_dir))
    return outcomes.join(apps.select("app_id", "product"), "app_id")


def vintage_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative bad rate per quarterly origination cohort and MOB 1-24."""
    return vintage_cells(approved_loans(spark, base_dir), [])


def vintage_deterioration_of(cells: DataFrame, mob: int = 6, lookback: int = 4) -> DataFrame:
    at_mob = cells.where(F.col("mob") == mob)
    prior = Window.partitionBy("product").orderBy("cohort").rowsBetween(-lookback, -1)
    pooled = ratio(F.sum("bad_cum").over(prior), F.sum("loans").over(prior))
    return (at_mob.select("product", "cohort", "loans", "bad_rate", pooled.alias("pooled_prior"))
            .withColumn("delta", F.col("bad_rate") - F.col("pooled_prior")))


def vintage_deterioration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product cohort: bad rate at MOB 6 against the pooled rate of the
    four preceding cohorts."""
    cells = vintage_cells(approved_loans(spark, base_dir), ["product"])
    return vintage_deterioration_of(cells)


def employer_risk_of(window: DataFrame, apps: DataFrame, employers: DataFrame) -> DataFrame:
    payroll = (window.where(F.col("product") == "payroll")
               .join(apps.select("app_id", "employer_id"), "app_id")
               .where(F.col("employer_id").isNotNull()))
    per_employer = payroll.groupBy("employer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("bad").cast("bigint").alias("bad"))
    # One row per employer: small enough for a whole-table window.
    everyone = Window.partitionBy()
    return (per_employer.join(employers.select("employer_id", "employer_name", "size_band"),
                              "employer_id", "left")
            .withColumn("_all", F.sum("loans").over(everyone))
            .select("employer_id", "employer_name", "size_band", "loans", "bad",
                    ratio(F.col("bad"), F.col("loans")).alias("bad_rate"),
                    ratio(F.col("loans"), F.col("_all")).alias("share")))


def employer_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payroll loan volume, bad rate and share per employer."""
    apps = applications(spark, base_dir)
    window = outcome_window_of(apps, loan_status_current(spark, base_dir))
    return employer_risk_of(window, apps, read_table(spark, base_dir, "employers"))


CLEAN_APPLICATIONS_SQL = """
SELECT DISTINCT ON (app_id) app_id, customer_id,
       CAST(applied_ts AS DATE) AS app_date, date_trunc('month', applied_ts)::DATE AS app_month,
       product, channel, employer_id, requested_amount, term_months, declared_income,
       bureau_score, score_old, lower(trim(decision)) AS decision,
       coalesce(lower(trim(decision)) = 'approved', false) AS approved, applied_ts
FROM applicants
"""

CLEAN_APPLICATIONS_OUTPUT_SQL = f"SELECT * EXCLUDE (applied_ts) FROM ({CLEAN_APPLICATIONS_SQL})"

CURRENT_LOAN_STATUS_SQL = """
SELECT app_id, snapshot_month,
       arg_max(mob, (reported_ts, days_past_due IS NOT NULL, coalesce(days_past_due, 0))) AS mob,
       arg_max(days_past_due, (reported_ts, days_past_due IS NOT NULL, coalesce(days_past_due, 0))) AS days_past_due,
       arg_max(status, (reported_ts, days_past_due IS NOT NULL, coalesce(days_past_due, 0))) AS status,
       arg_max(principal_balance, (reported_ts, days_past_due IS NOT NULL, coalesce(days_past_due, 0))) AS principal_balance,
       arg_max(paid_amount, (reported_ts, days_past_due IS NOT NULL, coalesce(days_past_due, 0))) AS paid_amount,
       max(reported_ts) AS reported_ts, count(*) AS n_reports
FROM loan_status GROUP BY app_id, snapshot_month
"""

_PERF_SQL = f"""
SELECT app_id, min(CASE WHEN days_past_due >= {DEFAULT_DPD} THEN mob END) AS default_mob,
       max(mob) AS max_mob_seen
FROM ({CURRENT_LOAN_STATUS_SQL}) GROUP BY app_id
"""

LOAN_OUTCOMES_SQL = f"""
SELECT a.app_id, a.app_month, p.max_mob_seen::INTEGER AS max_mob_seen,
       p.default_mob::INTEGER AS default_mob,
       a.app_month + INTERVAL {HORIZON_MONTHS + 1} MONTH <= DATE '{AS_OF}' AS mature,
       CASE WHEN p.default_mob <= {HORIZON_MONTHS} THEN 1
            WHEN a.app_month + INTERVAL {HORIZON_MONTHS + 1} MONTH <= DATE '{AS_OF}' THEN 0 END AS bad
FROM ({CLEAN_APPLICATIONS_SQL}) a LEFT JOIN ({_PERF_SQL}) p USING (app_id)
WHERE a.approved
"""

OUTCOME_WINDOW_SQL = f"""
SELECT a.app_id, a.customer_id, a.app_date, a.product, a.score_old,
       p.default_mob::INTEGER AS default_mob,
       coalesce(CAST(p.default_mob <= {HORIZON_MONTHS} AS INTEGER), 0) AS bad
FROM ({CLEAN_APPLICATIONS_SQL}) a LEFT JOIN ({_PERF_SQL}) p USING (app_id)
WHERE a.approved AND a.app_date >= DATE '{window_bounds()[0]}' AND a.app_date < DATE '{window_bounds()[1]}'
"""

NO_HIT_POPULATION_SQL = f"""
SELECT a.app_id, a.customer_id, a.app_date, a.decision, a.bureau_score IS NULL AS bureau_missing
FROM ({CLEAN_APPLICATIONS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM credit_history h
                  WHERE h.customer_id = a.customer_id AND h.observed_ts < a.applied_ts)
"""

_LOANS_SQL = f"""
SELECT o.*, a.product FROM ({LOAN_OUTCOMES_SQL}) o JOIN ({CLEAN_APPLICATIONS_SQL}) a USING (app_id)
"""


def _vintage_sql(group: str) -> str:
    sel = f"{group}, " if group else ""
    return f"""
WITH l AS (SELECT *, date_trunc('quarter', app_month)::DATE AS cohort FROM ({_LOANS_SQL})),
c AS (SELECT {sel}cohort, count(*) AS loans FROM l GROUP BY ALL),
g AS (SELECT {sel}cohort, m.mob, loans FROM c, range(1, {MAX_MOB + 1}) m(mob)
      WHERE cohort + to_months(CAST(m.mob + 2 AS INTEGER)) < DATE '{AS_OF}')
SELECT {sel}g.cohort, g.mob::INTEGER AS mob, g.loans,
       (SELECT count(*) FROM l WHERE l.cohort = g.cohort {f'AND l.{group} = g.{group}' if group else ''}
          AND l.default_mob <= g.mob) AS bad_cum,
       (SELECT count(*) FROM l WHERE l.cohort = g.cohort {f'AND l.{group} = g.{group}' if group else ''}
          AND l.default_mob <= g.mob)::DOUBLE / g.loans AS bad_rate
FROM g
"""


VINTAGE_CURVES_SQL = _vintage_sql("")

VINTAGE_DETERIORATION_SQL = f"""
WITH v AS ({_vintage_sql("product")}), m AS (SELECT * FROM v WHERE mob = 6)
SELECT product, cohort, loans, bad_rate,
       sum(bad_cum) OVER w / sum(loans) OVER w AS pooled_prior,
       bad_rate - sum(bad_cum) OVER w / sum(loans) OVER w AS delta
FROM m WINDOW w AS (PARTITION BY product ORDER BY cohort ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""

EMPLOYER_RISK_SQL = f"""
WITH p AS (
  SELECT a.employer_id, o.bad FROM ({OUTCOME_WINDOW_SQL}) o JOIN ({CLEAN_APPLICATIONS_SQL}) a USING (app_id)
  WHERE o.product = 'payroll' AND a.employer_id IS NOT NULL),
e AS (SELECT employer_id, count(*) AS loans, sum(bad)::BIGINT AS bad FROM p GROUP BY employer_id)
SELECT e.employer_id, m.employer_name, m.size_band, e.loans, e.bad,
       e.bad / e.loans AS bad_rate, e.loans / sum(e.loans) OVER () AS share
FROM e LEFT JOIN employers m USING (employer_id)
"""
