"""Customer master: current version upsert, version history, numeric
profiling, imputation and scaling, segment profiles, the wide customer
view and campaign lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.functions.predicates import clean_lower, clean_upper, usable
from tallyframe.functions.stats import ratio
from tallyframe.operators.picking import pick_one
from tallyframe.sources.store import Change, open_store
from tallyframe.sources.tables import read_table

HOLDER_COLUMNS = ["customer_id", "birth_date", "state", "employer_id", "monthly_income", "segment",
                  "products", "digital_logins_90d", "avg_balance", "tenure_months", "opened_date",
                  "updated_ts"]
NUMERIC_ATTRIBUTES = ["monthly_income", "avg_balance", "digital_logins_90d", "tenure_months"]


def normalise_holders(versions: DataFrame) -> DataFrame:
    return versions.withColumn("segment", clean_lower(F.col("segment"))).withColumn(
        "state", clean_upper(F.col("state")))


# Versions sharing the latest updated_ts are told apart by these values
# (highest wins, nulls lowest) so that the choice is repeatable.
TIE_BREAK = [("segment", ""), ("state", ""), ("monthly_income", 0.0), ("avg_balance", 0.0),
             ("digital_logins_90d", 0), ("tenure_months", 0), ("employer_id", 0)]


def _version_order():
    order = [F.col("updated_ts")]
    for name, default in TIE_BREAK:
        order += [F.col(name).isNotNull(), F.coalesce(F.col(name), F.lit(default))]
    return order


def merge_holders(current: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Upsert versions into the current master: per customer the version with
    the greatest updated_ts wins. The merge is associative, so merging a
    prefix and then the rest equals one run over everything."""
    incoming = normalise_holders(versions.select(*HOLDER_COLUMNS))
    merged = incoming if current is None else current.select(*HOLDER_COLUMNS).unionByName(incoming)
    return pick_one(merged, ["customer_id"], _version_order(), highest=True,
                    carry=[c for c in HOLDER_COLUMNS if c != "customer_id"])


def current_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_holders(None, read_table(spark, base_dir, "account_holders"))


def current_account_holders(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the versions into the stored current master table and return it.

    ``store_dir`` names the store to merge into; by default a new one is made.
    """
    store = open_store(spark, "account_holders_current", store_dir)
    versions = read_table(spark, base_dir, "account_holders")
    schema = versions.select(*HOLDER_COLUMNS).schema
    merged = merge_holders(store.read("holders", schema), versions)
    store.merge(base_dir, [Change("holders", merged)])
    return store.read("holders", schema)


HISTORY_COLUMNS = ["customer_id", "valid_from", "segment", "state", "monthly_income"]
HISTORY_SCHEMA = (StructType().add("customer_id", "long").add("valid_from", "timestamp").add("valid_to", "timestamp")
                  .add("is_current", "boolean").add("segment", "string").add("state", "string")
                  .add("monthly_income", "double"))


def extend_history(history: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Add versions to a validity-interval history and re-close intervals.

    One row per (customer_id, valid_from); valid_to is the next version's
    valid_from, so a new version closes the previous open one.
    """
    incoming = normalise_holders(versions).select(
        "customer_id", F.col("updated_ts").alias("valid_from"), "segment", "state",
        "monthly_income")
    rows = incoming if history is None else history.select(*HISTORY_COLUMNS).unionByName(incoming)
    order = [F.col("segment").isNull(), F.coalesce("segment", F.lit("")),
             F.col("state").isNull(), F.coalesce("state", F.lit("")),
             F.col("monthly_income").isNull(), F.coalesce("monthly_income", F.lit(0.0))]
    once = pick_one(rows, ["customer_id", "valid_from"], order,
                    carry=["segment", "state", "monthly_income"])
    nxt = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return once.select("customer_id", "valid_from", nxt.alias("valid_to"),
                       nxt.isNull().alias("is_current"), "segment", "state", "monthly_income")


def account_holder_history(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the versions into the stored history, closing the intervals that they end, and return it.

    ``store_dir`` names the store to merge into; by default a new one is made.
    """
    store = open_store(spark, "account_holder_history", store_dir)
    versions = read_table(spark, base_dir, "account_holders")
    merged = extend_history(store.read("history", HISTORY_SCHEMA), versions)
    store.merge(base_dir, [Change("history", merged)])
    return store.read("history", HISTORY_SCHEMA)


def column_profile_of(holders: DataFrame, columns: list[str] = NUMERIC_ATTRIBUTES) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                      for c in columns])
    long = holders.select(F.inline(items))
    ok = usable(F.col("v"))
    good = F.when(ok, F.col("v"))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("v").isNull()).alias("n_null"),
        F.count_if(F.isnan("v")).alias("n_nan"), F.count_if(F.col("v") == 0).alias("n_zero"),
        F.min(good).alias("min_value"), F.max(good).alias("max_value"),
        F.avg(good).alias("mean_value"), F.count_distinct(good).alias("n_distinct"))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, missing values, range, mean and exact distinct count per numeric attribute."""
    return column_profile_of(current_holders(spark, base_dir))


def impute_scale_of(holders: DataFrame, columns: list[str] = NUMERIC_ATTRIBUTES) -> DataFrame:
    """Mean-impute and z-score ``columns``; a column without spread gives 0.

    Means and standard deviations are one small aggregate, brought to the
    driver as literals (eight numbers), so scoring is a narrow projection.
    """
    stats = holders.agg(*[F.avg(F.when(usable(F.col(c).cast("double")), F.col(c))).alias(f"m_{c}")
                          for c in columns],
                        *[F.stddev_samp(F.when(usable(F.col(c).cast("double")), F.col(c))).alias(f"s_{c}")
                          for c in columns]).first()
    out, missing = [], []
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        v = F.col(c).cast("double")
        miss = ~usable(v)
        missing.append(miss.cast("int"))
        if mean is None or sd is None or sd == 0:
            z = F.lit(0.0)
        else:
            z = (F.when(miss, F.lit(mean)).otherwise(v) - F.lit(mean)) / F.lit(sd)
        out.append(z.alias(f"{c}_z"))
    n_imputed = missing[0]
    for m in missing[1:]:
        n_imputed = n_imputed + m
    return holders.select("customer_id", *out, n_imputed.cast("int").alias("n_imputed"))


def scaled_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return impute_scale_of(current_holders(spark, base_dir))


def impute_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scores of the four numeric attributes after mean imputation."""
    return scaled_customers(spark, base_dir)


def segment_profiles_of(holders: DataFrame, columns: list[str] = NUMERIC_ATTRIBUTES) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("v"))
                      for c in columns])
    long = holders.select(clean_lower(F.col("segment")).alias("segment"), F.inline(items))
    good = F.when(usable(F.col("v")), F.col("v"))
    per = long.groupBy("segment", "attribute").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum(good).alias("_s"),
        F.count(good).alias("_c"))
    # Segments times attributes: a small table, so per-attribute totals use a window.
    by_attr = Window.partitionBy("attribute")
    overall = ratio(F.sum("_s").over(by_attr), F.sum("_c").over(by_attr))
    return per.select(
        "segment", "attribute", "n_customers",
        ratio(F.col("n_customers"), F.sum("n_customers").over(by_attr)).alias("share"),
        ratio(F.col("_s"), F.col("_c")).alias("mean_value"), overall.alias("overall_mean")
    ).withColumn("ratio", ratio(F.col("mean_value"), F.col("overall_mean")))


def segment_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, share and attribute means per segment against the overall means."""
    return segment_profiles_of(current_holders(spark, base_dir))


def customer_360_of(holders: DataFrame, transfers: DataFrame, history: DataFrame,
                    apps: DataFrame, exposures: DataFrame) -> DataFrame:
    """One row per current customer with activity counts from every source.

    Every source is aggregated per customer first (map-side combined), so
    the joins see one row per customer and side.
    """
    tx = transfers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum("amount").alias("transfer_amount"),
        F.max("event_ts").alias("last_transfer_ts"))
    hist = history.distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_history_rows"))
    ap = apps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.count_if(F.col("approved")).alias("n_approved"),
        F.max_by("decision", F.struct("applied_ts", "app_id")).alias("last_decision"))
    ex = exposures.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_exposures"),
        F.count_if(F.col("converted_ts").isNotNull()).alias("n_conversions"))
    zero = F.lit(0).cast("bigint")
    return (holders.select("customer_id", "segment", "state")
            .join(tx, "customer_id", "left").join(hist, "customer_id", "left")
            .join(ap, "customer_id", "left").join(ex, "customer_id", "left")
            .select("customer_id", "segment", "state",
                    F.coalesce("n_transfers", zero).alias("n_transfers"),
                    F.coalesce("transfer_amount", F.lit(0).cast("decimal(24,2)")).alias("transfer_amount"),
                    "last_transfer_ts",
                    F.coalesce("n_history_rows", zero).alias("n_history_rows"),
                    F.coalesce("n_applications", zero).alias("n_applications"),
                    F.coalesce("n_approved", zero).alias("n_approved"), "last_decision",
                    F.coalesce("n_exposures", zero).alias("n_exposures"),
                    F.coalesce("n_conversions", zero).alias("n_conversions")))


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide customer view: master data plus transfer, history, application and campaign activity."""
    from tallyframe.plans.credit import applications
    from tallyframe.plans.transfers import clean_transfers
    return customer_360_of(current_holders(spark, base_dir), clean_transfers(spark, base_dir),
                           read_table(spark, base_dir, "credit_history"),
                           applications(spark, base_dir),
                           read_table(spark, base_dir, "campaign_exposures"))


def campaign_lift_of(exposures: DataFrame, holders: DataFrame) -> DataFrame:
    arm = clean_lower(F.col("arm"))
    converted = F.coalesce(F.col("converted_ts") >= F.col("sent_ts"), F.lit(False))
    rows = exposures.join(holders.select("customer_id", "segment"), "customer_id", "left")
    agg = rows.groupBy("campaign_id", "segment").agg(
        F.count_if(arm == "pilot").alias("n_pilot"),
        F.count_if((arm == "pilot") & converted).alias("conv_pilot"),
        F.count_if(arm == "control").alias("n_control"),
        F.count_if((arm == "control") & converted).alias("conv_control"))
    rp = ratio(F.col("conv_pilot"), F.col("n_pilot"))
    rc = ratio(F.col("conv_control"), F.col("n_control"))
    pooled = ratio(F.col("conv_pilot") + F.col("conv_control"), F.col("n_pilot") + F.col("n_control"))
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("n_pilot").cast("double"))
                                         + F.try_divide(F.lit(1.0), F.col("n_control").cast("double"))))
    return agg.select(
        "campaign_id", "segment", "n_pilot", "conv_pilot", "n_control", "conv_control",
        rp.alias("rate_pilot"), rc.alias("rate_control"),
        (F.try_divide(rp, rc) - 1).alias("lift"),
        F.try_divide(rp - rc, se).alias("z"))


def campaign_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pilot against control conversion per campaign and segment."""
    return campaign_lift_of(read_table(spark, base_dir, "campaign_exposures"),
                            current_holders(spark, base_dir))


CURRENT_HOLDERS_SQL = """
SELECT customer_id, birth_date, upper(trim(state)) AS state, employer_id, monthly_income,
       lower(trim(segment)) AS segment, products, digital_logins_90d, avg_balance, tenure_months,
       opened_date, updated_ts
FROM (SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_ts DESC, lower(trim(segment)) DESC NULLS LAST,
        upper(trim(state)) DESC NULLS LAST, monthly_income DESC NULLS LAST, avg_balance DESC NULLS LAST,
        digital_logins_90d DESC NULLS LAST, tenure_months DESC NULLS LAST,
        employer_id DESC NULLS LAST) AS rn
      FROM account_holders) WHERE rn = 1
"""

HOLDER_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT customer_id, updated_ts AS valid_from FROM account_holders)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""

COLUMN_PROFILE_SQL = f"""
WITH h AS ({CURRENT_HOLDERS_SQL}),
l AS (
  SELECT 'monthly_income' AS column_name, monthly_income::DOUBLE AS v FROM h UNION ALL
  SELECT 'avg_balance', avg_balance::DOUBLE FROM h UNION ALL
  SELECT 'digital_logins_90d', digital_logins_90d::DOUBLE FROM h UNION ALL
  SELECT 'tenure_months', tenure_months::DOUBLE FROM h)
SELECT column_name, count(*) AS n, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(v)) AS n_nan, count(*) FILTER (WHERE v = 0) AS n_zero,
       min(v) FILTER (WHERE NOT isnan(v)) AS min_value, max(v) FILTER (WHERE NOT isnan(v)) AS max_value,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean_value,
       count(DISTINCT v) FILTER (WHERE NOT isnan(v)) AS n_distinct
FROM l GROUP BY column_name
"""

SEGMENT_PROFILES_SQL = f"""
WITH h AS ({CURRENT_HOLDERS_SQL}),
l AS (
  SELECT segment, 'monthly_income' AS attribute, monthly_income::DOUBLE AS v FROM h UNION ALL
  SELECT segment, 'avg_balance', avg_balance::DOUBLE FROM h UNION ALL
  SELECT segment, 'digital_logins_90d', digital_logins_90d::DOUBLE FROM h UNION ALL
  SELECT segment, 'tenure_months', tenure_months::DOUBLE FROM h),
p AS (SELECT segment, attribute, count(*) AS n_customers, sum(v) FILTER (WHERE NOT isnan(v)) AS s,
             count(v) FILTER (WHERE NOT isnan(v)) AS c FROM l GROUP BY ALL),
q AS (SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY attribute) AS share,
             CASE WHEN c > 0 THEN s / c END AS mean_value,
             CASE WHEN sum(c) OVER (PARTITION BY attribute) > 0 THEN
               sum(s) OVER (PARTITION BY attribute) / sum(c) OVER (PARTITION BY attribute) END AS overall_mean
      FROM p)
SELECT segment, attribute, n_customers, share, mean_value, overall_mean,
       CASE WHEN overall_mean <> 0 THEN mean_value / overall_mean END AS ratio
FROM q
"""

CAMPAIGN_LIFT_SQL = f"""
WITH e AS (
  SELECT x.campaign_id, h.segment, lower(trim(x.arm)) AS arm,
         coalesce(x.converted_ts >= x.sent_ts, false) AS conv
  FROM campaign_exposures x LEFT JOIN ({CURRENT_HOLDERS_SQL}) h USING (customer_id)),
a AS (
  SELECT campaign_id, segment, count(*) FILTER (WHERE arm = 'pilot') AS n_pilot,
         count(*) FILTER (WHERE arm = 'pilot' AND conv) AS conv_pilot,
         count(*) FILTER (WHERE arm = 'control') AS n_control,
         count(*) FILTER (WHERE arm = 'control' AND conv) AS conv_control
  FROM e GROUP BY ALL),
r AS (
  SELECT *, CASE WHEN n_pilot > 0 THEN conv_pilot / n_pilot END AS rate_pilot,
         CASE WHEN n_control > 0 THEN conv_control / n_control END AS rate_control,
         CASE WHEN n_pilot + n_control > 0 THEN (conv_pilot + conv_control) / (n_pilot + n_control) END AS p
  FROM a)
SELECT campaign_id, segment, n_pilot, conv_pilot, n_control, conv_control, rate_pilot, rate_control,
       CASE WHEN rate_control <> 0 THEN rate_pilot / rate_control - 1 END AS lift,
       CASE WHEN n_pilot > 0 AND n_control > 0 AND p * (1 - p) > 0 THEN
         (rate_pilot - rate_control) / sqrt(p * (1 - p) * (1 / n_pilot + 1 / n_control)) END AS z
FROM r
"""
