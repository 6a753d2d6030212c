"""Bureau, payroll and digital history: monthly condensation, point-in-time
features per application and payroll deposit series descriptors.

Features for an application read only history strictly before its
``applied_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyframe.functions.dates import utc_month
from tallyframe.functions.predicates import usable
from tallyframe.functions.stats import ratio
from tallyframe.plans.credit import CLEAN_APPLICATIONS_SQL, applications
from tallyframe.sources.tables import read_table

WINDOWS_DAYS = (30, 90, 365)
MICROS_PER_DAY = 86_400_000_000
#: Applications and history rows that a task of their features is given.
ROWS_PER_TASK = 100_000
PAYROLL_METRIC = "payroll_deposit"
#: Values of each metric and window, with their types.
HISTORY_VALUES = {"n_obs": "bigint", "sum_value": "double", "mean_value": "double", "max_value": "double", "days_since_last": "int"}


def history_once(history: DataFrame) -> DataFrame:
    """History with exact repeated rows kept once."""
    return history.distinct()


def monthly_history_of(history: DataFrame) -> DataFrame:
    rows = history_once(history).withColumn("month", utc_month(F.col("observed_ts")))
    ok = usable(F.col("value"))
    value = F.when(ok, F.col("value"))
    return rows.groupBy("customer_id", "metric", "month").agg(
        F.count_if(ok).alias("n_obs"), F.sum(value).alias("sum_value"),
        F.max(value).alias("max_value"),
        F.max_by(value, F.when(ok, F.struct("observed_ts", "value"))).alias("last_value"))


def monthly_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer, metric and UTC month: count, sum, max and last value."""
    return monthly_history_of(read_table(spark, base_dir, "credit_history"))


def entity_features_of(apps: DataFrame, history: DataFrame, windows: tuple[int, ...] = WINDOWS_DAYS,
                       wide: bool = False) -> DataFrame:
    """Per (app_id, metric, window): count, sum, mean, max and days since the
    latest usable history row in [applied_ts - window, applied_ts).

    With ``wide``, one row per application instead, with a column
    ``<metric>_<window>_<value>`` for each metric, window and value.

    No application is paired with history rows. For each window, the history
    of a customer is cut into buckets as wide as the window; an application
    sees the earlier part of its own bucket and, through a copy shifted
    forward by one bucket, the tail of the previous one. Both parts are
    growing frames, the second in descending time order, so the work is
    linear in the rows of a customer. All metrics are totalled side by side,
    so an application takes one row per window and part, not one per metric.

    The number of tasks follows the number of rows: the wide, repetitive rows
    shrink so much in a shuffle that partitions sized by bytes would need
    gigabytes of memory each.
    """
    counts = {r.metric: r["count"] for r in history.groupBy("metric").count().collect()}
    metrics = sorted(m for m in counts if m is not None)
    tasks = max(apps.sparkSession.sparkContext.defaultParallelism, (sum(counts.values()) + apps.count()) // ROWS_PER_TASK)
    spans = F.array(*[F.lit(w * MICROS_PER_DAY) for w in windows])
    rows = history_once(history).where(usable(F.col("value")) & F.col("metric").isNotNull()).select(
        "customer_id", F.array_position(F.lit(metrics), F.col("metric")).cast("int").alias("_metric"), "value",
        F.unix_micros("observed_ts").alias("_orig"), F.explode(spans).alias("_span"))
    bucket, at = F.floor(F.col("_orig") / F.col("_span")), F.col("_orig")
    anchors = apps.where(F.col("app_id").isNotNull()).select(
        "customer_id", F.unix_micros("applied_ts").alias("_t"), "app_id", F.explode(spans).alias("_span")).withColumn(
        "_b", F.floor(F.col("_t") / F.col("_span")))
    bucket_keys = ["customer_id", "_span", "_b"]
    anchors = anchors.repartition(tasks, *bucket_keys)
    bucket_rows = Window.partitionBy(*bucket_keys)
    in_own = bucket_rows.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    in_previous = bucket_rows.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, 0)
    numbers = range(1, len(metrics) + 1)

    def seen(shift: int, frame: WindowSpec) -> DataFrame:
        """What each application sees of the bucket ``shift`` before its own."""
        moved = rows.select("customer_id", "_metric", "_span", (bucket + shift).alias("_b"), (at + F.col("_span") * shift).alias("_t"), "value")
        totals = []
        for i in numbers:
            value, time = (F.when(F.col("_metric") == i, F.col(c)) for c in ("value", "_t"))
            totals += [F.count(value).over(frame).alias(f"n{i}"), F.sum(value).over(frame).alias(f"s{i}"), F.max(value).over(frame).alias(f"m{i}"),
                       (F.max(time).over(frame) - F.col("_span") * shift).alias(f"last{i}")]
        # Most buckets of a customer hold no application: their rows need no sorting.
        near = moved.repartition(tasks, *bucket_keys).join(anchors.select(*bucket_keys), bucket_keys, "left_semi")
        return anchors.unionByName(near, allowMissingColumns=True).select("app_id", "_span", "_t", *totals).where(F.col("app_id").isNotNull())

    def values(i: int | str) -> list[Column]:
        n, some = F.col(f"n{i}"), F.col(f"n{i}") > 0
        return [n.alias("n_obs"), F.when(some, F.col(f"s{i}")).alias("sum_value"), F.when(some, F.col(f"s{i}") / n).alias("mean_value"),
                F.when(some, F.col(f"m{i}")).alias("max_value"),
                F.when(some, F.floor((F.col("_t") - F.col(f"last{i}")) / MICROS_PER_DAY)).cast("int").alias("days_since_last")]

    # Each part is sorted by itself, so a task holds less at once; dealt out by application, all that follows stays in place.
    found = seen(0, in_own).unionByName(seen(1, in_previous)).repartition(tasks, "app_id")
    totals = [(f"{name}{i}", total) for i in numbers for name, total in (("n", F.sum), ("s", F.sum), ("m", F.max), ("last", F.max))]
    if wide:
        of_window = {w: F.col("_span") == w * MICROS_PER_DAY for w in windows}
        one = found.groupBy("app_id").agg(F.max("_t").alias("_t"), *[
            total(F.when(here, F.col(name))).alias(f"{name}_{w}") for w, here in of_window.items() for name, total in totals])
        series = sorted((f"{m}_{w}", f"{i}_{w}") for i, m in enumerate(metrics, 1) for w in windows)
        return one.select("app_id", *[v.alias(f"{name}_{value}") for name, source in series for value, v in zip(HISTORY_VALUES, values(source))])
    found = found.groupBy("app_id", "_span", "_t").agg(F.count(F.lit(1)).alias("_parts"), *[total(name).alias(name) for name, total in totals])
    days = (F.col("_span") / MICROS_PER_DAY).cast("int").alias("window_days")
    none = F.struct(F.lit("").alias("metric"), days, *[F.lit(None).cast(t).alias(v) for v, t in HISTORY_VALUES.items()])
    each = F.array(*[F.struct(F.lit(m).alias("metric"), days, *values(i)) for i, m in enumerate(metrics, 1)]) if metrics else F.slice(F.array(none), 1, 0)
    return found.select("app_id", F.inline(each))


def entity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-time history features of every application."""
    return entity_features_of(applications(spark, base_dir),
                              read_table(spark, base_dir, "credit_history"))


def series_features_of(monthly: DataFrame, metric: str = PAYROLL_METRIC) -> DataFrame:
    series = monthly.where((F.col("metric") == metric) & (F.col("n_obs") > 0)).select(
        "customer_id", "month", F.col("sum_value").alias("x"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    prev = F.lag("x").over(Window.partitionBy("customer_id").orderBy("month"))
    steps = series.select("customer_id", "x", F.months_between("month", first).alias("t"),
                          prev.alias("x_prev"))
    agg = steps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_months"), F.stddev_samp("x").alias("sd"),
        F.avg("x").alias("_mean"), F.regr_slope("x", "t").alias("trend"),
        F.avg(F.abs(F.col("x") - F.col("x_prev"))).alias("mean_abs_change"),
        F.covar_samp("x_prev", "x").alias("_cov"), F.var_samp("x").alias("_var"))
    return agg.select(
        "customer_id", "n_months", "sd", F.try_divide("sd", "_mean").alias("cv"), "trend",
        "mean_abs_change", F.try_divide("_cov", "_var").alias("lag1"))


def series_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variability, trend, change and autocorrelation of monthly payroll deposits."""
    return series_features_of(monthly_history(spark, base_dir))


MONTHLY_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT * FROM credit_history),
u AS (SELECT *, date_trunc('month', observed_ts)::DATE AS month,
             value IS NOT NULL AND NOT isnan(value) AS ok FROM h)
SELECT customer_id, metric, month, count(*) FILTER (WHERE ok) AS n_obs,
       sum(value) FILTER (WHERE ok) AS sum_value, max(value) FILTER (WHERE ok) AS max_value,
       arg_max(value, (observed_ts, value)) FILTER (WHERE ok) AS last_value
FROM u GROUP BY ALL
"""

ENTITY_FEATURES_SQL = f"""
WITH a AS ({CLEAN_APPLICATIONS_SQL}),
h AS (SELECT DISTINCT * FROM credit_history),
m AS (SELECT DISTINCT metric FROM h WHERE metric IS NOT NULL),
w AS (SELECT unnest([30, 90, 365]) AS window_days),
g AS (SELECT a.app_id, a.customer_id, a.applied_ts, m.metric, w.window_days FROM a, m, w),
j AS (
  SELECT g.app_id, g.metric, g.window_days, h.value, h.observed_ts, g.applied_ts
  FROM g LEFT JOIN h ON h.customer_id = g.customer_id AND h.metric = g.metric
   AND h.value IS NOT NULL AND NOT isnan(h.value)
   AND h.observed_ts >= g.applied_ts - to_days(g.window_days) AND h.observed_ts < g.applied_ts)
SELECT app_id, metric, window_days::INTEGER AS window_days, count(value) AS n_obs,
       sum(value) AS sum_value, avg(value) AS mean_value, max(value) AS max_value,
       floor((epoch_us(max(applied_ts)) - epoch_us(max(observed_ts))) / 86400000000)::INTEGER AS days_since_last
FROM j GROUP BY ALL
"""

SERIES_FEATURES_SQL = f"""
WITH s AS (
  SELECT customer_id, month, sum_value AS x FROM ({MONTHLY_HISTORY_SQL})
  WHERE metric = '{PAYROLL_METRIC}' AND n_obs > 0),
t AS (
  SELECT customer_id, x,
         datediff('month', min(month) OVER (PARTITION BY customer_id), month)::DOUBLE AS t,
         lag(x) OVER (PARTITION BY customer_id ORDER BY month) AS x_prev FROM s)
SELECT customer_id, count(*) AS n_months, stddev_samp(x) AS sd,
       CASE WHEN avg(x) <> 0 THEN stddev_samp(x) / avg(x) END AS cv,
       CASE WHEN count(*) >= 2 THEN regr_slope(x, t) END AS trend, avg(abs(x - x_prev)) AS mean_abs_change,
       CASE WHEN var_samp(x) <> 0 THEN covar_samp(x_prev, x) / var_samp(x) END AS lag1
FROM t GROUP BY customer_id
"""
