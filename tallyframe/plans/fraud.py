"""Fraud analytics on clean transfers: per-transfer velocity features, loss
reporting, score-service metrics, cheap distinct and quantile estimates,
destination account review, oversampling and note terms.

Per-customer time scans are chunked by event time: a customer
holding a tenth of all transfers is spread over many tasks, and values
that cross chunk borders are carried through small per-chunk tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import utc_date, utc_hour, utc_month
from tallyframe.functions.predicates import clean_lower
from tallyframe.functions.stats import ratio, sigmoid
from tallyframe.functions.text import letter_tokens
from tallyframe.operators.ordered import before_chunks, ordered_position, trailing_count, trailing_totals
from tallyframe.operators.picking import pick_one
from tallyframe.plans.transfers import clean_transfers, labelled_transfers
from tallyframe.sources.tables import read_table

MICROS_PER_HOUR = 3_600_000_000
VELOCITY_WINDOWS = {"1h": MICROS_PER_HOUR, "24h": 24 * MICROS_PER_HOUR}
#: A month: few customers send so much in one that a task can't sort it, and most months of most customers hold several transfers.
CHUNK_MICROS = 30 * 24 * MICROS_PER_HOUR
MONEY = "decimal(24,2)"


# Fixed live and shadow fraud models: intercept and weights of
# (amount > 20000, UTC hour in 1..5, no device, no customer segment).
LIVE_WEIGHTS = (-6.0, 1.3, 1.0, 1.2, 0.5)
SHADOW_WEIGHTS = (-5.5, 1.0, 1.2, 1.5, 0.0)
LARGE_AMOUNT = 20000
ALERT_CUTOFF = 0.5
# A customer's fifth transfer within one hour raises a velocity alert.
VELOCITY_LIMIT = 5


def fixed_model_score(weights):
    x1 = (F.col("amount") > LARGE_AMOUNT).cast("double")
    x2 = utc_hour(F.col("event_ts")).between(1, 5).cast("double")
    x3 = F.col("device_id").isNull().cast("double")
    x4 = F.col("segment").isNull().cast("double")
    b0, b1, b2, b3, b4 = weights
    return sigmoid(F.lit(b0) + b1 * x1 + b2 * x2 + b3 * x3 + b4 * x4)


def alerts_of(scored: DataFrame) -> DataFrame:
    """Alerting transfers among ``scored`` (one row per transfer with
    customer_id, event_ts, amount and live_score): 'score' when the live
    score reaches the cutoff, else 'velocity' when the customer has at
    least VELOCITY_LIMIT transfers, this one included, in the hour ending
    at its event time (start exclusive).

    The hour is counted per customer-hour bucket, so a customer holding a
    large share of all transfers is spread over many tasks.
    """
    counted = trailing_count(scored, ["customer_id"], F.unix_micros("event_ts"), MICROS_PER_HOUR, "n_hour")
    reason = (F.when(F.col("live_score") >= ALERT_CUTOFF, F.lit("score"))
              .when(F.col("n_hour") >= VELOCITY_LIMIT, F.lit("velocity")))
    return counted.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "transfer_id", "customer_id", "event_ts", "amount", "reason")


def fraud_alerts_of(deliveries: DataFrame, holders: DataFrame) -> DataFrame:
    """Alerts over a table of transfer deliveries, each transfer taken once
    (its first delivery), scored with the live model."""
    once = pick_one(deliveries, ["transfer_id"], ["ingest_ts"],
                    carry=["customer_id", "event_ts", "amount", "device_id"])
    scored = once.join(holders.select("customer_id", "segment"), "customer_id", "left").select(
        "transfer_id", "customer_id", "event_ts", "amount", fixed_model_score(LIVE_WEIGHTS).alias("live_score"))
    return alerts_of(scored)


def with_earlier(rows: DataFrame, windows: dict[str, int] = VELOCITY_WINDOWS, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """What each customer had sent before each row: ``n_`` and ``amt_`` per window [t - w, t), ``n_before`` and
    ``amount_before`` over all earlier rows that ``counts``, and the last one's time and city as ``prev``.

    ``rows`` holds transfer_id, customer_id, amount, city, the time ``m`` and
    ``counts``. They are dealt out once, by customer and chunk of time.
    """
    span = max(chunk_micros, *windows.values())
    rows = rows.withColumn("one", F.lit(1))
    trailing = trailing_totals(rows, ["customer_id"], "m", {
        name: item for w, width in windows.items() for name, item in ((f"n_{w}", ("one", width)), (f"amt_{w}", ("amount", width)))}, span)
    place, counted = F.struct("m", "city"), {"n_before": F.when(F.col("counts"), 1), "amount_before": F.when(F.col("counts"), F.col("amount"))}
    opening = before_chunks(rows.withColumn("_chunk", F.floor(F.col("m") / span)), ["customer_id"], "_chunk",
                            {f"_{name}": c for name, c in counted.items()}, place, F.struct("m", "transfer_id"))
    earlier = Window.partitionBy("customer_id", "_chunk").orderBy("m", "transfer_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = trailing.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for name, c in counted.items()],
                              F.last(place).over(earlier).alias("prev"))
    return scanned.join(opening, ["customer_id", "_chunk"]).withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in counted} | {"prev": F.coalesce("prev", "_last")})


def velocity_features_of(transfers: DataFrame, windows: dict[str, int] = VELOCITY_WINDOWS,
                         chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Trailing counts and amounts over [t - w, t), time since the previous
    transfer, amount against the mean of all earlier transfers and change
    of city, per transfer in (event_ts, transfer_id) order per customer.

    One narrow row per transfer passes through all steps, so the transfers
    are read and de-duplicated once and never joined to themselves.
    """
    seen = with_earlier(transfers.select("transfer_id", "customer_id", "amount", "city", F.unix_micros("event_ts").alias("m"),
                                         F.lit(True).alias("counts")), windows, chunk_micros)
    mean = F.try_divide(F.col("amount_before").cast("double"), F.col("n_before"))
    return seen.select(
        "transfer_id", "customer_id",
        *[c for name in windows for c in (F.col(f"n_{name}").cast("bigint").alias(f"n_{name}"), F.col(f"amt_{name}").cast(MONEY).alias(f"amt_{name}"))],
        ((F.col("m") - F.col("prev.m")) / 1e6).alias("secs_since_prev"),
        F.try_divide(F.col("amount").cast("double"), mean).alias("amount_ratio"),
        (F.col("city") != F.col("prev.city")).alias("city_changed"))


def velocity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent velocity, gap since the previous transfer, amount ratio and city change."""
    return velocity_features_of(clean_transfers(spark, base_dir, ["customer_id", "amount", "city"]))


def fraud_type_key(c):
    """Lower-cased fraud type with runs of spaces or underscores as one underscore."""
    return F.regexp_replace(F.lower(F.trim(c)), r"[ _]+", "_")


def fraud_loss_summary_of(cases: DataFrame, transfers: DataFrame) -> DataFrame:
    confirmed = cases.where(clean_lower(F.col("status")) == "confirmed").withColumn(
        "fraud_type", fraud_type_key(F.col("fraud_type")))
    per_transfer = confirmed.groupBy("transfer_id").agg(
        F.max("loss_amount").alias("loss"),
        F.min_by("fraud_type", F.struct("reported_ts", "case_id")).alias("fraud_type"))
    rows = per_transfer.join(transfers.select("transfer_id", "event_ts", "amount"), "transfer_id")
    return rows.groupBy(utc_month(F.col("event_ts")).alias("month"), "fraud_type").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum("loss").cast(MONEY).alias("loss"),
        F.sum("amount").cast(MONEY).alias("amount"))


def fraud_loss_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly confirmed fraud transfers, losses and amounts by fraud type."""
    return fraud_loss_summary_of(read_table(spark, base_dir, "fraud_cases"),
                                 clean_transfers(spark, base_dir))


def approx_distinct_devices_of(transfers: DataFrame) -> DataFrame:
    """Distinct devices and destination accounts per customer.

    Counted exactly with two-level grouping: (customer, value) pairs are
    de-duplicated map-side first, so a customer with a huge share of rows
    sends only its distinct values through the shuffle. This is cheaper than
    a per-customer sketch, whose fixed-size buffer per group costs more than
    the few values most customers have, and it is exact.
    """
    devices = (transfers.where(F.col("device_id").isNotNull())
               .select("customer_id", "device_id").distinct()
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("devices")))
    accounts = (transfers.where(F.col("dest_account").isNotNull())
                .select("customer_id", "dest_account").distinct()
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts")))
    customers = transfers.select("customer_id").distinct()
    return (customers.join(devices, "customer_id", "left").join(accounts, "customer_id", "left")
            .select("customer_id", F.coalesce("devices", F.lit(0)).cast("double").alias("devices"),
                    F.coalesce("accounts", F.lit(0)).cast("double").alias("accounts")))


def approx_distinct_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_devices_of(read_table(spark, base_dir, "transfers"))


QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles_of(transfers: DataFrame) -> DataFrame:
    """Per channel, amounts at the 50th, 90th and 99th percentiles from a
    mergeable quantile summary (rank error at most 1 / 10,000 of n)."""
    qs = transfers.groupBy("channel").agg(
        F.percentile_approx("amount", QUANTILES, QUANTILE_ACCURACY).alias("_v"))
    cells = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_v").alias("v"))
    return qs.select("channel", F.inline(cells)).select(
        "channel", F.col("q").cast("double").alias("q"), F.col("v").cast("double").alias("amount_q"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_amount_quantiles_of(clean_transfers(spark, base_dir))


TOP_ACCOUNTS = 20


def top_destination_accounts_of(labelled: DataFrame, transfers: DataFrame, k: int = TOP_ACCOUNTS) -> DataFrame:
    rows = labelled.join(transfers.select("transfer_id", "dest_account"), "transfer_id")
    per = rows.groupBy("dest_account").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.count_distinct("customer_id").alias("n_customers"),
        F.sum("amount").cast(MONEY).alias("amount"), F.sum("fraud").cast("bigint").alias("n_fraud"))
    top = per.orderBy(F.desc("n_transfers"), "dest_account").limit(k)
    # At most k rows remain, so a whole-table window is fine.
    rank = F.row_number().over(Window.orderBy(F.desc("n_transfers"), "dest_account"))
    return top.select(rank.cast("int").alias("rank"), "dest_account", "n_transfers",
                      "n_customers", "amount", "n_fraud")


def top_destination_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 destination accounts receiving the most transfers."""
    return top_destination_accounts_of(labelled_transfers(spark, base_dir),
                                       clean_transfers(spark, base_dir))


OVERSAMPLE_RATIO = 0.25


def oversample_of(labelled: DataFrame, target_ratio: float = OVERSAMPLE_RATIO) -> DataFrame:
    """Repeat fraud rows up to ``floor(ratio * n_nonfraud)`` copies in total.

    Each fraud row gets floor(T / n1) copies and the first T mod n1 fraud
    rows in hash order of transfer_id get one more, so the extra copies are
    spread repeatably. Only the two class counts reach the driver.
    """
    counts = labelled.agg(F.count_if(F.col("fraud") == 1).alias("n1"),
                          F.count_if(F.col("fraud") != 1).alias("n0")).first()
    n1, n0 = counts["n1"], counts["n0"]
    rows = labelled.select("transfer_id", F.col("fraud").cast("int").alias("fraud"))
    if n1 == 0:
        return rows.select("transfer_id", "fraud", F.lit(1).alias("copy_no"))
    target = max(n1, int(target_ratio * n0))
    base_copies, extra = divmod(target, n1)
    fraud = ordered_position(rows.where(F.col("fraud") == 1),
                             [F.xxhash64("transfer_id"), F.col("transfer_id")], name="_pos")
    copies = F.lit(base_copies) + (F.col("_pos") < extra).cast("int")
    repeated = fraud.select("transfer_id", "fraud",
                            F.explode(F.sequence(F.lit(1), copies)).alias("copy_no"))
    plain = rows.where(F.col("fraud") != 1).select("transfer_id", "fraud", F.lit(1).alias("copy_no"))
    return plain.unionByName(repeated)


def oversample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud training rows repeated to a 1:4 ratio against non-fraud rows."""
    return oversample_of(labelled_transfers(spark, base_dir))


CUTOFFS = [0.5, 0.7, 0.9]
SLA_MS = 300


def latest_scores(log: DataFrame) -> DataFrame:
    """One score per (transfer_id, model_name): the latest request, ties to
    the highest request_id."""
    return pick_one(log, ["transfer_id", "model_name"], ["logged_ts", "request_id"],
                    highest=True, carry=["score"])


def threshold_metrics_of(log: DataFrame, labelled: DataFrame, cutoffs=CUTOFFS) -> DataFrame:
    rows = latest_scores(log).join(labelled.select("transfer_id", "fraud", "amount"), "transfer_id")
    fraud = F.col("fraud") == 1
    aggs = []
    for c in cutoffs:
        flag = F.coalesce(F.col("score") >= c, F.lit(False))
        tag = str(c).replace(".", "_")
        aggs += [F.count_if(flag & fraud).alias(f"tp{tag}"), F.count_if(flag & ~fraud).alias(f"fp{tag}"),
                 F.count_if(~flag & fraud).alias(f"fn{tag}"), F.count_if(~flag & ~fraud).alias(f"tn{tag}"),
                 F.sum(F.when(flag & fraud, F.col("amount"))).alias(f"ac{tag}"),
                 F.sum(F.when(~flag & fraud, F.col("amount"))).alias(f"am{tag}")]
    per = rows.groupBy("model_name").agg(*aggs)
    cells = F.array(*[F.struct(
        F.lit(c).alias("cutoff"), *[F.col(f"{k}{str(c).replace('.', '_')}").alias(k)
                                    for k in ("tp", "fp", "fn", "tn", "ac", "am")])
        for c in cutoffs])
    zero = F.lit(0).cast(MONEY)
    return per.select("model_name", F.inline(cells)).select(
        "model_name", F.col("cutoff").cast("double"), "tp", "fp", "fn", "tn",
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        F.coalesce(F.col("ac").cast(MONEY), zero).alias("amount_caught"),
        F.coalesce(F.col("am").cast(MONEY), zero).alias("amount_missed"))


def threshold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and money caught or missed per model and cutoff."""
    return threshold_metrics_of(read_table(spark, base_dir, "score_log"),
                                labelled_transfers(spark, base_dir))


CHAMPION, CHALLENGER = "champion", "challenger"


def champion_challenger_of(log: DataFrame, labelled: DataFrame, cutoff: float = 0.5) -> DataFrame:
    scores = latest_scores(log).where(F.col("score").isNotNull())
    both = scores.groupBy("transfer_id").agg(
        F.max(F.when(F.col("model_name") == CHAMPION, F.col("score"))).alias("s_champion"),
        F.max(F.when(F.col("model_name") == CHALLENGER, F.col("score"))).alias("s_challenger"))
    rows = both.where(F.col("s_champion").isNotNull() & F.col("s_challenger").isNotNull()).join(
        labelled.select("transfer_id", "fraud", "amount"), "transfer_id")
    return rows.groupBy((F.col("s_champion") >= cutoff).alias("champion_flag"),
                        (F.col("s_challenger") >= cutoff).alias("challenger_flag")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("fraud").cast("bigint").alias("n_fraud"),
        F.sum("amount").cast(MONEY).alias("amount")).select(
        "champion_flag", "challenger_flag", "n", "n_fraud",
        ratio(F.col("n_fraud"), F.col("n")).alias("fraud_rate"), "amount")


def champion_challenger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement, swap-ins and swap-outs of the two fraud models with their fraud rates."""
    return champion_challenger_of(read_table(spark, base_dir, "score_log"),
                                  labelled_transfers(spark, base_dir))


def model_latency_daily_of(log: DataFrame, sla_ms: int = SLA_MS) -> DataFrame:
    """Daily requests, timeouts, mean score and latency profile per model.

    The 95th percentile is the exact discrete one; its aggregate keeps a
    count per distinct latency, so memory follows the latency range, not
    the number of requests.
    """
    return log.groupBy(utc_date(F.col("logged_ts")).alias("day"), "model_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("score").isNull()).alias("timeouts"),
        F.avg("score").alias("mean_score"), F.avg("latency_ms").alias("mean_latency"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").cast("int")
        .alias("p95_latency"),
        F.max("latency_ms").alias("max_latency"),
        F.avg((F.col("latency_ms") >= sla_ms).cast("double")).alias("share_over_sla"))


def model_latency_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_latency_daily_of(read_table(spark, base_dir, "score_log"))


MIN_SUPPORT = 20


def note_risk_terms_of(labelled: DataFrame, transfers: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    rows = labelled.select("transfer_id", "fraud").join(
        transfers.select("transfer_id", "note"), "transfer_id")
    overall = labelled.agg(F.avg(F.col("fraud").cast("double")).alias("r")).first()["r"]
    tokens = rows.select("fraud", F.explode(F.array_distinct(letter_tokens(F.col("note")))).alias("token"))
    per = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_transfers"),
                                      F.sum("fraud").cast("bigint").alias("n_fraud"))
    rate = ratio(F.col("n_fraud"), F.col("n_transfers"))
    lift = F.try_divide(rate, F.lit(overall)) if overall else F.lit(None).cast("double")
    return per.where(F.col("n_transfers") >= min_support).select(
        "token", "n_transfers", "n_fraud", rate.alias("fraud_rate"), lift.alias("lift"))


def note_risk_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of transfer notes ranked by their association with confirmed fraud."""
    return note_risk_terms_of(labelled_transfers(spark, base_dir), clean_transfers(spark, base_dir))


def _sql():
    from tallyframe.plans.transfers import CLEAN_TRANSFERS_SQL, LABEL_TRANSACTIONS_SQL
    return CLEAN_TRANSFERS_SQL, LABEL_TRANSACTIONS_SQL


_CLEAN, _LABELLED = _sql()

VELOCITY_FEATURES_SQL = f"""
WITH b AS (SELECT transfer_id, customer_id, amount, city, epoch_us(event_ts) AS m FROM ({_CLEAN}))
SELECT transfer_id, customer_id,
  count(*) OVER (PARTITION BY customer_id ORDER BY m RANGE BETWEEN {MICROS_PER_HOUR} PRECEDING AND 1 PRECEDING) AS n_1h,
  coalesce(sum(amount) OVER (PARTITION BY customer_id ORDER BY m RANGE BETWEEN {MICROS_PER_HOUR} PRECEDING AND 1 PRECEDING), 0)::DECIMAL(24,2) AS amt_1h,
  count(*) OVER (PARTITION BY customer_id ORDER BY m RANGE BETWEEN {24 * MICROS_PER_HOUR} PRECEDING AND 1 PRECEDING) AS n_24h,
  coalesce(sum(amount) OVER (PARTITION BY customer_id ORDER BY m RANGE BETWEEN {24 * MICROS_PER_HOUR} PRECEDING AND 1 PRECEDING), 0)::DECIMAL(24,2) AS amt_24h,
  (m - lag(m) OVER (PARTITION BY customer_id ORDER BY m, transfer_id)) / 1e6 AS secs_since_prev,
  CASE WHEN avg(amount::DOUBLE) OVER (PARTITION BY customer_id ORDER BY m, transfer_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <> 0 THEN
    amount::DOUBLE / avg(amount::DOUBLE) OVER (PARTITION BY customer_id ORDER BY m, transfer_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS amount_ratio,
  city <> lag(city) OVER (PARTITION BY customer_id ORDER BY m, transfer_id) AS city_changed
FROM b
"""

FRAUD_LOSS_SUMMARY_SQL = f"""
WITH c AS (
  SELECT *, regexp_replace(lower(trim(fraud_type)), '[ _]+', '_', 'g') AS ft FROM fraud_cases
  WHERE lower(trim(status)) = 'confirmed'),
p AS (SELECT transfer_id, max(loss_amount) AS loss, arg_min(ft, (reported_ts, case_id)) AS fraud_type
      FROM c GROUP BY transfer_id)
SELECT date_trunc('month', t.event_ts)::DATE AS month, p.fraud_type, count(*) AS n_transfers,
       sum(p.loss)::DECIMAL(24,2) AS loss, sum(t.amount)::DECIMAL(24,2) AS amount
FROM p JOIN ({_CLEAN}) t USING (transfer_id) GROUP BY ALL
"""

APPROX_DISTINCT_DEVICES_SQL = """
SELECT customer_id, count(DISTINCT device_id)::DOUBLE AS devices,
       count(DISTINCT dest_account)::DOUBLE AS accounts
FROM transfers GROUP BY customer_id
"""

TOP_DESTINATION_ACCOUNTS_SQL = f"""
WITH r AS (SELECT l.*, t.dest_account FROM ({_LABELLED}) l JOIN ({_CLEAN}) t USING (transfer_id)),
a AS (SELECT dest_account, count(*) AS n_transfers, count(DISTINCT customer_id) AS n_customers,
             sum(amount)::DECIMAL(24,2) AS amount, sum(fraud)::BIGINT AS n_fraud FROM r GROUP BY ALL)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n_transfers DESC, dest_account)::INTEGER AS rank, *
               FROM a) WHERE rank <= {TOP_ACCOUNTS}
"""

_LATEST_SQL = """
SELECT transfer_id, model_name, arg_max(score, (logged_ts, request_id)) AS score
FROM score_log GROUP BY ALL
"""

THRESHOLD_METRICS_SQL = f"""
WITH r AS (SELECT s.*, l.fraud, l.amount FROM ({_LATEST_SQL}) s JOIN ({_LABELLED}) l USING (transfer_id)),
c AS (SELECT unnest([0.5, 0.7, 0.9]) AS cutoff),
f AS (SELECT r.*, c.cutoff, coalesce(r.score >= c.cutoff, false) AS flag FROM r, c)
SELECT model_name, cutoff::DOUBLE AS cutoff,
       count(*) FILTER (WHERE flag AND fraud = 1) AS tp, count(*) FILTER (WHERE flag AND fraud <> 1) AS fp,
       count(*) FILTER (WHERE NOT flag AND fraud = 1) AS fn, count(*) FILTER (WHERE NOT flag AND fraud <> 1) AS tn,
       CASE WHEN count(*) FILTER (WHERE flag) > 0 THEN
         count(*) FILTER (WHERE flag AND fraud = 1) / count(*) FILTER (WHERE flag) END AS precision,
       CASE WHEN count(*) FILTER (WHERE fraud = 1) > 0 THEN
         count(*) FILTER (WHERE flag AND fraud = 1) / count(*) FILTER (WHERE fraud = 1) END AS recall,
       coalesce(sum(amount) FILTER (WHERE flag AND fraud = 1), 0)::DECIMAL(24,2) AS amount_caught,
       coalesce(sum(amount) FILTER (WHERE NOT flag AND fraud = 1), 0)::DECIMAL(24,2) AS amount_missed
FROM f GROUP BY ALL
"""

CHAMPION_CHALLENGER_SQL = f"""
WITH s AS (SELECT * FROM ({_LATEST_SQL}) WHERE score IS NOT NULL),
b AS (SELECT transfer_id, max(score) FILTER (WHERE model_name = 'champion') AS sc,
             max(score) FILTER (WHERE model_name = 'challenger') AS sx FROM s GROUP BY transfer_id),
r AS (SELECT b.*, l.fraud, l.amount FROM b JOIN ({_LABELLED}) l USING (transfer_id)
      WHERE sc IS NOT NULL AND sx IS NOT NULL)
SELECT sc >= 0.5 AS champion_flag, sx >= 0.5 AS challenger_flag, count(*) AS n,
       sum(fraud)::BIGINT AS n_fraud, sum(fraud) / count(*) AS fraud_rate,
       sum(amount)::DECIMAL(24,2) AS amount
FROM r GROUP BY ALL
"""

MODEL_LATENCY_DAILY_SQL = f"""
SELECT CAST(logged_ts AS DATE) AS day, model_name, count(*) AS requests,
       count(*) FILTER (WHERE score IS NULL) AS timeouts, avg(score) AS mean_score,
       avg(latency_ms) AS mean_latency, quantile_disc(latency_ms, 0.95)::INTEGER AS p95_latency,
       max(latency_ms) AS max_latency, avg(CASE WHEN latency_ms >= {SLA_MS} THEN 1.0 ELSE 0.0 END) AS share_over_sla
FROM score_log GROUP BY ALL
"""

NOTE_RISK_TERMS_SQL = f"""
WITH l AS ({_LABELLED}),
r AS (SELECT l.transfer_id, l.fraud, t.note FROM l JOIN ({_CLEAN}) t USING (transfer_id)),
k AS (SELECT DISTINCT transfer_id, fraud, unnest(regexp_extract_all(lower(note), '\\p{{L}}+')) AS token
      FROM r WHERE note IS NOT NULL),
o AS (SELECT avg(fraud::DOUBLE) AS rate FROM l)
SELECT token, count(*) AS n_transfers, sum(fraud)::BIGINT AS n_fraud, sum(fraud) / count(*) AS fraud_rate,
       CASE WHEN (SELECT rate FROM o) > 0 THEN sum(fraud) / count(*) / (SELECT rate FROM o) END AS lift
FROM k GROUP BY token HAVING count(*) >= {MIN_SUPPORT}
"""
