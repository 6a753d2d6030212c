"""Transfer ingestion and fraud labelling: validation with quarantine,
one row per transfer, case labels and customer context."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import utc_date
from tallyframe.functions.predicates import clean_lower
from tallyframe.operators.picking import pick_one
from tallyframe.sources.sinks import publish
from tallyframe.sources.tables import read_table

# Currencies accepted by the payment feed.
CURRENCIES = ["MXN", "USD"]

TRANSFER_COLUMNS = ["transfer_id", "customer_id", "event_ts", "ingest_ts", "event_date", "amount",
                    "currency", "channel", "dest_bank", "dest_account", "note", "city",
                    "latitude", "longitude", "device_id"]


def invalid_reason():
    """The first rule a delivery breaks, or null for a valid one."""
    amount, currency = F.col("amount"), F.col("currency")
    event_ts, ingest_ts = F.col("event_ts"), F.col("ingest_ts")
    return (F.when(F.coalesce(amount <= 0, F.lit(True)), F.lit("amount_not_positive"))
            .when(~F.coalesce(currency.isin(CURRENCIES), F.lit(False)), F.lit("unknown_currency"))
            .when(F.coalesce(event_ts > ingest_ts, F.lit(True)), F.lit("event_after_ingest")))


def quarantine_of(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def clean_transfers_of(raw: DataFrame, columns: Sequence[str] = TRANSFER_COLUMNS) -> DataFrame:
    """Valid deliveries reduced to one row per transfer_id: the earliest
    ingest_ts and the number of valid deliveries. Deliveries of a transfer
    are identical apart from ingest_ts.

    Only ``columns`` and the event time are shuffled and returned with them."""
    valid = raw.where(invalid_reason().isNull())
    kept = ["transfer_id", "event_ts", "event_date", *columns]
    carry = [c for c in raw.columns if c in kept and c != "transfer_id"]
    once = pick_one(valid, ["transfer_id"], ["ingest_ts"], carry=carry,
                    extra_aggs=[F.count(F.lit(1)).alias("n_deliveries")])
    return once.withColumn("event_date", utc_date(F.col("event_ts"))).select(
        *[c for c in TRANSFER_COLUMNS if c in kept], "n_deliveries")


def clean_transfers(spark: SparkSession, base_dir: str, columns: Sequence[str] = TRANSFER_COLUMNS) -> DataFrame:
    return clean_transfers_of(read_table(spark, base_dir, "transfers"), columns)


def ingest_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw deliveries, write invalid ones to quarantine with a
    reason and write one row per transfer partitioned by event_date.

    Both tables are overwritten as a whole, so rerunning over the same
    input leaves them unchanged.
    """
    raw = read_table(spark, base_dir, "transfers")
    publish(quarantine_of(raw), "transfers_quarantine")
    return publish(clean_transfers_of(raw), "transfers", partition_by=["event_date"])


def case_labels(cases: DataFrame) -> DataFrame:
    """Per transfer: confirmed-fraud flag, number of cases and first report."""
    confirmed = clean_lower(F.col("status")) == "confirmed"
    return cases.groupBy("transfer_id").agg(
        F.max(F.coalesce(confirmed, F.lit(False)).cast("int")).alias("fraud"),
        F.count(F.lit(1)).alias("n_cases"), F.min("reported_ts").alias("first_report_ts"))


def label_transactions_of(transfers: DataFrame, cases: DataFrame, holders: DataFrame) -> DataFrame:
    labels = case_labels(cases)
    context = holders.select("customer_id", "segment", "state")
    return (transfers.select("transfer_id", "customer_id", "event_ts", "amount")
            .join(labels, "transfer_id", "left")
            .join(context, "customer_id", "left")
            .select("transfer_id", "customer_id", "event_ts", "amount",
                    F.coalesce("fraud", F.lit(0)).alias("fraud"),
                    F.coalesce("n_cases", F.lit(0)).cast("bigint").alias("n_cases"),
                    "first_report_ts", "segment", "state"))


def labelled_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    from tallyframe.plans.customers import current_holders
    return label_transactions_of(clean_transfers(spark, base_dir),
                                 read_table(spark, base_dir, "fraud_cases"),
                                 current_holders(spark, base_dir))


def label_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean transfer with its fraud label, case count and customer context."""
    return labelled_transfers(spark, base_dir)


CLEAN_TRANSFERS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY transfer_id ORDER BY ingest_ts) AS rn,
         count(*) OVER (PARTITION BY transfer_id) AS n_deliveries
  FROM transfers
  WHERE amount > 0 AND currency IN ('MXN', 'USD') AND event_ts <= ingest_ts)
SELECT transfer_id, customer_id, event_ts, ingest_ts, CAST(event_ts AS DATE) AS event_date, amount,
       currency, channel, dest_bank, dest_account, note, city, latitude, longitude, device_id,
       n_deliveries
FROM v WHERE rn = 1
"""

def _label_sql() -> str:
    from tallyframe.plans.customers import CURRENT_HOLDERS_SQL
    return _LABEL_TEMPLATE.format(clean=CLEAN_TRANSFERS_SQL, holders=CURRENT_HOLDERS_SQL)


_LABEL_TEMPLATE = """
WITH t AS ({clean}),
c AS (SELECT transfer_id, max(CASE WHEN lower(trim(status)) = 'confirmed' THEN 1 ELSE 0 END) AS fraud,
             count(*) AS n_cases, min(reported_ts) AS first_report_ts FROM fraud_cases GROUP BY transfer_id),
h AS ({holders})
SELECT t.transfer_id, t.customer_id, t.event_ts, t.amount, coalesce(c.fraud, 0) AS fraud,
       coalesce(c.n_cases, 0) AS n_cases, c.first_report_ts, h.segment, h.state
FROM t LEFT JOIN c USING (transfer_id) LEFT JOIN h USING (customer_id)
"""


LABEL_TRANSACTIONS_SQL = _label_sql()
