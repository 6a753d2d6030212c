"""Fraud reports joined to the scores that were given weeks before them.

Score requests and fraud reports arrive as one stream of two kinds of rows,
in any relation to each other. Requests lie in a stored table by day. A new
report reopens only the days on which it finds a request, and a day that is
older than any report can reach is never read again, so nothing is held in
memory between micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.functions.dates import utc_date
from tallyframe.functions.predicates import clean_lower
from tallyframe.functions.stats import ratio
from tallyframe.plans.fraud import ALERT_CUTOFF
from tallyframe.session import cut_lineage
from tallyframe.sources.store import Change, TableStore
from tallyframe.sources.tables import read_stream
from tallyframe.streaming.sinks import run_available, stream_dirs

#: Days after a request in which a report on its transfer counts.
REPORT_DAYS = 60
REQUEST_SCHEMA = (StructType().add("request_id", "long").add("transfer_id", "long").add("model_name", "string")
                  .add("logged_ts", "timestamp").add("flagged", "boolean").add("first_report_ts", "timestamp").add("day", "date"))
REPORT_SCHEMA = StructType().add("transfer_id", "long").add("reported_ts", "timestamp").add("day", "date")
DAILY_SCHEMA = (StructType().add("model_name", "string").add("n", "long").add("tp", "long").add("fp", "long").add("fn", "long")
                .add("precision", "double").add("recall", "double").add("day", "date"))


def _first_reports(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """``request_id``, ``day`` and the earliest report that counts, for the requests that have one."""
    delay = F.unix_micros("reported_ts") - F.unix_micros("logged_ts")
    return (requests.join(reports.select("transfer_id", "reported_ts"), "transfer_id")
            .where(delay.between(0, REPORT_DAYS * 86_400_000_000))
            .groupBy("request_id", "day").agg(F.min("reported_ts").alias("found")))


def _days(rows: DataFrame, back: int = 0, ahead: int = 0) -> list[dt.date]:
    found = [row["day"] for row in rows.select("day").distinct().collect()]
    return sorted({day + dt.timedelta(days=k) for day in found for k in range(-back, ahead + 1)})


def daily_quality(requests: DataFrame) -> DataFrame:
    """Precision and recall per day and model, by the reports known so far."""
    fraud = F.col("first_report_ts").isNotNull()
    counts = requests.groupBy("day", "model_name").agg(
        F.count("*").alias("n"), F.count_if(F.col("flagged") & fraud).alias("tp"), F.count_if(F.col("flagged") & ~fraud).alias("fp"),
        F.count_if(~F.col("flagged") & fraud).alias("fn"))
    return counts.select("model_name", "n", "tp", "fp", "fn", ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                         ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"), "day")


def merge_feedback(store: TableStore, requests: DataFrame, reports: DataFrame, batch: str) -> None:
    """Add new requests and reports; nothing if the batch was merged already."""
    if store.has_merged(batch):
        return
    requests, reports = cut_lineage(requests), cut_lineage(reports)
    earlier = store.read("requests", REQUEST_SCHEMA, "day", _days(reports, back=REPORT_DAYS))
    sooner = _first_reports(earlier, reports).join(earlier.select("request_id", "first_report_ts"), "request_id").where(
        "first_report_ts is null or found < first_report_ts")
    touched = sorted({*_days(requests), *_days(sooner)})
    days = earlier.sparkSession.createDataFrame([(day,) for day in touched], StructType().add("day", "date"))
    known = store.read("reports", REPORT_SCHEMA, "day", _days(days, ahead=REPORT_DAYS)).unionByName(reports)
    rows = store.read("requests", REQUEST_SCHEMA, "day", touched).unionByName(requests)
    merged = cut_lineage(rows.join(_first_reports(rows, known), ["request_id", "day"], "left").withColumn(
        "first_report_ts", F.col("found")).select(*REQUEST_SCHEMA.fieldNames()))
    store.merge(batch, [Change("requests", merged, "day"), Change("reports", reports, "day", adds=True),
                        Change("daily", daily_quality(merged), "day")])


def stream_fraud_feedback(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Every score request with the confirmed fraud reported within 60 days of it.

    The job's store also holds each model's daily precision and recall, in
    the table ``daily``.
    """
    dirs = stream_dirs(spark, "stream_fraud_feedback", run_dir)
    scored = read_stream(spark, base_dir, "score_log", max_files_per_trigger).select(
        "request_id", "transfer_id", "model_name", "logged_ts", F.coalesce(F.col("score") >= ALERT_CUTOFF, F.lit(False)).alias("flagged"),
        F.lit(None).cast("timestamp").alias("reported_ts"))
    reported = read_stream(spark, base_dir, "fraud_cases", max_files_per_trigger).where(
        clean_lower(F.col("status")) == "confirmed").select("transfer_id", "reported_ts")
    both = scored.unionByName(reported, allowMissingColumns=True)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        requests = batch.where("request_id is not null").select(
            *REQUEST_SCHEMA.fieldNames()[:5], F.lit(None).cast("timestamp").alias("first_report_ts"), utc_date(F.col("logged_ts")).alias("day"))
        reports = batch.where("request_id is null").select("transfer_id", "reported_ts", utc_date(F.col("reported_ts")).alias("day"))
        merge_feedback(TableStore(batch.sparkSession, dirs["output"]), requests, reports, str(epoch_id))

    run_available(both.writeStream.foreachBatch(sink), dirs["checkpoint"])
    return TableStore(spark, dirs["output"]).read("requests", REQUEST_SCHEMA, "day").select(
        "request_id", "transfer_id", "model_name", "logged_ts", "flagged", F.col("first_report_ts").isNotNull().cast("int").alias("fraud"),
        "first_report_ts")


FRAUD_FEEDBACK_SQL = f"""
WITH c AS (SELECT transfer_id, reported_ts FROM fraud_cases WHERE lower(trim(status)) = 'confirmed'),
f AS (SELECT s.request_id, min(c.reported_ts) AS first_report_ts FROM score_log s JOIN c ON c.transfer_id = s.transfer_id
      AND c.reported_ts >= s.logged_ts AND c.reported_ts <= s.logged_ts + to_days({REPORT_DAYS}) GROUP BY s.request_id)
SELECT s.request_id, s.transfer_id, s.model_name, s.logged_ts, coalesce(s.score >= 0.5, false) AS flagged,
       CASE WHEN f.request_id IS NULL THEN 0 ELSE 1 END AS fraud, f.first_report_ts
FROM score_log s LEFT JOIN f USING (request_id)
"""
