"""Date and time expressions that do not depend on the session time zone.

Timestamps are instants; their UTC calendar date and hour are computed from
epoch seconds, so results are the same whatever ``spark.sql.session.timeZone``
says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Strict ISO calendar date: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "MM")


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "MM")


def strict_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; anything else (other layouts,
    impossible dates such as 2024-02-30, empty or null text) gives null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def short_us_date(d: Column) -> Column:
    """'Dec 10, 2025' style date text."""
    return F.date_format(d, "MMM d, yyyy")


def long_us_date(d: Column) -> Column:
    """'December 10, 2025' style date text."""
    return F.date_format(d, "MMMM d, yyyy")


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)
