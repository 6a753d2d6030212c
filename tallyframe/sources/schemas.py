"""Declared schemas of the raw tables.

Jobs read with these schemas instead of trusting what a file says, so a
changed upstream type fails the read instead of flowing on with a guessed
type. Timestamps are UTC instants; money is decimal.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType,
                               FloatType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STR = StringType()
I64 = LongType()
I32 = IntegerType()
F64 = DoubleType()
TS = TimestampType()
DATE = DateType()

SITE_ENTRIES = _schema(
    ("entry_id", I64), ("slug", STR), ("kind", STR), ("title", STR), ("summary", STR),
    ("published", STR), ("body", ArrayType(STR)), ("tags", ArrayType(STR)),
    ("links", StructType([StructField("code", STR), StructField("demo", STR)])),
)

VIEW_EVENTS = _schema(
    ("obs_id", I64), ("session_id", I64), ("batch_seq", I64), ("target_id", STR),
    ("is_intersecting", BooleanType()), ("ratio", F64), ("observed_ts", TS),
)

ACCOUNT_HOLDERS = _schema(
    ("customer_id", I64), ("birth_date", DATE), ("state", STR), ("employer_id", I64),
    ("monthly_income", F64), ("segment", STR), ("products", ArrayType(STR)),
    ("digital_logins_90d", I32), ("avg_balance", F64), ("tenure_months", I32),
    ("opened_date", DATE), ("updated_ts", TS),
)

APPLICANTS = _schema(
    ("app_id", I64), ("customer_id", I64), ("applied_ts", TS), ("product", STR),
    ("channel", STR), ("employer_id", I64), ("requested_amount", DecimalType(12, 2)),
    ("term_months", I32), ("declared_income", F64), ("bureau_score", I32),
    ("score_old", I32), ("decision", STR), ("decision_ts", TS),
)

LOAN_STATUS = _schema(
    ("app_id", I64), ("snapshot_month", DATE), ("mob", I32), ("days_past_due", I32),
    ("status", STR), ("principal_balance", DecimalType(14, 2)),
    ("paid_amount", DecimalType(14, 2)), ("reported_ts", TS),
)

CREDIT_HISTORY = _schema(
    ("customer_id", I64), ("observed_ts", TS), ("source", STR), ("metric", STR), ("value", F64),
)

TRANSFERS = _schema(
    ("transfer_id", I64), ("customer_id", I64), ("event_ts", TS), ("ingest_ts", TS),
    ("amount", DecimalType(14, 2)), ("currency", STR), ("channel", STR), ("dest_bank", STR),
    ("dest_account", STR), ("note", STR), ("city", STR), ("latitude", F64),
    ("longitude", F64), ("device_id", STR),
)

FRAUD_CASES = _schema(
    ("case_id", I64), ("transfer_id", I64), ("reported_ts", TS), ("status", STR),
    ("fraud_type", STR), ("loss_amount", DecimalType(14, 2)), ("closed_ts", TS),
)

SCORE_LOG = _schema(
    ("request_id", I64), ("transfer_id", I64), ("model_name", STR), ("model_version", STR),
    ("score", F64), ("latency_ms", I32), ("logged_ts", TS),
)

COLLECTION_TURNS = _schema(
    ("contact_id", I64), ("turn", I32), ("app_id", I64), ("customer_id", I64),
    ("channel", STR), ("speaker", STR), ("turn_ts", TS), ("text", STR),
    ("days_past_due", I32), ("balance_due", DecimalType(12, 2)), ("sentiment", STR),
)

CAMPAIGN_EXPOSURES = _schema(
    ("exposure_id", I64), ("customer_id", I64), ("campaign_id", STR), ("arm", STR),
    ("channel", STR), ("offer", STR), ("sent_ts", TS), ("converted_ts", TS),
)

EMPLOYERS = _schema(
    ("employer_id", I64), ("employer_name", STR), ("sector", STR), ("headcount", I32),
    ("size_band", STR), ("state", STR), ("registered_date", DATE),
)

EMBEDDINGS = _schema(
    ("vec_id", I64), ("embedding", ArrayType(FloatType())), ("label", I32),
)

DEVICE_ENROLMENTS = _schema(
    ("enrolment_id", I64), ("customer_id", I64), ("device_id", STR), ("platform", STR), ("enrolled_ts", TS),
)

PAYEE_REGISTRATIONS = _schema(
    ("registration_id", I64), ("customer_id", I64), ("dest_account", STR), ("holder_id", I64), ("registered_ts", TS),
)

SCHEMAS = {
    "site_entries": SITE_ENTRIES,
    "view_events": VIEW_EVENTS,
    "account_holders": ACCOUNT_HOLDERS,
    "applicants": APPLICANTS,
    "loan_status": LOAN_STATUS,
    "credit_history": CREDIT_HISTORY,
    "transfers": TRANSFERS,
    "fraud_cases": FRAUD_CASES,
    "score_log": SCORE_LOG,
    "collection_turns": COLLECTION_TURNS,
    "campaign_exposures": CAMPAIGN_EXPOSURES,
    "employers": EMPLOYERS,
    "embeddings": EMBEDDINGS,
    "device_enrolments": DEVICE_ENROLMENTS,
    "payee_registrations": PAYEE_REGISTRATIONS,
}
