"""Schemas for the input data and warehouse tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
# Timestamps are wall-clock values and must not be shifted by the session or system time zone.
TIME = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(20, 2)
FEE = DecimalType(10, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TRANSACTION = {
    "transaction_id": TEXT,
    "sender_phone": TEXT,
    "receiver_phone": TEXT,
    "transaction_type": TEXT,
    "amount": MONEY,
    "fee": FEE,
    "transaction_date": TIME,
    "location": TEXT,
    "currency": TEXT,
    "status": TEXT,
    "fraud_risk_score": INT,
    "merchant_id": TEXT,
    "reference_number": TEXT,
    "channel": TEXT,
    "category": TEXT,
}

TRANSACTION = _schema(**_TRANSACTION)
FEED = _schema(feed_seq=BIGINT, **_TRANSACTION, arrived_at=TIME)
RAW = _schema(**_TRANSACTION, load_timestamp=TIME)
# A stored transaction without its derived columns, which can be recomputed.
STORED = _schema(transaction_key=BIGINT, **_TRANSACTION, load_timestamp=TIME)

_TRANSFORMED = {
    "transaction_id": TEXT,
    "sender_phone": TEXT,
    "receiver_phone": TEXT,
    "transaction_type": TEXT,
    "amount": MONEY,
    "fee": FEE,
    "transaction_date": TIME,
    "date_part_date": DATE,
    "year": INT,
    "month": INT,
    "day_of_week": INT,
    "hour_of_day": INT,
    "location": TEXT,
    "currency": TEXT,
    "status": TEXT,
    "fraud_risk_score": INT,
    "fraud_category": TEXT,
    "merchant_id": TEXT,
    "reference_number": TEXT,
    "channel": TEXT,
    "category": TEXT,
    "sender_region": TEXT,
    "receiver_region": TEXT,
    "transaction_volume_category": TEXT,
    "is_suspicious_velocity": INT,
    "time_since_prev_transaction": DoubleType(),
}

TRANSFORMED = _schema(**_TRANSFORMED)
WAREHOUSE_TRANSACTION = _schema(
    transaction_key=BIGINT, **_TRANSFORMED, load_timestamp=TIME
)

ALERT = _schema(
    alert_id=BIGINT,
    transaction_id=TEXT,
    alert_timestamp=TIME,
    risk_score=INT,
    alert_type=TEXT,
    status=TEXT,
    analyst_assigned=TEXT,
    resolution_notes=TEXT,
    resolved_timestamp=TIME,
)

DAILY_SUMMARY = _schema(
    summary_date=DATE,
    total_transactions=BIGINT,
    total_amount=MONEY_TOTAL,
    total_fees=MONEY,
    avg_transaction_amount=MONEY,
    max_transaction_amount=MONEY,
    unique_users=BIGINT,
    fraud_attempts=BIGINT,
    successful_transactions=BIGINT,
    failed_transactions=BIGINT,
)

ALERT_REVIEW = _schema(
    review_id=BIGINT,
    alert_id=BIGINT,
    reviewed_at=TIME,
    status=TEXT,
    analyst_assigned=TEXT,
    resolution_notes=TEXT,
)
FRAUD_LABEL = _schema(transaction_id=TEXT, is_fraud=INT)
CSV_LINE = _schema(file_id=BIGINT, line_no=BIGINT, line_text=TEXT)
LOCATION_REGION = _schema(location=TEXT, region_name=TEXT)
TYPE_CATEGORY = _schema(transaction_type=TEXT, category=TEXT)

# Tables maintained by the streaming jobs.
HOURLY_VOLUME = _schema(
    hour_start=TIME,
    category=TEXT,
    transaction_count=BIGINT,
    total_amount=MONEY_TOTAL,
    high_risk_count=BIGINT,
)
FEED_QUALITY = _schema(
    arrival_hour=TIME,
    rows_in=BIGINT,
    missing_required=BIGINT,
    negative_amounts=BIGINT,
    scores_out_of_range=BIGINT,
    duplicate_ids=BIGINT,
    too_late=BIGINT,
    future_dated=BIGINT,
)
RAISED_ALERT = _schema(
    transaction_id=TEXT,
    alert_timestamp=TIME,
    risk_score=INT,
    alert_type=TEXT,
    status=TEXT,
    raised_at=TIME,
)
VELOCITY_FLAG = _schema(
    transaction_id=TEXT,
    sender_phone=TEXT,
    transaction_date=TIME,
    prev_transaction_time=TIME,
    time_since_prev_transaction=DoubleType(),
)

TRANSACTION_COLUMNS = tuple(_TRANSACTION)

# Columns that every input must have, though they may contain nulls.
REQUIRED_COLUMNS = (
    "transaction_id",
    "sender_phone",
    "receiver_phone",
    "transaction_type",
    "amount",
    "transaction_date",
)
OPTIONAL_COLUMNS = tuple(
    name for name in TRANSACTION_COLUMNS if name not in REQUIRED_COLUMNS
)

# Default values, as SQL literals, for optional columns that are missing from the input schema.
MISSING_COLUMN_DEFAULTS = {
    name: "''" if _TRANSACTION[name] == TEXT else "0" for name in OPTIONAL_COLUMNS
}

# Maximum lengths of the text columns in a relational copy of the warehouse.
TEXT_WIDTHS = {
    "transaction_id": 50,
    "sender_phone": 20,
    "receiver_phone": 20,
    "transaction_type": 50,
    "location": 100,
    "currency": 3,
    "status": 20,
    "merchant_id": 50,
    "reference_number": 100,
    "channel": 20,
    "category": 50,
}
