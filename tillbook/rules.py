"""Business rules: thresholds, bands, fee rates and lookups."""

from datetime import timedelta
from decimal import Decimal
from typing import NamedTuple


class Band(NamedTuple):
    """A labelled range from ``lower`` (exclusive) to ``upper`` (inclusive, or unbounded if None)."""

    label: str
    lower: int
    upper: int | None


CURRENCY = "KES"

# Transaction statuses.
COMPLETED = "COMPLETED"
FAILED = "FAILED"

# Alert statuses.
OPEN = "OPEN"
CONFIRMED = "CONFIRMED"
DISMISSED = "DISMISSED"

CHANNELS = ("WEB", "USSD", "APP")

# The business category of each known transaction type.
TYPE_CATEGORIES = {
    "P2P_TRANSFER": "Person-to-Person",
    "MERCHANT_PAYMENT": "Business Payments",
    "BILL_PAYMENT": "Bills & Utilities",
    "AIRTIME_TOPUP": "Airtime & Data",
    "WITHDRAWAL": "Cash Out",
    "DEPOSIT": "Cash In",
}
OTHER_CATEGORY = "Other"
TRANSFER_TYPE = "P2P_TRANSFER"
MERCHANT_TYPES = ("MERCHANT_PAYMENT", "BILL_PAYMENT")

# Default town-to-region mapping, used when no lookup table is provided.
LOCATION_REGIONS = {
    "Nairobi": "Central Kenya",
    "Mombasa": "Coastal Kenya",
    "Kisumu": "Western Kenya",
    "Nakuru": "Rift Valley",
    "Eldoret": "Rift Valley",
    "Kisii": "Western Kenya",
    "Kitale": "Rift Valley",
    "Garissa": "North Eastern",
    "Thika": "Central Kenya",
    "Malindi": "Coastal Kenya",
}
OTHER_REGION = "Other Region"

# Bands for classifying amounts and risk scores. Zero falls outside every band.
AMOUNT_BANDS = (
    Band("Very Small", 0, 100),
    Band("Small", 100, 500),
    Band("Medium", 500, 2000),
    Band("Large", 2000, 10000),
    Band("Very Large", 10000, None),
)
RISK_BANDS = (
    Band("Low Risk", 0, 30),
    Band("Medium Risk", 30, 70),
    Band("High Risk", 70, 100),
)

MIN_SCORE = 0
MAX_SCORE = 100
HIGH_RISK_THRESHOLD = 70

# Rule-based risk scoring: points for an amount above a threshold (highest matching tier only),
# for a person-to-person transfer, and for a flagged transaction.
AMOUNT_RISK_POINTS = ((50000, 30), (10000, 20), (5000, 10))
TRANSFER_RISK_POINTS = 5
FLAGGED_RISK_POINTS = 40

FEE_RATE = Decimal("0.0199")

# A transaction is suspicious if the time since its sender's previous one is strictly less than this.
VELOCITY_LIMIT = timedelta(minutes=5)
FRESHNESS_LIMIT = timedelta(hours=2)
RECENT_DAYS = 7
REPORT_DAYS = 30
