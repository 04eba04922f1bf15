"""ETL, reporting and fraud analytics for mobile-money payments, built on PySpark."""

from tillbook.operators.cleaning import clean
from tillbook.operators.enrichment import enrich
from tillbook.operators.quality import validate
from tillbook.operators.summaries import daily_summary
from tillbook.plans.backfill import run_backfill, run_backfill_range
from tillbook.plans.dashboard import publish_dashboard
from tillbook.plans.hourly import check_freshness, run_hourly
from tillbook.plans.rebuild import run_rebuild
from tillbook.runtime.session import build_session
from tillbook.sources.dataset import Dataset
from tillbook.warehouse import Warehouse
from tillbook.warehouse.sql import run_sql

__all__ = [
    "Dataset",
    "Warehouse",
    "build_session",
    "check_freshness",
    "clean",
    "daily_summary",
    "enrich",
    "publish_dashboard",
    "run_backfill",
    "run_backfill_range",
    "run_hourly",
    "run_rebuild",
    "run_sql",
    "validate",
]
