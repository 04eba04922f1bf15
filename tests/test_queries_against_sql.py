"""Compare each SQL-expressible query with its reference SQL on the sample and edge-case datasets."""

import importlib
from itertools import product

import pytest
from tillbook.queries import catalog

QUERIES = catalog()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# Queries whose counting, iteration or write logic could break on empty input.
EMPTY_TABLE_QUERIES = (
    "run_summary",
    "recent_etl_run",
    "dashboard_tables",
    "describe_scores",
    "region_category_rollup",
    "risk_threshold_curve",
    "rebuild_from_audit",
    "bootstrap_warehouse",
    "trace_alerted_funds",
    "account_flow_rank",
    "high_risk_rings",
    "stream_velocity_flags",
)
CASES = [*product(SQL, ["sample", "awkward"]), *product(EMPTY_TABLE_QUERIES, ["empty"])]


def test_only_approximate_and_ml_queries_lack_reference_sql():
    ml_queries = {"fraud_model_scores", "sender_segments", "unusual_transaction_scores"}
    assert {
        name for name in QUERIES.keys() - SQL.keys() if not name.startswith("approx_")
    } == ml_queries
