"""Publish the tables behind the trend, fraud and segmentation dashboards."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook import rules
from tillbook.reports import panels
from tillbook.reports.cells import Grouping, as_cells, aggregate_cells
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import staging_scope
from tillbook.runtime.threads import run_concurrently
from tillbook.sources.folders import overwrite_folder
from tillbook.warehouse import WarehouseReader
from tillbook.warehouse.layout import SUMMARIES, TRANSACTIONS

Step = Callable[[DataFrame], DataFrame]

# Low-cardinality keys share a grouping, since each extra grouping hashes every transaction again.
_BY_TIME = ("date_part_date", "hour_of_day", "fraud_category", "is_high_risk")
_BY_TYPE = (
    "transaction_type",
    "channel",
    "transaction_volume_category",
    "is_high_risk",
)
_BY_LOCATION = ("location",)
_BY_SCORE = ("amount_from", "fraud_risk_score")
_BY_AMOUNT = ("category", "amount")


class Panel(NamedTuple):
    """A panel's builder, its input groupings and the transform that reduces it to (label, figure) rows."""

    build: Callable[..., DataFrame]
    groupings: list[Grouping]
    main_figures: Step


def _select_metric(label: str, metric: str = "transaction_count") -> Step:
    return lambda table: table.selectExpr(f"{label} AS label", f"{metric} AS figure")


def _unpivot_kpis(table: DataFrame) -> DataFrame:
    kpis = [
        "total_transactions",
        "total_amount",
        "avg_amount",
        "max_amount",
        "transaction_types",
        "high_risk_count",
    ]
    return table.unpivot([], kpis, "label", "figure")


PANELS = {
    "daily_volume": Panel(
        panels.daily_volume,
        [_BY_TIME],
        _select_metric("date_part_date", "total_amount"),
    ),
    "type_distribution": Panel(
        panels.type_distribution, [_BY_TYPE], _select_metric("transaction_type")
    ),
    "hourly_pattern": Panel(
        panels.hourly_pattern, [_BY_TIME], _select_metric("hour_of_day")
    ),
    "risk_distribution": Panel(
        panels.risk_distribution, [_BY_TIME], _select_metric("fraud_category")
    ),
    "high_risk_by_day": Panel(
        panels.high_risk_by_day, [_BY_TIME], _select_metric("date_part_date")
    ),
    "amount_vs_risk": Panel(
        panels.amount_vs_risk, [_BY_SCORE], _select_metric("'cells'", "count(*)")
    ),
    "volume_distribution": Panel(
        panels.volume_distribution,
        [_BY_TYPE],
        _select_metric("transaction_volume_category"),
    ),
    "top_locations": Panel(
        panels.top_locations, [_BY_LOCATION], _select_metric("location")
    ),
    "channel_distribution": Panel(
        panels.channel_distribution, [_BY_TYPE], _select_metric("channel")
    ),
    "amount_box_stats": Panel(
        panels.amount_box_stats,
        [_BY_AMOUNT],
        _select_metric("category", "outlier_count"),
    ),
    "headline_kpis": Panel(
        panels.headline_kpis, [_BY_TYPE, _BY_TIME, _BY_LOCATION], _unpivot_kpis
    ),
}


def publish_dashboard(
    warehouse: WarehouseReader,
    run_date: date,
    report_folder: str,
    days: int = rules.REPORT_DAYS,
) -> dict[str, DataFrame]:
    """Overwrite each panel's table under ``report_folder`` and return the tables by name.

    The reporting window is read once, so all panels use a consistent snapshot even while a load is running.
    """
    spark = warehouse.spark
    view = panels.analytics_view(
        warehouse.read(TRANSACTIONS.name),
        warehouse.read(SUMMARIES.name),
        run_date,
        days,
    )
    groupings = sorted(
        {grouping for panel in PANELS.values() for grouping in panel.groupings}
    )

    def publish_panel(cells: Mapping[Grouping, DataFrame], name: str) -> DataFrame:
        table = PANELS[name].build(
            *(cells[grouping] for grouping in PANELS[name].groupings)
        )
        folder = (SharedPath(spark, report_folder) / name).uri
        overwrite_folder(table, folder)
        return spark.read.schema(table.schema).parquet(folder)

    with staging_scope():
        aggregated = aggregate_cells(as_cells(view), groupings)
        tables = run_concurrently(
            spark, *(partial(publish_panel, aggregated, name) for name in PANELS)
        )
    return dict(zip(PANELS, tables, strict=True))


def main_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (panel, label, figure) row for each key metric of the published panels."""
    panel_metrics = (
        PANELS[name]
        .main_figures(table)
        .selectExpr(
            f"'{name}' AS panel",
            "string(label) AS label",
            "CAST(figure AS DECIMAL(20,2)) AS figure",
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, panel_metrics)
