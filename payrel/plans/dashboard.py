"""Publish the data for every dashboard panel, for any selection of banks and modes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from payrel.functions.labels import month_label
from payrel.functions.periods import ALL_TIME, Period
from payrel.operators import dashboard
from payrel.operators.dashboard import SELECT_ALL, Selection
from payrel.operators.tallies import failure_rate, aggregate_by_each
from payrel.plans.dashboard_cells import (
    AUDIT,
    BY_MONTH,
    BY_ROUTE,
    BY_WEEK,
    UNUSED_COLUMNS,
    current_cells,
    shown_cells,
)
from payrel.profile import DEFAULT, Pocket
from payrel.schema import TXNS
from payrel.sources.csv_files import read_csv_star, read_csv_table
from payrel.sources.store import Version, publish_reports
from payrel.star import Star

OPTIONS_TABLE = "filter_options"
FIGURES_TABLE = "figures"
EMPTY_NOTICE = "The selected banks and modes have no payments."


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    target: str,
    selection: Selection = SELECT_ALL,
    segment: Pocket = DEFAULT.pocket,
    aggregate_path: str | None = None,
    period: Period = ALL_TIME,
) -> Version:
    """Publish the filter options, ``read_audit`` and panel tables without enforcing validation.

    ``source`` is a CSV delivery, a warehouse or a directory of Parquet tables. Payments are read
    only if the source or ``period`` has changed since the aggregates were stored, and a warehouse
    is read only partially; see ``current_cells``. ``aggregate_path`` defaults to a directory under
    ``target``; set it to share the aggregates between targets.

    The ``figures`` table repeats all panel metrics in long format. If the selection has no
    payments, no panels are published and the version's ``notice`` note explains why.
    """
    aggregates = current_cells(
        spark, source, aggregate_path or f"{target}/aggregate", segment, period
    )
    all_routes = shown_cells(aggregates, BY_ROUTE)
    tables = {
        OPTIONS_TABLE: dashboard.filter_options(all_routes),
        AUDIT: aggregates.read(AUDIT),
    }
    routes, times, reasons = _aggregate_selection(aggregates, selection)
    if routes.isEmpty():
        return publish_reports(spark, target, tables, notice=EMPTY_NOTICE)

    flagged_segment = Pocket(segment.label, {"in_pocket": [True]})
    add_labels = dashboard.with_display_labels
    tables |= {
        "kpi": add_labels(
            dashboard.kpi_summary(routes), ["total"], ["success_rate"], ["revenue_lost"]
        ),
        "worst_bank": add_labels(
            dashboard.worst_group(routes), percents=["failure_rate"]
        ),
        "bars": add_labels(
            dashboard.ranked_breakdown(routes), percents=["failure_rate"]
        ),
        "trends": dashboard.failure_trend(times).where("period IS NOT NULL"),
        "heatmap": dashboard.failure_heatmap(times.where("weekday IS NOT NULL")),
        "reasons": dashboard.reason_counts(reasons),
        "pocket": add_labels(
            dashboard.summarize_segment(routes, flagged_segment),
            ["txns"],
            money=["revenue_lost"],
        ),
        "pocket_callout": dashboard.pocket_callout(
            all_routes, {"selected": selection}, flagged_segment
        ),
        FIGURES_TABLE: compute_selection_metrics(aggregates, selection),
    }
    return publish_reports(spark, target, tables)


def read_dashboard_source(
    spark: SparkSession, source: str, extra: Sequence[str] = ()
) -> Star:
    """Read a CSV delivery's row-level data for drilling down into a dashboard panel.

    Payments include the ``extra`` columns and the header of their source file.
    """
    txns = read_csv_table(spark, source, TXNS, UNUSED_COLUMNS, extra, with_header=True)
    return read_csv_star(spark, source).replacing(txns=txns)


def compute_selection_metrics(aggregates: Version, selection: Selection) -> DataFrame:
    """Compute a selection's metrics by ``panel`` and ``label`` from the stored aggregates."""
    routes, times, reasons = _aggregate_selection(aggregates, selection)
    route_labels = {
        "kpi": lit("all"),
        "bank": "bank_name",
        "mode": "mode_name",
        "device": "device",
        "pocket": when(col("in_pocket"), "all"),
    }
    time_labels = {
        "hour": col("hour").cast("string"),
        "month": month_label(),
        "heatmap": expr("concat(weekday, ' ', hour)"),
    }
    reason_labels = {"reason": when(col("is_failed"), col("reason_text"))}
    panels = (
        aggregate_by_each(summary, labels, ("panel", "label"))
        for summary, labels in (
            (routes, route_labels),
            (times, time_labels),
            (reasons, reason_labels),
        )
    )
    return (
        reduce(DataFrame.union, panels)
        .where("label IS NOT NULL")
        .select("panel", "label", "total", "failed", failure_rate(), "revenue_lost")
    )


def _aggregate_selection(aggregates: Version, selection: Selection) -> list[DataFrame]:
    """Return the route, time and reason aggregates filtered to the selection."""
    grain_sets = ([BY_ROUTE], [BY_WEEK, BY_MONTH], [BY_MONTH])
    return [
        dashboard.filter_view(shown_cells(aggregates, *grains), selection)
        for grains in grain_sets
    ]
