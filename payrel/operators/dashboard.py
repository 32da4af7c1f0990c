"""The denormalized payment view and the queries for each dashboard panel.

Every panel takes a ``view``: the output of ``build_payment_view`` or ``enrich_transactions``,
optionally filtered by ``filter_view``. A pre-aggregated view also works if it retains the
panel's grouping keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    format_string,
    lit,
    map_from_entries,
    row_number,
    struct,
    when,
)

from payrel.functions import clock, labels
from payrel.functions.measures import is_failed, percent, sum_subtotals
from payrel.operators.tallies import (
    failure_rate,
    aggregate_payments,
    aggregate_by_each,
    with_labels,
)
from payrel.profile import DEFAULT, Pocket, matches
from payrel.schema import REASONS, ROUTE_LOOKUPS, TXNS
from payrel.star import Star

ROUTE_LABELS = ("bank_name", "mode_name", "device_type", "os_version")
_DERIVED_COLUMNS = ("device", "hour", "weekday", "month", "is_failed")


@dataclass(frozen=True)
class Selection:
    """A filter on banks and modes. ``None`` matches all values; an empty list matches none."""

    banks: Sequence[str] | None = None
    modes: Sequence[str] | None = None

    def contains(self) -> Column:
        filters = {"bank_name": self.banks, "mode_name": self.modes}
        return matches(
            {column: names for column, names in filters.items() if names is not None}
        )


SELECT_ALL = Selection()


def build_payment_view(star: Star) -> DataFrame:
    """Return payments with a known bank, mode and device, adding labels and time buckets."""
    return with_labels(star.txns, star, ROUTE_LOOKUPS).withColumns(
        {**clock.buckets("hour", "weekday", "month"), "is_failed": is_failed()}
    )


def enrich_transactions(star: Star) -> DataFrame:
    """Extend ``build_payment_view`` with each payment's reason text, if any."""
    view = with_labels(build_payment_view(star), star, [REASONS], "left")
    return view.select(*TXNS.columns, *ROUTE_LABELS, "reason_text", *_DERIVED_COLUMNS)


def filter_view(view: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return the rows whose bank and mode both match the selection."""
    return view.where(selection.contains())


def filter_options(view: DataFrame) -> DataFrame:
    """Return the distinct bank and mode names, numbered per dimension in code point order."""
    bank_mode_pairs = view.select("bank_name", "mode_name").distinct()
    return (
        bank_mode_pairs.selectExpr(
            "stack(2, 'bank', bank_name, 'mode', mode_name) AS (dimension, value)"
        )
        .distinct()
        .withColumn(
            "position",
            row_number().over(Window.partitionBy("dimension").orderBy("value")),
        )
        .orderBy("dimension", "position")
    )


def failure_rate_by(view: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the payment count, failure count and failure rate, grouped by any view columns."""
    return aggregate_payments(view, *keys).select(
        *keys, "total", "failed", failure_rate()
    )


def kpi_summary(view: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return payment and failure counts, success rate and lost revenue; empty if the view is."""
    success_rate = percent("total - failed", "total", places=1)
    return (
        aggregate_payments(view, *keys)
        .where("total > 0")
        .select(
            *keys, "total", "failed", success_rate.alias("success_rate"), "revenue_lost"
        )
    )


def compare_selections(
    view: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute ``kpi_summary`` for each named selection in a single pass over the view."""
    matching_names = array(
        *(when(selection.contains(), name) for name, selection in selections.items())
    )
    bank_mode_totals = aggregate_payments(view, "bank_name", "mode_name")
    selected = bank_mode_totals.withColumn("selection", explode(matching_names)).where(
        "selection IS NOT NULL"
    )
    return kpi_summary(selected, ["selection"])


def worst_group(
    view: DataFrame, key: str = "bank_name", within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``key`` value with the highest failure rate in each ``within`` group.

    No minimum payment count is applied.
    """
    rank_window = Window.partitionBy(*within).orderBy(
        desc("failure_rate"), asc_nulls_last(key)
    )
    return (
        failure_rate_by(view, [*within, key])
        .withColumn("place", row_number().over(rank_window))
        .where("place = 1")
        .drop("place")
    )


def worst_bank_per_mode(view: DataFrame) -> DataFrame:
    """Return the bank with the highest failure rate per mode and overall (null ``mode_name``)."""
    bank_mode_totals = aggregate_payments(view, "bank_name", "mode_name")
    with_overall = bank_mode_totals.withColumn(
        "mode_name", expr("explode(array(mode_name, NULL))")
    )
    return worst_group(with_overall, "bank_name", within=["mode_name"])


def ranked_breakdown(view: DataFrame) -> DataFrame:
    """Return failure rates by bank, mode and device, ascending, flagging all ties for highest."""
    dimensions = {"bank": "bank_name", "mode": "mode_name", "device": "device"}
    max_rate = F.max("failure_rate").over(Window.partitionBy("dimension"))
    return (
        aggregate_by_each(
            aggregate_payments(view, *dimensions.values()),
            dimensions,
            ("dimension", "label"),
        )
        .where("label IS NOT NULL")
        .select("dimension", "label", "total", "failed", failure_rate())
        .withColumn("is_worst", col("failure_rate") == max_rate)
        .orderBy("dimension", "failure_rate", "label")
    )


def failure_trend(view: DataFrame) -> DataFrame:
    """Return failure rates by hour of day and by month, in time order, without filling gaps."""
    periods = {"hour": labels.hour_label(), "month": labels.month_label()}
    return (
        aggregate_by_each(
            aggregate_payments(view, *periods), periods, ("grain", "period")
        )
        .select("grain", "period", "total", "failed", failure_rate())
        .orderBy("grain", "period")
    )


def failure_heatmap(view: DataFrame) -> DataFrame:
    """Pivot failure rates into 7 weekday rows by 24 hour columns; cells with no payments are null."""
    rate_entry = struct(concat_ws(" ", "weekday", "hour"), failure_rate(places=1))
    rate_map = map_from_entries(collect_list(rate_entry)).alias("rates")
    rates_df = aggregate_payments(view, "weekday", "hour").agg(rate_map)
    weekdays_df = rates_df.withColumn("weekday", explode(lit(list(clock.WEEKDAYS))))
    hour_exprs = (f"rates[weekday || ' {hour}'] AS h{hour:02}" for hour in clock.HOURS)
    return weekdays_df.selectExpr("weekday", *hour_exprs).orderBy(clock.weekday_order())


def reason_counts(view: DataFrame) -> DataFrame:
    """Count failed payments per non-null reason, in ascending order of count."""
    return (
        aggregate_payments(
            view.where("is_failed AND reason_text IS NOT NULL"), "reason_text"
        )
        .select("reason_text", col("total").alias("count"))
        .orderBy("count", "reason_text")
    )


def summarize_segment(view: DataFrame, segment: Pocket = DEFAULT.pocket) -> DataFrame:
    """Return a segment's payment count, integer failure rate and lost revenue; no row if empty."""
    return (
        aggregate_payments(view.where(matches(segment.where)))
        .where("total > 0")
        .select(
            col("total").alias("txns"),
            percent("failed", "total", places=0).cast("int").alias("failure_rate"),
            "revenue_lost",
        )
    )


def pocket_callout(
    view: DataFrame,
    selections: Mapping[str, Selection] | None = None,
    segment: Pocket = DEFAULT.pocket,
) -> DataFrame:
    """Compare the segment in each selection with the rest of that selection and of the platform.

    Rates are integer percentages. Selections with no payments in the segment are omitted.
    """
    selections = {"all": SELECT_ALL} if selections is None else selections
    matching_names = array(
        *(when(selection.contains(), name) for name, selection in selections.items())
    )
    subtotals = aggregate_payments(
        view, "bank_name", "mode_name", matches(segment.where).alias("inside")
    )

    def build_metrics(prefix: str, total_expr: str, failed_expr: str) -> list[Column]:
        rate = percent(failed_expr, total_expr, places=0).cast("int")
        return [expr(total_expr).alias(f"{prefix}_txns"), rate.alias(f"{prefix}_rate")]

    callout = format_string(
        "%s: %s%% of %s payments failed, worth %s, against %s on the rest of the platform.",
        lit(segment.label),
        "pocket_rate",
        labels.count_label("pocket_txns"),
        labels.rupee_label("revenue_lost"),
        expr("nvl(platform_rate || '%', 'no payments')"),
    )
    return (
        subtotals.selectExpr(
            "*",
            "sum(IF(inside, 0, total)) OVER () AS outside_total",
            "sum(IF(inside, 0, failed)) OVER () AS outside_failed",
        )
        .withColumn("selection", explode(matching_names.cast("array<string>")))
        .groupBy("selection")
        .agg(
            *build_metrics(
                "pocket", "sum(IF(inside, total, 0))", "sum(IF(inside, failed, 0))"
            ),
            sum_subtotals("IF(inside, revenue_lost, NULL)").alias("revenue_lost"),
            *build_metrics(
                "rest", "sum(IF(inside, 0, total))", "sum(IF(inside, 0, failed))"
            ),
            *build_metrics("platform", "max(outside_total)", "max(outside_failed)"),
        )
        .where("selection IS NOT NULL AND pocket_txns > 0")
        .withColumn("callout", callout)
    )


def with_display_labels(
    report: DataFrame,
    counts: Sequence[str] = (),
    percents: Sequence[str] = (),
    money: Sequence[str] = (),
) -> DataFrame:
    """Add a formatted ``<column>_label`` for each of the given report columns."""
    formatters = (
        (counts, labels.count_label),
        (percents, labels.percent_label),
        (money, labels.rupee_label),
    )
    return report.withColumns(
        {
            f"{column}_label": formatter(column)
            for columns, formatter in formatters
            for column in columns
        }
    )
