"""Queries for the dashboard's payment view, filters and panels."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from payrel.functions.periods import ALL_TIME, Period
from payrel.operators import dashboard
from payrel.operators.dashboard import SELECT_ALL, Selection
from payrel.operators.tallies import failure_rate, aggregate_payments
from payrel.plans.dashboard import compute_selection_metrics
from payrel.plans.dashboard_cells import current_cells
from payrel.queries.sql_parts import (
    FAILURE_COUNT,
    IN_SEGMENT,
    REVENUE_LOST,
    PAYMENT_COLUMNS,
    FAILURE_RATE,
    PAYMENT_VIEW,
    pct,
)
from payrel.schema import TXNS
from payrel.sources.parquet import read_star
from payrel.sources.warehouse import write_warehouse
from payrel.workspace import scratch_folder

WATCH_LIST = Selection(
    ["Zorvani Bank", "Velmora Bank", "Crédit Ulmérane"], ["Instant", "Portal"]
)
SAVED_SELECTIONS = {
    "all": SELECT_ALL,
    "chosen": Selection(["Zorvani Bank", "Velmora Bank"], ["Instant", "Portal"]),
    "single": Selection(banks=["Wrenlow Trust Bank"]),
    "none": Selection(banks=[]),
}
SAVED_PERIODS = {
    "all": ALL_TIME,
    "quarter": Period(date(2025, 4, 1), date(2025, 7, 1)),
    "campaign": Period(datetime(2025, 2, 14, 18), datetime(2025, 5, 10, 6)),
}

_COUNTS = (
    f"count(*) AS total, {FAILURE_COUNT} AS failed, {FAILURE_RATE} AS failure_rate"
)


def _read_filtered_view(
    spark: SparkSession, folder: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    return dashboard.filter_view(
        dashboard.build_payment_view(read_star(spark, folder)), selection
    )


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Add dimension labels and time buckets to payments to build the base view for all panels."""
    return dashboard.enrich_transactions(read_star(spark, folder))


ENRICH_TRANSACTIONS_SQL = f"""
SELECT {PAYMENT_COLUMNS}, bank_name, mode_name, device_type, os_version, reason_text, device,
       hour, weekday, month, status = 'FAILED' AS is_failed
FROM {PAYMENT_VIEW} LEFT JOIN failure_reasons USING (reason_id)"""


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the banks and modes that have payments as filter options, with their sort order."""
    return dashboard.filter_options(_read_filtered_view(spark, folder))


FILTER_OPTIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value)::INT AS position
FROM (SELECT 'bank' AS dimension, bank_name AS value FROM {PAYMENT_VIEW}
      UNION SELECT 'mode', mode_name FROM {PAYMENT_VIEW})"""


def filter_view(
    spark: SparkSession, folder: str, selection: Selection = WATCH_LIST
) -> DataFrame:
    """Filter payments to the selected banks and modes, defaulting to the watch list."""
    return _read_filtered_view(spark, folder, selection).select(
        *TXNS.columns, *dashboard.ROUTE_LABELS
    )


FILTER_VIEW_SQL = f"""
SELECT {PAYMENT_COLUMNS}, bank_name, mode_name, device_type, os_version FROM {PAYMENT_VIEW}
WHERE bank_name IN ('Zorvani Bank', 'Velmora Bank', 'Crédit Ulmérane')
  AND mode_name IN ('Instant', 'Portal')"""


def failure_rate_by(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the failure rate by bank, device and month."""
    return dashboard.failure_rate_by(
        _read_filtered_view(spark, folder), ["bank_name", "device", "month"]
    )


FAILURE_RATE_BY_SQL = (
    f"SELECT bank_name, device, month, {_COUNTS} FROM {PAYMENT_VIEW} GROUP BY ALL"
)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KPIs for each saved selection that has payments."""
    return dashboard.compare_selections(
        _read_filtered_view(spark, folder), SAVED_SELECTIONS
    )


KPI_SUMMARY_SQL = f"""
SELECT selection, count(*) AS total, {FAILURE_COUNT} AS failed,
       {pct("total - failed", "total", places=1)} AS success_rate, {REVENUE_LOST} AS revenue_lost
FROM (SELECT 'all' AS selection, * FROM {PAYMENT_VIEW}
      UNION ALL SELECT 'single', * FROM {PAYMENT_VIEW} WHERE bank_name = 'Wrenlow Trust Bank'
      UNION ALL SELECT 'chosen', * FROM {PAYMENT_VIEW}
      WHERE bank_name IN ('Zorvani Bank', 'Velmora Bank') AND mode_name IN ('Instant', 'Portal'))
GROUP BY selection"""


def worst_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bank with the highest failure rate, overall and per mode."""
    return dashboard.worst_bank_per_mode(_read_filtered_view(spark, folder))


WORST_GROUP_SQL = f"""
SELECT mode_name, bank_name, {_COUNTS} FROM {PAYMENT_VIEW} GROUP BY bank_name, ROLLUP (mode_name)
QUALIFY row_number() OVER (PARTITION BY mode_name ORDER BY failure_rate DESC, bank_name) = 1"""


def ranked_breakdown(
    spark: SparkSession, folder: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute failure rates for the bank, mode and device bar charts, flagging each maximum."""
    return dashboard.ranked_breakdown(_read_filtered_view(spark, folder, selection))


RANKED_BREAKDOWN_SQL = f"""
SELECT *, failure_rate = max(failure_rate) OVER (PARTITION BY dimension) AS is_worst
FROM (SELECT 'bank' AS dimension, bank_name AS label, {_COUNTS} FROM {PAYMENT_VIEW} GROUP BY ALL
      UNION ALL SELECT 'mode', mode_name, {_COUNTS} FROM {PAYMENT_VIEW} GROUP BY ALL
      UNION ALL SELECT 'device', device, {_COUNTS} FROM {PAYMENT_VIEW} GROUP BY ALL)"""


def failure_trend(
    spark: SparkSession, folder: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute failure rates by hour of day and by month for the line charts."""
    return dashboard.failure_trend(_read_filtered_view(spark, folder, selection))


FAILURE_TREND_SQL = f"""
SELECT 'hour' AS grain, strftime(txn_time, '%H') AS period, {_COUNTS} FROM {PAYMENT_VIEW} GROUP BY ALL
UNION ALL SELECT 'month', strftime(txn_time, '%Y-%m'), {_COUNTS} FROM {PAYMENT_VIEW} GROUP BY ALL"""


def failure_heatmap(
    spark: SparkSession, folder: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Pivot failure rates into a weekday-by-hour heatmap."""
    return dashboard.failure_heatmap(_read_filtered_view(spark, folder, selection))


FAILURE_HEATMAP_SQL = f"""
SELECT weekday, {", ".join(f"max(rate) FILTER (hour = {h}) AS h{h:02}" for h in range(24))}
FROM (SELECT unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS weekday)
LEFT JOIN (SELECT weekday, hour, {pct(FAILURE_COUNT, "count(*)", places=1)} AS rate
           FROM {PAYMENT_VIEW} GROUP BY ALL) USING (weekday)
GROUP BY weekday"""


def reason_counts(
    spark: SparkSession, folder: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count failures per reason for the bar chart."""
    view = dashboard.enrich_transactions(read_star(spark, folder))
    return dashboard.reason_counts(dashboard.filter_view(view, selection))


REASON_COUNTS_SQL = f"""
SELECT reason_text, count(*) AS count
FROM {PAYMENT_VIEW} JOIN failure_reasons USING (reason_id) WHERE status = 'FAILED' GROUP BY ALL"""


def pocket_summary(
    spark: SparkSession, folder: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the suspect segment's payment count, failure rate and lost revenue for the callout."""
    return dashboard.summarize_segment(_read_filtered_view(spark, folder, selection))


POCKET_SUMMARY_SQL = f"""
SELECT count(*) AS txns, {pct(FAILURE_COUNT, "count(*)", places=0)}::INT AS failure_rate,
       {REVENUE_LOST} AS revenue_lost
FROM {PAYMENT_VIEW} WHERE {IN_SEGMENT} HAVING count(*) > 0"""


def with_display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment count, failure rate and lost revenue per merchant, with formatted labels."""
    merchants = aggregate_payments(read_star(spark, folder).txns, "merchant_id")
    report = merchants.select("merchant_id", "total", failure_rate(), "revenue_lost")
    return dashboard.with_display_labels(
        report, ["total"], ["failure_rate"], ["revenue_lost"]
    )


WITH_DISPLAY_LABELS_SQL = f"""
SELECT * EXCLUDE (rupees), format('{{:,}}', total) AS total_label,
       format('{{:.1f}}%', failure_rate::TEXT::DOUBLE) AS failure_rate_label,
       '₹' || CASE WHEN rupees < 100000 THEN format('{{:,.0f}}', rupees)
                   WHEN rupees < 10000000 THEN format('{{:.2f}} L', rupees / 100000)
                   ELSE format('{{:.2f}} Cr', rupees / 10000000) END AS revenue_lost_label
FROM (SELECT merchant_id, count(*) AS total, {FAILURE_RATE} AS failure_rate, {REVENUE_LOST} AS revenue_lost,
             revenue_lost::TEXT::DOUBLE AS rupees
      FROM txns GROUP BY merchant_id)"""


def pocket_callout(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the suspect segment with the rest of each saved selection and of the platform."""
    selections = SAVED_SELECTIONS | {"suspect": Selection(banks=["Zorvani Bank"])}
    return dashboard.pocket_callout(_read_filtered_view(spark, folder), selections)


def _side_sql(name: str, predicate: str) -> str:
    total = f"count(*) FILTER ({predicate})"
    failed = f"count(*) FILTER ({predicate} AND status = 'FAILED')"
    return f"{total} AS {name}_txns, {pct(failed, total, 0)}::INT AS {name}_rate"


# Covers every column except the callout text.
POCKET_CALLOUT_FIGURES_SQL = f"""
SELECT selection, {_side_sql("pocket", "chosen AND inside")},
       coalesce(sum(amount) FILTER (chosen AND inside AND status = 'FAILED'), 0)::DECIMAL(22, 2)
           AS revenue_lost,
       {_side_sql("rest", "chosen AND NOT inside")}, {_side_sql("platform", "NOT inside")}
FROM (SELECT *, {IN_SEGMENT} AS inside, unnest(['all', 'suspect', 'chosen']) AS selection,
             unnest([true, bank_name = 'Zorvani Bank', bank_name IN ('Zorvani Bank', 'Velmora Bank')
                     AND mode_name IN ('Instant', 'Portal')]) AS chosen
      FROM {PAYMENT_VIEW})
GROUP BY selection HAVING pocket_txns > 0"""


def dashboard_period(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse and compute all panels for each saved period from monthly aggregates."""
    warehouse = write_warehouse(
        read_star(spark, folder), scratch_folder(spark, "warehouse")
    )
    aggregate_path = scratch_folder(spark, "aggregate")

    def compute_period_metrics(name: str) -> DataFrame:
        cells = current_cells(
            spark, warehouse.root, aggregate_path, period=SAVED_PERIODS[name]
        )
        return compute_selection_metrics(cells, SELECT_ALL).selectExpr(
            f"'{name}' AS period", "*"
        )

    return reduce(DataFrame.union, map(compute_period_metrics, SAVED_PERIODS))


DASHBOARD_PERIOD_SQL = f"""
WITH periods(period, since, until) AS (VALUES
    ('all', TIMESTAMP '-infinity', TIMESTAMP 'infinity'),
    ('quarter', TIMESTAMP '2025-04-01', TIMESTAMP '2025-07-01'),
    ('campaign', TIMESTAMP '2025-02-14 18:00:00', TIMESTAMP '2025-05-10 06:00:00')),
labelled AS (
    SELECT period, status, amount, 'all' AS kpi, bank_name AS bank, mode_name AS mode, device,
           hour::TEXT AS hour, strftime(txn_time, '%Y-%m') AS month,
           strftime(txn_time, '%a %-H') AS heatmap,
           IF(status = 'FAILED', reason_text, NULL) AS reason,
           IF({IN_SEGMENT}, 'all', NULL) AS pocket
    FROM {PAYMENT_VIEW} LEFT JOIN failure_reasons USING (reason_id)
    JOIN periods ON txn_time >= since AND txn_time < until)
SELECT period, panel, label, {_COUNTS}, {REVENUE_LOST} AS revenue_lost
FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (period, status, amount)) INTO NAME panel VALUE label)
GROUP BY ALL"""
