"""The eleven diagnostic analyses over the payments star schema.

Rates are rounded before they are ranked or subtracted, and ties are broken by the grouping keys.
Unpartitioned windows only process one row per status, month or reason.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, lag, when

from payrel.functions.clock import weekday_order
from payrel.functions.measures import is_failed, percent
from payrel.operators.tallies import failure_rate, aggregate_payments, aggregate_star
from payrel.profile import DEFAULT, Pocket, matches
from payrel.star import Star

RATE_COLUMN = "failure_rate_pct"
REST_LABEL = "Everything else"
# A group needs more payments than this for its rate to be reliable enough to rank.
MIN_TXNS = 50
TOP_N = 10


def status_summary(star: Star) -> DataFrame:
    """Return payment count, share and total amount per status, largest count first."""
    return (
        aggregate_star(star, "status")
        .select(
            "status",
            col("total").alias("txns"),
            percent("total", "sum(total) OVER ()").alias("pct_of_total"),
            "total_amount",
        )
        .orderBy(desc("txns"), "status")
    )


def failure_by_bank(star: Star) -> DataFrame:
    """Return the failure rate and lost revenue per bank, highest rate first."""
    return format_bank_ranking(aggregate_star(star, "bank_name"))


def format_bank_ranking(bank_totals: DataFrame) -> DataFrame:
    """Format aggregates by ``bank_name`` as a ranking by descending failure rate."""
    return bank_totals.select(
        "bank_name",
        col("total").alias("total_txns"),
        col("failed").alias("failed_txns"),
        failure_rate(RATE_COLUMN),
        _revenue_lost_or_null(),
    ).orderBy(desc(RATE_COLUMN), "bank_name")


def failure_by_mode(star: Star) -> DataFrame:
    """Return the failure rate per payment mode, highest first."""
    return _sort_by_failure_rate(star, "mode_name")


def failure_by_device(star: Star) -> DataFrame:
    """Return the failure rate per device type and OS version, highest first."""
    return _sort_by_failure_rate(star, "device_type", "os_version")


def failure_by_hour(star: Star) -> DataFrame:
    """Return the failure rate per hour of the day."""
    return (
        _compute_failure_rates(star, "hour")
        .orderBy("hour")
        .withColumnRenamed("hour", "hour_of_day")
    )


def failure_by_hour_weekday(star: Star) -> DataFrame:
    """Return the failure rate for each hour and weekday that has payments."""
    return (
        aggregate_star(star, "hour", "weekday")
        .select(col("hour").alias("hour_of_day"), "weekday", failure_rate(RATE_COLUMN))
        .orderBy("hour_of_day", weekday_order())
    )


def worst_bank_mode(
    star: Star, min_txns: int = MIN_TXNS, top: int = TOP_N
) -> DataFrame:
    """Return the ``top`` bank-mode pairs by failure rate with over ``min_txns`` payments."""
    return _sort_by_failure_rate(
        star, "bank_name", "mode_name", min_txns=min_txns
    ).limit(top)


def worst_bank_device(
    star: Star, min_txns: int = MIN_TXNS, top: int = TOP_N
) -> DataFrame:
    """Return the ``top`` bank-device pairs by failure rate with over ``min_txns`` payments."""
    keys = ("bank_name", "device_type", "os_version")
    return _sort_by_failure_rate(star, *keys, min_txns=min_txns).limit(top)


def segment_vs_rest(star: Star, pocket: Pocket = DEFAULT.pocket) -> DataFrame:
    """Compare a segment with all other payments, highest rate first; empty groups are omitted."""
    segment = when(matches(pocket.where), pocket.label).otherwise(REST_LABEL)
    return (
        aggregate_payments(
            aggregate_star(star, *pocket.where), segment.alias("segment")
        )
        .select(
            "segment",
            col("total").alias("total_txns"),
            failure_rate(RATE_COLUMN),
            _revenue_lost_or_null(),
        )
        .orderBy(desc(RATE_COLUMN), "segment")
    )


def monthly_change(star: Star) -> DataFrame:
    """Return the month-over-month change in failure rate, skipping months with no payments."""
    change = col(RATE_COLUMN) - col("prev_month_pct")
    return (
        _compute_failure_rates(star, "month")
        .withColumn("prev_month_pct", lag(RATE_COLUMN).over(Window.orderBy("month")))
        .withColumn("change_pct_pts", change.cast("decimal(5,2)"))
        .orderBy("month")
    )


def reason_share(star: Star) -> DataFrame:
    """Return each reason's count and share of failures with a known reason, largest first."""
    return (
        aggregate_star(star, "status", "reason_text")
        .where(is_failed())
        .select(
            "reason_text",
            col("total").alias("occurrences"),
            percent("total", "sum(total) OVER ()").alias("pct_of_failures"),
        )
        .orderBy(desc("occurrences"), "reason_text")
    )


def _compute_failure_rates(star: Star, *keys: str) -> DataFrame:
    return aggregate_star(star, *keys).select(
        *keys, col("total").alias("total_txns"), failure_rate(RATE_COLUMN)
    )


def _sort_by_failure_rate(star: Star, *keys: str, min_txns: int = 0) -> DataFrame:
    rates = _compute_failure_rates(star, *keys).where(col("total_txns") > min_txns)
    return rates.orderBy(desc(RATE_COLUMN), *map(asc_nulls_last, keys))


def _revenue_lost_or_null() -> Column:
    return when(col("failed") > 0, col("revenue_lost")).alias("revenue_lost")
