"""Forecast each bank's daily payments and failures."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    regr_slope,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from payrel.functions.measures import ratio
from payrel.operators.tallies import aggregate_star
from payrel.star import Star
from payrel.workspace import checkpoint

# Half-life of the exponential decay that weights each day's failures by age.
HALF_LIFE_DAYS = 28
# Minimum history needed to fit a trend; below this, a bank's volume is assumed to be flat.
MIN_TREND_DAYS = 56


def forecast_daily_failures(
    star: Star, start_date: dt.date, days: int = 30
) -> DataFrame:
    """Return forecasts for ``days`` days from ``start_date``, alongside any known actuals.

    Only payments before ``start_date`` are used for fitting. Volume is the bank's linear trend
    times the platform's day-of-week seasonality. Failures are that volume times the bank's
    recency-weighted failure rate, excluding outages.
    """
    start = lit(start_date)
    daily_counts = checkpoint(
        aggregate_star(star, "bank_name", "day").drop("revenue_lost", "total_amount")
    )
    date_spine = (
        daily_counts.where(col("day") < start)
        .groupBy("bank_name")
        .agg(sequence(F.min("day"), date_add(start, days - 1)).alias("days"))
        .select("bank_name", explode("days").alias("day"))
        .withColumn("ahead", datediff("day", start))
    )
    weekday_window = Window.partitionBy(weekday("day"))
    seasonality = ratio(
        F.sum(_historical_value("total")).over(weekday_window),
        F.sum(_historical_value("trend")).over(weekday_window),
    )
    return (
        date_spine.join(daily_counts, ["bank_name", "day"], "left")
        .fillna(0)
        .transform(_with_trend)
        .transform(_with_failure_rate)
        .withColumn("forecast_txns", col("trend") * coalesce(seasonality, lit(1.0)))
        .where("ahead >= 0")
        .selectExpr(
            "bank_name",
            "day",
            "total AS actual_txns",
            "failed AS actual_failed",
            "forecast_txns",
            "forecast_txns * rate AS forecast_failed",
        )
    )


def _historical_value(expression: str) -> Column:
    return F.expr(f"IF(ahead < 0, {expression}, NULL)")


def _over_bank_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("bank_name"))


def _with_trend(days: DataFrame) -> DataFrame:
    volume = _historical_value("total")
    day_offset = _historical_value("ahead")
    has_trend = _over_bank_window(count(volume)) >= MIN_TREND_DAYS
    slope = when(
        has_trend, _over_bank_window(regr_slope(volume, day_offset))
    ).otherwise(0.0)
    trend = _over_bank_window(avg(volume)) + slope * (
        col("ahead") - _over_bank_window(avg(day_offset))
    )
    return days.withColumn("trend", greatest(trend, lit(0.0)))


def _with_failure_rate(days: DataFrame) -> DataFrame:
    """Add each bank's recency-weighted failure rate, excluding outages.

    Daily failures in excess of twice the expected count, plus three standard deviations, plus one
    are attributed to an outage.
    """

    def compute_rate(failed_expr: str, total_expr: str) -> Column:
        return zeroifnull(
            ratio(
                *(
                    _over_bank_window(F.sum(_historical_value(expr)))
                    for expr in (failed_expr, total_expr)
                )
            )
        )

    decay = f"pow(2, ahead / {HALF_LIFE_DAYS})"
    return (
        days.withColumn("usual", col("trend") * compute_rate("failed", "total"))
        .withColumn(
            "outage", F.expr("greatest(failed - (2 * usual + 3 * sqrt(usual) + 1), 0)")
        )
        .withColumn(
            "rate",
            compute_rate(f"{decay} * (failed - outage)", f"{decay} * (total - outage)"),
        )
    )
