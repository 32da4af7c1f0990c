"""Analyze each bank's reliability over time.

The window functions and the pandas UDF run on aggregates with one row per bank and month, day or
hour, so their input size scales with the date range rather than the number of payments.
"""

from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lag,
    rank,
    row_number,
    struct,
    unix_date,
    zeroifnull,
)

from payrel.functions.clock import bucket
from payrel.functions.measures import is_failed, ratio, as_decimal
from payrel.operators.analysis import RATE_COLUMN
from payrel.operators.customers import summarize_failure_impact
from payrel.operators.joins import broadcast_if_small, shortlist
from payrel.operators.tallies import (
    failure_rate,
    build_measures,
    aggregate_star,
    with_labels,
)
from payrel.schema import BANKS
from payrel.star import Star

# A bank is degraded in a period with at least this many failures and a failure rate of 50% or more.
MIN_FAILURES = 3


def rank_banks_by_month(star: Star) -> DataFrame:
    """Rank banks by monthly failure rate, with the change since their last month with payments."""
    rank_window = Window.partitionBy("month").orderBy(desc(RATE_COLUMN))
    bank_window = Window.partitionBy("bank_name").orderBy("month")
    return (
        aggregate_star(star, "bank_name", "month")
        .select(
            "bank_name",
            "month",
            col("total").alias("total_txns"),
            failure_rate(RATE_COLUMN),
        )
        .withColumn("league_rank", rank().over(rank_window))
        .withColumns(
            {
                "prev_month": lag("month").over(bank_window),
                "change_pct_pts": (
                    col(RATE_COLUMN) - lag(RATE_COLUMN).over(bank_window)
                ).cast("decimal(5,2)"),
                "prev_rank": lag("league_rank").over(bank_window),
            }
        )
    )


def rate_change_drivers(star: Star) -> DataFrame:
    """Decompose each monthly change in the overall failure rate into per-bank contributions.

    ``rate_pts`` comes from changes in the bank's own rate, ``mix_pts`` from its share of traffic.
    """
    metrics = struct(
        ratio("total", F.sum("total").over(Window.partitionBy("month"))).alias("share"),
        (100 * ratio("failed", "total")).alias("rate"),
    )
    monthly_metrics = aggregate_star(star, "bank_name", "month").select(
        "bank_name",
        "month",
        metrics.alias("figures"),
        dense_rank().over(Window.orderBy("month")).alias("month_no"),
    )
    # Each month is the current period in its own comparison and the previous period in the next.
    month_pairs = (
        monthly_metrics.withColumn(
            "step", expr("explode(array(month_no, month_no + 1))")
        )
        .groupBy("step", "bank_name")
        .agg(
            expr("max(IF(step = month_no, month, NULL)) AS month"),
            expr("max(IF(step = month_no, figures, NULL)) AS later"),
            expr("max(IF(step > month_no, figures, NULL)) AS earlier"),
        )
        .withColumn("month", F.max("month").over(Window.partitionBy("step")))
        .where("step > 1 AND month IS NOT NULL")
    )
    prev_share = zeroifnull("earlier.share")
    share = zeroifnull("later.share")
    prev_rate = coalesce("earlier.rate", "later.rate")
    rate = coalesce("later.rate", "earlier.rate")
    return month_pairs.select(
        "month",
        "bank_name",
        ((rate - prev_rate) * (prev_share + share) / 2).alias("rate_pts"),
        ((share - prev_share) * (prev_rate + rate) / 2).alias("mix_pts"),
    )


def daily_bank_spikes(
    star: Star, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Flag daily spikes by binomial z-score against each bank's preceding ``baseline_days``."""
    baseline_window = (
        Window.partitionBy("bank_name")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    scaled_excess = as_decimal("failed") * as_decimal("base_total") - as_decimal(
        "total"
    ) * as_decimal("base_failed")
    scaled_stddev = expr(
        "sqrt(CAST(total AS DOUBLE) * base_failed * (base_total - base_failed))"
    )
    return (
        aggregate_star(star, "bank_name", "day")
        .select(
            "bank_name",
            "day",
            "total",
            "failed",
            zeroifnull(F.sum("total").over(baseline_window)).alias("base_total"),
            zeroifnull(F.sum("failed").over(baseline_window)).alias("base_failed"),
        )
        .withColumn("z_score", ratio(scaled_excess, scaled_stddev))
        .withColumn("is_spike", (col("z_score") > threshold).eqNullSafe(True))
    )


def bank_incidents(star: Star, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Group each bank's consecutive degraded hours into incidents, with impact and top reason."""
    row_num = row_number().over(Window.partitionBy("bank_name").orderBy("hour_start"))
    one_hour = expr("INTERVAL 1 HOUR")
    # Gaps and islands: subtracting the row number gives consecutive hours the same group key.
    degraded_hours = shortlist(
        aggregate_star(star, "bank_name", "hour_start")
        .where((col("failed") >= min_failures) & expr("2 * failed >= total"))
        .withColumn("run", col("hour_start") - one_hour * row_num)
    )
    incident_keys = ["bank_name", "run"]
    failures = (
        with_labels(star.txns.where(is_failed()), star, [BANKS])
        .select("bank_name", bucket("hour_start"), "user_id", "reason_id")
        .join(broadcast_if_small(degraded_hours), ["bank_name", "hour_start"])
    )
    return (
        degraded_hours.groupBy(*incident_keys)
        .agg(
            F.min("hour_start").alias("start_time"),
            (F.max("hour_start") + one_hour).alias("end_time"),
            *build_measures(degraded_hours),
        )
        .join(
            summarize_failure_impact(failures, star.reasons, incident_keys),
            incident_keys,
        )
        .selectExpr(
            "bank_name",
            "start_time",
            "end_time",
            "total AS total_txns",
            "failed AS failed_txns",
            "users_hit",
            "revenue_lost",
            "top_reason",
        )
    )


def rate_change_points(
    star: Star, min_days: int = 14, threshold: float = 30
) -> DataFrame:
    """Split each bank's history into periods of stable failure rate using binary segmentation.

    A period is split where Pearson's chi-square between its two sides is largest, provided that
    it exceeds ``threshold`` and each side has at least ``min_days`` days with payments.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_stable_periods(daily: pd.DataFrame) -> pd.DataFrame:
        daily = daily.sort_values("day", ignore_index=True)
        cum_total = list(accumulate(daily["total"].tolist(), initial=0))
        cum_failed = list(accumulate(daily["failed"].tolist(), initial=0))

        def chi_square(start: int, split: int, end: int) -> Fraction:
            total = cum_total[end] - cum_total[start]
            failed = cum_failed[end] - cum_failed[start]
            left_total = cum_total[split] - cum_total[start]
            left_failed = cum_failed[split] - cum_failed[start]
            denominator = left_total * (total - left_total) * failed * (total - failed)
            return Fraction(
                total * (left_failed * total - left_total * failed) ** 2,
                denominator or 1,
            )

        periods, pending = [], [(0, len(daily))]
        while pending:
            start, end = pending.pop()
            candidate_splits = range(start + min_days, end - min_days + 1)
            scores = {
                split: chi_square(start, split, end) for split in candidate_splits
            }
            best_split = max(scores, key=scores.get, default=None)
            if best_split is not None and scores[best_split] > threshold:
                pending += [(start, best_split), (best_split, end)]
            else:
                period_key = (
                    daily["bank_name"][0],
                    daily["day"][start],
                    daily["day"][end - 1],
                )
                counts = (
                    cum_total[end] - cum_total[start],
                    cum_failed[end] - cum_failed[start],
                )
                periods.append(period_key + counts)
        return pd.DataFrame(periods)

    return (
        aggregate_star(star, "bank_name", "day")
        .select("bank_name", "day", "total", "failed")
        .groupBy("bank_name")
        .applyInPandas(
            find_stable_periods,
            "bank_name string, first_day date, last_day date, total bigint, failed bigint",
        )
        .select(
            "bank_name",
            "first_day",
            "last_day",
            col("total").alias("total_txns"),
            failure_rate(RATE_COLUMN),
        )
    )
