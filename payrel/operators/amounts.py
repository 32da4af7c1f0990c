"""Analyze how failure rates vary with payment amount.

Amounts are ranked without sorting the payments. The first pass aggregates them into narrow amount
buckets. The second aggregates by exact amount, only in the few buckets that contain a target rank.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from payrel.operators.analysis import RATE_COLUMN
from payrel.operators.joins import broadcast_if_small, shortlist
from payrel.operators.tallies import failure_rate, build_measures, with_labels
from payrel.schema import BANKS, MODES
from payrel.star import Star
from payrel.workspace import checkpoint

PERCENTILES = (50, 90, 99)

# Log-scale buckets about 1% wide: fewer than 5,000 cover the full range of the amount type.
_AMOUNT_BUCKET_SQL = "CAST(signum(amount) * floor(100 * log1p(abs(amount))) AS INT)"


def failure_by_amount_decile(star: Star) -> DataFrame:
    """Return failure rate and lost revenue by amount decile per mode; ties share a decile."""
    first_decile, last_decile = (
        expr(f"CAST(1 + 10 * ({rank_sql}) DIV group_total AS INT)")
        for rank_sql in ("smaller", "smaller + total - 1")
    )
    buckets = _rank_amount_buckets(
        with_labels(star.txns, star, [MODES]), ["mode_name"], first_decile < last_decile
    )
    return (
        buckets.groupBy("mode_name", first_decile.alias("decile"))
        .agg(
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            *build_measures(buckets),
        )
        .select(
            "mode_name",
            "decile",
            "min_amount",
            "max_amount",
            col("total").alias("total_txns"),
            failure_rate(RATE_COLUMN),
            "revenue_lost",
        )
    )


def amount_quantiles(star: Star, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Compute nearest-rank amount percentiles per bank, mode and status.

    ``percentile_approx`` would leave one task to merge a large summary from every input split.
    Bucketing distributes the work across all tasks and also gives exact results.
    """
    keys = ["bank_name", "mode_name", "status"]
    rank_conditions = {
        f"p{p}": expr(
            f"{p} * group_total BETWEEN 100 * smaller + 1 AND 100 * (smaller + total)"
        )
        for p in percentiles
    }
    payments = with_labels(star.txns, star, [BANKS, MODES])
    return (
        _rank_amount_buckets(payments, keys, reduce(or_, rank_conditions.values()))
        .groupBy(*keys)
        .agg(
            F.sum("total").alias("txns"),
            *(
                F.max(when(cond, col("max_amount"))).alias(name)
                for name, cond in rank_conditions.items()
            ),
        )
    )


def _rank_amount_buckets(
    payments: DataFrame, keys: Sequence[str], needs_detail: Column
) -> DataFrame:
    """Aggregate by amount bucket, or by exact amount in buckets that match ``needs_detail``.

    Each row includes ``group_total`` and ``smaller``, the group's count of lower-amount payments.
    """
    bucket_keys = [*keys, "band"]
    group_window = Window.partitionBy(*keys)
    payments = payments.withColumn("band", expr(_AMOUNT_BUCKET_SQL))
    buckets = checkpoint(
        _aggregate_amount_ranges(payments, *bucket_keys).withColumns(
            {
                "smaller": _count_preceding(group_window.orderBy("band")),
                "group_total": F.sum("total").over(group_window),
            }
        )
    )
    target_buckets = shortlist(
        buckets.where(needs_detail).select(*bucket_keys, "smaller", "group_total")
    )
    target_payments = payments.join(broadcast_if_small(target_buckets), bucket_keys)
    amounts = _aggregate_amount_ranges(
        target_payments, *target_buckets.columns, "amount"
    ).withColumn(
        "smaller",
        col("smaller")
        + _count_preceding(Window.partitionBy(*bucket_keys).orderBy("amount")),
    )
    return buckets.where(~needs_detail).unionByName(amounts.drop("amount"))


def _aggregate_amount_ranges(payments: DataFrame, *keys: str) -> DataFrame:
    bounds = F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount")
    return (
        payments.groupBy(*keys)
        .agg(*bounds, *build_measures(payments))
        .drop("total_amount")
    )


def _count_preceding(window: WindowSpec) -> Column:
    return F.sum("total").over(window) - col("total")
