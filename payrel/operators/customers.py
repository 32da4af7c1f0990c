"""Impact of payment failures on merchants and users.

Both dimension tables grow with the business. Payments are therefore aggregated to one row per
merchant or user before the join, which also removes skew from high-volume keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from payrel.functions.clock import bucket
from payrel.functions.measures import MONEY_TYPE, is_failed, percent, ratio, sum_amounts
from payrel.operators.analysis import MIN_TXNS, RATE_COLUMN, TOP_N
from payrel.operators.joins import broadcast_if_small
from payrel.operators.ordering import ordered_groups
from payrel.operators.tallies import failure_rate, build_measures, aggregate_payments
from payrel.profile import DEFAULT, Build
from payrel.star import Star
from payrel.workspace import stage_to_parquet


def summarize_failure_impact(
    failures: DataFrame, reasons: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return distinct users (``users_hit``) and the most common reason (``top_reason``) per group."""
    grouping_sets = [[*keys, "user_id"], [*keys, "reason_text"]]
    reason_sort_key = when(
        isnotnull("reason_text"), struct(-col("count"), "reason_text")
    )
    return (
        failures.join(broadcast_if_small(reasons), "reason_id", "left")
        .groupingSets(grouping_sets, *keys, "user_id", "reason_text")
        .count()
        .groupBy(*keys)
        .agg(
            count("user_id").alias("users_hit"),
            F.min(reason_sort_key)["reason_text"].alias("top_reason"),
        )
    )


def merchant_scorecard(star: Star) -> DataFrame:
    """Return the failure rate, lost revenue, affected users and top reason for each merchant.

    Merchants with no payments are included.
    """
    failure_impact = summarize_failure_impact(
        star.txns.where(is_failed()), star.reasons, ["merchant_id"]
    )
    return (
        star.merchants.join(
            aggregate_payments(star.txns, "merchant_id"), "merchant_id", "left"
        )
        .join(failure_impact, "merchant_id", "left")
        .select(
            "merchant_id",
            "merchant_name",
            "category",
            zeroifnull("total").alias("total_txns"),
            zeroifnull("failed").alias("failed_txns"),
            zeroifnull("users_hit").alias("users_hit"),
            zeroifnull("revenue_lost").alias("revenue_lost"),
            failure_rate(RATE_COLUMN),
            "top_reason",
        )
    )


def worst_merchants_by_category(
    star: Star, min_txns: int = MIN_TXNS, top_n: int = TOP_N
) -> DataFrame:
    """Return each category's top merchants by failure rate, with the category's overall rate.

    Spark keeps only the ``top_n`` rows per category in each task before the ranking shuffle.
    """
    merchant_totals = stage_to_parquet(
        aggregate_payments(star.txns, "merchant_id")
        .select("merchant_id", "total", "failed")
        .join(star.merchants, "merchant_id")
    )
    category_rates = aggregate_payments(merchant_totals, "category").select(
        col("category").alias("peer_category"), failure_rate("category_rate_pct")
    )
    rank_window = Window.partitionBy("category").orderBy(
        desc(RATE_COLUMN), "merchant_id"
    )
    return (
        merchant_totals.where(col("total") > min_txns)
        .withColumn(RATE_COLUMN, failure_rate())
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .join(category_rates, expr("category <=> peer_category"))
        .select(
            "category",
            "position",
            "merchant_id",
            "merchant_name",
            col("total").alias("total_txns"),
            RATE_COLUMN,
            "category_rate_pct",
        )
    )


def failure_by_city(star: Star) -> DataFrame:
    """Return the failure rate, affected users and lost revenue by the payer's city.

    City names are trimmed and lowercased before grouping.
    """
    user_cities = star.users.selectExpr(
        "user_id", "nullif(lower(trim(city)), '') AS city"
    )
    user_totals = aggregate_payments(star.txns, "user_id").join(user_cities, "user_id")
    return (
        user_totals.groupBy("city")
        .agg(
            *build_measures(user_totals),
            count("*").alias("paying_users"),
            count_if(col("failed") > 0).alias("users_hit"),
        )
        .select(
            "city",
            col("total").alias("total_txns"),
            failure_rate(RATE_COLUMN),
            "paying_users",
            "users_hit",
            "revenue_lost",
        )
    )


def upgrade_prompt_users(star: Star, old_build: Build = DEFAULT.old_build) -> DataFrame:
    """Return the users still on ``old_build``, with the revenue lost on that build.

    A user qualifies if their latest payment on that device type used the old build.
    """
    device_builds = star.devices.where(
        col("device_type") == old_build.device_type
    ).select(
        "device_id", col("os_version").eqNullSafe(old_build.os_version).alias("is_old")
    )
    return (
        star.txns.withColumn("failed", is_failed())
        .join(broadcast_if_small(device_builds), "device_id")
        .groupBy("user_id")
        .agg(
            expr("max(struct(txn_time, txn_id, is_old)) AS latest"),
            expr("count_if(is_old) AS old_txns"),
            expr("count_if(is_old AND failed) AS old_failed"),
            sum_amounts("IF(is_old AND failed, amount, NULL)").alias("revenue_lost"),
        )
        .where("latest.is_old")
        .join(star.users, "user_id")
        .selectExpr(
            "user_id",
            "name",
            "latest.txn_time AS last_seen",
            "old_txns",
            "old_failed",
            "revenue_lost",
        )
    )


def return_after_first_payment(txns: DataFrame, within_days: int = 30) -> DataFrame:
    """Count users who pay again on a later day, by cohort month and first payment outcome."""
    # collect_set holds distinct dates, so its size per user is bounded by the date range.
    user_activity = txns.groupBy("user_id").agg(
        min_by(is_failed(), struct("txn_time", "txn_id")).alias("first_failed"),
        sort_array(collect_set(bucket("day"))).alias("days"),
    )
    is_retained = datediff(get("days", 1), get("days", 0)) <= within_days
    return (
        user_activity.groupBy(
            trunc(get("days", 0), "month").alias("cohort"), "first_failed"
        )
        .agg(count("*").alias("users"), count_if(is_retained).alias("returned"))
        .withColumn("return_pct", percent("returned", "users"))
    )


def loss_concentration(txns: DataFrame) -> DataFrame:
    """Rank all users with a failed payment by lost revenue, with the cumulative total and share."""
    user_losses = stage_to_parquet(
        txns.where(is_failed())
        .groupBy("user_id")
        .agg(count("*").alias("failed_txns"), sum_amounts().alias("revenue_lost"))
    )
    total_lost = user_losses.agg(F.sum("revenue_lost")).scalar()
    losses_with_sort_key = user_losses.withColumn("minus_lost", -col("revenue_lost"))
    return (
        ordered_groups(losses_with_sort_key, [], ["minus_lost", "user_id"])
        .with_sums_before(users_before=lit(1), lost_before=col("revenue_lost"))
        .rows.selectExpr(
            "user_id",
            "failed_txns",
            "revenue_lost",
            "users_before + 1 AS position",
            f"CAST(lost_before + revenue_lost AS {MONEY_TYPE}) AS cumulative_lost",
        )
        .withColumn("cumulative_share", ratio("cumulative_lost", total_lost))
    )
