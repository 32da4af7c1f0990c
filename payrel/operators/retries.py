"""Retry analysis: recovered payments, abandoned purchases and double charges.

No key links a retry to the previous attempt, so attempts are matched by user, merchant and
amount, and ordered by time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct, when

from payrel.functions.clock import bucket, seconds_interval, seconds_between
from payrel.functions.measures import is_failed, is_success, sum_amounts, sum_subtotals
from payrel.operators.ordering import OrderedGroups, ordered_groups
from payrel.operators.tallies import with_labels
from payrel.schema import BANKS
from payrel.star import Star

PURCHASE_KEYS = ("user_id", "merchant_id", "amount")
RETRY_SECONDS = 30 * 60
DOUBLE_CHARGE_SECONDS = 60


def retry_recovery(txns: DataFrame, within_seconds: int = RETRY_SECONDS) -> DataFrame:
    """Return each failed payment with its purchase's next success, if within the retry window."""
    attempts = txns.where(is_failed() | is_success()).select(
        *PURCHASE_KEYS,
        "txn_time",
        "txn_id",
        "bank_id",
        "mode_id",
        is_failed().alias("failed"),
    )
    success = when(~col("failed"), struct("txn_id", "txn_time", "bank_id", "mode_id"))
    # Successes sort before failures with the same timestamp, so "next" is strictly later.
    ordered_attempts = ordered_groups(
        attempts, PURCHASE_KEYS, ["txn_time", "failed", "txn_id"]
    )
    in_retry_window = col("next.txn_time") <= col("txn_time") + seconds_interval(
        within_seconds
    )
    return (
        ordered_attempts.with_next("next", success)
        .rows.where("failed")
        .withColumn("recovery", when(in_retry_window, col("next")))
        .select(
            "txn_id",
            col("recovery.txn_id").alias("recovery_txn_id"),
            seconds_between("txn_time", "recovery.txn_time").alias(
                "seconds_to_recover"
            ),
            expr("recovery.bank_id <> bank_id AS switched_bank"),
            expr("recovery.mode_id <> mode_id AS switched_mode"),
        )
    )


def net_revenue_lost(star: Star, within_seconds: int = RETRY_SECONDS) -> DataFrame:
    """Aggregate purchases and net revenue lost by the bank and month of the first attempt.

    Every retry follows exactly one failure, so the number of unretried failures (one per
    abandoned purchase) equals failures minus retries. This avoids collecting retry chains,
    which can be arbitrarily long.
    """
    is_retry, failed = col("retry"), col("failed")
    current_attempt = struct("bank_id", "txn_time")
    attempt_totals = (
        link_retries(star.txns, ["bank_id"], within_seconds)
        .with_previous("opening", when(failed & ~is_retry, current_attempt))
        .rows.withColumn(
            "opening", when(is_retry, col("opening")).otherwise(current_attempt)
        )
        .select("opening.*", is_retry, failed, "amount")
        .groupBy("bank_id", bucket("month"), is_retry, failed)
        .agg(count("*").alias("attempts"), sum_amounts().alias("amount"))
    )
    return (
        with_labels(attempt_totals, star, [BANKS])
        .withColumn("dead_ends", expr("CAST(failed AS INT) - CAST(retry AS INT)"))
        .groupBy("bank_name", "month")
        .agg(
            expr("sum(IF(retry, 0, attempts)) AS purchases"),
            expr("sum(attempts) AS attempts"),
            expr("sum(IF(retry AND NOT failed, attempts, 0)) AS recovered"),
            expr("sum(dead_ends * attempts) AS abandoned"),
            sum_subtotals("IF(failed, amount, NULL)").alias("gross_lost"),
            sum_subtotals("dead_ends * amount").alias("net_lost"),
        )
    )


def find_double_charges(
    txns: DataFrame, within_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Return successful payments that closely follow another success for the same purchase."""
    charges = txns.where(is_success() & (col("amount") > 0))
    sort_keys = ["txn_time", "txn_id"]
    return (
        ordered_groups(
            charges.select(*PURCHASE_KEYS, *sort_keys), PURCHASE_KEYS, sort_keys
        )
        .with_previous("previous", struct(*sort_keys))
        .rows.where(
            col("txn_time")
            <= col("previous.txn_time") + seconds_interval(within_seconds)
        )
        .select(
            "txn_id",
            col("previous.txn_id").alias("previous_txn_id"),
            *PURCHASE_KEYS,
            seconds_between("previous.txn_time", "txn_time").alias("gap_seconds"),
        )
    )


def link_retries(
    txns: DataFrame, keep: Sequence[str], within_seconds: int = RETRY_SECONDS
) -> OrderedGroups:
    """Link each attempt to the ``previous`` one, with ``failed`` and the ``keep`` columns for both.

    ``retry`` is true if the previous attempt failed at most ``within_seconds`` earlier.
    """
    sort_keys = ["txn_time", "txn_id"]
    attempts = txns.select(
        *PURCHASE_KEYS, *sort_keys, *keep, is_failed().alias("failed")
    )
    in_retry_window = col("txn_time") <= col("previous.txn_time") + seconds_interval(
        within_seconds
    )
    return (
        ordered_groups(attempts, PURCHASE_KEYS, sort_keys)
        .with_previous("previous", struct("txn_time", "failed", *keep))
        .with_column(
            "retry", (col("previous.failed") & in_retry_window).eqNullSafe(True)
        )
    )
