"""Validation, deduplication, reconciliation and monitoring of gateway messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    isnull,
    struct,
    to_date,
    when,
    zeroifnull,
)

from payrel.functions.clock import (
    epoch_seconds,
    from_epoch_seconds,
    seconds_interval,
    seconds_between,
)
from payrel.functions.measures import MONEY_TYPE, is_failed, percent
from payrel.operators.integrity import flag_orphans
from payrel.operators.joins import semi_join_ids
from payrel.operators.ordering import ordered_groups
from payrel.schema import FAILED, STATUSES, TXNS
from payrel.star import Star
from payrel.workspace import stage_to_parquet

ACCEPTED = "accepted"
# Sort key for the messages of a single payment.
REVISION_COLUMNS = ("sent_at", "message_id")
VALUE_COLUMNS = tuple(TXNS.columns[1:])
# A message that lags its payment by more than this is a correction, not a live event.
MAX_LIVE_LAG_SECONDS = 2 * 3600


def validate_messages(messages: DataFrame, dimensions: Star) -> DataFrame:
    """Add ``verdict``: the first schema rule that a message violates, or 'accepted'."""
    missing_required = " OR ".join(
        f"{field.name} IS NULL" for field in TXNS.fields if field.required
    )
    validation_result = (
        when(expr(missing_required), "required")
        .when(~col("status").isin(*STATUSES), "status")
        .when(col("is_orphan"), "reference")
        .otherwise(ACCEPTED)
    )
    return (
        flag_orphans(messages, dimensions)
        .withColumn("verdict", validation_result)
        .drop("is_orphan")
    )


def is_accepted() -> Column:
    """Return whether a row from ``validate_messages`` passed validation."""
    return col("verdict") == ACCEPTED


def is_live() -> Column:
    """Return whether a message has a final status and was sent within the live lag limit."""
    paid_at = col("txn_time")
    is_on_time = col("sent_at").between(
        paid_at, paid_at + seconds_interval(MAX_LIVE_LAG_SECONDS)
    )
    return col("status").isin(*STATUSES) & is_on_time


def get_latest_revisions(
    messages: DataFrame,
    value_columns: Sequence[str] = VALUE_COLUMNS,
    keys: Sequence[str] = ("txn_id",),
) -> DataFrame:
    """Return the revision and ``value_columns`` of the latest message for each payment.

    Duplicate messages do not affect the result.
    """
    latest = F.max(struct(*REVISION_COLUMNS, *value_columns)).alias("latest")
    return messages.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def is_newer_revision(previous: str) -> Column:
    """Return whether a row's revision is newer than that in struct ``previous``; true if absent."""
    current_key = ", ".join(REVISION_COLUMNS)
    previous_key = ", ".join(f"{previous}.{column}" for column in REVISION_COLUMNS)
    return expr(
        f"{previous}.sent_at IS NULL OR struct({current_key}) > struct({previous_key})"
    )


def reconcile_feed(feed: DataFrame, txns: DataFrame) -> DataFrame:
    """Compare the latest message for each payment, valid or not, with the stored payment."""
    latest_messages = feed.groupBy("txn_id").agg(
        count_distinct("message_id").alias("messages"),
        F.max(struct(*REVISION_COLUMNS, *VALUE_COLUMNS)).alias("sent"),
    )
    stored = semi_join_ids(txns, feed).select(
        "txn_id", struct(*VALUE_COLUMNS).alias("stored")
    )
    diff_exprs = ", ".join(
        f"IF(sent.{name} <=> stored.{name}, NULL, '{name}')" for name in VALUE_COLUMNS
    )
    sent_loss, stored_loss = (
        f"coalesce(IF({side}.status = '{FAILED}', {side}.amount, NULL), 0)"
        for side in ("sent", "stored")
    )
    return (
        latest_messages.join(stored, "txn_id", "left")
        .withColumn(
            "changed_columns",
            expr(f"IF(stored IS NULL, NULL, nullif(concat_ws(',', {diff_exprs}), ''))"),
        )
        .selectExpr(
            "txn_id",
            "messages",
            "CASE WHEN stored IS NULL THEN 'new' WHEN changed_columns IS NULL THEN 'same'"
            " ELSE 'changed' END AS verdict",
            "changed_columns",
            f"CAST({sent_loss} - {stored_loss} AS {MONEY_TYPE}) AS lost_delta",
        )
    )


def feed_health(feed: DataFrame) -> DataFrame:
    """Report live monitoring coverage and missed failures by send date.

    ``missed_failures`` counts payments whose failure was only reported over two hours late, on
    the day of the first such message. Other late FAILED messages count as ``restated_failures``,
    and those with no payment time, or sent before it, as ``untimed_failures``.
    """
    sent_date = to_date("sent_at")
    paid_at = col("txn_time")
    late = (
        col("sent_at") > paid_at + seconds_interval(MAX_LIVE_LAG_SECONDS)
    ).eqNullSafe(True)
    live = is_live().eqNullSafe(True)
    missed_by_day = (
        feed.where(is_failed() & (live | late))
        .groupBy("txn_id")
        .agg(F.min(sent_date).alias("day"), bool_or(live).alias("seen"))
        .groupBy("day")
        .agg(expr("count_if(NOT seen) AS missed"))
    )
    return (
        feed.groupBy("message_id", "sent_at", "txn_time", "status")
        .count()
        .withColumn("live", live)
        .groupBy(sent_date.alias("day"))
        .agg(
            count("*").alias("messages"),
            (F.sum("count") - count("*")).alias("copies"),
            percent("count_if(live)", "count(*)").alias("live_pct"),
            F.max(seconds_between("txn_time", "sent_at")).alias(
                "longest_delay_seconds"
            ),
            count_if(is_failed() & ~live & ~late).alias("untimed_failures"),
            count_if(is_failed() & late).alias("late"),
        )
        .join(missed_by_day, "day", "left")
        .withColumn("missed_failures", zeroifnull("missed"))
        .withColumn("restated_failures", expr("late - missed_failures"))
        .drop("late", "missed")
        .orderBy("day")
    )


def delivery_lag(
    feed: DataFrame, arrivals: DataFrame, stall_seconds: int = 15 * 60
) -> DataFrame:
    """Count undelivered, stalled and out-of-order messages by the hour they were sent.

    A message's arrival time is its earliest receipt. It counts as ``overtaken`` if the next
    message for the same payment arrived first, which breaks consumers that rely on arrival order.
    """
    sent = feed.select("txn_id", *REVISION_COLUMNS).distinct()
    received = arrivals.groupBy("message_id").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    messages = stage_to_parquet(sent.join(received, "message_id", "left"))
    timeline = ordered_groups(messages, ["txn_id"], REVISION_COLUMNS).with_next(
        "next", col("arrived_at")
    )
    hour_start = from_epoch_seconds(floor(epoch_seconds("sent_at") / 3600) * 3600)
    lag_seconds = seconds_between("sent_at", "arrived_at")
    return (
        timeline.rows.groupBy(hour_start.alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(isnull("arrived_at")).alias("never_arrived"),
            count_if(lag_seconds > stall_seconds).alias("stalled"),
            count_if(col("next") < col("arrived_at")).alias("overtaken"),
            F.max(lag_seconds).alias("longest_lag_seconds"),
        )
        .orderBy("hour_start")
    )
