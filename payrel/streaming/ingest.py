"""Streaming jobs with no lateness cutoff: the message log and the bank ranking."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from payrel.functions.clock import epoch_seconds, seconds_between
from payrel.operators.analysis import format_bank_ranking
from payrel.operators.feed import is_accepted, get_latest_revisions, validate_messages
from payrel.operators.tallies import with_labels
from payrel.plans.ledger import apply_revisions, build_ledger_entry
from payrel.schema import BANKS, MODES, STATUSES
from payrel.sources.store import Draft, Version
from payrel.star import Star
from payrel.streaming.jobs import StreamJob
from payrel.workspace import collect_small, run_concurrently, stage_to_parquet

LOG = "log"
QUARANTINE = "quarantine"
LEAGUE = "league"


def ingest(feed: DataFrame, current_dimensions: Callable[[], Star]) -> StreamJob:
    """Validate, label and deduplicate messages, then append them to ``log`` or ``quarantine``.

    ``current_dimensions`` is called for each batch so that newly loaded users are not rejected.

    A duplicate has the same ``sent_at`` as the original, so only stored messages in the batch's
    time range need to be checked. This catches duplicates however far apart they arrive, without
    keeping every id in streaming state.
    """

    def append_new_messages(batch_df: DataFrame, draft: Draft) -> None:
        sent_cols = {
            "sent_second": epoch_seconds("sent_at"),
            "sent_on": to_date("sent_at"),
        }
        dimensions = current_dimensions()
        validated = with_labels(
            validate_messages(batch_df, dimensions), dimensions, [BANKS, MODES], "left"
        )
        delay = seconds_between("txn_time", "sent_at")
        messages = (
            validated.distinct()
            .withColumn("delay_seconds", delay)
            .withColumns(sent_cols)
        )
        if LOG in draft:
            sent_second = col("sent_second")
            daily_ranges = (
                batch_df.withColumns(sent_cols)
                .groupBy("sent_on")
                .agg(F.min(sent_second), F.max(sent_second))
            )
            days, min_seconds, max_seconds = zip(
                *collect_small(daily_ranges, "days of messages"), strict=True
            )
            existing = draft.read_partitions(LOG, days).union(
                draft.read_partitions(QUARANTINE, days)
            )
            existing = existing.where(
                sent_second.between(min(min_seconds), max(max_seconds))
            )
            messages = messages.join(existing, "message_id", "left_anti").select(
                *messages.columns
            )
        messages = stage_to_parquet(messages)
        outputs = {
            LOG: messages.where(is_accepted()),
            QUARANTINE: messages.where(~is_accepted()),
        }
        run_concurrently(
            draft.spark,
            lambda name: draft.append(name, outputs[name], "sent_on"),
            outputs,
        )

    def read_messages(version: Version) -> DataFrame:
        all_messages = version.read(LOG).union(version.read(QUARANTINE))
        return all_messages.select(
            "message_id", "txn_id", "verdict", "bank_name", "mode_name", "delay_seconds"
        )

    return StreamJob(feed, append_new_messages, read_messages)


def live_bank_league(feed: DataFrame, dimensions: Star) -> StreamJob:
    """Maintain the bank ranking in the ``league`` table, using each payment's latest message."""
    valid_messages = (
        with_labels(feed, dimensions, [BANKS])
        .where(col("status").isin(*STATUSES) & col("amount").isNotNull())
        .select(
            "txn_id",
            "sent_at",
            "message_id",
            build_ledger_entry("bank_name").alias("entry"),
        )
    )

    def update_ranking(batch_df: DataFrame, draft: Draft) -> None:
        null_entry = lit(None).cast(batch_df.schema["entry"].dataType)
        revisions = get_latest_revisions(batch_df, ["entry"]).withColumn(
            "opening", null_entry
        )
        totals = apply_revisions(draft, stage_to_parquet(revisions), ["bank_name"])
        draft.replace(LEAGUE, format_bank_ranking(totals))

    return StreamJob(
        valid_messages, update_ranking, lambda version: version.read(LEAGUE)
    )
