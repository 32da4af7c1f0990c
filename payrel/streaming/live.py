"""Shared building blocks for the live payment monitors.

A message is *live* if it has a final status and was sent at most two hours after its payment.
Every live message is processed regardless of arrival or event time, so no watermark is applied.
Each monitor partitions its ``messages`` and ``results`` tables by *period* of payment time. A batch
reprocesses only the periods its messages can affect, so its cost does not grow with the stored
history.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from payrel.functions.clock import epoch_seconds
from payrel.operators.feed import MAX_LIVE_LAG_SECONDS, is_live
from payrel.sources.store import Draft, Version
from payrel.streaming.jobs import StreamJob
from payrel.workspace import collect_small

PERIOD_SECONDS = 6 * 3600
# How far event time must advance past a result before it is finalized.
FINALIZATION_SECONDS = MAX_LIVE_LAG_SECONDS + 15 * 60

MESSAGES = "messages"
RESULTS = "results"
FINAL = "final"
PERIOD = "period"


@dataclass(frozen=True)
class News:
    """A micro-batch's deduplicated messages and the pre-batch version of the store.

    ``spans`` holds the min and max payment time, in epoch seconds, for each period in the batch.
    """

    messages: DataFrame
    spans: list[tuple[int, int]]
    before: Version

    @property
    def first_second(self) -> int:
        return min(self.spans)[0]

    @property
    def last_second(self) -> int:
        return max(self.spans)[1]

    def periods(self, back: int = 0, ahead: int = 0) -> set[int]:
        """Return the periods overlapping ``spans``, padded by ``back`` and ``ahead`` seconds."""
        return overlapping_periods(
            [(start - back, end + ahead) for start, end in self.spans]
        )

    def earlier_messages(self, periods: Collection[int]) -> DataFrame:
        return self.before.read_or_empty(MESSAGES, self.messages, periods)


@dataclass(frozen=True)
class FinalizationSpec:
    """The key columns of a result row and the latest payment time that can change it."""

    key: Sequence[str]
    open_until: Column


def period_of(epoch_second: Column) -> Column:
    """Return the period containing a Unix timestamp."""
    return floor(epoch_second / PERIOD_SECONDS).alias(PERIOD)


def overlapping_periods(spans: Collection[tuple[int, int]]) -> set[int]:
    """Return the periods that overlap any of the inclusive epoch-second ranges."""
    ranges = (
        range(start // PERIOD_SECONDS, end // PERIOD_SECONDS + 1)
        for start, end in spans
    )
    return set().union(*ranges)


def live_messages(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select live messages with ``columns``, plus the payment's epoch ``second`` and period.

    Parquet predicate pushdown works on numbers but not on timestamps without a time zone.
    """
    epoch_second = epoch_seconds("txn_time")
    return feed.where(is_live()).select(
        "message_id",
        "txn_time",
        "status",
        *columns,
        epoch_second.alias("second"),
        period_of(epoch_second)
    )


def build_monitor_job(
    messages: DataFrame,
    update_results: Callable[[News, Draft], None],
    finalization: FinalizationSpec | None = None,
    lookup_by: str | None = None,
) -> StreamJob:
    """Build a job that deduplicates each batch and passes it to ``update_results``.

    With ``finalization``, each result is also appended once to the ``final`` table, when event time
    has advanced far enough past it or the job is closed. That table is for consumers that cannot
    handle retractions; messages arriving after finalization only correct ``results``.
    """

    def apply_batch(batch_df: DataFrame, draft: Draft) -> None:
        period_stats = batch_df.groupBy(PERIOD).agg(
            count("*"), F.min("second"), F.max("second")
        )
        sorted_by_count = sorted(
            collect_small(period_stats.drop(PERIOD), "periods of payment time")
        )
        spans = [(start, end) for _, start, end in sorted_by_count] or [(0, 0)]
        batch = News(batch_df, spans, replace(draft, tables=dict(draft.tables)))
        in_time_range = col("second").between(batch.first_second, batch.last_second)
        existing = batch.earlier_messages(batch.periods()).where(in_time_range)
        new_messages = batch_df.distinct().join(existing, "message_id", "left_anti")
        appended = draft.append(MESSAGES, new_messages, PERIOD, lookup_by=lookup_by)
        update_results(replace(batch, messages=appended), draft)
        if finalization:
            _emit_finalized_results(batch, draft, finalization)

    def flush_pending(draft: Draft) -> None:
        _append_final_results(draft, finalization, _pending_periods(draft), lit(True))

    return StreamJob(
        messages, apply_batch, read_results, flush_pending if finalization else None
    )


def read_results(version: Version, name: str = RESULTS) -> DataFrame:
    """Read a monitor's ``results`` or ``final`` table, dropping internal columns."""
    results = version.read(name)
    return results.drop(
        PERIOD, *(column for column in results.columns if column.startswith("_"))
    )


def _emit_finalized_results(
    batch: News, draft: Draft, finalization: FinalizationSpec
) -> None:
    """Update the finalization horizon and emit the results it has passed.

    Event time is the latest payment time in the batch's busiest period. Outlier timestamps must
    dominate two consecutive batches to advance the horizon.
    """
    event_time = batch.spans[-1][1]
    horizon = (
        min(event_time, draft.notes.get("clock", event_time)) - FINALIZATION_SECONDS
    )
    pending_periods = _pending_periods(draft) | batch.periods(back=PERIOD_SECONDS)
    draft.notes |= {"clock": event_time, "horizon": horizon}
    eligible_periods = {
        period for period in pending_periods if period * PERIOD_SECONDS < horizon
    }
    _append_final_results(
        draft,
        finalization,
        eligible_periods,
        epoch_seconds(finalization.open_until) < horizon,
    )


def _pending_periods(draft: Draft) -> set[int]:
    """Return the periods that may hold results not yet finalized at the last horizon."""
    horizon = draft.notes.get("horizon", -math.inf)
    stored_periods = map(int, draft.partitions(RESULTS))
    return {
        period for period in stored_periods if (period + 2) * PERIOD_SECONDS > horizon
    }


def _append_final_results(
    draft: Draft, finalization: FinalizationSpec, periods: set[int], is_final: Column
) -> None:
    results = draft.read_partitions(RESULTS, periods)
    already_emitted = draft.read_or_empty(FINAL, results, periods)
    newly_finalized = results.where(is_final).join(
        already_emitted, list(finalization.key), "left_anti"
    )
    draft.append(FINAL, newly_finalized.select(results.columns), PERIOD)
