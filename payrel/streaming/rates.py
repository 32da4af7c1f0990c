"""Live failure rates over windows of payment time."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    to_date,
    when,
)

from payrel.functions.clock import from_epoch_seconds, seconds_interval
from payrel.functions.measures import is_failed
from payrel.operators.bank_history import MIN_FAILURES
from payrel.operators.tallies import (
    failure_rate,
    lookups_for,
    build_measures,
    aggregate_payments,
    with_time_buckets,
    with_labels,
)
from payrel.profile import DEFAULT, Pocket, matches
from payrel.schema import BANKS, MODES
from payrel.sources.store import Draft
from payrel.star import Star
from payrel.streaming.jobs import StreamJob
from payrel.streaming.live import (
    PERIOD,
    RESULTS,
    News,
    FinalizationSpec,
    live_messages,
    build_monitor_job,
    period_of,
    overlapping_periods,
)

TALLIES = "tallies"

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def hourly_failures(feed: DataFrame, dimensions: Star) -> StreamJob:
    """Track failure rate and lost revenue by hour and mode. Unknown modes share a null name."""
    messages = with_labels(
        live_messages(feed, ["mode_id", "amount"]), dimensions, [MODES], "left"
    )

    def build_results(hourly_totals: DataFrame) -> DataFrame:
        hour_start = col("window_start").alias("hour_start")
        metrics = ("total", "failed", failure_rate(), "revenue_lost")
        return hourly_totals.select(hour_start, "mode_name", *metrics, PERIOD)

    return build_monitor_job(
        messages,
        _make_window_updater(
            _HOUR_SECONDS, _HOUR_SECONDS, ["mode_name"], build_results
        ),
    )


def failure_alerts(
    feed: DataFrame, dimensions: Star, min_failures: int = MIN_FAILURES
) -> StreamJob:
    """Alert on one-hour sliding windows in which at least half of a bank's payments failed.

    A window needs at least ``min_failures`` failures. An alert is removed from ``results`` if later
    successes outnumber the failures. Alerts that remain at finalization are also written once to
    the ``final`` table.
    """
    messages = with_labels(
        live_messages(feed, ["bank_id", "amount"]), dimensions, [BANKS]
    )

    def build_results(window_totals: DataFrame) -> DataFrame:
        alerts = window_totals.where(
            (col("failed") >= min_failures) & expr("2 * failed >= total")
        )
        return alerts.select(
            "bank_name", "window_start", "total", "failed", "revenue_lost", PERIOD
        )

    finalization = FinalizationSpec(
        ["bank_name", "window_start"],
        col("window_start") + seconds_interval(_HOUR_SECONDS),
    )
    return build_monitor_job(
        messages,
        _make_window_updater(
            _HOUR_SECONDS, _HOUR_SECONDS // 4, ["bank_name"], build_results
        ),
        finalization,
    )


def pocket_monitor(
    feed: DataFrame, dimensions: Star, pocket: Pocket = DEFAULT.pocket
) -> StreamJob:
    """Track daily failure rate, affected users and lost revenue inside and outside a segment."""
    lookups = lookups_for(pocket.where)
    live_df = live_messages(
        feed, ["user_id", "amount", *(table.key for table in lookups)]
    )
    messages = with_time_buckets(
        with_labels(live_df, dimensions, lookups), pocket.where
    ).withColumns(
        {
            "in_pocket": matches(pocket.where),
            "user_hit": when(is_failed(), col("user_id")),
        }
    )

    # Distinct user counts are not additive across batches, so failures are aggregated per user.
    def build_results(user_totals: DataFrame) -> DataFrame:
        return (
            user_totals.groupBy(
                to_date("window_start").alias("day"), "in_pocket", PERIOD
            )
            .agg(*build_measures(user_totals), count("user_hit").alias("users_hit"))
            .select(
                "day",
                "in_pocket",
                "total",
                failure_rate(),
                "users_hit",
                "revenue_lost",
                PERIOD,
            )
        )

    return build_monitor_job(
        messages,
        _make_window_updater(
            _DAY_SECONDS, _DAY_SECONDS, ["in_pocket", "user_hit"], build_results
        ),
    )


def _make_window_updater(
    window_seconds: int,
    slide_seconds: int,
    keys: Sequence[str],
    build_results: Callable[[DataFrame], DataFrame],
) -> Callable[[News, Draft], None]:
    """Return a callback that merges each batch into the aggregates by window and ``keys``.

    ``build_results`` transforms the updated aggregates into the rows written to ``results``.
    """

    def update_windows(batch: News, draft: Draft) -> None:
        latest_start = col("second") - pmod("second", lit(slide_seconds))
        window_starts = sequence(
            latest_start - window_seconds + slide_seconds,
            latest_start,
            lit(slide_seconds),
        )
        window_start = col("start")
        batch_totals = aggregate_payments(
            batch.messages.withColumn("start", explode(window_starts)),
            from_epoch_seconds(window_start).alias("window_start"),
            period_of(window_start),
            *keys,
        ).drop("total_amount")
        aligned_spans = [
            (start - start % slide_seconds, end - end % slide_seconds)
            for start, end in batch.spans
        ]
        periods = overlapping_periods(
            [
                (start - window_seconds + slide_seconds, end)
                for start, end in aligned_spans
            ]
        )
        combined = draft.read_or_empty(TALLIES, batch_totals, periods).unionByName(
            batch_totals
        )
        totals = draft.append(
            TALLIES,
            aggregate_payments(combined, "window_start", *keys, PERIOD),
            PERIOD,
            periods,
        )
        draft.append(RESULTS, build_results(totals), PERIOD, replacing=periods)

    return update_windows
