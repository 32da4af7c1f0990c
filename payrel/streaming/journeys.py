"""Streaming monitors for user journeys: sessions, failure streaks and unrecovered failures.

Spark's session windows, stream-to-stream joins and per-key state all send a user's messages to
one task, and the join would pair every failure with every success. These monitors instead run
skew-resistant batch transformations over each micro-batch and the stored rows it can affect.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    nvl,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from payrel.functions.clock import bucket, epoch_seconds, seconds_interval
from payrel.functions.measures import is_failed, is_success
from payrel.operators.joins import SaltedJoin, shortlist
from payrel.operators.ordering import ordered_groups
from payrel.operators.retries import PURCHASE_KEYS, RETRY_SECONDS
from payrel.sources.store import Draft, Version
from payrel.streaming.jobs import StreamJob
from payrel.streaming.live import (
    MESSAGES,
    PERIOD,
    PERIOD_SECONDS,
    RESULTS,
    News,
    FinalizationSpec,
    live_messages,
    build_monitor_job,
    period_of,
)
from payrel.workspace import collect_small, stage_to_parquet

SESSION_GAP_SECONDS = 30 * 60
MIN_STREAK = 3
# A stretch is a run of consecutive failures by one user within one clock hour.
STRETCHES = "stretches"
# Maximum number of users with late messages to look up by id. Any more widen the scan for everyone.
MAX_STRAGGLERS = 1000

# Stretches are partitioned by the period of the success that ended them. Open stretches are
# hash-partitioned by user across a few sentinel periods beyond any real timestamp.
_FIRST_OPEN_PERIOD = 10**12
_OPEN_PERIODS = 16
_ORDER = ("txn_time", "message_id")


def checkout_sessions(
    feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Sessionize each user's attempts by inactivity gap and record how each session ended."""
    session_expiry = col("session_end") + seconds_interval(gap_seconds)

    def process_batch(batch: News, draft: Draft) -> None:
        attempts = batch.messages.select(
            "user_id",
            col("txn_time").alias("session_start"),
            col("txn_time").alias("session_end"),
            lit(1).alias("attempts"),
            is_failed().cast("int").alias("failed"),
            is_failed().alias("ended_failed"),
            col("message_id").alias("_last_message"),
            floor(col("second") / gap_seconds).alias("part"),
        )
        # Messages in one gap-sized bucket share a session, so even a hot key has one row per bucket.
        partial_sessions = _merge_session_parts(attempts)
        bounds = _compute_batch_scope(batch)
        candidates = bounds.stored(RESULTS, partial_sessions, back=gap_seconds)
        stored = bounds.reopen(RESULTS, candidates, session_expiry >= col("since"))

        user_window = Window.partitionBy("user_id").orderBy("session_start")
        bounds = F.max(session_expiry).over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = _merge_session_parts(
            partial_sessions.unionByName(stored.affected.drop("since"))
            .withColumn("starts_anew", col("session_start") > bounds)
            .withColumn("part", count_if("starts_anew").over(user_window))
        )
        sessions = sessions.unionByName(stored.others)
        draft.append(RESULTS, sessions, PERIOD, stored.periods, lookup_by="user_id")

    return build_monitor_job(_select_attempts(feed), process_batch)


def failure_streaks(feed: DataFrame, min_streak: int = MIN_STREAK) -> StreamJob:
    """Track each user's runs of at least ``min_streak`` failures with no success in between."""
    since = col("since")
    ended_at = col("ended_by.txn_time")
    open_period = _FIRST_OPEN_PERIOD + pmod(xxhash64("user_id"), lit(_OPEN_PERIODS))
    success_key = when(col("failures") == 0, struct(*_ORDER))
    columns = ["user_id", *_ORDER, "end_time", "failures"]

    def to_stretches(messages: DataFrame) -> DataFrame:
        stretch_columns = {
            "end_time": col("txn_time"),
            "failures": is_failed().cast("bigint"),
        }
        return messages.withColumns(stretch_columns).select(columns)

    def process_batch(batch: News, draft: Draft) -> None:
        timeline = to_stretches(batch.messages)
        unaffected = None
        periods = []
        if STRETCHES in draft:
            scope = _compute_batch_scope(batch)
            open_periods = collect_small(
                scope.users.select(open_period).distinct(), "open periods"
            )
            open_stretches = batch.before.read_partitions(
                STRETCHES, [row[0] for row in open_periods]
            )
            candidates = scope.stored(STRETCHES, open_stretches).unionByName(
                open_stretches
            )
            stored = scope.reopen(STRETCHES, candidates, nvl(ended_at, since) >= since)
            # Recompute from raw messages, starting at the hour of each user's first new message.
            in_scope = (col("second") >= scope.first_hour) | scope.is_straggler
            recent = scope.with_since(
                scope.stored(MESSAGES, batch.messages).where(in_scope)
            )
            replayed = to_stretches(recent.where(col("txn_time") >= since))
            carried_over = stored.affected.where(col("txn_time") < since).select(
                columns
            )
            timeline = stage_to_parquet(timeline.union(replayed).union(carried_over))
            unaffected = stored.others
            periods = stored.periods

        with_next_success = (
            ordered_groups(timeline, ["user_id"], _ORDER)
            .with_next("ended_by", success_key)
            .rows
        )
        with_next_success = with_next_success.withColumn(
            PERIOD, nvl(period_of(epoch_seconds(ended_at)), open_period)
        )
        stretches = _merge_failure_runs(with_next_success, bucket("hour_start"))
        stretches = (
            stretches if unaffected is None else stretches.unionByName(unaffected)
        )
        appended = draft.append(
            STRETCHES, stretches, PERIOD, periods, lookup_by="user_id"
        )
        runs = _merge_failure_runs(appended)
        streaks = runs.where(col("failures") >= min_streak).selectExpr(
            "user_id",
            "message_id AS first_message_id",
            "txn_time AS start_time",
            "end_time",
            "failures",
            "ended_by IS NULL AS still_open",
            PERIOD,
        )
        draft.append(RESULTS, streaks, PERIOD, periods)

    return build_monitor_job(_select_attempts(feed), process_batch, lookup_by="user_id")


def unrecovered_failures(
    feed: DataFrame, within_seconds: int = RETRY_SECONDS
) -> StreamJob:
    """Track failures with no successful retry of the same purchase within ``within_seconds``.

    A failure appears in ``results`` immediately and is retracted if such a success arrives later.
    Failures that remain unrecovered are also written once to the ``final`` table.
    """
    deadline = col("txn_time") + seconds_interval(within_seconds)
    columns = ["message_id", "txn_id", *PURCHASE_KEYS, "txn_time", PERIOD]

    def process_batch(batch: News, draft: Draft) -> None:
        in_retry_window = col("second").between(
            batch.first_second, batch.last_second + within_seconds
        )
        stored_messages = batch.earlier_messages(batch.periods(ahead=within_seconds))
        attempts = batch.messages.unionByName(
            stored_messages.where(is_success() & in_retry_window)
        )
        periods = batch.periods(back=within_seconds)
        stored_failures = draft.read_or_empty(RESULTS, attempts, periods).select(
            *columns, lit(False)
        )
        attempts = attempts.select(*columns, is_success().alias("paid")).union(
            stored_failures
        )
        # Successes sort after failures with the same timestamp, so those count as recovered too.
        unrecovered = (
            ordered_groups(attempts, PURCHASE_KEYS, ["txn_time", "paid", "message_id"])
            .with_next("paid_at", when(col("paid"), col("txn_time")))
            .rows.where(~col("paid") & ~(col("paid_at") <= deadline).eqNullSafe(True))
        )
        draft.append(RESULTS, unrecovered.select(columns), PERIOD, replacing=periods)

    messages = live_messages(
        feed.dropna(subset=list(PURCHASE_KEYS)), ["txn_id", *PURCHASE_KEYS]
    )
    return build_monitor_job(
        messages, process_batch, FinalizationSpec(["message_id"], deadline)
    )


@dataclass(frozen=True)
class _AffectedRows:
    """Stored rows a batch may change, their ``periods``, and the other rows in those partitions."""

    affected: DataFrame
    periods: list[int]
    others: DataFrame


@dataclass(frozen=True)
class _BatchScope:
    """The part of the previous store version, ``before``, that a batch can affect.

    ``users`` holds ``since``, the hour of each user's first new message. It precedes ``first_hour``
    only for a few users with late data, ``stragglers``. Older periods are read for those users only.
    """

    before: Version
    users: DataFrame
    first_hour: int
    stragglers: dict[int, int]

    @property
    def is_straggler(self) -> Column:
        return col("user_id").isin(list(self.stragglers))

    def stored(self, name: str, template_df: DataFrame, back: int = 0) -> DataFrame:
        """Read a superset of each user's rows from ``back`` seconds before ``since`` onwards."""
        stored_periods = list(map(int, self.before.partitions(name)))

        def get_periods_from(hour: int) -> set[int]:
            first_period = (hour - back) // PERIOD_SECONDS
            return {
                period
                for period in stored_periods
                if first_period <= period < _FIRST_OPEN_PERIOD
            }

        recent_periods = get_periods_from(self.first_hour)
        older_periods = (
            get_periods_from(min(self.stragglers.values(), default=self.first_hour))
            - recent_periods
        )
        late_user_rows = self.before.read_or_empty(
            name, template_df, older_periods
        ).where(self.is_straggler)
        return self.before.read_or_empty(name, template_df, recent_periods).unionByName(
            late_user_rows
        )

    def with_since(self, df: DataFrame) -> DataFrame:
        return SaltedJoin(df, ["user_id"]).attach(self.users)

    def reopen(
        self, name: str, candidates: DataFrame, is_affected: Column
    ) -> _AffectedRows:
        if name not in self.before:
            return _AffectedRows(candidates, [], candidates)
        affected = stage_to_parquet(self.with_since(candidates).where(is_affected))
        periods = [
            row[0]
            for row in collect_small(affected.select(PERIOD).distinct(), "periods")
        ]
        partition_rows = self.with_since(self.before.read_partitions(name, periods))
        unaffected = partition_rows.where(~is_affected.eqNullSafe(True)).drop("since")
        return _AffectedRows(affected, periods, unaffected)


def _compute_batch_scope(batch: News) -> _BatchScope:
    """Compute the users and time range that the batch affects.

    A user is late if their first new message is more than a period older than the median user's.
    """
    users = batch.messages.groupBy("user_id").agg(
        F.min(bucket("hour_start")).alias("since")
    )
    first_hour = batch.first_second - batch.first_second % 3600
    if MESSAGES not in batch.before:
        return _BatchScope(batch.before, users, first_hour, {})
    users = shortlist(users)
    hour = epoch_seconds("since")
    late_users = {}
    if batch.last_second - first_hour > PERIOD_SECONDS:
        median_hour = users.agg(zeroifnull(percentile_approx(hour, 0.5, 100))).first()[
            0
        ]
        late_users_df = users.select("user_id", hour).where(
            hour < median_hour - PERIOD_SECONDS
        )
        late_users = dict(late_users_df.orderBy(2).take(MAX_STRAGGLERS))
        remaining_users = users.where(~col("user_id").isin(list(late_users)))
        first_hour = remaining_users.agg(
            nvl(F.min(hour), lit(batch.last_second))
        ).first()[0]
    return _BatchScope(batch.before, users, first_hour, late_users)


def _select_attempts(feed: DataFrame) -> DataFrame:
    return live_messages(feed.where("user_id IS NOT NULL"), ["user_id"])


def _merge_session_parts(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate to one session per user and ``part``, assigned to the period in which it ends."""
    last_attempt = F.max(struct("session_end", "_last_message", "ended_failed")).alias(
        "last"
    )
    return (
        partial_sessions.groupBy("user_id", "part")
        .agg(
            F.min("session_start").alias("session_start"),
            last_attempt,
            F.sum("attempts").alias("attempts"),
            F.sum("failed").alias("failed"),
        )
        .select(
            "user_id",
            "session_start",
            "last.session_end",
            "attempts",
            "failed",
            "last.ended_failed",
            "last._last_message",
            period_of(epoch_seconds("last.session_end")),
        )
    )


def _merge_failure_runs(stretches: DataFrame, *within: Column) -> DataFrame:
    """Merge each user's failures that share the same next success, or have none yet."""
    return (
        stretches.where("failures > 0")
        .groupBy("user_id", "ended_by", PERIOD, *within)
        .agg(
            F.min(struct(*_ORDER)).alias("first"),
            F.max("end_time").alias("end_time"),
            F.sum("failures").alias("failures"),
        )
        .select("user_id", "first.*", "end_time", "failures", "ended_by", PERIOD)
    )
