"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import os
from datetime import timedelta
from itertools import batched
from random import Random

import pytest

from payrel.plans.ledger import LEDGER_TABLE
from payrel.queries.catalog import get_reference_sql
from payrel.sources.parquet import read_star
from payrel.sources.store import compact, open_store
from payrel.streaming import ingest, journeys, rates
from payrel.streaming.feed import read_feed_stream
from payrel.streaming.live import FINAL, RESULTS, read_results
from tests.odd_tables import edge_case_tables
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_star,
    message,
    rows,
    rows_read,
    run_sql,
    format_rows,
    stopping_at_publish,
    write_rows,
    write_tables,
)

JOBS = {
    "stream_ingest": lambda feed, star: ingest.ingest(feed, lambda: star),
    "stream_bank_league": ingest.live_bank_league,
    "stream_hourly_failures": rates.hourly_failures,
    "stream_failure_alerts": rates.failure_alerts,
    "stream_pocket_monitor": rates.pocket_monitor,
    "stream_checkout_sessions": lambda feed, star: journeys.checkout_sessions(feed),
    "stream_failure_streaks": lambda feed, star: journeys.failure_streaks(feed),
    "stream_unrecovered_failures": lambda feed, star: journeys.unrecovered_failures(
        feed
    ),
}


class Gateway:
    """Fake gateway that writes messages to the feed folder, one file per micro-batch."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.folder, self.files = folder, 0
        self.feed = read_feed_stream(spark, str(folder), files_per_batch=1)

    def deliver(self, *messages):
        self.files += 1
        path = self.folder / f"{self.files}.parquet"
        write_rows(path, "txn_feed", messages)
        os.utime(path, (10**9 + self.files,) * 2)


@pytest.fixture
def gateway(spark, tmp_path):
    return Gateway(spark, tmp_path / "feed")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def attempt_message(message_id, status, txn_time, sent=None, **overrides):
    """Build a message for a payment on 2025-10-01. The send time defaults to `txn_time`."""
    sent_at = f"2025-10-01 {sent or txn_time}"
    paid_at = f"2025-10-01 {txn_time}"
    return message(message_id, sent_at, message_id, status, paid_at, **overrides)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_despite_reordering_clock_skew_batching_and_restarts(
    spark, tmp_path, gateway, target, name
):
    tables = edge_case_tables()
    # Synthetic messages with decades of clock skew.
    times = [
        "2052-01-01 00:00",
        "1970-01-01 00:00",
        "1969-12-31 23:50",
        "1969-12-31 23:59",
    ]
    outliers = [
        message(-900 - n, time, -900 - n, "FAILED", time)
        for n, time in enumerate(times)
    ]
    messages = [*tables["txn_feed"], *outliers]
    Random(5).shuffle(messages)
    folder = write_tables(tmp_path / "tables", tables | {"txn_feed": messages})
    for batch in batched([outliers[0], *messages], len(messages) // 3 + 1):
        gateway.deliver(*batch)

    job = JOBS[name](gateway.feed, read_star(spark, folder))
    with stopping_at_publish(attempt=2):
        job.catch_up(target)
    with stopping_at_publish(afterwards=True):
        job.catch_up(target)
    assert_same_rows(
        rows(job.catch_up(target)), rows(run_sql(folder, get_reference_sql(name)))
    )


@pytest.mark.parametrize(
    ("name", "minutes_apart"),
    [("stream_ingest", 1), ("stream_bank_league", 1), ("stream_failure_streaks", 360)],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, gateway, target, name, minutes_apart
):
    job = JOBS[name](gateway.feed, make_star(spark, []))

    def run_batch(batch_id: int, size: int) -> int:
        time = (
            parse_timestamp("2025-10-01 00:00")
            + timedelta(minutes=batch_id * minutes_apart)
        ).isoformat()
        ids = range(batch_id * 10**6, batch_id * 10**6 + size)
        gateway.deliver(
            *(message(i, time, i, ("FAILED", "SUCCESS")[i % 2], time) for i in ids)
        )
        return rows_read(spark, lambda: job.catch_up(target))

    _, baseline_rows_read, _, final_rows_read = (
        run_batch(*batch) for batch in enumerate([50, 50, 5000, 50])
    )
    assert 50 <= final_rows_read <= 1.2 * baseline_rows_read


@pytest.mark.parametrize("name", ["stream_checkout_sessions", "stream_failure_streaks"])
def test_single_late_message_does_not_rescan_history(spark, gateway, target, name):
    job = JOBS[name](gateway.feed, make_star(spark, []))

    def make_message(message_id: int, minute: int, user: int) -> tuple:
        time = (
            parse_timestamp("2025-10-01 00:00") + timedelta(minutes=minute)
        ).isoformat()
        return message(
            message_id,
            time,
            message_id,
            ("FAILED", "SUCCESS")[message_id % 2],
            time,
            user=user,
        )

    def run_batch(*messages: tuple) -> int:
        gateway.deliver(*messages)
        return rows_read(spark, lambda: job.catch_up(target))

    run_batch(
        *(make_message(i, i // 2, user=i // 2 * 7 % 3001 * 2) for i in range(6000))
    )
    baseline_rows_read = run_batch(
        *(make_message(-i, 5000, user=i) for i in range(1, 51))
    )
    late_message = make_message(-200, -29_000_000, user=3001)
    assert (
        run_batch(
            late_message, *(make_message(-i, 6000, user=i) for i in range(51, 101))
        )
        <= 2 * baseline_rows_read
    )


def test_late_messages_beyond_lookup_limit_are_sessionized(
    gateway, target, monkeypatch
):
    monkeypatch.setattr(journeys, "MAX_STRAGGLERS", 1)
    job = journeys.checkout_sessions(gateway.feed)
    gateway.deliver(
        *(
            attempt_message(user, "FAILED", f"0{user}:00", user=user)
            for user in (1, 2, 8)
        )
    )
    late_messages = [
        attempt_message(10 + user, "SUCCESS", f"0{user}:10", user=user)
        for user in (1, 8)
    ]
    gateway.deliver(
        *late_messages,
        *(
            attempt_message(user, "FAILED", "23:00", user=user)
            for user in range(20, 25)
        ),
    )
    sessions = job.catch_up(target).where("user_id < 20").select("user_id", "attempts")
    assert sorted(rows(sessions)) == [(1, 2), (2, 1), (8, 2)]


def test_late_message_merges_two_sessions(gateway, target):
    job = journeys.checkout_sessions(gateway.feed)
    gateway.deliver(
        attempt_message(1, "SUCCESS", "10:00"), attempt_message(2, "FAILED", "11:00")
    )
    assert job.catch_up(target).count() == 2
    gateway.deliver(attempt_message(3, "FAILED", "10:30", sent="12:30"))
    assert format_rows(job.catch_up(target)) == [
        "1 | 2025-10-01 10:00:00 | 2025-10-01 11:00:00 | 3 | 2 | True"
    ]


def test_failure_streak_spans_periods_and_is_split_by_late_success(gateway, target):
    job = journeys.failure_streaks(gateway.feed)
    gateway.deliver(
        *(attempt_message(hour, "FAILED", f"0{hour}:00") for hour in (1, 2, 3, 9))
    )
    gateway.deliver(
        attempt_message(20, "FAILED", "20:00"), attempt_message(21, "FAILED", "21:00")
    )
    columns = ("first_message_id", "failures", "still_open")
    assert rows(job.catch_up(target).select(*columns)) == [(1, 6, True)]

    gateway.deliver(attempt_message(30, "SUCCESS", "20:30", sent="22:30"))
    assert rows(job.catch_up(target).select(*columns)) == [(1, 5, False)]
    gateway.deliver(attempt_message(31, "SUCCESS", "01:30"))
    assert rows(job.catch_up(target).select(*columns)) == [(2, 4, False)]


def test_failure_is_retracted_when_recovery_arrives(gateway, target):
    job = journeys.unrecovered_failures(gateway.feed)
    gateway.deliver(
        attempt_message(1, "FAILED", "10:00"), attempt_message(2, "FAILED", "09:59:59")
    )
    assert job.catch_up(target).count() == 2
    gateway.deliver(attempt_message(3, "SUCCESS", "10:30", sent="12:30"))
    assert rows(job.catch_up(target).select("message_id")) == [(2,)]


def test_finalized_alerts_are_emitted_once_without_rewriting_results(
    spark, gateway, target
):
    job = rates.failure_alerts(gateway.feed, make_star(spark, []))
    gateway.deliver(*(attempt_message(i, "FAILED", "01:00") for i in range(3)))
    gateway.deliver(message(9, "2052-01-01 00:00", 9, "SUCCESS", "2052-01-01 00:00"))
    assert job.catch_up(target).count() == 4
    previous_version = open_store(spark, target)
    assert previous_version.read(FINAL).count() == 0

    gateway.deliver(attempt_message(10, "SUCCESS", "12:00"))
    gateway.deliver(attempt_message(11, "SUCCESS", "12:01"))
    assert job.catch_up(target).count() == 4
    assert open_store(spark, target).folders(RESULTS) == previous_version.folders(
        RESULTS
    )
    assert open_store(spark, target).read(FINAL).count() == 4


@pytest.mark.parametrize(
    "name", ["stream_failure_alerts", "stream_unrecovered_failures"]
)
def test_backlog_is_finalized_immediately_and_close_flushes_pending_results(
    spark, gateway, target, name
):
    job = JOBS[name](gateway.feed, make_star(spark, []))

    def read_finalized_rows() -> list[tuple]:
        return rows(read_results(open_store(spark, target), FINAL))

    gateway.deliver(
        *(attempt_message(i, "FAILED", "01:00" if i < 3 else "13:00") for i in range(7))
    )
    results = rows(job.catch_up(target))
    assert 0 < len(read_finalized_rows()) < len(results)

    with stopping_at_publish():
        job.close(target)
    assert job.close(target).number == job.close(target).number
    assert_same_rows(read_finalized_rows(), results)

    gateway.deliver(*(attempt_message(i, "FAILED", "15:00") for i in range(10, 13)))
    assert_same_rows(rows(job.read(job.close(target))), read_finalized_rows())


def test_ingest_accepts_user_loaded_mid_stream(spark, gateway, target):
    snapshots = iter(
        [make_star(spark, []), make_star(spark, [], users=[(9, "New", None, None)])]
    )
    for message_id in (1, 2):
        gateway.deliver(attempt_message(message_id, "SUCCESS", "10:00", user=9))
    log = ingest.ingest(gateway.feed, lambda: next(snapshots)).catch_up(target)
    assert sorted(rows(log.select("message_id", "verdict"))) == [
        (1, "reference"),
        (2, "accepted"),
    ]


def test_job_stays_active_with_processing_time_trigger(spark, gateway, target):
    job = ingest.ingest(gateway.feed, lambda: make_star(spark, []))
    gateway.deliver(attempt_message(1, "PENDING", "10:00", sent="10:01"))
    query = job.start(target, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert format_rows(job.read(open_store(spark, target))) == [
        "1 | 1 | status | Velmora Bank | Instant | 60"
    ]


def test_correction_reassigns_payment_bank_after_compaction(spark, gateway, target):
    job = ingest.live_bank_league(gateway.feed, make_star(spark, []))
    gateway.deliver(message(1, "2025-10-01 10:00", 7, "FAILED", bank=1))
    assert format_rows(job.catch_up(target)) == [
        "Velmora Bank | 1 | 1 | 100.00 | 10.00"
    ]
    gateway.deliver(message(3, "2025-09-01 10:00", 7, "SUCCESS", bank=3))
    job.catch_up(target)
    assert len(compact(open_store(spark, target)).folders(LEDGER_TABLE)) == 1

    gateway.deliver(message(2, "2026-03-01 10:00", 7, "SUCCESS", bank=2))
    assert format_rows(job.catch_up(target)) == ["Kelmira Bank | 1 | 0 | 0.00 | None"]
