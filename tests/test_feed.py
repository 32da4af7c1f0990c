"""Test merging the feed into the warehouse and rollups, including batched and interrupted runs."""

from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from payrel.operators.feed import feed_health
from payrel.plans.history import (
    HISTORY_TABLE,
    update_history,
    payments_as_of,
    get_or_create_history,
)
from payrel.plans.merge import FEED_QUARANTINE_TABLE, merge_feed, read_merged_payments
from payrel.plans.rollup import read_rollup, refresh_rollup
from payrel.queries.gateway import (
    MERGE_FEED_SQL,
    PAYMENT_HISTORY_SQL,
    REFRESH_MONTHLY_ROLLUP_SQL,
)
from payrel.queries.streams import STREAM_INGEST_SQL
from payrel.schema import FEED
from payrel.sources.parquet import read_feed, read_star
from payrel.sources.store import compact, open_store
from payrel.sources.warehouse import write_payments
from payrel.workspace import literal_rows
from tests.support import (
    DIMENSION_ROWS,
    assert_same_rows,
    parse_timestamp,
    make_star,
    message,
    payment,
    rows,
    rows_read,
    run_sql,
    settings,
    stopping_at_publish,
    write_rows,
    write_tables,
)


@pytest.fixture
def star(spark, odd_folder):
    return read_star(spark, odd_folder)


@pytest.fixture
def feed(spark, odd_folder):
    return read_feed(spark, odd_folder)


def test_merge_is_idempotent_and_independent_of_batching(
    star, feed, odd_folder, tmp_path
):
    version = write_payments(star.txns, str(tmp_path))
    is_even = col("message_id") % 2 == 0
    for batch_df in (feed.where(is_even), feed.where(~is_even), feed):
        version = merge_feed(version, batch_df, star)
    assert_same_rows(
        rows(read_merged_payments(version)), rows(run_sql(odd_folder, MERGE_FEED_SQL))
    )
    rejected_sql = f"SELECT message_id, verdict FROM ({STREAM_INGEST_SQL}) WHERE verdict <> 'accepted'"
    assert_same_rows(
        rows(version.read(FEED_QUARANTINE_TABLE).select("message_id", "verdict")),
        rows(run_sql(odd_folder, rejected_sql)),
    )


def test_merge_is_atomic_and_rewrites_only_the_affected_file(spark, tmp_path):
    txns = [
        payment(day, time=f"2025-02-0{day} 10:00:00", reason=1) for day in (1, 2, 3)
    ]
    star = make_star(spark, txns)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        before = write_payments(star.txns, str(tmp_path))
    correction = message(1, "2025-10-01 00:00:00", 2, "FAILED", "2025-03-20 10:00:00")
    feed = literal_rows(spark, [correction], FEED.ddl)

    with stopping_at_publish():
        merge_feed(before, feed, star)
    assert open_store(spark, str(tmp_path)) == before

    after = merge_feed(before, feed, star)
    old_files, new_files = (
        set(version.read("txns").inputFiles()) for version in (before, after)
    )
    (rewritten,) = old_files - new_files
    assert len(new_files - old_files) == 1
    superseded_files = [path for path in after.superseded() if "draft=v1-" in path]
    assert superseded_files == [urlparse(rewritten).path]
    expected = [(*txns[0], "kept"), (*correction[2:], "updated"), (*txns[2], "kept")]
    assert sorted(rows(read_merged_payments(after))) == expected
    assert sorted(rows(read_merged_payments(compact(after)))) == expected


def test_rollup_handles_late_messages_interruptions_and_replays(
    star, feed, odd_folder, tmp_path
):
    target = str(tmp_path)
    refresh_rollup(star, feed.where("message_id % 3 = 0"), target)
    with stopping_at_publish(attempt=2):
        refresh_rollup(star, feed, target)
    version = refresh_rollup(star, feed, target)
    expected = rows(run_sql(odd_folder, REFRESH_MONTHLY_ROLLUP_SQL))
    assert_same_rows(rows(read_rollup(version)), expected)

    assert refresh_rollup(star, feed, target).number == version.number
    replayed = refresh_rollup(star, feed.where("message_id % 3 = 1"), target)
    assert_same_rows(rows(read_rollup(replayed)), expected)


def test_rollup_is_rebuilt_when_payments_are_reloaded(spark, tmp_path):
    correction = message(1, "2025-10-01 00:00:00", 1, "FAILED")
    feed = literal_rows(spark, [correction], FEED.ddl)
    for count in (1, 3):
        star = make_star(spark, [payment(txn_id + 1) for txn_id in range(count)])
        stored_df = write_payments(star.txns, str(tmp_path / "warehouse")).read("txns")
        version = refresh_rollup(
            star.replacing(txns=stored_df), feed, str(tmp_path / "rollup")
        )
        assert rows(read_rollup(version).select("total", "failed")) == [(count, 1)]


def test_rollup_rescans_payments_only_when_a_source_file_is_replaced(spark, tmp_path):
    correction = message(1, "2025-10-01 00:00:00", 1, "FAILED")
    tables = DIMENSION_ROWS | {"txns": [payment(1)], "txn_feed": [correction]}
    folder = write_tables(tmp_path / "tables", tables)

    def refresh():
        return refresh_rollup(
            read_star(spark, folder), read_feed(spark, folder), f"{tmp_path}/out"
        )

    refresh()
    write_rows(
        tmp_path / "tables" / "txns.parquet", "txns", list(map(payment, range(500)))
    )
    assert rows(read_rollup(refresh()).select("total", "failed")) == [(500, 1)]
    assert 0 < rows_read(spark, refresh) < 20


def test_history_is_unaffected_by_batching_and_interruptions(
    star, feed, odd_folder, tmp_path
):
    is_even = col("message_id") % 2 == 0
    version = update_history(
        get_or_create_history(star.txns, str(tmp_path)), feed.where(is_even), star
    )
    with stopping_at_publish():
        update_history(version, feed, star)
    version = update_history(
        get_or_create_history(star.txns, str(tmp_path)), feed.where(~is_even), star
    )
    assert update_history(version, feed, star) == version
    assert_same_rows(
        rows(version.read(HISTORY_TABLE)),
        rows(run_sql(odd_folder, PAYMENT_HISTORY_SQL)),
    )


def test_late_message_turns_a_noop_update_into_a_history_version(spark, tmp_path):
    star = make_star(spark, [payment(1)])
    version = get_or_create_history(star.txns, str(tmp_path))
    for update in (message(2, "2025-10-03", 1), message(1, "2025-10-02", 1, "FAILED")):
        version = update_history(version, literal_rows(spark, [update], FEED.ddl), star)
    snapshots = [
        rows(payments_as_of(version, parse_timestamp(f"2025-10-0{day}")))
        for day in (1, 2, 3)
    ]
    assert snapshots == [[payment(1)], [payment(1, "FAILED")], [payment(1)]]


def test_feed_health_deduplicates_failures_missed_by_monitors(spark):
    txn_time = "2025-10-01 01:00:00"
    on_time_id, late_id, early_id = 1, 2, 3
    reports = [
        (on_time_id, "03:00"),
        (on_time_id, "09:00"),
        (late_id, "03:01"),
        (late_id, "10:00"),
    ]
    reports.append((early_id, "00:59"))
    messages = [
        message(message_id, f"2025-10-01 {sent_time}", txn_id, "FAILED", txn_time)
        for message_id, (txn_id, sent_time) in enumerate(reports)
    ]
    (metrics,) = feed_health(
        literal_rows(spark, [*messages, messages[2]], FEED.ddl)
    ).collect()
    assert (metrics.messages, metrics.copies, metrics.live_pct) == (5, 1, 20)
    assert (
        metrics.missed_failures,
        metrics.restated_failures,
        metrics.untimed_failures,
    ) == (1, 2, 1)
