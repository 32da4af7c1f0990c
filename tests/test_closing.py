"""Test the streaming daily close across micro-batches and restarts."""

import os
from itertools import batched, count

import pytest

from payrel.queries.catalog import get_reference_sql
from payrel.schema import ARRIVALS, FEED
from payrel.sources.parquet import read_feed, read_star
from payrel.sources.store import open_store
from payrel.streaming.closing import CLOSES, daily_close
from payrel.streaming.feed import read_feed_stream
from payrel.workspace import literal_rows
from tests.odd_tables import edge_case_tables
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_star,
    message,
    payment,
    rows,
    run_sql,
    format_rows,
    stopping_at_publish,
    write_rows,
)


@pytest.fixture
def log(spark, tmp_path):
    """Return the arrivals stream and a function that appends a batch to it."""
    folder, batch_ids = tmp_path / "log", count(10**9)
    folder.mkdir()

    def append_batch(*records):
        batch_id = next(batch_ids)
        write_rows(folder / f"{batch_id}.parquet", ARRIVALS.name, records)
        os.utime(folder / f"{batch_id}.parquet", (batch_id, batch_id))

    return read_feed_stream(spark, str(folder), 1, ARRIVALS), append_batch


def test_result_is_independent_of_batch_boundaries_and_restarts(
    spark, odd_folder, tmp_path, log
):
    (arrivals_df, append_batch), target = log, str(tmp_path / "target")
    records = sorted(edge_case_tables()[ARRIVALS.name], key=lambda record: record[2])
    for batch in batched(records, len(records) // 3 + 1):
        append_batch(*batch)
    job = daily_close(
        arrivals_df, lambda: read_feed(spark, odd_folder), read_star(spark, odd_folder)
    )
    with stopping_at_publish(attempt=2):
        job.catch_up(target)
    with stopping_at_publish(afterwards=True):
        job.catch_up(target)
    expected = rows(run_sql(odd_folder, get_reference_sql("stream_daily_close")))
    assert_same_rows(rows(job.read(job.close(target))), expected)


def test_late_data_creates_adjustments_without_rewriting_closed_days(
    spark, tmp_path, log
):
    (arrivals_df, append_batch), target = log, str(tmp_path / "target")
    messages = [
        message(1, "2025-10-01 10:00", 7, "FAILED"),
        message(2, "2025-10-01 11:00", 7, bank=2),
    ]
    feed_df = literal_rows(spark, messages, FEED.ddl)
    job = daily_close(arrivals_df, lambda: feed_df, make_star(spark, [payment(7)]))

    append_batch((1, 1, parse_timestamp("2025-10-01 10:00")))
    assert rows(job.catch_up(target)) == []
    closed_folders = job.close(target).folders(CLOSES)

    append_batch(
        (2, 2, parse_timestamp("2025-10-01 23:00")),
        (3, 1, parse_timestamp("2025-10-03 00:00")),
    )
    assert sorted(format_rows(job.read(job.close(target)))) == [
        "2025-10-01 | 2025-01-06 | 1 | 0 | 1 | 10.00",
        "2025-10-02 | 2025-01-06 | 1 | -1 | -1 | -10.00",
        "2025-10-02 | 2025-01-06 | 2 | 1 | 0 | 0.00",
    ]
    assert open_store(spark, target).folders(CLOSES)[:1] == closed_folders
