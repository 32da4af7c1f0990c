"""Test period filtering and partition pruning when reading stored payments."""

import re
from datetime import UTC, date, datetime

import pytest

from payrel.functions.periods import Period
from payrel.plans.script import run_script, weekly_review_script
from payrel.sources.catalog import publish_catalog
from payrel.sources.warehouse import (
    read_payments,
    read_warehouse,
    register_star,
    write_warehouse,
)
from tests.support import (
    parse_timestamp,
    make_star,
    payment,
    rows,
    rows_read,
    format_rows,
)

# The third timestamp falls in a DST gap in the session time zone.
TIMES = [
    "2024-03-31 12:00",
    "2025-02-28 23:59:59.999999",
    "2025-03-09 02:30",
    "2025-03-31 23:00",
    "2025-04-01 00:00",
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    star = make_star(spark, [payment(i, time=time) for i, time in enumerate(TIMES)])
    return write_warehouse(star, str(tmp_path_factory.mktemp("payments")))


@pytest.fixture(scope="module")
def other_session(spark, stored):
    publish_catalog(spark, stored.root, "by_period")
    session = spark.newSession()
    session.sql("USE by_period")
    return session


parametrize_periods = pytest.mark.parametrize(
    ("period", "ids", "months"),
    [
        (Period(), [0, 1, 2, 3, 4], "2024-03 2025-02 2025-03 2025-04"),
        (Period(date(2025, 3, 1), date(2025, 4, 1)), [2, 3], "2025-03"),
        (
            Period(
                parse_timestamp("2025-03-09 02:30"), parse_timestamp("2025-03-09 03:00")
            ),
            [2],
            "2025-03",
        ),
        (
            Period(
                parse_timestamp("2025-03-31 23:00"),
                parse_timestamp("2025-04-01 00:00:00.001"),
            ),
            [3, 4],
            "2025-03 2025-04",
        ),
        (Period(end=date(2025, 3, 1)), [0, 1], "2024-03 2025-02"),
        (Period(start=date(2025, 4, 1)), [4], "2025-04"),
        (Period(date(2025, 3, 9), date(2025, 3, 9)), [], ""),
        (Period(date(2025, 3, 20), date(2025, 3, 2)), [], ""),
    ],
)


def between(session, period):
    bounds = [bound and str(bound) for bound in (period.start, period.end)]
    return session.sql("SELECT txn_id FROM txns_between(?, ?)", bounds)


@parametrize_periods
def test_read_payments_prunes_partitions_outside_period(stored, period, ids, months):
    payments = read_payments(stored, period)
    assert sorted(rows(payments.select("txn_id"))) == list(zip(ids))
    assert set(re.findall(r"month=(\d+-\d+)", str(payments.inputFiles()))) == set(
        months.split()
    )


@parametrize_periods
def test_sql_prunes_partitions_using_only_time_bounds(
    spark, stored, period, ids, months
):
    register_star(read_warehouse(stored, with_month=True), with_month=True)
    payments = between(spark, period)
    assert rows_read(spark, payments.collect) <= sum(
        time[:7] in months for time in TIMES
    )
    assert sorted(rows(payments)) == list(zip(ids))


@parametrize_periods
def test_persistent_catalog_prunes_partitions_outside_period(
    other_session, period, ids, months
):
    payments = between(other_session, period)
    assert sorted(rows(payments)) == list(zip(ids))
    assert set(re.findall(r"month=(\d+-\d+)", str(payments.inputFiles()))) == set(
        months.split()
    )


def test_weekly_review_prunes_older_partitions(spark, tmp_path):
    payments = [
        payment(1, "FAILED", "2025-01-31 12:00"),
        payment(2, "FAILED", "2025-02-21 23:59:59"),
        payment(3, time="2025-02-22 00:00"),
        payment(4, "FAILED", "2025-03-01 00:00"),
        payment(5, time="2025-03-07 23:59:59"),
        payment(6, time="2025-03-02 08:00", bank=2),
        payment(7, "FAILED", "2025-03-08 00:00"),
    ]
    version = write_warehouse(make_star(spark, payments), str(tmp_path / "warehouse"))
    # Deliberately corrupt the January partition so that any scan of it fails.
    (january_file,) = tmp_path.glob("warehouse/*/table=txns/month=2025-01-01/*.parquet")
    january_file.write_bytes(b"damaged")
    star = read_warehouse(version, with_month=True)
    params = {"until": "2025-03-08"}
    review = run_script(star, weekly_review_script(), str(tmp_path / "review"), params)
    assert sorted(format_rows(review.read("banks"))) == [
        "Kelmira Bank | 1 | 0.00 | 0.00 | 0 | None | None",
        "Velmora Bank | 2 | 50.00 | 10.00 | 1 | 0.00 | 50.00",
    ]


def test_timezone_aware_bound_is_rejected():
    with pytest.raises(ValueError, match="wall-clock"):
        Period(start=datetime(2025, 1, 1, tzinfo=UTC))
