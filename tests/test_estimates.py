"""Test that sketches and samples stay within their error bounds."""

import math
from collections import Counter

import pytest

from payrel.operators import sketches
from payrel.queries import estimates
from payrel.queries.sql_parts import MONTH, AFFECTED_USERS
from payrel.sources.parquet import read_star
from tests.support import rows, run_sql

LABELLED_TXNS_SQL = "txns NATURAL JOIN banks NATURAL JOIN payment_modes"


def test_approx_distinct_users_are_within_five_percent(spark, any_folder):
    exact_sql = f"""
        SELECT bank_name, {MONTH} AS month, count(*), count(DISTINCT user_id), {AFFECTED_USERS}
        FROM txns NATURAL JOIN banks GROUP BY CUBE (bank_name, month)"""
    expected = {row[:2]: row[2:] for row in rows(run_sql(any_folder, exact_sql))}
    actual = {
        row[:2]: row[2:] for row in rows(estimates.approx_users_hit(spark, any_folder))
    }
    assert actual.keys() == expected.keys()
    for key, (total, distinct_users, affected_users) in expected.items():
        assert actual[key][0] == total and (actual[key][2] == 0) == (
            affected_users == 0
        )
        assert actual[key][1:] == pytest.approx(
            (distinct_users, affected_users), rel=0.05, abs=2
        )


def test_sampling_finds_heavy_hitters_just_above_threshold(spark):
    failures = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 490 = 0 THEN -1 WHEN id % 510 = 1 THEN -2 ELSE id END AS user_id",
        "IF(id % 3 = 0, -3, id) AS merchant_id",
        "'FAILED' AS status",
    )
    assert sorted(rows(sketches.approx_frequent_failers(failures))) == [
        ("merchant", -3, 333_334, 1_000_000),
        ("user", -1, 2041, 1_000_000),
    ]


def test_stratified_sample_is_unbiased_with_correct_sizes_and_weights(
    spark, any_folder
):
    population_sql = f"SELECT txn_id, bank_name, mode_name, amount, txn_time, status FROM {LABELLED_TXNS_SQL}"
    payments = rows(run_sql(any_folder, population_sql))
    sample = rows(estimates.dashboard_sample(spark, any_folder))
    stratum_sizes = Counter(row[1:3] for row in payments)
    sample_sizes = Counter(row[1:3] for row in set(sample))
    assert sample_sizes == {
        stratum: min(size, 200) for stratum, size in stratum_sizes.items()
    }
    assert {row[:-1] for row in sample} <= set(payments)
    assert all(
        row[-1] == stratum_sizes[row[1:3]] / sample_sizes[row[1:3]] for row in sample
    )

    observed, expected = Counter(), Counter()
    for row in payments:
        for category in (row[4].month, row[5]):
            expected[category] += sample_sizes[row[1:3]] / stratum_sizes[row[1:3]]
    for row in sample:
        observed.update((row[4].month, row[5]))
    assert all(
        abs(observed[key] - mean) <= 5 * math.sqrt(mean)
        for key, mean in expected.items()
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, odd_folder):
    star = read_star(spark, odd_folder)
    baseline = set(rows(sketches.dashboard_sample(star, 20)))
    repartitioned = star.replacing(txns=star.txns.repartition(5))
    assert set(rows(sketches.dashboard_sample(repartitioned, 20))) == baseline
    assert set(rows(sketches.dashboard_sample(star, 20, seed=1))) != baseline
