"""Tests that physical plans scale: column pruning, join strategies, shuffles and skew handling."""

import re
from collections import Counter
from contextlib import closing

import pytest
from pyspark.sql.functions import spark_partition_id

from payrel.models import party_effects
from payrel.models.party_effects import estimate_user_merchant_effects
from payrel.operators import joins
from payrel.operators.integrity import flag_orphans
from payrel.queries.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    make_star,
    payment,
    rows,
    rows_shuffled,
    settings,
)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    """Prevent Spark from auto-broadcasting tables that are only small in the tests."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_failure_by_bank_prunes_columns_and_aggregates_before_join(
    spark, sample_folder
):
    plan = executed_plan(QUERIES["failure_by_bank"](spark, sample_folder))
    assert scanned_columns(plan) == [
        ["bank_id", "amount", "status"],
        ["bank_id", "bank_name"],
    ]
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate(keys=[bank_id")


def test_worst_bank_mode_prunes_amount_and_avoids_full_sort(spark, sample_folder):
    plan = executed_plan(QUERIES["worst_bank_mode"](spark, sample_folder))
    assert scanned_columns(plan)[0] == ["bank_id", "mode_id", "status"]
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name",
    [
        "enrich_transactions",
        "filter_view",
        "score_failure_risk",
        "csv_scan",
        "with_failure_reason",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, sample_folder, name):
    assert not re.search(
        r"\bExchange|Python|Pandas", executed_plan(QUERIES[name](spark, sample_folder))
    )


def test_record_is_split_only_once(spark, sample_folder):
    assert (
        executed_plan(QUERIES["check_status_domain"](spark, sample_folder)).count(
            "split("
        )
        == 1
    )


@pytest.mark.parametrize("name", ["worst_merchants_by_category", "dashboard_sample"])
def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_folder, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(QUERIES[name](spark, sample_folder)),
    )


def test_global_user_ranking_avoids_unpartitioned_window(spark, sample_folder):
    plan = executed_plan(QUERIES["loss_concentration"](spark, sample_folder))
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("_slice" in window for window in windows)


def test_semi_and_anti_join_on_many_ids_do_not_shuffle_payments(spark):
    payments = spark.range(-3000, 3000).toDF("txn_id")
    messages = spark.range(-(10**6), 10**6, 5).toDF("txn_id")
    matched = joins.semi_join_ids(payments, messages)
    unmatched = joins.anti_join_ids(payments, messages)
    assert not re.search(
        r"\bExchange", executed_plan(matched) + executed_plan(unmatched)
    )
    assert rows(matched) == [(i,) for i in range(-3000, 3000, 5)]
    assert rows(unmatched) == [(i,) for i in range(-3000, 3000) if i % 5]


def test_only_small_stored_tables_are_broadcast(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "100% odd + name")
    spark.range(1000).write.parquet(path)
    assert joins.is_small(spark.read.parquet(path))
    assert not joins.is_small(spark.range(10**12))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert not joins.is_small(spark.read.parquet(path))


@pytest.mark.parametrize(("items", "shuffled"), [(10, False), (2000, True)])
def test_array_elements_count_toward_broadcast_limit(spark, tmp_path, items, shuffled):
    path = str(tmp_path / "lists")
    spark.range(100).selectExpr(
        "id", f"array_repeat(id, {items}) AS items"
    ).write.parquet(path)
    arrays_df = spark.read.parquet(path)
    assert joins.is_small(arrays_df)
    joined = joins.RowCountSaltedJoin(spark.range(101), ["id"]).attach(arrays_df)
    assert dict(rows(joined)) == {i: [i] * items for i in range(100)} | {100: None}
    assert (
        "SortMergeJoin" in executed_plan(joined).partition("Initial Plan")[0]
    ) == shuffled


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    payments = spark.range(90_000, numPartitions=32).selectExpr(
        "id AS txn_id", "IF(id % 3 = 0, 7, nullif(id % 5000, 1)) AS user_id"
    )
    users = spark.range(4000).selectExpr("id AS user_id", "-id AS mark")
    joined = joins.SaltedJoin(payments, ["user_id"]).attach(users)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = rows(joined.select("txn_id", "user_id", "mark", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == rows(payments)
    assert all(
        mark == (-user if user in range(4000) else None) for _, user, mark, _ in actual
    )
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 4
    )


def test_iterative_salted_join_shuffles_left_side_only_once(spark):
    payments = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, 7, id % 500) AS k")
    with closing(joins.IterativeSaltedJoin(payments, ["k"])) as salted_join:
        salted_join.attach(spark.range(500).toDF("k")).count()
        rejoined = salted_join.attach(
            spark.range(400).selectExpr("id AS k", "-id AS mark")
        )
        actual = []
        assert rows_shuffled(spark, lambda: actual.extend(rows(rejoined))) < 1_000
    assert sorted(actual) == sorted(
        (k, row_id, -k if k < 400 else None) for row_id, k in rows(payments)
    )


def test_party_effects_are_unchanged_with_broadcast_disabled(spark, monkeypatch):
    statuses = ("FAILED" if i % 5 in (0, i % 2) else "SUCCESS" for i in range(60))
    txns = [
        payment(i, status, user=i % 7, merchant=i % 2)
        for i, status in enumerate(statuses)
    ]
    txns = make_star(spark, txns).txns
    expected = rows(estimate_user_merchant_effects(txns))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(rows(estimate_user_merchant_effects(txns)), expected)


def test_party_effects_do_not_reshuffle_pairs_every_iteration(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    txns = spark.range(30_000).selectExpr(
        "id % 5000 AS user_id",
        "pmod(xxhash64(id), 50) AS merchant_id",
        "IF(hash(id) % 7 = 0, 'FAILED', 'SUCCESS') AS status",
        "1.00 AS amount",
    )
    assert (
        rows_shuffled(spark, lambda: rows(estimate_user_merchant_effects(txns)))
        < 4 * 30_000
    )


def test_party_effects_are_unchanged_when_user_exceeds_block_limit(spark, monkeypatch):
    txns = spark.range(90).selectExpr(
        "IF(id % 3 = 0, -1, id % 20) AS user_id",
        "IF(id = 0, 9, id % 7) AS merchant_id",
        "IF(hash(id) % 4 = 0, 'FAILED', 'SUCCESS') AS status",
        "1.00 AS amount",
    )
    expected = rows(estimate_user_merchant_effects(txns))
    monkeypatch.setattr(party_effects, "MAX_BLOCKED_USER_PAIRS", 5)
    assert_same_rows(rows(estimate_user_merchant_effects(txns)), expected)


def test_salted_join_spreads_null_keys_across_partitions(spark):
    payments = spark.range(40_000, numPartitions=2).selectExpr(
        "id", "IF(id % 8 = 0, id, NULL) key"
    )
    joined = joins.SaltedJoin(payments, ["key"]).attach(spark.range(100).toDF("key"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(rows(joined.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 1.2 * 40_000 / 8


def test_flag_orphans_shuffles_only_for_large_missing_key_set(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    payments = spark.range(40_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS user_id",
        *(
            f"1L AS {name}"
            for name in ("bank_id", "mode_id", "device_id", "merchant_id")
        ),
        "IF(id % 8 = 0, 1L, NULL) AS reason_id",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        flagged = flag_orphans(payments, make_star(spark, []))
        partition_sizes = Counter(
            rows(flagged.select(spark_partition_id(), "is_orphan"))
        )
        assert (
            len(re.findall("SortMergeJoin|ShuffledHashJoin", executed_plan(flagged)))
            == 1
        )
    assert {is_orphan for _, is_orphan in partition_sizes} == {True} and max(
        partition_sizes.values()
    ) < 2 * 40_000 / 8
