"""Tests for counting duplicate IDs with bitsets."""

from random import Random

from payrel.operators.integrity import count_violations
from tests.support import bytes_shuffled, make_star, payment, rows


def count_duplicate_payments(star):
    counts = count_violations(star, ["unique"]).where("column_name = 'txn_id'")
    return counts.first().violations


def test_duplicate_count_is_exact_for_negative_and_64_bit_ids(spark):
    boundary_ids = [
        boundary + offset
        for boundary in (-64, 0, 64, 2**32, -(2**62))
        for offset in (-1, 0, 1)
    ]
    ids = Random(1).choices(
        [*boundary_ids, -(2**63), 2**63 - 1, *range(-200, 200, 3)], k=400
    )
    star = make_star(spark, list(map(payment, [*ids, None, None])))
    assert count_duplicate_payments(star) == len(ids) - len(set(ids))


def test_dense_ids_shuffle_under_a_tenth_of_group_by_bytes(spark):
    txns = spark.range(-200_000, 200_000).union(spark.range(5)).toDF("txn_id")
    star = make_star(spark, []).replacing(txns=txns)
    group_by_bytes = bytes_shuffled(
        spark, lambda: rows(txns.groupBy("txn_id").count().where("count > 1"))
    )
    assert (
        bytes_shuffled(spark, lambda: count_duplicate_payments(star))
        < group_by_bytes / 10
    )
    assert count_duplicate_payments(star) == 5
