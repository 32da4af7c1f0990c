"""Test that slicing ordered groups preserves results and distributes skewed keys across tasks."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from payrel.operators.ordering import with_row_index, ordered_groups
from payrel.workspace import literal_rows
from tests.support import assert_same_rows, rows


def brute_force(events):
    for _, members in groupby(
        sorted(events, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        group = list(members)
        for i, event in enumerate(group):
            before = [row[3] for row in group[:i] if row[3] is not None]
            after = [row[3] for row in group[i + 1 :] if row[3] is not None]
            yield *event, before[-1] if before else None, (
                after[0] if after else None
            ), sum(before)


@pytest.mark.parametrize("slice_rows", [1, 7, 10**9])
def test_lag_lead_and_running_sums_are_independent_of_slice_size(spark, slice_rows):
    rng = Random(3)
    # Use sparse values so they must propagate across many all-null slices.
    events = [
        (
            rng.choice([0, 0, rng.randrange(40)]),
            rng.randrange(5),
            serial,
            rng.randrange(-9, 9) if rng.random() < 0.05 else None,
        )
        for serial in range(600)
    ]
    df = literal_rows(spark, events, "key int, time int, serial int, value int")
    result_df = (
        ordered_groups(df, ["key"], ["time", "serial"], slice_rows)
        .with_previous("previous", col("value"))
        .with_next("next", col("value"))
        .with_sums_before(before=col("value"))
        .rows
    )
    assert result_df.columns == [*df.columns, "previous", "next", "before"]
    assert_same_rows(rows(result_df), list(brute_force(events)))


def test_skewed_key_with_identical_timestamps_is_split_across_tasks(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "0 AS time", "id"
    )
    groups = ordered_groups(df, ["key"], ["time", "id"])
    max_slice_size = (
        groups.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 200_000 / 8


def test_slice_sizes_stay_within_tolerance_of_target(spark):
    df = spark.range(100_000, numPartitions=4).selectExpr(
        "id % 3 AS key", "xxhash64(id) AS lot"
    )
    sliced_df = ordered_groups(df, ["key"], ["lot"], slice_rows=500).sliced
    sizes = [size for _, _, size in rows(sliced_df.groupBy("key", "_slice").count())]
    assert 180 < len(sizes) < 220 and max(sizes) < 2.2 * 500


def test_row_index_is_contiguous(spark):
    shuffled_df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    assert sorted(rows(with_row_index(shuffled_df, ["value"], "place"))) == [
        (i, i) for i in range(5000)
    ]
