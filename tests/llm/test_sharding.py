"""Test shard balance, slot assignment and key movement in bounded-load consistent hashing."""

import struct
from bisect import bisect_left
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from payrel.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import assert_runs_no_python, make_documents, edge_case_rows
from tests.support import rows

NUM_KEYS = 4003


def spark_hash(*values: int) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(struct.pack("<q", value), state)
    return state - (state >> 63 << 64)


def assert_contiguous(assignments):
    counts = Counter(shard for shard, _ in assignments)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted(assignments) == expected
    return counts


def test_clockwise_probing_skips_only_full_shards(spark):
    sharded_df = assign_shards(
        spark.range(NUM_KEYS), 8, "id", slack=0.05, virtual_nodes=3
    )
    assert_runs_no_python(sharded_df)
    result = sharded_df.collect()
    counts = assert_contiguous([(row.shard, row.slot) for row in result])
    assert max(counts.values()) == 526
    assert any(row.shard != row.home_shard for row in result)

    ring = sorted(
        (spark_hash(shard, node), shard) for shard in range(8) for node in range(3)
    )
    for row in result:
        start = bisect_left(ring, (spark_hash(row.id),))
        probe_order = [shard for _, shard in ring[start:] + ring[:start]]
        assert row.home_shard == probe_order[0]
        assert all(
            counts[shard] == 526
            for shard in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_shard_reassigns_bounded_fraction_of_keys(spark):
    before, after = (
        dict(
            rows(
                assign_shards(spark.range(NUM_KEYS), num_shards, "id").select(
                    "id", "shard"
                )
            )
        )
        for num_shards in (8, 9)
    )
    assert set(Counter(before.values()).values()) == {500, 501}
    assert sum(before[key] != after[key] for key in before) < 1.5 * NUM_KEYS / 9


def test_edge_case_rows_and_hot_key_are_balanced_and_written(spark, tmp_path):
    records = edge_case_rows() + [(7, f"text {i % 300}", "a") for i in range(900)]
    docs_df = make_documents(spark, records).withColumn(
        "tags", create_map(lit("k"), lit(1))
    )
    sharded_df = assign_shards(docs_df, 8)
    assert sharded_df.columns == [*docs_df.columns, "home_shard"]
    write_shards(
        sharded_df.select("doc_id", "text", "source", "shard", "slot"),
        str(tmp_path / "out"),
    )
    stored = rows(spark.read.parquet(str(tmp_path / "out")))
    assert Counter(row[:3] for row in stored) == Counter(records)
    assert set(
        assert_contiguous([(shard, slot) for *_, slot, shard in stored]).values()
    ) == {114, 115}


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(make_documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(make_documents(spark, []), 0)
