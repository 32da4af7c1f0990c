"""Consistent hashing with virtual nodes and bounded loads, using only DataFrame functions.

Every shard owns many points on a hash ring, and a key maps to the first point at or after its hash.
If that shard is full, the key overflows clockwise to the next point whose shard has capacity. All
keys in an *arc*, the range between two points, share a probe sequence. Allocation therefore needs
only a row count per arc, and each row looks up its shard and slot by its rank within the arc.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from payrel.operators.ordering import ordered_groups

VIRTUAL_NODES = 256


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 in each shard) and ``home_shard`` columns.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up; without slack, the
    counts differ by at most one. A row overflows only if its home shard is full, so changing
    ``num_shards`` reassigns little more than the added or removed shards' share of the rows.

    Null is treated like any other key. Rows with equal keys, including duplicate rows, each get
    their own slot and may overflow separately. Input columns with the three new names are replaced,
    and all others are preserved. Empty input returns no rows. Only the ring and its row counts are
    collected to the driver: ``num_shards * virtual_nodes`` entries.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    points, owners = _build_hash_ring(df.sparkSession, num_shards, virtual_nodes)
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key_col).alias("point"),
        _row_hash(df).alias("tie"),
    ).withColumn("arc", _find_ring_index(col("point"), points))

    arc_counts = dict(hashed_df.groupBy("arc").count().collect())
    allocations = _allocate_arcs(
        arc_counts,
        owners,
        _compute_capacities(sum(arc_counts.values()), num_shards, slack),
    )
    allocations = _array_literal(
        allocations, "array<array<struct<rank: long, shard: int, slot: long>>>"
    )
    ranked_df = (
        ordered_groups(hashed_df, ["arc"], ["point", "tie"])
        .with_sums_before(rank=lit(1))
        .rows
    )
    candidates = F.filter(
        allocations[col("arc")], lambda allocation: allocation["rank"] <= col("rank")
    )
    sharded_row = (
        col("row")
        .withField("shard", col("stop.shard"))
        .withField("slot", col("stop.slot") + col("rank") - col("stop.rank"))
        .withField("home_shard", _array_literal(owners, "array<int>")[col("arc")])
    )
    allocated_df = ranked_df.withColumn("stop", element_at(candidates, -1))
    return allocated_df.select(sharded_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. Large shards span multiple tasks."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the sorted ring points and their shards. A shard's points don't depend on others."""
    nodes_df = spark.range(num_shards * virtual_nodes).selectExpr(
        f"xxhash64(id DIV {virtual_nodes}, id % {virtual_nodes})",
        f"id DIV {virtual_nodes}",
    )
    points, owners = zip(*sorted(nodes_df.collect()))
    return list(points), list(owners)


def _find_ring_index(key_hash: Column, points: Sequence[int]) -> Column:
    """Find the index of the first ring point at or after ``key_hash``, using binary search."""
    ring = _array_literal(points, "array<long>")
    steps = lit([1 << bit for bit in reversed(range(len(points).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(ring, index + step - 1) < key_hash, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance) % len(points)


def _compute_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_arcs(
    arc_counts: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> list:
    """Return each arc's allocations, as a starting rank, a target shard and a starting slot.

    All arcs probe in lockstep, so a shard accepts its own keys before overflow from other shards.
    """
    allocations: list[list[dict]] = [[] for _ in owners]
    loads = [0] * len(capacities)
    remaining = dict(sorted(arc_counts.items()))
    for step in range(len(owners)):
        for arc, count in remaining.items():
            shard = owners[(arc + step) % len(owners)]
            if assigned := min(count, capacities[shard] - loads[shard]):
                rank = arc_counts[arc] - count
                allocations[arc].append(
                    {"rank": rank, "shard": shard, "slot": loads[shard]}
                )
                loads[shard] += assigned
                remaining[arc] -= assigned
        remaining = {arc: count for arc, count in remaining.items() if count}
    return allocations


def _array_literal(values: Sequence, ddl: str) -> Column:
    """Encode a large array as a single JSON literal, which the optimizer parses once."""
    return from_json(lit(json.dumps(values)), ddl)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns whose types Spark can hash."""
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(*(f"`{name.replace('`', '``')}`" for name in hashable_cols))
