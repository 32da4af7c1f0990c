"""Connected components of a graph of any size, by iterative contraction."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from payrel.operators.joins import RowCountSaltedJoin
from payrel.workspace import stage_to_parquet

_ROWS_PER_TASK = 250_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for each node in the materialised ``input_edges`` (``a, b``, longs).

    Two nodes share a label if and only if they are connected; the label is a node of their
    component. Each iteration assigns pseudorandom priorities and merges nodes that select the same
    representative within two hops. This shrinks the graph by a constant factor regardless of its
    shape, even for long chains.
    """
    contractions: list[tuple[DataFrame, int]] = []
    edges = input_edges
    while edge_count := edges.count():
        num_partitions = math.ceil(edge_count / _ROWS_PER_TASK)
        labels = _select_representatives(edges, len(contractions), num_partitions)
        contractions.append((labels, num_partitions))
        contracted = _relabel_nodes(edges, labels, "a", "b")
        remaining_edges = contracted.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = stage_to_parquet(remaining_edges.distinct().coalesce(num_partitions))
    if not contractions:
        return input_edges.selectExpr("a AS node", "b AS label")
    final_labels, _ = contractions.pop()
    for labels, num_partitions in reversed(contractions):
        final_labels = stage_to_parquet(
            _relabel_nodes(labels, final_labels, "label").coalesce(num_partitions)
        )
    return final_labels


def _select_representatives(
    edges: DataFrame, seed: int, num_partitions: int
) -> DataFrame:
    """For each node, select the node with the lowest seeded hash within two hops."""
    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, label)")
    representative = min_by("label", xxhash64(lit(seed), "label")).alias("label")
    one_hop_labels = stage_to_parquet(
        neighbours.groupBy("node").agg(representative).coalesce(num_partitions)
    )
    return stage_to_parquet(
        _relabel_nodes(neighbours, one_hop_labels, "label")
        .groupBy("node")
        .agg(representative)
        .coalesce(num_partitions)
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, leaving unlabelled nodes unchanged."""
    result = df
    for column in columns:
        lookup = labels.select(
            col("node").alias(column), col("label").alias("replacement")
        )
        joined_df = RowCountSaltedJoin(df, [column]).attach(lookup, onto=result)
        result = joined_df.withColumn(column, coalesce("replacement", column)).select(
            df.columns
        )
    return result
