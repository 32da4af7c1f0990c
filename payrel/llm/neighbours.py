"""Approximate nearest neighbour search by inner product, using RaBitQ (Gao and Long).

Vectors are randomly rotated and quantised to one-bit codes. The index is hash-partitioned into
*blocks* and the queries into *lots*, which are cogrouped without shuffling the full embeddings.
A first pass scores a few promising candidates exactly to set a threshold (``floor``) per query.
A second pass scans all codes and keeps every vector whose upper bound reaches that threshold. Only
these candidates are rescored exactly, block by block. Neither side is collected or broadcast.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrel.llm.batches import buffers, to_list_array, lengths_to_offsets
from payrel.llm.bit_codes import InnerProductTable, quantise
from payrel.operators.joins import broadcast_if_small, shortlist
from payrel.workspace import shuffle_parallelism, stage_to_parquet

CODE_BITS = 256
# Error bound in standard deviations. About 1 in 160 scores is underestimated by more than this.
CONFIDENCE = 2.5
BLOCK_ROWS = 16_384

# The threshold is the k-th best exact score among the top (oversampling * k) estimates from every
# stride-th block. Any such threshold is safe; a lower one only yields more second-pass candidates.
_FIRST_PASS_OVERSAMPLING = 3
_FIRST_PASS_STRIDE = 4
_QUERY_BATCH_SIZE = 256
_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, block long, vec_ids array<long>"


@dataclass(frozen=True)
class VectorIndex:
    """Staged ``vec_id, embedding, code, scale, spread`` rows and their quantisation parameters."""

    rows: DataFrame
    centre: np.ndarray
    rotation: np.ndarray


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid ``vec_id, embedding`` rows, deduplicated by id.

    Drops null ids and null, zero, partly null or non-finite vectors. For duplicate ids, the
    lexicographically greatest vector is kept. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    by_id = vectors.where(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame, code_bits: int = CODE_BITS, seed: int = 0
) -> VectorIndex:
    """Build an index by quantising the output of ``clean_vectors``.

    Codes have ``code_bits`` bits, or one per dimension if that is more. Shorter vectors are
    treated as zero-padded.
    """
    valid_vectors = stage_to_parquet(clean_vectors(vectors))
    dimension_means = (
        valid_vectors.select(posexplode("embedding")).groupBy("pos").agg(avg("col"))
    )
    centre = np.array([mean for _, mean in sorted(dimension_means.collect())] or [0.0])
    bits = 8 * math.ceil(max(code_bits, len(centre)) / 8)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(bits, len(centre)))
    )[0].T

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quantised = quantise(
                (_to_matrix(batch["embedding"], len(centre)) - centre) @ rotation
            )
            codes = pa.array([code.tobytes() for code in quantised[0]], pa.binary())
            yield pa.record_batch([*batch.columns, codes, *quantised[1:]], schema.names)

    schema = (
        valid_vectors.schema[:]
        .add("code", "binary")
        .add("scale", "double")
        .add("spread", "double")
    )
    return VectorIndex(
        stage_to_parquet(valid_vectors.mapInArrow(encode, schema)), centre, rotation
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate top ``k`` for each valid query as ``query_id, rank, vec_id, score``.

    The score is the exact inner product in double precision, with ties broken by ascending id. The
    vector with the query's own id is excluded. The result is empty without queries or candidates.
    """
    queries = stage_to_parquet(clean_vectors(queries).toDF("query_id", "query"))
    num_blocks, num_lots = (
        max(math.ceil(df.count() / block_rows), 1) for df in (index.rows, queries)
    )
    block = _hash_bucket("vec_id", lit(num_blocks))
    indexed = index.rows.withColumn("block", block)
    codes = indexed.drop("embedding").withColumn("lot", _explode_buckets(lit(num_lots)))
    estimate = partial(_estimate_scores, index.centre, index.rotation, confidence)

    def scan_codes(
        query_df: DataFrame, select_fn: Callable, schema: str, stride: int = 1
    ) -> DataFrame:
        bucketed = query_df.withColumn("lot", _hash_bucket("query_id", lit(num_lots)))
        replicated = bucketed.withColumn("block", _explode_buckets(lit(num_blocks)))
        sides = (df.where(col("block") % stride == 0) for df in (replicated, codes))
        return _map_block_pairs(
            *sides,
            num_blocks * num_lots // stride,
            partial(select_fn, estimate),
            schema,
        )

    def rescore(candidates: DataFrame) -> DataFrame:
        """Score candidates exactly, salting blocks because one vector may match every query."""
        requests = stage_to_parquet(candidates.join(queries, "query_id"))
        lot_counts = requests.groupBy("block").agg(
            ceil(F.count("*") / block_rows).alias("lots")
        )
        lot_counts = broadcast_if_small(shortlist(lot_counts))
        salted = requests.join(lot_counts, "block").withColumn(
            "lot", _hash_bucket("query_id", col("lots"))
        )
        vectors = indexed.join(lot_counts, "block").withColumn(
            "lot", _explode_buckets(col("lots"))
        )
        vectors = vectors.select("block", "lot", "vec_id", "embedding")
        num_pairs = lot_counts.agg(zeroifnull(F.sum("lots"))).first()[0]
        return _map_block_pairs(
            salted,
            vectors,
            num_pairs,
            partial(_compute_exact_scores, len(index.centre), k),
            _SCORES_SCHEMA,
        )

    initial_candidates = scan_codes(
        queries,
        partial(_select_top_candidates, _FIRST_PASS_OVERSAMPLING * k),
        _SCORES_SCHEMA,
        _FIRST_PASS_STRIDE,
    )
    by_block = _select_top_k(initial_candidates, _FIRST_PASS_OVERSAMPLING * k).groupBy(
        "query_id", block.alias("block")
    )
    first_pass = stage_to_parquet(
        _select_top_k(rescore(by_block.agg(collect_list("vec_id").alias("vec_ids"))), k)
    )
    thresholds = first_pass.where(col("rank") == k).selectExpr(
        "query_id", "score AS floor"
    )
    queries_with_threshold = queries.join(thresholds, "query_id", "left").fillna(
        {"floor": -math.inf}
    )
    final_candidates = scan_codes(
        queries_with_threshold, _select_candidates_by_bound, _CANDIDATES_SCHEMA
    )
    return _select_top_k(
        rescore(final_candidates).union(first_pass.drop("rank")).distinct(), k
    )


def _hash_bucket(id_column: str, num_buckets: Column) -> Column:
    return pmod(xxhash64(id_column), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), num_buckets - 1))


def _map_block_pairs(
    query_df: DataFrame,
    index_df: DataFrame,
    num_pairs: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cogrouped query lot and index block, with about one pair per task."""
    num_partitions = max(num_pairs, shuffle_parallelism(query_df.sparkSession))
    keys = ("block", "lot")
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (query_df, index_df)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_pair(lot: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            func(lot, block.combine_chunks().to_batches()[0]) if len(block) else ()
        )
        return pa.Table.from_batches(
            (pa.record_batch(columns, arrow_schema) for columns in batches),
            arrow_schema,
        )

    return left.cogroup(right).applyInArrow(process_pair, schema)


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scores.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _ScoreEstimates(NamedTuple):
    """Inner products estimated as ``base + norm * centred``, with error bound ``norm * margin``."""

    queries: pa.RecordBatch
    base: np.ndarray
    norms: np.ndarray
    centred: np.ndarray
    margins: np.ndarray


def _estimate_scores(
    centre: np.ndarray,
    rotation: np.ndarray,
    confidence: float,
    lot: pa.Table,
    block: pa.RecordBatch,
) -> Iterator[_ScoreEstimates]:
    """Yield estimates for each query batch, one column per query. Self-matches score ``-inf``."""
    codes = buffers(block["code"])[0].reshape(len(block), -1)
    scale, spread = (block[name].to_numpy()[:, None] for name in ("scale", "spread"))
    for batch in lot.to_batches(_QUERY_BATCH_SIZE):
        queries = _to_matrix(batch["query"], len(centre))
        norms = np.maximum(np.linalg.norm(queries, axis=1), np.finfo(float).tiny)
        products = InnerProductTable(queries / norms[:, None] @ rotation)
        centred = products.of(codes) * (scale * products.step).astype(np.float32)
        self_matches = pc.index_in(block["vec_id"], batch["query_id"])
        centred[
            pc.indices_nonzero(self_matches.is_valid()), self_matches.drop_null()
        ] = -np.inf
        margins = (
            confidence * spread
            + products.rounding * scale
            + 1e-9 * np.abs(centre).sum()
        )
        yield _ScoreEstimates(
            batch, queries @ centre, norms, centred, margins.astype(np.float32)
        )


def _select_top_candidates(
    count: int, estimate: Callable, lot: pa.Table, block: pa.RecordBatch
) -> Iterator:
    count = min(count, len(block))
    for estimates in estimate(lot, block):
        by_query = np.ascontiguousarray(estimates.centred.T)
        vec_idx = np.argpartition(by_query, -count)[:, -count:].ravel()
        query_idx = np.arange(len(by_query)).repeat(count)
        not_self_match = by_query[query_idx, vec_idx] > -np.inf
        query_idx = query_idx[not_self_match]
        vec_idx = vec_idx[not_self_match]
        ids = estimates.queries["query_id"].take(query_idx), block["vec_id"].take(
            vec_idx
        )
        yield [*ids, by_query[query_idx, vec_idx].astype(float)]


def _select_candidates_by_bound(
    estimate: Callable, lot: pa.Table, block: pa.RecordBatch
) -> Iterator:
    for estimates in estimate(lot, block):
        thresholds = (
            estimates.queries["floor"].to_numpy() - estimates.base
        ) / estimates.norms
        # Clip to a finite minimum so self-matches stay excluded for queries with no threshold.
        thresholds = thresholds.clip(np.finfo(np.float32).min).astype(np.float32)
        upper_bounds = np.add(
            estimates.centred, estimates.margins, out=estimates.centred
        )
        vec_idx, query_idx = divmod(
            np.flatnonzero(upper_bounds >= thresholds), len(thresholds)
        )
        counts = np.bincount(query_idx, minlength=len(thresholds))
        vec_ids = to_list_array(
            lengths_to_offsets(counts),
            block["vec_id"].take(vec_idx[np.argsort(query_idx)]),
        )
        columns = estimates.queries["query_id"], estimates.queries["block"], vec_ids
        yield [column.filter(counts > 0) for column in columns]


def _compute_exact_scores(
    dimensions: int, k: int, requests: pa.Table, block: pa.RecordBatch
) -> Iterator:
    """Yield each request's top ``k``. Summation order is fixed, so equal vectors tie exactly."""
    block = block.sort_by("vec_id")
    vec_ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block["embedding"], dimensions)
    for batch in requests.to_batches(_QUERY_BATCH_SIZE):
        queries = _to_matrix(batch["query"], dimensions)
        neighbour_ids = []
        scores = []
        for query, candidates in zip(queries, batch["vec_ids"], strict=True):
            ids = candidates.values.to_numpy()
            products = (vectors[np.searchsorted(vec_ids, ids)] * query).sum(axis=1)
            top_k = np.lexsort((ids, -products))[:k]
            neighbour_ids.append(ids[top_k])
            scores.append(products[top_k])
        query_ids = batch["query_id"].to_numpy().repeat(list(map(len, neighbour_ids)))
        yield [query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)]


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 rows, zero-padded or truncated to ``dimensions``.

    Truncation is safe because dimensions absent from the index do not affect inner products.
    """
    lengths = vectors.value_lengths().to_numpy()
    has_value = np.arange(lengths.max(initial=dimensions)) < lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
