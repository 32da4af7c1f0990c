"""Near-duplicate detection using SimHash with deletion-variant signatures.

When split into ``distance // 2 + 1`` segments, two fingerprints within Hamming distance
``distance`` differ by at most one bit in some segment. Each segment value is therefore indexed once
per bit, with that bit as a wildcard. An equi-join on these variants finds the values that are one
bit apart, and fingerprints with equal or adjacent values are then compared in full.

Fingerprints are deduplicated first, and variants are generated from distinct segment values, so no
key in the variant join has more than two rows.

Joins on rows exploded per bit use a sort-merge hint. Spark estimates exploded rows to be about as
small as their source files, and would otherwise collect millions of them for a broadcast.
Candidates, labels and representatives also grow with the corpus, so they are broadcast only if
their actual row count is small.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from payrel.llm.batches import lengths_to_offsets, spans, segment_sums
from payrel.llm.components import connected_components
from payrel.llm.texts import (
    WORD_PATTERN,
    ascii_lower,
    document_key,
    shingles,
    text_or_empty,
    words,
)
from payrel.operators.joins import RowCountSaltedJoin, broadcast_if_few, shortlist
from payrel.workspace import stage_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 64


def simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the ``document`` key and SimHash ``fingerprint`` (a long) for each row of ``docs``.

    A bit is set if it is set in over half of the XXH64 hashes of the ASCII-lowercased word
    shingles. A text shorter than a shingle forms one shingle; one with no words has fingerprint 0.
    """
    text = text_or_empty()
    hashes = shingles(
        words(ascii_lower(text)),
        shingle_words,
        lambda *shingle: xxhash64(concat_ws(" ", *shingle)),
    )
    hashed_df = docs.select(
        document_key().alias("document"), when(text.rlike(WORD_PATTERN), hashes)
    )

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "fingerprint", _majority_bits(batch[1]))

    return hashed_df.mapInArrow(
        compute_fingerprints, hashed_df.schema[:1].add("fingerprint", LongType())
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Fingerprints at most ``distance`` bits apart are linked, and ``component_id`` is the smallest
    id in the connected component; it is null only if all those ids are. Null, empty and blank texts
    have fingerprint 0 and are linked like any other. Duplicate rows are preserved, empty input
    returns no rows, and other columns are ignored.
    """
    grouped_df = _with_representatives(
        stage_to_parquet(simhashes(docs, shingle_words)), distance
    )
    return grouped_df.selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, and arbitrarily
    among rows with the same id and text.
    """
    grouped_df = _with_representatives(
        stage_to_parquet(simhashes(docs, shingle_words)), distance
    )
    # Most documents occur once and are kept, so only the exceptions are joined to the texts.
    duplicates_df = shortlist(
        grouped_df.groupBy("document", expr("document = leader AS stays"))
        .count()
        .where("count > 1 OR NOT stays")
        .drop("count")
    )
    keyed_df = docs.select(document_key().alias("document"), struct("*").alias("row"))
    flagged_df = RowCountSaltedJoin(keyed_df, ["document"]).attach(duplicates_df)
    deduplicated_df = flagged_df.where("stays IS NULL")
    if not duplicates_df.where("stays").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.where("stays").dropDuplicates(["document"])
        )
    return deduplicated_df.select("row.*")


def find_fingerprint_links(
    fingerprints_df: DataFrame,
    distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find pairs ``a, b`` of the distinct ``fingerprint`` values at most ``distance`` bits apart.

    Any two values within that distance are connected, directly or transitively. Fingerprints with
    the same segment value form a bucket. Buckets larger than ``max_bucket_size`` are never compared
    pairwise with each other, since the cost would be quadratic; ``_link_oversized_buckets``
    connects their members without losing any matches.
    """
    if not 0 <= distance <= 5:
        raise ValueError("distance must be between 0 and 5 bits")
    bounds = [64 * i // (distance // 2 + 1) for i in range(distance // 2 + 2)]
    segments = [range(*pair) for pair in pairwise(bounds)]
    values = transform(
        _bit_masks(segments), lambda mask: mask.bitwiseAND(col("fingerprint"))
    )
    segments_df = fingerprints_df.select(
        "fingerprint", posexplode(values).alias("segment", "value")
    )
    buckets_df = stage_to_parquet(
        segments_df.groupBy("segment", "value").agg(count("*").alias("held"))
    )

    # Members of the smaller of two buckets become candidates for the other. A bucket matches itself
    # and one neighbor per bit, and each match contributes at most ``max_bucket_size`` candidates.
    bucket_join = RowCountSaltedJoin(segments_df, ["segment", "value"])
    equal_df = buckets_df.where("held > 1").withColumn("partner", col("value"))
    matches_df = equal_df.unionByName(
        _find_adjacent_values(buckets_df, segments)
    ).where(col("held") <= max_bucket_size)
    candidates_df = bucket_join.attach(
        _collect_by_segment(matches_df, "partner")
    ).selectExpr("segment", "explode(partner) AS value", "fingerprint AS candidate")
    links_df = (
        bucket_join.attach(_collect_by_segment(candidates_df, "candidate"))
        .selectExpr("explode(candidate) AS a", "fingerprint AS b")
        .where(f"bit_count(a ^ b) BETWEEN 1 AND {distance}")
    )
    oversized_df = buckets_df.where(col("held") > max_bucket_size)
    if not oversized_df.isEmpty():
        flagged_df = bucket_join.attach(shortlist(oversized_df))
        members_df = shortlist(
            flagged_df.where("held IS NOT NULL").select("fingerprint").distinct()
        )
        links_df = links_df.unionByName(_link_oversized_buckets(members_df, distance))
    return links_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _collect_by_segment(df: DataFrame, col_name: str) -> DataFrame:
    """Collect ``col_name`` into one list per segment value."""
    return shortlist(
        df.groupBy("segment", "value").agg(collect_list(col_name).alias(col_name))
    )


def _find_adjacent_values(buckets_df: DataFrame, segments: list[range]) -> DataFrame:
    """Find segment values one bit apart: the rarer ``value``, its count, and its ``partner``.

    Of two values that share a variant, one has the wildcard bit clear and the other has it set,
    so each variant goes to just one side of the join.
    """
    wildcards = array(*(_bit_masks([bit] for bit in segment) for segment in segments))
    variants_df = buckets_df.withColumn("wildcard", explode(wildcards[col("segment")]))
    bit_clear_df = variants_df.where("value & wildcard = 0").selectExpr(
        "wildcard", "value AS low", "held"
    )
    bit_set_df = variants_df.where("value & wildcard <> 0").selectExpr(
        "wildcard", "value ^ wildcard AS low", "segment", "held AS held_high"
    )
    return bit_clear_df.join(bit_set_df.hint("merge"), ["low", "wildcard"]).selectExpr(
        "segment",
        "IF(held <= held_high, low, low | wildcard) AS value",
        "IF(held <= held_high, low | wildcard, low) AS partner",
        "least(held, held_high) AS held",
    )


def _link_oversized_buckets(members_df: DataFrame, distance: int) -> DataFrame:
    """Connect all members within ``distance`` bits, using a number of rows linear in the input.

    Two such fingerprints share a neighbor at about half the distance from each. Every fingerprint
    that reaches this neighbor is within ``distance`` of its hub, the smallest fingerprint within
    ``distance // 2`` of the neighbor, and is linked only to that hub.
    """

    def expand_neighbors(radius: int, col_name: str) -> DataFrame:
        flips = (
            bits for size in range(radius + 1) for bits in combinations(range(64), size)
        )
        flips_df = members_df.select(
            "fingerprint", explode(_bit_masks(flips)).alias("flip")
        )
        return flips_df.selectExpr(
            "fingerprint ^ flip AS point", f"fingerprint AS {col_name}"
        )

    hubs_df = (
        expand_neighbors(distance // 2, "a").groupBy("point").agg(F.min("a").alias("a"))
    )
    spokes_df = expand_neighbors(distance - distance // 2, "b")
    return hubs_df.join(spokes_df.hint("merge"), "point").where("a <> b").drop("point")


def _with_representatives(fingerprints_df: DataFrame, distance: int) -> DataFrame:
    """Add a ``leader`` column with the key of the first document in each connected component."""
    sort_key = struct(isnull("document.doc_id").alias("nameless"), "document")
    distinct_df = shortlist(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    links_df = shortlist(
        find_fingerprint_links(distinct_df.select("fingerprint"), distance)
    )
    labels_df = connected_components(links_df).withColumnRenamed("node", "fingerprint")
    labeled_df = distinct_df.join(broadcast_if_few(labels_df), "fingerprint", "left")
    # Most documents are singletons and represent themselves, so only duplicates are looked up.
    duplicates_df = stage_to_parquet(
        labeled_df.where("label IS NOT NULL OR copies > 1")
    )
    min_keys_df = shortlist(
        duplicates_df.where("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("first").alias("foremost"))
    )
    duplicates_df = duplicates_df.withColumn("label", coalesce("label", "fingerprint"))
    joined_df = RowCountSaltedJoin(duplicates_df, ["label"]).attach(min_keys_df)
    representatives_df = shortlist(
        joined_df.selectExpr("fingerprint", "nvl(foremost, first).document AS leader")
    )
    grouped_df = RowCountSaltedJoin(fingerprints_df, ["fingerprint"]).attach(
        representatives_df
    )
    return grouped_df.withColumn("leader", coalesce("leader", "document"))


def _bit_masks(bit_sets: Iterable[Iterable[int]]) -> Column:
    """Build an array column with one signed 64-bit mask per set of bit positions."""
    masks = (sum(1 << bit for bit in bits) for bits in bit_sets)
    signed = ",".join(str(mask - (mask >> 63 << 64)) for mask in masks)
    return split(lit(signed), ",").cast("array<long>")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = hashes.value_lengths().fill_null(0).to_numpy()
    values = hashes.flatten().to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(counts)
    majority = np.zeros((len(counts), 2), np.uint32)
    for rows in spans(offsets, 2**16):
        bounds = offsets[rows.start : rows.stop + 1]
        chunk = values[bounds[0] : bounds[-1]]
        # Each sum counts two bit positions at once, one in each 32-bit half of the hashes.
        for bit in range(32):
            votes = (
                segment_sums(chunk >> bit & 0x1_0000_0001, bounds - bounds[0])
                .view(np.uint32)
                .reshape(-1, 2)
            )
            majority[rows] |= (votes > counts[rows, None] // 2).astype(np.uint32) << bit
    return pa.array(majority.view(np.int64).ravel())
