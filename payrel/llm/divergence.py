"""Measure term distribution divergence between a language's sources and find distinctive terms.

Sources are compared by chi-square divergence over the language's vocabulary. A term's contribution
depends only on its two counts, so no row per term and source pair is needed. Each source stores one
bitset per count, marking the terms with that count. The popcount of the AND of two bitsets gives
the number of terms in one *cell* of the pair's joint count histogram. Cells for terms missing from
a source are derived by subtraction from the popcounts and the vocabulary size.

Bitsets are stored sparsely as non-zero 64-bit words, which distributes work across the vocabulary
and joins two sources only on words where both have terms. All arithmetic uses integers.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from payrel.functions.bitsets import bit_mask, word_index
from payrel.llm.term_counts import GROUP_KEYS, count_terms
from payrel.llm.texts import text_or_empty
from payrel.operators.joins import SaltedJoin, shortlist
from payrel.workspace import shuffle_parallelism, stage_to_parquet

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Fixed-point scale for term probabilities.
SCALE = 10**9
# Approximate number of sources that one task compares against the rest of their language.
SOURCES_PER_TILE = 32


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` for each language and source in ``docs``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents.
    In a source or language with N occurrences of those terms, each has the smoothed probability
    p = 1 + SCALE * (count + 1) div (N + V). Its chi-square contribution against q is (p - q)**2 div q.

    For part 'pair', ``item`` is another source in the language and ``value`` is the divergence from
    it, summed over all V terms. Part 'term' lists the ``top_terms`` terms, by contribution, that
    occur in the source with a higher probability than in its language. ``rank`` starts at 1 and
    orders by descending value, then ascending item.

    Null texts, languages and sources are treated as empty strings. A source without terms still has
    pair rows, with value 0 if the vocabulary is empty. Each row, including duplicates, is a document
    and is loaded as a single value. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        [text_or_empty(name).alias(name) for name in (*GROUP_KEYS, "text")]
    )
    counts = stage_to_parquet(filter_vocabulary(count_terms(texts), min_documents))
    bitmaps = stage_to_parquet(build_count_bitmaps(counts))
    histogram = bitmaps.groupBy(*GROUP_KEYS, "count").agg(
        F.sum(bit_count("bits")).alias("terms")
    )
    histogram = shortlist(histogram)
    group_stats = shortlist(_compute_group_stats(texts, bitmaps, histogram))

    def with_probability(df: DataFrame) -> DataFrame:
        joined = SaltedJoin(df, list(GROUP_KEYS)).attach(group_stats)
        return joined.withColumn("p", _scaled_probability("count", "mass"))

    pairs = _sum_divergences(
        _build_joint_histogram(
            with_probability(bitmaps), with_probability(histogram), group_stats
        )
    )
    terms = (
        with_probability(counts)
        .withColumn("q", _scaled_probability("lang_count", "lang_mass"))
        .where("p > q")
        .select(
            *GROUP_KEYS,
            col("term").alias("item"),
            expr(_chi_square_term_sql("p", "q")).alias("value"),
        )
    )
    return _rank_items(pairs, "pair").union(
        _rank_items(terms, "term").where(col("rank") <= top_terms)
    )


def filter_vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    """Filter terms by per-language document frequency and add ``lang_count`` and ``term_id``.

    The vocabulary is hash-partitioned into one block per task, and each block assigns its own ids.
    Ids are ordered by frequency within a block, so the 64 terms in a word have few distinct counts.
    """
    num_blocks = shuffle_parallelism(counts.sparkSession)
    block_keys = ("lang", "block")
    term_window = Window.partitionBy("lang", "block", "term")
    local_id = (
        dense_rank().over(Window.partitionBy(*block_keys).orderBy("lang_count", "term"))
        - 1
    )
    return (
        counts.withColumn("block", pmod(F.hash("term"), lit(num_blocks)))
        .repartitionById(num_blocks, "block")
        .withColumns(
            {
                f"lang_{name}": F.sum(name).over(term_window)
                for name in ("count", "documents")
            }
        )
        .where(col("lang_documents") >= min_documents)
        .withColumn("term_id", col("block") * 2**32 + local_id)
        .select(*GROUP_KEYS, "term", "term_id", "count", "lang_count")
    )


def build_count_bitmaps(counts: DataFrame) -> DataFrame:
    """Build a term id bitmap per group and ``count``, as the ``bits`` of each non-zero ``word``."""
    by_word = counts.groupBy(*GROUP_KEYS, "count", word_index("term_id").alias("word"))
    return by_word.agg(bit_or(bit_mask("term_id")).alias("bits"))


def _compute_group_stats(
    texts: DataFrame, bitmaps: DataFrame, levels: DataFrame
) -> DataFrame:
    """Compute each group's ``mass`` (N + V), ``lang_mass`` and ``absent`` term probability."""
    words = bitmaps.groupBy("lang", "word").agg(bit_or("bits").alias("bits"))
    vocab_sizes = words.groupBy("lang").agg(
        F.sum(bit_count("bits")).alias("vocabulary")
    )
    occurrences = levels.selectExpr(*GROUP_KEYS, "count * terms AS uses").union(
        texts.selectExpr(*GROUP_KEYS, "0L")
    )
    lang_window = Window.partitionBy("lang")
    group_sizes = (
        occurrences.groupBy(*GROUP_KEYS)
        .agg(F.sum("uses").alias("uses"))
        .join(vocab_sizes, "lang", "left")
        .fillna({"vocabulary": 0})
    )
    return group_sizes.select(
        *GROUP_KEYS,
        "vocabulary",
        expr("uses + vocabulary AS mass"),
        (F.sum("uses").over(lang_window) + col("vocabulary")).alias("lang_mass"),
        ceil(F.count("*").over(lang_window) / SOURCES_PER_TILE).alias("tiles"),
    ).withColumn("absent", _scaled_probability("0", "greatest(mass, 1)"))


def _build_joint_histogram(
    bitmaps: DataFrame, levels: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Return deltas that sum to the number of ``terms`` per source pair and ``p``, ``q`` cell.

    All terms start in the cell for terms absent from both sources. Each source's count histogram
    (``levels``) moves its terms to the cells for that source alone, and bitmap intersections move
    shared terms to their joint cell. A pair's rows may list its sources in either order.
    """

    def build_deltas(pairs: DataFrame, count_sql: str, *cells: str) -> DataFrame:
        stack_args = ", ".join(f"{cell}CAST({count_sql} AS BIGINT)" for cell in cells)
        stack_sql = f"stack({len(cells)}, {stack_args}) AS (p, q, terms)"
        return pairs.selectExpr("lang", "a.source", "b.source AS other", stack_sql)

    baseline_deltas = build_deltas(
        _salted_join(group_stats, group_stats, ["lang"]).where("a.source < b.source"),
        "a.vocabulary",
        "a.absent, b.absent, +",
    )
    marginal_deltas = build_deltas(
        _salted_join(levels, group_stats, ["lang"]).where("a.source <> b.source"),
        "a.terms",
        "a.p, b.absent, +",
        "a.absent, b.absent, -",
    )
    overlap_deltas = build_deltas(
        _salted_join(bitmaps, bitmaps, ["lang", "word"]).where(
            "a.bits & b.bits <> 0 AND a.source < b.source"
        ),
        "bit_count(a.bits & b.bits)",
        "a.p, b.p, +",
        "a.p, b.absent, -",
        "a.absent, b.p, -",
        "a.absent, b.absent, +",
    )
    return reduce(DataFrame.union, (baseline_deltas, marginal_deltas, overlap_deltas))


def _salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join ``left`` (as ``a``) to ``right`` (as ``b``), salting by source over a language's tiles."""
    salted = left.withColumn("tile", pmod(xxhash64("source"), "tiles"))
    replicated = right.withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))
    # Force a sort-merge join: Spark's size estimates ignore replication and could pick a broadcast.
    return salted.alias("a").join(
        replicated.alias("b").hint("merge"), [*join_keys, "tile"]
    )


def _sum_divergences(cells: DataFrame) -> DataFrame:
    """Sum divergence per ordered pair. Probabilities total about ``SCALE``, so 64 bits suffice."""
    unpivot_sql = (
        "stack(2, source, other, forth, other, source, back) AS (one, item, value)"
    )
    return (
        cells.groupBy(*GROUP_KEYS, "other")
        .agg(
            expr(f"sum(terms * {_chi_square_term_sql('p', 'q')}) AS forth"),
            expr(f"sum(terms * {_chi_square_term_sql('q', 'p')}) AS back"),
        )
        .selectExpr("lang", unpivot_sql)
        .groupBy("lang", col("one").alias("source"), "item")
        .agg(F.sum("value").alias("value"))
    )


def _scaled_probability(count: str, denominator: str) -> Column:
    """Return the smoothed probability, using decimals as counts over nine billion could overflow."""
    return expr(f"1 + CAST({count} + 1 AS DECIMAL(19, 0)) * {SCALE} DIV {denominator}")


def _chi_square_term_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
