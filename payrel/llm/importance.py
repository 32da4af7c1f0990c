"""Draw the documents that look most like a target corpus (Xie and others' importance resampling).

Runs of words are hashed into a fixed number of buckets. A bucket's *gain* is the log of its share
in the target over its share in the corpus, and a document's log *weight* is the sum of its gains.
Adding Gumbel noise and taking the highest scores is a weighted draw without replacement.

The corpus is never sorted. Counting jobs bisect the stored scores to find the cutoff, and only the
drawn rows are range-partitioned for their ranks. All of it runs inside the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    crc32,
    expr,
    floor,
    greatest,
    lit,
    ln,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from payrel.llm.texts import ascii_lower, text_or_empty
from payrel.workspace import stage_to_parquet

# ASCII digits and small letters, and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Logarithms are kept in whole thousandths, so that sums do not depend on their order.
FIXED_POINT_SCALE = 1000
SAMPLE_PERCENT = 10
MIN_WORDS = 20
SEED = 2024

# One counting job tries all midpoints of this many steps of the bisection.
_BISECTIONS_PER_JOB = 4
_MAX_ID = 2**63 - 1
# The bits of ``monotonically_increasing_id`` that count the rows of a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeatureHashing:
    """Features are all runs of one to ``longest_run`` words, by CRC-32 in so many ``buckets``."""

    longest_run: int = 1
    buckets: int = 10_000

    def features(self, texts: DataFrame, *kept: Column) -> DataFrame:
        """The ``kept`` columns, ``n_words`` and the bucket of each feature of the ``text``."""
        found = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
        split = texts.select(*kept, found.alias("words"))
        runs = (
            self._runs(col("words"), length)
            for length in range(1, self.longest_run + 1)
        )
        added = {"n_words": size("words"), "features": concat(*runs)}
        return split.withColumns(added).drop("words")

    def _runs(self, words: Column, length: int) -> Column:
        def bucket(first: Column, at: Column) -> Column:
            run = concat_ws(
                " ", first, *(words[at + step] for step in range(1, length))
            )
            return (crc32(run) % self.buckets).cast("int")

        firsts = F.slice(words, 1, greatest(size(words) - length + 1, lit(0)))
        return transform(firsts, bucket)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = SAMPLE_PERCENT,
    hashing: FeatureHashing = FeatureHashing(),
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    Of the documents with at least ``min_words``, ``percent`` are drawn, rounded down. ``rank``
    counts them from 1 for the highest score, with ties to the smaller id, and is null for the rest.

    Null and empty texts have no features and weigh 0. A long text is held as one array of its
    buckets. A null id has the noise of an empty one and loses ties. Repeated rows all count and get
    a rank each. An empty target counts as even over the buckets. An empty corpus gives no rows, and
    other columns are ignored.
    """
    hashed = stage_to_parquet(hashing.features(docs, col("doc_id").cast("long")))
    gains = compute_bucket_log_ratios(hashed, hashing.features(target), hashing.buckets)
    weight = expr("aggregate(features, 0L, (sum, bucket) -> sum + gains[bucket])")
    weighed = hashed.withColumn("gains", gains.scalar()).select(
        "doc_id",
        size("features").cast("long").alias("n_features"),
        weight.alias("weight"),
        "n_words",
    )
    scored = weighed.withColumn("score", col("weight") + _gumbel_noise(seed))
    return rank_top_percent(scored, col("n_words") >= min_words, percent).drop(
        "n_words"
    )


def compute_bucket_log_ratios(
    corpus: DataFrame, target: DataFrame, buckets: int
) -> DataFrame:
    """One row with the array of all buckets' gains, from two tables of ``features``."""
    every_bucket = corpus.sparkSession.range(buckets).selectExpr(
        "int(id) AS bucket", "0 s", "0 t"
    )
    counts = (
        every_bucket.union(corpus.selectExpr("explode(features)", "1", "0"))
        .union(target.selectExpr("explode(features)", "0", "1"))
        .groupBy("bucket")
        .agg(expr("double(sum(s) + 1) AS s"), expr("double(sum(t) + 1) AS t"))
    )
    cells = sort_array(collect_list(struct("bucket", "s", "t"))).alias("cells")
    table = counts.agg(cells, F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    gain = f"floor({FIXED_POINT_SCALE} * ln(cell.t * all_s / (cell.s * all_t)))"
    return table.selectExpr(f"transform(cells, cell -> {gain}) AS gains")


def rank_top_percent(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank`` to the ``percent`` of eligible rows that lead by ``score``, then ``doc_id``."""
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    order = {
        "_lag": when(eligible, -col("score")),
        "_tie": coalesce("doc_id", lit(_MAX_ID)),
        "_serial": monotonically_increasing_id(),
    }
    rows = stage_to_parquet(scored.withColumns(order))
    lag, tie = col("_lag"), col("_tie")
    unranked = rows.withColumn("rank", lit(None).cast("long"))
    wanted = rows.where(lag.isNotNull()).count() * percent // 100
    if not wanted:
        return unranked.drop(*order)

    last_lag, ahead = nth_smallest(rows, lag, wanted)
    last_tie, _ = nth_smallest(rows.where(lag == last_lag), tie, wanted - ahead)
    drawn = ((lag < last_lag) | (lag == last_lag) & (tie <= last_tie)).eqNullSafe(True)
    # Rows that repeat both the score and the id at the cutoff can still be too many.
    ranked = _with_rank(rows.where(drawn), list(order))
    ranked = ranked.withColumn("rank", when(col("rank") <= wanted, col("rank")))
    return ranked.unionByName(unranked.where(~drawn)).drop(*order)


def nth_smallest(rows: DataFrame, value: Column, n: int) -> tuple[int, int]:
    """The n-th smallest non-null whole ``value``, from 1, and how many are smaller, by counting."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    smaller, parts = 0, 2**_BISECTIONS_PER_JOB
    while low < high:
        midpoints = sorted(
            {low + (high - low) * part // parts for part in range(1, parts)}
        )
        counters = (smaller + count_if(value <= midpoint) for midpoint in midpoints)
        counts = rows.where(value.between(low, high)).agg(*counters).first()
        for midpoint, count in zip(midpoints, counts, strict=True):
            if count >= n:
                high = midpoint
                break
            low, smaller = midpoint + 1, count
    return low, smaller


def _with_rank(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number rows within their ranges, then add the sizes of the ranges before; one per task."""
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stage_to_parquet(
        in_order.withColumn("_place", monotonically_increasing_id())
    )
    placed = placed.withColumn("_range", shiftright("_place", _ROW_BITS))
    before = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = placed.groupBy("_range").count().select("_range", before.alias("_before"))
    rank = col("_before") + col("_place") % 2**_ROW_BITS + 1
    return placed.join(broadcast(offsets), "_range").select(
        *rows.columns, rank.alias("rank")
    )


def _gumbel_noise(seed: int) -> Column:
    """Standard Gumbel noise that depends on the seed and the ``doc_id`` alone."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))
