"""Identify likely toxic words from document-level labels."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    posexplode,
    sequence,
    transform,
    try_divide,
    zeroifnull,
)

from payrel.operators.joins import broadcast_if_small, shortlist
from payrel.workspace import stage_to_parquet

_MIN_STEM_LETTERS = 4
_MIN_RATE_RATIO = 10


def find_toxic_candidates(sentences_df: DataFrame, limit: int) -> list[str]:
    """Return the ``limit`` likeliest toxic words from rows of ``words``, ``toxic`` and ``lot``.

    ``lot`` identifies the source text. A candidate is at least ten times as frequent in toxic texts
    as in others. The same must hold for one of its *stems* (a prefix or the whole word), with
    statistical significance adjusted for the vocabulary size.
    """
    num_partitions = sentences_df.sparkSession.sparkContext.defaultParallelism
    word_counts_df = stage_to_parquet(
        _count_weighted_occurrences(sentences_df).coalesce(num_partitions)
    )
    toxic_count = col("hits")
    total_count = col("uses")
    totals_df = word_counts_df.agg(
        zeroifnull(F.sum(toxic_count)), zeroifnull(F.sum(total_count)), count("*")
    )
    corpus_toxic_count, corpus_total_count, vocab_size = totals_df.first()
    base_rate = (corpus_toxic_count + 0.5) / (corpus_total_count + 1)
    is_overrepresented = toxic_count / base_rate >= _MIN_RATE_RATIO * (
        total_count - toxic_count
    ) / (1 - base_rate)

    stem_lengths = sequence(lit(_MIN_STEM_LETTERS), length("word") + 1)
    stems_df = word_counts_df.where(length("word") + 1 >= _MIN_STEM_LETTERS).withColumn(
        "stem", explode(transform(stem_lengths, lambda n: left(expr("word || ' '"), n)))
    )
    # Occurrences within a text are correlated, so cap a stem's evidence at three per text.
    discount = least(try_divide(3 * col("texts"), toxic_count), lit(1.0))
    significant_stems_df = (
        stems_df.groupBy("stem")
        .agg(
            F.sum(toxic_count).alias("hits"),
            F.sum(total_count).alias("uses"),
            greatest(count_distinct("witness"), F.max(toxic_count)).alias("texts"),
        )
        .where(is_overrepresented)
        .select(
            "stem",
            F.round(
                _log_likelihood_ratio(toxic_count, total_count, base_rate) * discount, 6
            ).alias("surprise"),
        )
        .where(col("surprise") >= math.log(vocab_size + 3))
    )
    ranked_df = (
        stems_df.where(is_overrepresented)
        .join(broadcast_if_small(shortlist(significant_stems_df)), "stem")
        .groupBy("word")
        .agg(F.max(toxic_count * log("surprise")).alias("suspicion"))
        .orderBy(desc("suspicion"), "word")
    )
    return [row.word for row in ranked_df.limit(limit).collect()]


def _count_weighted_occurrences(sentences_df: DataFrame) -> DataFrame:
    """Count each word's occurrences in all texts (``uses``) and in toxic texts (``hits``).

    ``witness`` identifies one toxic text containing the word. A word counts once per text, and is
    downweighted if it recurs in the same context, as it does in duplicate texts.
    """
    context = expr(
        "hash(get(words, pos - 2), get(words, pos - 1), get(words, pos + 1))"
    )
    return (
        sentences_df.select(
            "toxic", "lot", "words", posexplode("words").alias("pos", "word")
        )
        .groupBy("word", "toxic", "lot")
        .agg(F.min(context).alias("context"))
        .groupBy("word", "toxic")
        .agg(
            expr("pow(count(DISTINCT context), 2) / count(*) uses"),
            F.min("lot").alias("lot"),
        )
        .groupBy("word")
        .agg(
            expr("sum(if(toxic, uses, 0)) AS hits"),
            expr("sum(uses) AS uses"),
            expr("min(if(toxic, lot, NULL)) AS witness"),
        )
    )


def _log_likelihood_ratio(
    toxic_count: Column, total_count: Column, base_rate: float
) -> Column:
    """Compute the log-likelihood ratio of the observed toxic rate against ``base_rate``."""
    non_toxic_term = (total_count - toxic_count) * log(
        (1 - toxic_count / total_count) / (1 - base_rate)
    )
    return toxic_count * log(toxic_count / total_count / base_rate) + zeroifnull(
        non_toxic_term
    )
