"""Word unigram scoring with add-0.1 smoothing, a baseline for evaluating language models."""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from payrel.llm.batches import (
    to_list_array,
    split_lowercase_words,
    lengths_to_offsets,
    iter_slices,
    segment_sums,
)
from payrel.llm.context_mixing import SCORES_SCHEMA, LanguageModel
from payrel.llm.texts import text_or_empty
from payrel.workspace import stage_to_parquet

SMOOTHING = 0.1
MAX_COMMON_WORDS = 200_000

_MAX_COMMON_WORD_BYTES = 64
_LEVELS_PER_DOUBLING = 8
_SLICE_BYTES = 16 * 2**20
# Words never contain whitespace, so this end-of-sequence (EOS) token cannot collide with one.
_EOS_TOKEN = "\n"


def with_unigram_score(
    docs: DataFrame,
    is_train: Column,
    max_common_words: int = MAX_COMMON_WORDS,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens, n_known, train_tokens, base_score``.

    Existing columns with these names are overwritten. Tokens are the ASCII-lowercased words plus
    one EOS token. They are counted over all rows matching ``is_train``, including duplicates. The
    score is the sum of the tokens' log10 probabilities. Null and empty texts contain only the EOS
    token, and empty input returns no rows.

    The vocabulary stays distributed. Up to ``max_common_words`` frequent entries are broadcast,
    and only the remaining words go through a join, which avoids skew from hot keys.

    If given, ``model`` adds its scores in the same pass, avoiding a second Python worker per task.
    """
    train_texts = docs.where(is_train).select(text_or_empty().alias("text"))
    partial_counts = train_texts.mapInArrow(_count_tokens, "token string, count long")
    counts = stage_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    train_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    common_tokens = docs.sparkSession.sparkContext.broadcast(
        _get_most_common_tokens(counts, max_common_words)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model and model.network()
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES // 2):
                scores = _score_common(batch["text"][row_slice], common_tokens.value)
                scores |= (
                    {"model": network.scores(batch["text"][row_slice])}
                    if network
                    else {}
                )
                yield pa.record_batch({"row": batch["row"][row_slice], **scores})

    # A struct needs at least one field, so add a placeholder in case text is the only column.
    passthrough = struct("*").withField("n_tokens", lit(0)).dropFields("text")
    inputs = docs.select(passthrough.alias("row"), text_or_empty().alias("text"))
    score_schema = StructType.fromDDL(
        "n_tokens long, known long, logs double, rare array<string>"
    )
    score_schema = (
        score_schema.add("model", StructType.fromDDL(SCORES_SCHEMA))
        if model
        else score_schema
    )
    scored = inputs.mapInArrow(
        score_batches, StructType([inputs.schema["row"], *score_schema])
    )
    scored = stage_to_parquet(
        scored.withColumn("number", monotonically_increasing_id())
    )
    rare_scores = (
        scored.select("number", explode("rare").alias("token"))
        .join(counts, "token")
        .groupBy("number")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_logs"),
        )
    )
    n_tokens = col("n_tokens")
    n_known = col("known") + zeroifnull("rare_known")
    log_count_sum = (
        col("logs")
        + zeroifnull("rare_logs")
        + (n_tokens - n_known) * math.log10(SMOOTHING)
    )
    output_row = (
        col("row")
        .withField("n_tokens", n_tokens)
        .withField("n_known", n_known)
        .withField("train_tokens", lit(train_tokens).cast("long"))
        .withField(
            "base_score",
            log_count_sum
            - n_tokens * math.log10(train_tokens + SMOOTHING * (vocab_size + 1)),
        )
    )
    for name in score_schema["model"].dataType.names if model else ():
        output_row = output_row.withField(name, col("model")[name])
    return (
        scored.join(rare_scores, "number", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _get_most_common_tokens(counts: DataFrame, max_words: int) -> pa.Table:
    """Return the EOS token, followed by up to ``max_words`` of the most frequent short words."""
    short_tokens = counts.where(octet_length("token") <= _MAX_COMMON_WORD_BYTES)
    count_bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
    histogram = sorted(
        short_tokens.groupBy(count_bucket).count().collect(), reverse=True
    )
    cumulative = zip(
        histogram, accumulate(n_words for _, n_words in histogram), strict=True
    )
    cutoff = next(
        (bucket for (bucket, _), n_words in cumulative if n_words > max_words), -1
    )
    is_word = (col("token") != _EOS_TOKEN).alias("is_word")
    common_tokens = short_tokens.select("*", is_word).where(
        (count_bucket > cutoff) | ~col("is_word")
    )
    return common_tokens.toArrow().sort_by("is_word")


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            words, _ = split_lowercase_words(batch["text"][row_slice])
            yield pa.record_batch(words.value_counts().flatten(), ["token", "count"])
            yield pa.record_batch(
                {"token": [_EOS_TOKEN], "count": [row_slice.stop - row_slice.start]}
            )


def _score_common(texts: pa.Array, common_tokens: pa.Table) -> dict:
    """Return each text's token count, common-token count, summed log counts and rare words."""
    words, offsets = split_lowercase_words(texts)
    indices = (
        pc.index_in(words, common_tokens["token"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    log_counts = np.append(np.log10(common_tokens["count"].to_numpy() + SMOOTHING), 0.0)
    n_rare = segment_sums(indices < 0, offsets, np.int64)
    return {
        "n_tokens": np.diff(offsets) + 1,
        "known": np.diff(offsets) - n_rare + (len(common_tokens) > 0),
        "logs": segment_sums(log_counts[indices], offsets) + log_counts[0],
        "rare": to_list_array(lengths_to_offsets(n_rare), words.filter(indices < 0)),
    }
