"""Test importance resampling against a pure-Python reference that scores and sorts all rows."""

import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from payrel.llm import importance, queries
from payrel.llm.importance import FeatureHashing
from payrel.workspace import literal_rows
from tests.llm.corpus import (
    ascii_lower,
    assert_runs_no_python,
    make_documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, rows


def reference_features(text, hashing):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    ngrams = (
        " ".join(words[i : i + length])
        for length in range(1, hashing.longest_run + 1)
        for i in range(len(words) - length + 1)
    )
    return len(words), [
        zlib.crc32(ngram.encode()) % hashing.buckets for ngram in ngrams
    ]


def reference_resample(docs, target, percent=10, hashing=FeatureHashing()):
    features = [reference_features(text, hashing) for _, text in docs]
    source_counts = Counter(bucket for _, buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target for bucket in reference_features(text, hashing)[1]
    )
    source_total = source_counts.total() + hashing.buckets
    target_total = target_counts.total() + hashing.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }

    scored, eligible = [], []
    for (doc_id, _), (num_words, buckets) in zip(docs, features, strict=True):
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        scored.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible += scored[-1:] * (num_words >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], start=1):
        row[4] = rank
    return list(map(tuple, scored))


@pytest.mark.parametrize(
    ("percent", "hashing", "target"),
    [
        (10, FeatureHashing(), [generate_prose(50, 1), None, "", "ÉA b2 ka-ze"]),
        (
            45,
            FeatureHashing(longest_run=3, buckets=97),
            ["one", generate_prose(300, 2)],
        ),
        (100, FeatureHashing(), []),
    ],
    ids=["words", "runs", "no target"],
)
def test_resample_matches_full_sort_reference(spark, percent, hashing, target):
    docs = [
        *edge_case_rows(),
        *((100 + i, generate_prose(i % 50, i), "a") for i in range(200)),
    ]
    target_df = make_documents(spark, [(None, text, None) for text in target])
    sampled_df = importance.resample(
        make_documents(spark, docs), target_df, percent, hashing
    )
    expected = reference_resample([row[:2] for row in docs], target, percent, hashing)
    assert_same_rows(rows(sampled_df), expected)
    assert_runs_no_python(sampled_df)


@pytest.mark.parametrize("percent", [0, 30, 62])
def test_ties_prefer_smaller_id_and_duplicates_count_toward_sample_size(spark, percent):
    ids = [-(2**63), *range(-40, 40, 2), 2**63 - 2, None, *[7] * 37]
    scored = [*((doc_id, 5) for doc_id in ids), *((i, i % 2 * 9) for i in range(20))]
    df = literal_rows(spark, [*scored, (99, 100)], "doc_id long, score long")
    ranked = rows(importance.rank_top_percent(df, col("score") < 100, percent))
    scored.sort(key=lambda row: (-row[1], row[0] is None, row[0]))
    expected = [
        (*row, rank if rank <= percent else None) for rank, row in enumerate(scored, 1)
    ]
    assert_same_rows(ranked, [*expected, (99, 100, None)])


def test_nth_smallest_handles_full_64_bit_range(spark):
    rng = Random(1)
    values = sorted(
        [-(2**63), 2**63 - 1, 3, 3, 3, *(rng.getrandbits(62) for _ in range(20))]
    )
    df = literal_rows(spark, zip([None, *values]), "value long").coalesce(1)
    for n in (1, 3, len(values)):
        actual = importance.nth_smallest(df, col("value"), n)
        assert actual == (values[n - 1], values.index(values[n - 1]))


def test_empty_corpus_returns_no_rows(spark):
    assert (
        rows(importance.resample(make_documents(spark, []), make_documents(spark, [])))
        == []
    )


def test_importance_sample_selects_ten_percent_with_benchmark_as_target(
    spark, sample_folder
):
    docs = rows(queries.read(spark, sample_folder).select("doc_id", "text"))
    target = [
        text
        for (text,) in rows(queries.read(spark, sample_folder, "benchmark")[["text"]])
    ]
    sampled_df = queries.importance_sample(spark, sample_folder)
    assert sampled_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_same_rows(rows(sampled_df), reference_resample(docs, target))
