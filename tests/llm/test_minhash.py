"""Test MinHash against a bin-by-bin reference implementation and exact Jaccard similarities."""

import struct
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from payrel.llm.minhash import MinHashConfig, as_hex, with_fingerprint
from payrel.llm.revisions import compare_revisions, pair_with_next
from payrel.workspace import literal_rows
from tests.llm.corpus import (
    assert_runs_no_python,
    make_documents,
    lower_words,
    edge_case_rows,
    generate_prose,
)
from tests.support import rows


def estimate_similarities(spark, pairs, config):
    texts_df = literal_rows(spark, pairs, "one string, other string").repartition(1)
    fingerprints_df = texts_df.select(
        *(config.fingerprint(col(name)).alias(name) for name in texts_df.columns)
    )
    return np.array(
        rows(fingerprints_df.select(config.likeness(col("one"), col("other"))))
    ).ravel()


@pytest.mark.parametrize(("shingles", "bits"), [(3, 4), (30, 1), (600, 2), (600, 16)])
def test_similarity_estimate_is_unbiased_regardless_of_bin_occupancy(
    spark, shingles, bits
):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"p{pair_id}w{i}" for i in range(start, start + shingles + 4))

    overlapping_pairs = [
        (make_text(pair_id, 0), make_text(pair_id, shingles // 3))
        for pair_id in range(80)
    ]
    estimates = estimate_similarities(
        spark, overlapping_pairs, MinHashConfig(bits=bits)
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert estimates.std() < 0.07


def test_unrelated_short_texts_have_near_zero_similarity(spark):
    estimates = estimate_similarities(
        spark, [(f"a{i}", f"b{i}") for i in range(100)], MinHashConfig()
    )
    assert 0 == estimates.min() <= estimates.max() < 0.1


def test_similarity_ignores_case_and_whitespace_but_not_trailing_words(spark):
    long_text = " ".join(f"w{i}" for i in range(20_000))
    pairs = [
        ("A  b\nc d e f", "a b c D e f "),
        ("", " \t"),
        (long_text, f"{long_text} {long_text[::-1]}"),
    ]
    assert estimate_similarities(spark, pairs, MinHashConfig()) == pytest.approx(
        [1, 1, 0.5], abs=0.1
    )


def test_edge_case_fingerprints_depend_only_on_text(spark):
    docs_df = make_documents(spark, edge_case_rows()).repartition(2)
    fingerprinted_df = with_fingerprint(docs_df)
    assert fingerprinted_df.columns == docs_df.columns
    assert_runs_no_python(fingerprinted_df)
    result = rows(fingerprinted_df.select("text", as_hex(col("fingerprint"))))
    assert len(result) == len(edge_case_rows()) and {
        len(digits) for _, digits in result
    } == {256}
    by_text = {((text or "").strip(), digits) for text, digits in result}
    assert len(by_text) == len(dict(by_text)) == len({digits for _, digits in result})
    assert with_fingerprint(make_documents(spark, [])).collect() == []


def chained_xxh64(format_codes: str, *values) -> int:
    """Compute Spark's ``xxhash64`` of numbers, unsigned. Each value's hash seeds the next."""
    packed = (
        struct.pack(f"<{code}", value)
        for code, value in zip(format_codes, values, strict=False)
    )
    return reduce(lambda seed, data: xxhash.xxh64_intdigest(data, seed), packed, 42)


def chained_murmur3(*values: int) -> int:
    """Compute Spark's ``hash`` (Murmur3) of 32-bit integers, unsigned."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value % 2**32 >> 32 - bits) % 2**32

    state = 42
    for value in values:
        mixed = rotate_left(value * 0xCC9E2D51, 15) * 0x1B873593
        state = (rotate_left(state ^ mixed, 13) * 5 + 0xE6546B64) % 2**32 ^ 4
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor % 2**32
    return state


def reference_bins(text: str) -> list[int]:
    """Return the stored 4-bit value of each of the 256 bins."""
    word_hashes = [xxhash.xxh64_intdigest(word, 42) for word in lower_words(text)]
    starts = range(max(len(word_hashes) - 4, 1))
    shingle_hashes = [
        chained_xxh64("QQQQQ", *word_hashes[i : i + 5]) >> 1 for i in starts
    ]
    min_by_bin = {value >> 55: value for value in sorted(shingle_hashes, reverse=True)}

    def densify(empty_bin: int) -> int:
        probes = [chained_murmur3(empty_bin, attempt) % 256 for attempt in range(12)]
        probes += sorted(
            min_by_bin,
            key=lambda filled_bin: chained_xxh64("ii", empty_bin, filled_bin) ^ 2**63,
        )
        return chained_xxh64(
            "iQ", empty_bin, next(min_by_bin[i] for i in probes if i in min_by_bin)
        )

    return [(min_by_bin[i] if i in min_by_bin else densify(i)) % 16 for i in range(256)]


def test_bins_hold_min_hash_or_are_densified_from_first_nonempty_probe(spark):
    texts = [
        "",
        "one",
        *(generate_prose(num_words, num_words) for num_words in (5, 6, 30, 300, 3000)),
    ]
    docs_df = with_fingerprint(
        make_documents(spark, [(None, text, None) for text in texts])
    )
    for text, digits in rows(docs_df.select("text", as_hex(col("fingerprint")))):
        assert [int(digit, 16) for digit in digits] == reference_bins(text)


def test_each_edge_case_row_has_one_successor_and_one_predecessor(spark):
    paired_df = pair_with_next(make_documents(spark, edge_case_rows()))
    actual = rows(
        paired_df.select("doc_id", "text", col("next.text").alias("following"))
    )
    text_counts = Counter(text or "" for _, text, _ in edge_case_rows())
    assert (
        Counter(row[1] for row in actual)
        == Counter(row[2] for row in actual)
        == text_counts
    )
    assert (3, "one", "Two  words ") in actual
    compared_df = compare_revisions(paired_df.withColumn("edited", col("next.text")))
    assert all(row.near_edited == row.near_next for row in compared_df.collect())
