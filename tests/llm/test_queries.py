"""Test the built-in corpus queries against pure-Python references on a small synthetic corpus."""

import struct
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
import xxhash
from tokenizers import Tokenizer

from payrel.llm import queries
from payrel.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_words,
    generate_prose,
)
from tests.support import rows

TEXTS = dict(
    enumerate(
        [*EDGE_CASE_TEXTS, *(generate_prose(30, i % 20) for i in range(24))], start=-3
    )
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Provide a function that runs a query and returns selected columns keyed by ``doc_id``."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    records = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in TEXTS.items()]
    make_documents(spark, records).write.parquet(f"{corpus_dir}/documents.parquet")

    def run_query(query, *columns):
        result = rows(query(spark, str(corpus_dir)).select("doc_id", *columns))
        assert len(result) == len(TEXTS)
        return {doc_id: tuple(values) for doc_id, *values in result}

    return run_query


def map_texts(func):
    return {doc_id: func(text or "") for doc_id, text in TEXTS.items()}


def test_curriculum_mix_splits_word_budget_in_1_2_3_ratio(run):
    actual = run(queries.curriculum_mix, "size", "target", "taken")
    sizes = map_texts(lambda text: len(lower_words(text)))
    for source in range(3):
        source_doc_ids = [doc_id for doc_id in TEXTS if doc_id % 3 == source]
        target = sum(sizes.values()) * (source + 1) / 6
        assert [actual[doc_id][:2] for doc_id in source_doc_ids] == [
            (sizes[doc_id], pytest.approx(target)) for doc_id in source_doc_ids
        ]
        assert sum(actual[doc_id][2] for doc_id in source_doc_ids) == pytest.approx(
            target, abs=30
        )


def test_token_files_list_offset_length_and_checksum_per_document(run):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    ids_by_doc = map_texts(
        lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    )
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert run(queries.coded_token_files, "start", "n_tokens", "ids_crc32") == {
        doc_id: (
            next(offsets),
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc_id, ids in ids_by_doc.items()
    }


def test_shards_are_balanced_and_include_sizes_and_checksums(run):
    actual = run(queries.ring_shards, "size", "text_crc32", "law", "shard", "slot")
    encoded_texts = map_texts(str.encode).items()
    expected = {
        doc_id: (len(data) + 1, zlib.crc32(data), "rows")
        for doc_id, data in encoded_texts
    }
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == expected
    assert sorted(row[3:] for row in actual.values()) == [
        divmod(i, 4) for i in range(32)
    ]


def test_bpe_round_trip_digests_match_reference_tokenizer(run):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(payload.encode()).hexdigest() for payload in payloads)

    actual = run(queries.bpe_round_trip, "n_tokens", "ids_sha256", "decoded_sha256")
    assert actual == map_texts(compute_digests)


def test_language_model_holds_out_ten_percent_of_ids(run):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in TEXTS}
    token_counts = map_texts(lambda text: len(lower_words(text)) + 1)
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if not held_out[doc_id]
    )
    actual = run(queries.language_model_scores, "held_out", "n_tokens", "train_tokens")
    assert actual == {
        doc_id: (held_out[doc_id], token_counts[doc_id], train_tokens)
        for doc_id in TEXTS
    }
    assert any(held_out.values())


def test_simhash_fingerprints_are_sixteen_hexadecimal_digits(run):
    def compute_fingerprint(text):
        words = lower_words(text)
        shingles = [
            " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
        bit_counts = Counter(
            bit for value in hashes for bit in range(64) if value >> bit & 1
        )
        return (
            f"{sum(1 << bit for bit in bit_counts if 2 * bit_counts[bit] > len(shingles)):016x}",
        )

    assert run(queries.simhash_groups, "fingerprint") == map_texts(compute_fingerprint)
