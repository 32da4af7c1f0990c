"""Test lossless round trips through the range coder and token files."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from payrel.llm.queries import BYTE_TOKENIZER
from payrel.llm.range_coder import (
    BLOCK_IDS,
    MAX_VOCABULARY,
    decode_blocks,
    encode_blocks,
)
from payrel.llm.token_files import read_token_files, write_token_files
from payrel.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import make_documents, edge_case_rows, generate_prose
from tests.support import settings

VOCAB_SIZE = 50_257
_RNG = np.random.default_rng(0)
# Synthetic token id streams, each with an upper bound on encoded bits per id.
STREAMS = {
    "constant": (np.full(BLOCK_IDS + 65, 7), 0.3),
    "order 1": (np.tile(_RNG.choice(VOCAB_SIZE, 50, replace=False), 160), 0.8),
    "order 2": (np.tile([[9, 100 + i] for i in range(25)], (160, 1)).ravel(), 0.8),
    "order 0": (
        _RNG.choice(VOCAB_SIZE, 32)[_RNG.integers(32, size=2 * BLOCK_IDS)],
        5.6,
    ),
    "noise": (_RNG.integers(VOCAB_SIZE, size=BLOCK_IDS + 1), 16.3),
}


@pytest.mark.parametrize("name", STREAMS)
def test_encoding_uses_each_context_order_and_is_lossless(name):
    ids, max_bits_per_id = STREAMS[name]
    blocks = encode_blocks(ids, VOCAB_SIZE)
    assert np.array_equal(decode_blocks(blocks, VOCAB_SIZE), ids)
    assert 8 * sum(map(len, blocks)) / len(ids) < max_bits_per_id


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 129, 700])
@pytest.mark.parametrize("vocabulary", [1, 3, MAX_VOCABULARY])
def test_round_trip_across_lengths_and_vocabulary_sizes(length, vocabulary):
    ids = (
        vocabulary
        - 1
        - np.random.default_rng(length).zipf(1.3, length) // 2 % vocabulary
    )
    assert np.array_equal(
        decode_blocks(encode_blocks(ids, vocabulary), vocabulary), ids
    )


def test_order_1_model_learns_multiple_successors_per_id():
    # Random walk over 64 ids with four successors each: 2 bits per id at order 1, 6 at order 0.
    ids = np.random.default_rng(1).integers(1, 5, 200_001).cumsum() % 64 * 700
    blocks = encode_blocks(ids, VOCAB_SIZE)
    assert np.array_equal(decode_blocks(blocks, VOCAB_SIZE), ids)
    assert 8 * sum(map(len, blocks)) / len(ids) < 2.6


def test_block_with_distribution_shift_round_trips_at_max_vocabulary():
    rng = np.random.default_rng(2)
    lanes = np.full((600, 512), MAX_VOCABULARY - 1)
    lanes[:, 200:300] = rng.integers(MAX_VOCABULARY, size=(600, 100))
    lanes[300:, :200:2] = rng.integers(MAX_VOCABULARY, size=(300, 100))
    ids = lanes.ravel()
    assert np.array_equal(
        decode_blocks(encode_blocks(ids, MAX_VOCABULARY), MAX_VOCABULARY), ids
    )


@pytest.mark.parametrize(("quiet_steps", "most_bits"), [(128, 6.5), (256, 5.5)])
def test_counts_keep_adapting_late_in_block(quiet_steps, most_bits):
    # Each lane switches from a constant id to a random walk, which costs 2 bits per id,
    # or 16 if the counts are never updated for it.
    random_walk = (
        np.random.default_rng(3).integers(1, 5, 400 * 512).cumsum() % 1000 * 50 + 1
    )
    lanes = random_walk.reshape(400, 512)
    lanes[:, :quiet_steps] = 0
    blocks = encode_blocks(lanes.ravel(), VOCAB_SIZE)
    assert np.array_equal(decode_blocks(blocks, VOCAB_SIZE), lanes.ravel())
    assert 8 * sum(map(len, blocks)) / lanes.size < most_bits


def test_blocks_are_encoded_independently():
    ids = STREAMS["order 0"][0]
    assert encode_blocks(ids, VOCAB_SIZE)[1:] == encode_blocks(
        ids[BLOCK_IDS:], VOCAB_SIZE
    )


def test_corruption_is_detected():
    (block,) = encode_blocks(STREAMS["order 0"][0][:200], VOCAB_SIZE)
    # Deliberately corrupt the block with single-bit flips and truncation.
    flipped = (
        block[:i] + bytes([block[i] ^ 16]) + block[i + 1 :] for i in (0, 5, 9, 70, 150)
    )
    for corrupted in [*flipped, block[:-1], block[:-30], block[:3]]:
        with pytest.raises(ValueError, match="damaged"):
            decode_blocks([corrupted], VOCAB_SIZE)


def test_token_files_return_reference_tokenizer_ids_in_order(spark, tmp_path):
    records = edge_case_rows() + [
        (300 - i, generate_prose(30, i), "a") for i in range(200)
    ]
    records.append(
        (301, "So... it's,'s a.b Z?! é. [.] `, @: 1,5 x;\n\ny.<|endoftext|>, z.", "a")
    )
    path = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    three_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, three_partition_conf):
        write_token_files(
            make_documents(spark, records), path, tokenizer_path, end_id=2
        )
    assert spark.read.parquet(f"{path}/packs").count() == 3
    stored = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text, _ in records
    )
    non_null_ids = sorted(doc_id for doc_id, _, _ in records if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None, None]
    start = 0
    for row in stored:
        checksum = zlib.crc32(np.array(row.ids, "<u4"))
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            start,
            len(row.ids),
            checksum,
        )
        start += row.n_tokens


def test_empty_input_writes_files_with_no_documents(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents(spark, []),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, path).collect() == []
