"""Tests comparing the BPE transducer and decoder with the ``tokenizers`` library."""

import json
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from payrel.llm import bpe
from payrel.llm.batches import encode_by_piece, get_or_compute
from payrel.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from payrel.llm.vocabulary import read_tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import rows


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def both(request):
    path = resolve_tokenizer_path(request.param)
    return bpe.load(path), Tokenizer.from_file(path)


def test_encode_and_decode_match_reference_on_random_text(both):
    vocabulary, tokenizer = both
    rng = Random(0)
    parts = [*"".join(filter(None, EDGE_CASE_TEXTS)), "<|endoftext|>", "'re", "aaaaaaa"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a" * 3001,
        generate_prose(2000).replace(" ", "").replace(".", ""),
        "!?" * 900,
        "日本" * 700,
    ]
    ids = encode_by_piece(pa.array(texts), {}, bpe.PieceEncoder(vocabulary).ids)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    decoded = bpe.TextDecoder(vocabulary, "library").texts(ids).to_pylist()
    assert decoded == [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_transducer_streams_long_word_with_bounded_buffer(both):
    vocabulary, tokenizer = both
    word = "".join(
        Random(1).choices(["the", "re", "a", "ing", "ss", "inter", "o"], k=2000)
    )
    transducer = bpe.MergeTransducer(vocabulary)
    emitted = []
    for char in word:
        emitted += transducer.feed(char)
        assert len(transducer.pending) <= transducer.window < len(word) / 5
    assert (
        emitted + transducer.end_word()
        == tokenizer.encode(word, add_special_tokens=False).ids
    )


def test_lookahead_accounts_for_chained_merges():
    # With merge order de, cd, bc, ab, the last character determines how the first is merged.
    merges = [(3, 4, 5), (2, 3, 6), (1, 2, 7), (0, 1, 8)]
    assert bpe.compute_lengths_and_lookahead(merges, 9)[1] == 5
    assert bpe.compute_lengths_and_lookahead(merges[::-1], 9)[1] == 2
    with pytest.raises(ValueError, match="before any merge uses it"):
        bpe.compute_lengths_and_lookahead([(5, 0, 6), (3, 4, 5)], 9)


def test_decoder_buffers_incomplete_utf8_sequences(both):
    vocabulary, tokenizer = both
    decoder = bpe.TextDecoder(vocabulary)
    text = "a 𝔘 鬱 b"
    ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids)
    chunks = [decoder.feed(ids[i : i + 1]) for i in range(len(ids))]
    assert "" in chunks and "".join(chunks) + decoder.finish() == text
    truncated_ids = ids[: chunks.index("") + 1]
    assert (decoder.feed(truncated_ids) + decoder.finish()).endswith("�")


def test_encodes_and_decodes_edge_case_rows(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    encoded_df = bpe.encode_documents(
        make_documents(spark, edge_case_rows()), path, "library"
    )
    expected = Counter()
    for doc_id, text, _ in edge_case_rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)
        ] += 1
    assert (
        Counter((doc_id, tuple(ids), text) for doc_id, ids, text in rows(encoded_df))
        == expected
    )
    decoded = dict(rows(bpe.decode_documents(encoded_df, path)))
    assert (decoded[0], decoded[4]) == ("", "two words")
    assert bpe.encode_documents(make_documents(spark, []), path).collect() == []


def test_rejects_tokenizer_that_does_not_split_on_whitespace(tmp_path):
    spec = json.loads(read_tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER)))
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="run on into white space"):
        bpe.load(str(tmp_path / "whole.json"))


@pytest.mark.parametrize(("memo_bytes", "computed"), [(10**6, "abcd"), (0, "abcdcbd")])
def test_cache_avoids_recomputation_without_changing_results(
    monkeypatch, memo_bytes, computed
):
    monkeypatch.setattr("payrel.llm.batches.MEMO_BYTES", memo_bytes)
    cache, cache_misses = {}, []

    def to_upper(keys: pa.Array) -> pa.Array:
        cache_misses.extend(keys.to_pylist())
        return pc.utf8_upper(keys)

    for keys in ("abc", "dcb", "", "d"):
        assert get_or_compute(
            cache, pa.array(list(keys), pa.string()), to_upper
        ).to_pylist() == [*keys.upper()]
    assert "".join(cache_misses) == computed


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # The trailing 0xFF byte is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'6120FF' AS STRING) AS text")
    encoded_df = bpe.encode_documents(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), "text"
    )
    assert encoded_df.first().decoded == "a \ufffd"
