"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Later bytes in a word can change earlier tokens, but only through a chain of merges of increasing
rank. The longest such chain in the merge list determines the *lookahead*. Tokens further back than
the lookahead are stable and can be emitted, so a word of any length needs constant memory.

The ``tokenizers`` library is used only for normalisation and pre-tokenization. Each task encodes
each distinct word once and assembles the token ids with Arrow; no shuffle is needed.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from payrel.llm.batches import (
    buffers,
    encode_by_piece,
    to_list_array,
    iter_slices,
    to_python_strings,
    create_worker_cache,
)
from payrel.llm.texts import text_or_empty
from payrel.llm.vocabulary import read_tokenizer

_DECODE_BATCH_SIZE = 2**16
_SLICE_BYTES = 2**20


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: str | None = None
) -> DataFrame:
    """Tokenize each document into ``doc_id, ids``, matching the library's ids for the full text.

    If ``decode`` is a ``TextDecoder`` style, the ids are also decoded into a ``decoded`` column.
    Special tokens in the text map to their ids, but none are added. Null and empty texts produce
    no ids. Duplicate rows are kept, empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(load(tokenizer_path))
    cache = create_worker_cache(spark)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = texts.schema[:1].add("ids", ArrayType(IntegerType()))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary.value)
        decoder = decode and TextDecoder(vocabulary.value, decode)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ids = encode_by_piece(
                    batch["text"][row_slice], cache.value, encoder.ids
                )
                decoded = {"decoded": decoder.texts(ids)} if decoder else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids, **decoded}
                )
                # The system pool also retains memory freed by NumPy and by the worker's earlier jobs.
                for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                    pool.release_unused()

    return texts.mapInArrow(
        encode_batches, schema.add("decoded", StringType()) if decode else schema
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, style: str = "text"
) -> DataFrame:
    """Decode ``doc_id, ids`` into ``doc_id, decoded``. Null or empty ids give an empty string."""
    vocabulary = encoded_df.sparkSession.sparkContext.broadcast(load(tokenizer_path))
    ids_df = encoded_df.select("doc_id", "ids")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(vocabulary.value, style)
        for batch in batches:
            yield batch.set_column(1, "decoded", decoder.texts(batch["ids"]))

    return ids_df.mapInArrow(
        decode_batches, ids_df.schema[:1].add("decoded", StringType())
    )


def load(path: str) -> dict:
    """Load a tokenizer file's encoding and decoding data as a plain dict for broadcasting."""
    spec = json.loads(read_tokenizer(path))
    model = spec["model"]
    if model.get("continuing_subword_prefix") or model.get("ignore_merges"):
        raise ValueError(f"{path} does not build its tokens from merges alone")
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    lengths, lookahead = compute_lengths_and_lookahead(merges, max(ids.values()) + 1)
    splitter_spec = spec | {
        "model": model | {"vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return {
        "ids": ids,
        "specials": {token["content"]: token["id"] for token in spec["added_tokens"]},
        "suffix": suffix,
        "ranks": {(left, right): rank for rank, (left, right, _) in enumerate(merges)},
        "made_by": [merged for _, _, merged in merges],
        "lengths": lengths,
        "lookahead": lookahead,
        "splitter": json.dumps(splitter_spec),
        "has_decoder": spec["decoder"] is not None,
    }


def compute_lengths_and_lookahead(
    merges: Sequence[tuple[int, int, int]], vocab_size: int
) -> tuple[list[int], int]:
    """Return the length of each token and a sufficient lookahead, both in bytes.

    Consider applying the merges in order to two words with a common prefix. If their first
    differing token is ``t``, ``reach[t]`` bounds how far before the end of the prefix it can start.
    If a merge's right token is unstable, its left token and the merged token are unstable too.
    """
    lengths = [1] * vocab_size
    reach = [1] * vocab_size
    undefined = {merged for _, _, merged in merges}
    for left, right, merged in merges:
        if left in undefined or right in undefined or merged not in undefined:
            raise ValueError(
                "each token must be made once, and before any merge uses it"
            )
        undefined.remove(merged)
        lengths[merged] = lengths[left] + lengths[right]
        reach[left] = reach[merged] = max(reach[left], lengths[left] + reach[right])
    return lengths, max(reach)


class MergeTransducer:
    """Incrementally encodes a word's bytes, given in the vocabulary's alphabet, as token ids."""

    def __init__(self, vocabulary: dict):
        self._ids = vocabulary["ids"]
        self._suffix = vocabulary["suffix"]
        self._ranks = vocabulary["ranks"]
        self._made_by = vocabulary["made_by"]
        self._lengths = vocabulary["lengths"]
        self._lookahead = vocabulary["lookahead"]
        self.window = 4 * self._lookahead
        self.pending = ""

    def feed(self, symbols: str) -> list[int]:
        """Append symbols to the current word and return the tokens that have become stable."""
        stable_tokens: list[int] = []
        consumed = 0
        while len(symbols) - consumed > (capacity := self.window - len(self.pending)):
            self.pending += symbols[consumed : consumed + capacity]
            consumed += capacity
            stable_bytes = 0
            for token in self._merged([self._ids[symbol] for symbol in self.pending]):
                if stable_bytes + self._lengths[token] > self.window - self._lookahead:
                    break
                stable_tokens.append(token)
                stable_bytes += self._lengths[token]
            self.pending = self.pending[stable_bytes:]
        self.pending += symbols[consumed:]
        return stable_tokens

    def end_word(self) -> list[int]:
        """Flush the word's remaining tokens. Merges never cross a word boundary."""
        word, self.pending = self.pending, ""
        last = [self._ids[word[-1] + self._suffix]] if word else []
        return (
            self._merged([*map(self._ids.__getitem__, word[:-1]), *last])
            if word[1:]
            else last
        )

    def _merged(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-rank merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        merged_ids = self._made_by
        no_merge = len(self._made_by)
        ranks = [*map(get_rank, pairwise(tokens), repeat(no_merge)), no_merge]
        while (min_rank := min(ranks)) != no_merge:
            index = ranks.index(min_rank)
            del tokens[index], ranks[index]
            merged = tokens[index] = merged_ids[min_rank]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge)
            if index + 1 < len(tokens):
                ranks[index] = get_rank((merged, tokens[index + 1]), no_merge)
        return tokens


class PieceEncoder:
    """Splits text pieces into words and encodes them with a ``MergeTransducer``."""

    def __init__(self, vocabulary: dict):
        splitter = Tokenizer.from_str(vocabulary["splitter"])
        self._normalise = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._specials = vocabulary["specials"]
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._transducer = MergeTransducer(vocabulary)

    def ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        feed = self._transducer.feed
        end_word = self._transducer.end_word
        ids, offsets = [], [0]
        for piece in to_python_strings(pieces):
            for part in self._around_specials.split(piece):
                if part in self._specials:
                    ids.append(self._specials[part])
                    continue
                for word, _ in self._split(self._normalise(part)):
                    ids += feed(word)
                    ids += end_word()
            offsets.append(len(ids))
        return to_list_array(np.array(offsets), np.array(ids, np.int32))


class TextDecoder:
    """Incrementally decodes token ids into text.

    It buffers the bytes of an incomplete character, and a space that is emitted only if more tokens
    follow. The ``text`` style decodes the tokens' raw bytes, with a space after each end-of-word
    token and U+FFFD for invalid UTF-8. The ``library`` style matches the library's ``decode``. It
    differs only for tokenizers without a decoder, where it joins the token strings with spaces.
    """

    def __init__(self, vocabulary: dict, style: str = "text"):
        if style not in ("text", "library"):
            raise ValueError("the style is 'text' or 'library'")
        specials = vocabulary["specials"]
        suffix = vocabulary["suffix"]
        verbatim = style == "library" and not vocabulary["has_decoder"]
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary["ids"] | specials).items()
        }
        byte_table = _byte_alphabet()
        bytes_by_id, self._ends_word = [], []
        for token in (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ):
            ends_word = (
                verbatim
                or bool(suffix)
                and (token.endswith(suffix) or token in specials)
            )
            if verbatim or token in specials:
                token_bytes = token.encode()
            else:
                token_bytes = (
                    token.removesuffix(suffix).translate(byte_table).encode("latin-1")
                )
            bytes_by_id.append(token_bytes + b" " * ends_word)
            self._ends_word.append(ends_word)
        self._spellings = pa.array(bytes_by_id, pa.binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._space_due = False

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return the newly decoded text."""
        if not len(ids):
            return ""
        data = b" " * self._space_due + buffers(self._spellings.take(ids))[0].tobytes()
        self._space_due = self._ends_word[ids[-1]]
        return self._characters.decode(data[: len(data) - self._space_due])

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        self._space_due = False
        return self._characters.decode(b"", final=True)

    def texts(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into a string."""
        texts = []
        for row in id_lists:
            ids = row.values.drop_null().to_numpy() if row.is_valid else ()
            starts = range(0, len(ids), _DECODE_BATCH_SIZE)
            chunks = [
                self.feed(ids[start : start + _DECODE_BATCH_SIZE]) for start in starts
            ]
            texts.append("".join(chunks) + self.finish())
        return pa.array(texts, pa.string())


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level BPE's placeholder code points (from U+0100) back to non-printable bytes."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(unprintable, 0x100))
