"""Count the distinct pages on which each text block appears, using a token suffix array.

Pages are concatenated into one stream of words and block-end markers. Suffixes that start with the
same token n-gram (*run*) are adjacent in its suffix array. Only suffixes at *anchors* are kept: the
first and last n-gram of each block, and the minimum-hash n-gram of each sliding window (winnowing).
Anchors depend only on the text and their n-grams cover it, so an exact duplicate block of any
length is always detected, as is every repeated substring of 15 words or more.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from payrel.llm.batches import lengths_to_offsets, concat_ranges, to_python_strings

RUN_TOKENS = 8

_BLOCK_END = 0
_COUNT_BITS = 36


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` symbols, using prefix doubling.

    Returns the sort order and a mask of suffixes whose prefix differs from their predecessor's.
    Sorting deeper is unnecessary, since any longer repeat is covered by repeats of that length.
    """
    ranks = symbols.astype(np.int64) + 1
    sorted_depth = 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] += ranks[step:]
        order = np.argsort(keys)
        is_new_prefix = np.diff(keys[order], prepend=0) != 0
        sorted_depth += step
        if sorted_depth == depth:
            return order, is_new_prefix
        ranks[order] = np.cumsum(is_new_prefix)


class RunCounts:
    """Digests of the distinct anchor n-grams (``runs``) and the page count of each (``pages``)."""

    def __init__(self, pages: Sequence[Sequence[str]]):
        blocks_by_page = pa.array(pages, pa.list_(pa.string()))
        words_by_block = pc.split_pattern(blocks_by_page.values, " ")
        words = words_by_block.values.dictionary_encode()
        self.block_words = words_by_block.value_lengths().to_numpy()

        # Pad short blocks with block-end markers so that each forms one full n-gram.
        self._starts = lengths_to_offsets(np.maximum(self.block_words, RUN_TOKENS))
        self._word_places = concat_ranges(self._starts[:-1], self.block_words)
        symbols = np.full(self._starts[-1] + RUN_TOKENS, _BLOCK_END)
        symbols[self._word_places] = words.indices.to_numpy() + 1
        digests = _run_digests(symbols, words.dictionary)

        order, is_new_prefix = suffix_array(symbols, RUN_TOKENS)
        is_anchor = self._is_anchor(digests)[order]
        self._anchors = order[is_anchor]
        is_new_ngram = np.diff(np.cumsum(is_new_prefix)[is_anchor], prepend=0) != 0
        self._run_of_anchor = np.cumsum(is_new_ngram) - 1
        self.runs = digests[self._anchors[is_new_ngram]]

        page_idx = (
            pc.list_parent_indices(blocks_by_page)
            .to_numpy()
            .repeat(np.diff(self._starts))
        )
        ngram_page_keys = np.sort(self._run_of_anchor << 32 | page_idx[self._anchors])
        self.pages = np.bincount(
            ngram_page_keys[np.diff(ngram_page_keys, prepend=-1) != 0] >> 32
        )

    def block_pages(self, pages: np.ndarray) -> np.ndarray:
        """Return the lower median page count of each block's words, given per-n-gram counts."""
        token_page_counts = np.ones(self._starts[-1], np.int64)
        anchor_page_counts = pages[self._run_of_anchor]
        for offset in range(RUN_TOKENS):
            token_page_counts[self._anchors + offset] = np.maximum(
                token_page_counts[self._anchors + offset], anchor_page_counts
            )
        word_counts = self.block_words
        block_keys = np.repeat(np.arange(len(word_counts)) << _COUNT_BITS, word_counts)
        sorted_keys = np.sort(block_keys | token_page_counts[self._word_places])
        return (
            sorted_keys[lengths_to_offsets(word_counts)[:-1] + (word_counts - 1) // 2]
            & 2**_COUNT_BITS - 1
        )

    def _is_anchor(self, digests: np.ndarray) -> np.ndarray:
        first_ngrams = self._starts[:-1]
        last_ngrams = self._starts[1:] - RUN_TOKENS
        window_starts = concat_ranges(
            first_ngrams, np.maximum(last_ngrams - first_ngrams + 2 - RUN_TOKENS, 0)
        )
        min_hash_offsets = sliding_window_view(
            (digests >> 32).astype(np.int32), RUN_TOKENS
        ).argmin(axis=1)
        is_anchor = np.zeros(len(digests), bool)
        is_anchor[
            np.concatenate(
                [
                    first_ngrams,
                    last_ngrams,
                    window_starts + min_hash_offsets[window_starts],
                ]
            )
        ] = True
        return is_anchor


def _run_digests(symbols: np.ndarray, words: pa.Array) -> np.ndarray:
    """Hash the n-gram at each position by content, so digests are comparable across streams."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, ["", *to_python_strings(words)]), np.uint64
    )
    hashes = hashes.view(np.int64)[symbols]
    digests = hashes.copy()
    for offset in range(1, RUN_TOKENS):
        digests *= 0x2545F4914F6CDD1D
        digests[:-offset] += hashes[offset:]
    return digests
