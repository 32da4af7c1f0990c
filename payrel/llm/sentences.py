"""Split texts into sentences of normalized words, reversing the most common obfuscations."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payrel.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_python_strings,
    segment_sums,
)
from payrel.llm.string_kernel import stretches_of

# Longer sentences are split into parts of at most this many words or word chunks.
MAX_SENTENCE_WORDS = 12
MAX_SENTENCE_CHUNKS = 48


class Sentences(NamedTuple):
    """A flat array of words, with word offsets per sentence and sentence offsets per text."""

    words: pa.DictionaryArray
    starts: np.ndarray
    text_starts: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at sentence and line ends, and normalize words to lowercase letters and digits.

    Words are deduplicated within each sentence, so that repetition carries no extra weight.
    """
    return deduplicate_words(split_sentences_with_duplicates(texts))


def split_sentences_with_duplicates(texts: pa.Array) -> Sentences:
    """Split texts like ``split_sentences``, but keep duplicate words."""
    tokens_by_text = pc.utf8_split_whitespace(
        pc.replace_substring(texts.cast(pa.string()), "\n", " . ")
    )
    tokens = tokens_by_text.values.dictionary_encode()
    offsets = tokens_by_text.offsets.to_numpy()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
    )
    words, positions = _merge_spaced_letters(
        normalized.dictionary_encode().take(tokens.indices), offsets
    )

    is_start = np.append(
        True, pc.match_substring_regex(tokens.dictionary, "[.!?]$").take(tokens.indices)
    )
    is_start[offsets] = True
    starts = _split_long_sentences(
        np.unique(np.searchsorted(positions, np.flatnonzero(is_start))),
        MAX_SENTENCE_WORDS,
    )
    text_starts = np.searchsorted(starts, np.searchsorted(positions, offsets))
    return Sentences(
        words.take(positions), np.append(starts, len(positions)), text_starts
    )


def deduplicate_words(sentences: Sentences) -> Sentences:
    """Keep only the first occurrence of each word within a sentence."""
    words, starts, text_starts = sentences
    keys = (starts[:-1] << 32).repeat(np.diff(starts)) | words.indices.to_numpy()
    is_first = np.ones(len(keys), bool)
    for lag in range(1, MAX_SENTENCE_WORDS):
        is_first[lag:] &= keys[lag:] != keys[:-lag]
    lengths = segment_sums(is_first, starts, np.int64)
    return Sentences(words.filter(is_first), lengths_to_offsets(lengths), text_starts)


def chunk_words(sentences: Sentences) -> Sentences:
    """Split words into the same chunks the kernel uses, and bound each sentence's size in bytes."""
    chunks_by_word = pa.array(
        map(stretches_of, to_python_strings(sentences.words.dictionary)),
        pa.list_(pa.string()),
    )
    chunked = chunks_by_word.take(sentences.words.indices)
    bounds = chunked.offsets.to_numpy()[sentences.starts].astype(np.int64)
    starts = _split_long_sentences(bounds, MAX_SENTENCE_CHUNKS)
    text_starts = np.searchsorted(starts, bounds[sentences.text_starts])
    chunks = chunked.values.dictionary_encode()
    return Sentences(chunks, np.append(starts, bounds[-1]), text_starts)


def joins(
    sentences: Sentences, is_fragment: np.ndarray, max_letters: int
) -> Iterator[tuple[np.ndarray, int, pa.DictionaryArray]]:
    """Yield every concatenation of adjacent word fragments in a text, up to ``max_letters`` long.

    ``is_fragment`` has one entry per distinct word. For runs of two fragments, then three and so
    on, this yields the start positions, the number of fragments per run, and the joined words.
    """
    vocab = sentences.words.dictionary
    word_ids = sentences.words.indices.to_numpy()
    lengths = pc.utf8_length(vocab).to_numpy()
    fragment_mask = is_fragment[word_ids]
    is_continuation = np.append(fragment_mask, False)
    is_continuation[sentences.starts[sentences.text_starts]] = False
    starts = np.flatnonzero(fragment_mask)
    joined, joined_ids = vocab, word_ids[starts]
    for count in range(1, max_letters):
        can_extend = is_continuation[starts + count]
        starts = starts[can_extend]
        joined_ids = joined_ids[can_extend]
        next_ids = word_ids[starts + count]
        fits = (
            pc.utf8_length(joined).to_numpy()[joined_ids] + lengths[next_ids]
            <= max_letters
        )
        if not fits.any():
            return
        pairs = pa.array(
            joined_ids[fits].astype(np.int64) << 32 | next_ids[fits]
        ).dictionary_encode()
        prefix_ids, suffix_ids = np.divmod(pairs.dictionary.to_numpy(), 2**32)
        joined = pc.binary_join_element_wise(
            joined.take(prefix_ids), vocab.take(suffix_ids), ""
        )
        starts = starts[fits]
        joined_ids = pairs.indices.to_numpy()
        yield starts, count + 1, pa.DictionaryArray.from_arrays(joined_ids, joined)


def _split_long_sentences(bounds: np.ndarray, max_words: int) -> np.ndarray:
    """Split the ranges between ``bounds`` into at most ``max_words`` each and return the starts."""
    num_parts = -(-np.diff(bounds) // max_words)
    return bounds[:-1].repeat(num_parts) + max_words * concat_ranges(
        np.zeros_like(num_parts), num_parts
    )


def _merge_spaced_letters(
    words: pa.DictionaryArray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge each run of three or more single letters into one word.

    Returns the words, with each merged word at the start of its run, and the non-empty positions.
    """
    vocab = words.dictionary
    word_ids = words.indices.to_numpy().copy()
    lengths = pc.utf8_length(vocab).to_numpy().take(word_ids)
    joins_next = np.append((lengths[:-1] == 1) & (lengths[1:] == 1), False)
    joins_next[offsets[1:] - 1] = False
    runs = np.flatnonzero(np.diff(joins_next, prepend=False)).reshape(-1, 2)
    starts, ends = runs[runs[:, 1] - runs[:, 0] >= 2].T
    run_positions = concat_ranges(starts, ends - starts + 1)
    run_offsets = lengths_to_offsets(ends - starts + 1)
    merged = pc.binary_join(
        to_list_array(run_offsets, vocab.take(word_ids[run_positions])), ""
    )
    lengths[run_positions] = 0
    lengths[starts], word_ids[starts] = 1, len(vocab) + np.arange(len(starts))
    extended_vocab = pa.concat_arrays([vocab, merged])
    return pa.DictionaryArray.from_arrays(word_ids, extended_vocab), np.flatnonzero(
        lengths > 0
    )
