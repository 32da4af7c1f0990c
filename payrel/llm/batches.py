"""Helpers for processing Arrow batches of text inside a task."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

SLICE_BYTES = 6 * 2**20
MEMO_BYTES = 48 * 2**20
PUNCTUATION = ".,;:!?"

# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their zero-based boundary offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array | pa.ChunkedArray) -> list:
    """Convert the values to Python objects, ten times as fast as ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values between consecutive offsets, returning 0 for empty segments."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def spans(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group whole items into slices, each smaller than ``target_size`` excluding its last item."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(offsets) - 1]))


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` per slice, to bound memory usage.

    Unused Arrow memory is released afterwards, or the worker would retain it through later jobs.
    """
    yield from spans(buffers(texts)[1], target_bytes)
    pa.default_memory_pool().release_unused()


def word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets at which a word is guaranteed to end.

    A word ends between a non-whitespace character and ASCII whitespace, and between an ASCII letter
    and ``PUNCTUATION``. Without the second rule, a word would be re-encoded for each distinct
    punctuation mark that follows it.
    """
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    is_end = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_end[1:-1])
    multibyte_ends = np.flatnonzero(is_end[1:] & (data >= 0x80)) + 1
    suffixes = data[multibyte_ends - 2].astype(np.int32) << 8 | data[multibyte_ends - 1]
    is_end[multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    before_punct = np.flatnonzero(
        reduce(or_, (data[1:] == byte for byte in PUNCTUATION.encode()))
    )
    is_end[before_punct + 1] = (data[before_punct] | 32) - np.uint8(ord("a")) < 26
    return is_end


def pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded pieces, also returning each text's offset in pieces.

    Splits occur at the ``word_end_mask`` boundaries, which no token crosses. Whitespace is attached
    to the following word, so concatenating the pieces reproduces the text.
    """
    data, offsets = buffers(texts)
    is_boundary = word_end_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces.dictionary_encode(), np.searchsorted(boundaries, offsets)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts and the offsets of each text's words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Create a cache for ``get_or_compute``. Each Python worker keeps its own copy across tasks."""
    return spark.sparkContext.broadcast({})


def get_or_compute(
    cache: dict, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the value for each key, computing all cache misses in a single call.

    A full cache accepts no new entries, since the frequent words are already cached by then.
    """
    cached_keys, cached_values = cache.get("entries") or (keys[:0], compute(keys[:0]))
    key_indices = pc.index_in(cached_keys, keys)
    hits = key_indices.drop_null().to_numpy()
    value_indices = np.full(len(keys), -1)
    value_indices[hits] = np.arange(len(hits))
    (misses,) = (value_indices < 0).nonzero()
    value_indices[misses] = len(hits) + np.arange(len(misses))
    new_keys = keys.take(misses)
    new_values = compute(new_keys)
    entry_chunks = [cached_keys, new_keys], [cached_values, new_values]
    if sum(chunk.nbytes for chunks in entry_chunks for chunk in chunks) <= MEMO_BYTES:
        cache["entries"] = tuple(map(pa.concat_arrays, entry_chunks))
    return pa.concat_arrays(
        [cached_values.filter(key_indices.is_valid()), new_values]
    ).take(value_indices)


def encode_by_piece(
    texts: pa.Array, cache: dict, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return each text's token ids, calling ``encode`` only on distinct uncached pieces."""
    pieces, offsets = pretokenize(texts)
    token_ids = get_or_compute(cache, pieces.dictionary, encode).take(pieces.indices)
    return to_list_array(token_ids.offsets.to_numpy()[offsets], token_ids.values)
