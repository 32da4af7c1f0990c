"""Term and document frequencies by language and source."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrel.llm.batches import buffers, lengths_to_offsets, iter_slices

GROUP_KEYS = ("lang", "source")

_SLICE_BYTES = 12 * 2**20


def count_terms(texts_df: DataFrame) -> DataFrame:
    """Aggregate non-null ``lang, source, text`` rows into ``lang, source, term, count, documents``.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Each task
    pre-aggregates its texts, so the shuffle carries partial counts instead of a row per occurrence.
    """
    schema = "lang string, source string, term string, count long, documents long"
    partial_counts_df = texts_df.select(*GROUP_KEYS, "text").mapInArrow(
        _count_batches, schema
    )
    sums = (F.sum(name).alias(name) for name in ("count", "documents"))
    return partial_counts_df.groupBy(*GROUP_KEYS, "term").agg(*sums)


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms, and the number of terms in each text."""
    data, offsets = buffers(texts)
    is_term_byte = ((data | 32) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(is_term_byte[1:], is_term_byte[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_term = is_term_byte[boundaries[:-1]]
    starts = boundaries[:-1][is_term]
    lengths = np.diff(boundaries)[is_term]
    term_bytes = data[is_term_byte]
    term_bytes |= (term_bytes < 0x80).view(np.uint8) * np.uint8(32)
    term_offsets = pa.py_buffer(lengths_to_offsets(lengths))
    terms = pa.LargeStringArray.from_buffers(
        len(starts), term_offsets, pa.py_buffer(term_bytes)
    )
    return terms, np.diff(np.searchsorted(starts, offsets))


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Sort so that each slice spans few groups, which minimizes the rows left after aggregation.
        sorted_batch = batch.sort_by([(name, "ascending") for name in GROUP_KEYS])
        yield from (
            _count_slice(sorted_batch[rows])
            for rows in iter_slices(sorted_batch["text"], _SLICE_BYTES)
        )


def _count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term and document counts for a batch sorted by ``GROUP_KEYS``."""
    terms, lengths = extract_terms(batch["text"])
    encoded = terms.dictionary_encode()
    occurrences = encoded.indices.to_numpy().astype(np.int64) << 32 | np.arange(
        len(batch)
    ).repeat(lengths)
    occurrences.sort()
    term_ids = occurrences >> 32
    rows = occurrences & 0xFFFFFFFF

    key_codes = (
        batch[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEYS
    )
    group_ids = np.cumsum(np.logical_or(*map(_change_mask, key_codes)))
    starts = np.flatnonzero(_change_mask(term_ids) | _change_mask(group_ids[rows]))
    return pa.record_batch(
        {
            **{name: batch[name].take(rows[starts]) for name in GROUP_KEYS},
            "term": encoded.dictionary.take(term_ids[starts]).cast(batch["text"].type),
            "count": np.diff(starts, append=len(occurrences)),
            "documents": np.add.reduceat(
                _change_mask(occurrences), starts, dtype=np.int64
            ),
        }
    )


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Flag each value that differs from the previous one. Values must be non-negative."""
    return np.diff(values, prepend=-1) != 0
