"""Column expressions for document text. They all run inside the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def shingles(items: Column, length: int, hash_func: Callable[..., Column]) -> Column:
    """Apply ``hash_func`` to each sliding window of ``length`` items, in order.

    A shorter array produces one window padded with nulls, which ``concat_ws`` and hashes skip.
    """

    def hash_windows(array: Column) -> Column:
        starts = sequence(lit(0), greatest(size(array) - length, lit(0)))
        offsets = range(length)
        return transform(
            starts,
            lambda start: hash_func(
                *(get(array, start + offset) for offset in offsets)
            ),
        )

    return bind(items, hash_windows)


def document_key() -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def is_held_out(num_folds: int) -> Column:
    """Check whether a document is in the first of ``num_folds`` folds. Null ids always are."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))
