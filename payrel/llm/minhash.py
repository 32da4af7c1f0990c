"""One-permutation b-bit MinHash fingerprints. Uses only DataFrame functions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash. An empty bin is filled from the first non-empty bin in its own random probe sequence
(Shrivastava's optimal densification). Only the low bits of each bin are stored, and the Jaccard
similarity estimate corrects for random collisions (Li and König).

A fingerprint is a per-row expression, so computing it requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from payrel.llm.texts import bind, shingles, text_or_empty, words

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters. Fingerprints are comparable only if built with the same config."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be a power of two up to 32")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two, and fill at least 64 bits")

    def fingerprint(self, text: Column) -> Column:
        """Return the MinHash of a text's lowercased word shingles, packed into an array of longs."""
        word_hashes = transform(words(lower(text)), lambda word: xxhash64(word))
        shingle_hashes = shingles(
            word_hashes,
            self.shingle_words,
            lambda *shingle: shiftrightunsigned(xxhash64(*shingle), 1),
        )

        def densify_and_pack(min_hashes: Column) -> Column:
            return bind(
                self._by_bin(min_hashes), lambda bins: self._packed(bins, min_hashes)
            )

        return bind(
            bind(sort_array(shingle_hashes), self._first_of_each_bin), densify_and_pack
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, between 0 and 1, from two fingerprints."""
        low_bit_mask = (
            sum(1 << offset for offset in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left_packed: Column, right_packed: Column) -> Column:
            diff_bits = left_packed.bitwiseXOR(right_packed)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << step)
                )
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        expected_if_disjoint = self.bins * (1 - 0.5**self.bits)
        return greatest(1 - mismatches / expected_if_disjoint, lit(0.0))

    def _bin_of(self, value: Column) -> Column:
        return shiftright(value, 64 - self.bins.bit_length()).cast("int")

    def _bins_skipped(
        self, sorted_hashes: Column, value: Column, index: Column
    ) -> Column:
        """Count the empty bins between a hash and its predecessor, or -1 if they share a bin."""
        return (
            self._bin_of(value)
            - coalesce(self._bin_of(get(sorted_hashes, index - 1)), lit(-1))
            - 1
        )

    def _first_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, index: self._bins_skipped(sorted_hashes, value, index) >= 0,
        )

    def _by_bin(self, min_hashes: Column) -> Column:
        """Return the minimum hashes indexed by bin, with nulls for the empty bins between them."""

        def pad_with_nulls(value: Column, index: Column) -> Column:
            padding = array_repeat(
                lit(None).cast("long"), self._bins_skipped(min_hashes, value, index)
            )
            return concat(padding, array(value))

        return flatten(transform(min_hashes, pad_with_nulls))

    def _borrowed(self, bins: Column, min_hashes: Column, empty_bin: Column) -> Column:
        """Derive an empty bin's value from the first non-empty bin in its probe sequence.

        After the direct probes, the sequence visits all bins in hash order. Its first hit is found
        by scanning the non-empty bins, which are likely few if all direct probes missed.
        """
        probes = (
            get(bins, pmod(F.hash(empty_bin, lit(attempt)), lit(self.bins)))
            for attempt in range(_DIRECT_PROBES)
        )
        fallback_candidates = transform(
            min_hashes,
            lambda value: array(xxhash64(empty_bin, self._bin_of(value)), value),
        )
        # Rehash with the bin index so bins filled from one value do not have correlated collisions.
        return xxhash64(empty_bin, coalesce(*probes, array_min(fallback_candidates)[1]))

    def _packed(self, bins: Column, min_hashes: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bin(acc: Column, index: Column) -> Column:
            value = coalesce(get(bins, index), self._borrowed(bins, min_hashes, index))
            return shiftleft(acc, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def pack_long(start: Column) -> Column:
            return aggregate(
                sequence(start, start + bins_per_long - 1),
                lit(0).cast("long"),
                append_bin,
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)), pack_long
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_chunks = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(hex_chunks, ""))


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    config: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Add the fingerprint of each full text as ``output_col``, replacing that column if it exists.

    A text shorter than the shingle size is treated as one shingle. Null, empty and blank texts have
    the same fingerprint. All rows are kept, including duplicates, and empty input returns no rows.
    """
    return docs.withColumn(output_col, config.fingerprint(text_or_empty(text_col)))
