"""Joins that avoid shuffling a large table where possible and mitigate skew otherwise."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    lit,
    log,
    percentile_approx,
    signum,
    zeroifnull,
)

from payrel.functions.bitsets import bit_mask, word_index
from payrel.sources.folders import HadoopFileSystem
from payrel.workspace import checkpoint, shuffle_parallelism, stage_to_parquet

MAX_BROADCAST_BYTES = 10 * 2**20
MAX_BROADCAST_ENTRIES = 100_000
MAX_SAMPLE_ROWS = 100_000
# Minimum rows per split, and the approximate number of splits per shuffle partition.
MIN_SHARE_ROWS = 256
SHARES_PER_PARTITION = 8
_MAX_BROADCAST_FILES = 100


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is backed by input files that are small enough to broadcast."""
    files = [unquote(file) for file in rows.inputFiles()]
    if not 0 < len(files) <= _MAX_BROADCAST_FILES:
        return False
    return (
        sum(map(HadoopFileSystem(rows.sparkSession, files[0]).size, files))
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if small. Otherwise Spark shuffles it, splitting skewed partitions."""
    return broadcast(rows) if is_small(rows) else rows


def has_few_entries(rows: DataFrame) -> bool:
    """Return whether file size and entry count (rows plus array elements) both allow a broadcast.

    A pair of longs takes at most 16 bytes on disk, but about 100 in a broadcast hash table.
    """
    if not is_small(rows):
        return False
    array_columns = (name for name, dtype in rows.dtypes if dtype.startswith("array"))
    entries_per_row = sum(
        (zeroifnull(array_size(name)) for name in array_columns), lit(1)
    )
    return (rows.agg(F.sum(entries_per_row)).first()[0] or 0) <= MAX_BROADCAST_ENTRIES


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if it has few entries; otherwise hint a merge join to stop auto-broadcast."""
    return broadcast(rows) if has_few_entries(rows) else rows.hint("merge")


def shortlist(rows: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame so that its actual size decides the join strategy.

    It is rebalanced first, or every task of a large shuffle would write its own small file.
    """
    return stage_to_parquet(rows.hint("rebalance"))


def get_rows_per_split(rows: DataFrame) -> float:
    """Return the target row count of a split, which is a fraction of a shuffle partition."""
    num_splits = min(
        shuffle_parallelism(rows.sparkSession) * SHARES_PER_PARTITION,
        MAX_SAMPLE_ROWS // 2,
    )
    return max(rows.count() / num_splits, MIN_SHARE_ROWS)


def sample_for_skew(
    rows: DataFrame,
    columns: Sequence[str],
    rows_per_split: float,
    samples_per_split: int = 1,
) -> DataFrame:
    """Sample about ``samples_per_split`` rows per split, for at most ``MAX_SAMPLE_ROWS`` splits.

    A key sampled more than ``samples_per_split`` times is skewed enough to be worth splitting.
    """
    sample = rows.select(*columns).sample(samples_per_split / rows_per_split, seed=0)
    return sample.limit(MAX_SAMPLE_ROWS * samples_per_split)


@dataclass
class SaltedJoin:
    """Left joins from a large DataFrame, ``rows``, to tables of any size with unique ``keys``.

    If a table is too large to broadcast, each hot key's rows are spread over one salt per split,
    as estimated from a sample. Only the table rows for hot keys are replicated, once per salt.
    """

    rows: DataFrame
    keys: list[str]

    def attach(self, table: DataFrame, onto: DataFrame | None = None) -> DataFrame:
        """Left join ``table`` to ``rows``, or to ``onto`` (the same rows with extra columns)."""
        rows = self.rows if onto is None else onto
        if self._fits_broadcast(table):
            return rows.join(broadcast(table), self.keys, "left")
        replicated = self._repeated(table)
        return (
            self._salted(rows)
            .join(replicated, [*self.keys, "_salt"], "left")
            .drop("_salt")
        )

    def _fits_broadcast(self, table: DataFrame) -> bool:
        return is_small(table)

    def _repeated(self, table: DataFrame) -> DataFrame:
        return table.join(self._busy_keys, self.keys, "left").selectExpr(
            *table.columns, "explode(sequence(0, nvl(_salts, 1) - 1)) AS _salt"
        )

    def _salted(self, rows: DataFrame) -> DataFrame:
        # A null join key never matches, so it can take any salt.
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        hash_args = ", ".join(
            ["0", *(name for name, dtype in rows.dtypes if "<" not in dtype)]
        )
        salt = f"IF({has_null_key}, hash({hash_args}), spark_partition_id() % nvl(_salts, 1)) AS _salt"
        return rows.join(self._busy_keys, self.keys, "left").selectExpr(
            *rows.columns, salt
        )

    @cached_property
    def _busy_keys(self) -> DataFrame:
        sample = sample_for_skew(self.rows, self.keys, get_rows_per_split(self.rows))
        salt_counts = sample.groupBy(*self.keys).agg(count("*").alias("_salts"))
        return broadcast(checkpoint(salt_counts.where("_salts > 1")))


class RowCountSaltedJoin(SaltedJoin):
    """A ``SaltedJoin`` to narrow rows or arrays, which are far larger in memory than on disk.

    Only a table with few entries is broadcast, regardless of the session's broadcast threshold.
    """

    def _fits_broadcast(self, table: DataFrame) -> bool:
        return has_few_entries(table)

    def _repeated(self, table: DataFrame) -> DataFrame:
        return super()._repeated(table).hint("merge")


class IterativeSaltedJoin(SaltedJoin):
    """A ``SaltedJoin`` for iterative use. Its ``rows`` are shuffled and sorted at most once.

    The result is persisted on executor disks until ``close``; lost partitions are recomputed.
    """

    _laid_out: DataFrame | None = None

    def close(self) -> None:
        if self._laid_out is not None:
            self._laid_out.unpersist()

    def _salted(self, rows: DataFrame) -> DataFrame:
        if rows is not self.rows:
            return super()._salted(rows)
        if self._laid_out is None:
            keys = [*self.keys, "_salt"]
            partitioned = (
                super()
                ._salted(rows)
                .repartition(shuffle_parallelism(rows.sparkSession), *keys)
            )
            self._laid_out = partitioned.sortWithinPartitions(*keys).persist(
                StorageLevel.DISK_ONLY
            )
            # Spark only uses a cached table's partitioning and sort order once it is materialized.
            self._laid_out.count()
        return self._laid_out


def build_id_range_filter(messages: DataFrame) -> Column:
    """Build a range predicate covering every ``txn_id`` in ``messages``, for Parquet data skipping.

    Ids are bucketed by their distance from the median, on a log scale. This gives tight ranges
    around the run of new payments and a few wide ones around scattered corrections.
    """
    txn_id = col("txn_id")
    median = messages.agg(percentile_approx(txn_id, 0.5, 100)).first()[0] or 0
    offset = txn_id.cast("double") - median
    distance_bucket = signum(offset) * ceil(log(8.0, F.abs(offset) + 1))
    ranges = (
        messages.groupBy(distance_bucket).agg(F.min(txn_id), F.max(txn_id)).collect()
    )
    return reduce(
        or_, (txn_id.between(low, high) for _, low, high in ranges), lit(False)
    )


def semi_join_ids(
    rows: DataFrame, messages: DataFrame, key: str = "txn_id"
) -> DataFrame:
    """Return the rows whose ``key`` (the payment id by default) appears in ``messages``."""
    return _join_on_ids(rows, messages, key, "left_semi")


def anti_join_ids(
    rows: DataFrame, messages: DataFrame, key: str = "txn_id"
) -> DataFrame:
    """Return the rows whose ``key`` (the payment id by default) does not appear in ``messages``."""
    return _join_on_ids(rows, messages, key, "left_anti")


def _join_on_ids(rows: DataFrame, messages: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``key``, packing large id sets into 64-bit masks so they may still be broadcast."""
    if is_small(messages):
        return rows.join(broadcast(messages.select(key).distinct()), key, how)
    word, bit = word_index(key), bit_mask(key)
    masks = shortlist(
        messages.groupBy(word.alias("id_word")).agg(bit_or(bit).alias("id_mask"))
    )
    in_mask = (word == col("id_word")) & (bit.bitwiseAND(col("id_mask")) != 0)
    return rows.join(broadcast_if_small(masks), in_mask, how)
