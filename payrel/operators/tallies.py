"""Shared aggregation logic for all failure rate metrics.

An aggregate has grouping keys and four additive measures: ``total``, ``failed``, ``revenue_lost``
and ``total_amount``. Partial aggregation runs before the shuffle, so skew toward one bank or
merchant adds no cost. Catalyst prunes any measures a caller does not select, along with their
source columns.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    expr,
    grouping_id,
    lit,
    stack,
)

from payrel.functions import clock
from payrel.functions.labels import device_label
from payrel.functions.measures import (
    as_column,
    is_failed,
    percent,
    sum_amounts,
    sum_failed_amounts,
    sum_subtotals,
)
from payrel.operators.joins import broadcast_if_small
from payrel.schema import BANKS, DEVICES, MODES, REASONS, Table
from payrel.star import Star
from payrel.workspace import checkpoint

# Maps each label column to its lookup table.
LABEL_LOOKUPS = {
    "bank_name": BANKS,
    "mode_name": MODES,
    "device_type": DEVICES,
    "os_version": DEVICES,
    "device": DEVICES,
    "reason_text": REASONS,
}


def build_measures(df: DataFrame) -> list[Column]:
    """Build the measure expressions for raw payments or pre-aggregated rows."""
    if "total" in df.columns:
        return [
            expr("sum(total) AS total"),
            expr("sum(failed) AS failed"),
            *(
                sum_subtotals(name).alias(name)
                for name in ("revenue_lost", "total_amount")
                if name in df.columns
            ),
        ]
    return [
        expr("count(*) AS total"),
        count_if(is_failed()).alias("failed"),
        sum_failed_amounts().alias("revenue_lost"),
        sum_amounts().alias("total_amount"),
    ]


def aggregate_payments(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate payments, or roll up an existing aggregate, by columns and time buckets."""
    return with_time_buckets(df, keys).groupBy(*keys).agg(*build_measures(df))


def aggregate_star(star: Star, *keys: str, matching: Sequence[Table] = ()) -> DataFrame:
    """Aggregate a star schema's payments by fact columns, time buckets and lookup labels.

    Payments are pre-aggregated by ID, so labels are joined to a few subtotals instead of to
    every payment. IDs that share a label are merged. A payment is included only if it has a match
    in each lookup that supplies a key or is listed in ``matching``.
    """
    label_lookups = lookups_for(keys)
    filter_lookups = [table for table in matching if table not in label_lookups]
    grain = list(
        dict.fromkeys(
            LABEL_LOOKUPS[key].key if key in LABEL_LOOKUPS else key for key in keys
        )
    )
    required_columns = {*grain, *(table.key for table in filter_lookups)}
    df = next(
        (
            summary
            for summary in star.summaries
            if required_columns <= set(summary.columns)
        ),
        None,
    )
    if df is None:
        df = star.txns
    for table in filter_lookups:
        df = df.join(broadcast_if_small(star[table]), table.key, "left_semi")
    subtotals = aggregate_payments(df, *grain)
    return (
        aggregate_payments(with_labels(subtotals, star, label_lookups), *keys)
        if label_lookups
        else subtotals
    )


def aggregate_by_each(
    df: DataFrame, labels: Mapping[str, Column | str], key_names: tuple[str, str]
) -> DataFrame:
    """Aggregate by each label in one pass, unpivoted into the two ``key_names`` columns."""
    stack_args = [
        item for name, label in labels.items() for item in (lit(name), as_column(label))
    ]
    return aggregate_payments(
        df.select("*", stack(lit(len(labels)), *stack_args).alias(*key_names)),
        *key_names
    )


def aggregate_grouping_sets(
    df: DataFrame, grains: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate by several grouping sets in one scan; ``grain`` is each set's zero-based index."""
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    grouping_ids = [
        sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain)
        for grain in grains
    ]
    grain_index = array_position(lit(grouping_ids), grouping_id()) - 1
    grouped = with_time_buckets(df, keys).groupingSets(
        [list(grain) for grain in grains], *keys
    )
    return grouped.agg(grain_index.alias("grain"), *build_measures(df))


def materialize_aggregates(
    df: DataFrame, grains: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Materialize one aggregate per grain from a single scan of ``df``.

    Grains consist of lookup keys and time buckets, so the aggregates have a few thousand rows at
    any scale. Each is coalesced to one partition, so downstream steps need no shuffle.
    """
    keys = {key for grain in grains for key in grain}
    aggregates = checkpoint(aggregate_grouping_sets(df, grains))
    return [
        aggregates.where(col("grain") == grain_index)
        .drop("grain", *keys.difference(grain))
        .coalesce(1)
        for grain_index, grain in enumerate(grains)
    ]


def failure_rate(name: str = "failure_rate", places: int = 2) -> Column:
    """Return the percentage of failed payments in an aggregate row."""
    return percent("failed", "total", places).alias(name)


def lookups_for(columns: Iterable[str]) -> list[Table]:
    """Return the distinct lookup tables that supply the labels in ``columns``."""
    return list(
        dict.fromkeys(
            LABEL_LOOKUPS[column] for column in columns if column in LABEL_LOOKUPS
        )
    )


def with_labels(
    df: DataFrame, star: Star, lookups: Iterable[Table], how: str = "inner"
) -> DataFrame:
    """Join the given lookup tables on their keys to add their label columns."""
    for table in lookups:
        lookup = broadcast_if_small(star[table])
        if table is DEVICES:
            lookup = lookup.withColumn("device", device_label())
        df = df.join(lookup, table.key, how)
    return df


def with_time_buckets(df: DataFrame, columns: Iterable[Column | str]) -> DataFrame:
    """Add any time buckets in ``columns`` that are missing from ``df``."""
    bucket_names = [
        name for name in columns if isinstance(name, str) and name in clock.TIME_BUCKETS
    ]
    missing = [name for name in bucket_names if name not in df.columns]
    return df.withColumns(clock.buckets(*missing)) if missing else df
