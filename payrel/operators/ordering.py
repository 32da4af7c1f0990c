"""Previous and next values and running sums within ordered groups of any size.

A standard window sends a whole group to one task. ``ordered_groups`` samples the rows and splits
each large group into slices of roughly equal size, using sample quantiles as boundaries. Windows
then run per slice, and one summary row per slice carries their state across the boundaries. The
sample only affects load balancing: results are exact for any boundaries. Its fixed size limits
the number of boundaries and summaries, which are the only data broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    last,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from payrel.operators.joins import sample_for_skew, get_rows_per_split
from payrel.workspace import checkpoint

# With this many sampled rows between boundaries, slice sizes vary by about 25%.
SAMPLES_PER_SLICE = 16

_SLICE_COLUMN = "_slice"
_BOUNDARIES_COLUMN = "_cuts"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and totally ordered by ``order``; see ``ordered_groups``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def with_column(self, name: str, value: Column) -> "OrderedGroups":
        """Add a column that depends only on the current row."""
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the nearest non-null ``value`` from the preceding rows of the group."""
        return self._with_nearest(name, value, backwards=False)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the nearest non-null ``value`` from the following rows of the group."""
        return self._with_nearest(name, value, backwards=True)

    def with_sums_before(self, **values: Column) -> "OrderedGroups":
        """Add each value's running sum over the preceding rows of the group, 0 on the first row."""
        window = self._earlier_rows(backwards=False)
        df = self.sliced.withColumns(
            {
                name: zeroifnull(F.sum(value).over(window))
                for name, value in values.items()
            }
        )
        if self.has_cuts:
            subtotals = [F.sum(value).alias(name) for name, value in values.items()]
            window = self._earlier_slices(backwards=False)
            carry_expr = struct(
                *(F.sum(name).over(window).alias(name) for name in values)
            )
            df = self._carry(df, subtotals, carry_expr).withColumns(
                {
                    name: col(name) + zeroifnull(col(_CARRY_COLUMN)[name])
                    for name in values
                }
            )
        return replace(self, sliced=df.drop(_CARRY_COLUMN))

    def _with_nearest(
        self, name: str, value: Column, backwards: bool
    ) -> "OrderedGroups":
        nearest = last(value, ignorenulls=True).over(self._earlier_rows(backwards))
        df = self.sliced.withColumn(name, nearest)
        if self.has_cuts:
            agg_func = min_by if backwards else max_by
            edge_value = agg_func(
                value, when(value.isNotNull(), struct(*self.order))
            ).alias(name)
            carry_expr = last(name, ignorenulls=True).over(
                self._earlier_slices(backwards)
            )
            df = self._carry(df, [edge_value], carry_expr).withColumn(
                name, coalesce(name, _CARRY_COLUMN)
            )
        return replace(self, sliced=df.drop(_CARRY_COLUMN))

    def _carry(
        self, df: DataFrame, slice_aggs: Sequence[Column], carry_expr: Column
    ) -> DataFrame:
        """Join the state carried over from preceding slices to each row of a split group."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        summaries = (
            self.sliced.where(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*slice_keys)
            .agg(*slice_aggs)
        )
        carry_df = checkpoint(
            summaries.select(*slice_keys, carry_expr.alias(_CARRY_COLUMN))
        )
        return df.join(broadcast(carry_df), slice_keys, "left").select(
            *df.columns, _CARRY_COLUMN
        )

    def _earlier_rows(self, backwards: bool) -> WindowSpec:
        return _preceding_window([*self.keys, _SLICE_COLUMN], self.order, backwards)

    def _earlier_slices(self, backwards: bool) -> WindowSpec:
        return _preceding_window(self.keys, [_SLICE_COLUMN], backwards)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: float | None = None,
) -> OrderedGroups:
    """Slice ``df`` for ordered window operations; without ``keys`` all rows form one group.

    ``keys`` and ``order_by`` must be non-null and together uniquely identify a row. By default
    slices are sized so that every shuffle partition gets a few. This eagerly counts and samples
    ``df``, so stage it first if it is expensive to compute.
    """
    sort_key = f"struct({', '.join(order_by)})"
    slice_rows = slice_rows or get_rows_per_split(df)
    samples_per_slice = min(SAMPLES_PER_SLICE, int(slice_rows))
    sample = sample_for_skew(df, [*keys, *order_by], slice_rows, samples_per_slice)
    sorted_samples = expr(f"sort_array(collect_list({sort_key}))")
    quantiles = F.filter(
        sorted_samples, lambda _, index: (index + 1) % samples_per_slice == 0
    )
    boundaries = sample.groupBy(*keys).agg(quantiles.alias(_BOUNDARIES_COLUMN))
    boundaries = checkpoint(
        boundaries.where(size(_BOUNDARIES_COLUMN) > 0) if keys else boundaries
    )
    max_boundaries = boundaries.agg(F.max(size(_BOUNDARIES_COLUMN))).first()[0]
    if max_boundaries is None:
        return OrderedGroups(
            df.withColumn(_SLICE_COLUMN, lit(0)), keys, order_by, has_cuts=False
        )

    if keys:
        df = df.join(broadcast(boundaries), list(keys), "left").select(
            *df.columns, _BOUNDARIES_COLUMN
        )
    else:
        df = df.withColumn(_BOUNDARIES_COLUMN, boundaries.scalar())
    # Binary search, unrolled so that it stays in generated code. A row's slice index is the number
    # of its group's boundaries that precede it, or null if the group is not split.
    df = df.withColumn(
        _SLICE_COLUMN, expr(f"IF({_BOUNDARIES_COLUMN} IS NULL, NULL, 0)")
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        past_boundary = (
            f"get({_BOUNDARIES_COLUMN}, {_SLICE_COLUMN} + {step - 1}) < {sort_key}"
        )
        df = df.withColumn(
            _SLICE_COLUMN, expr(f"{_SLICE_COLUMN} + IF({past_boundary}, {step}, 0)")
        )
    # Exploding a single-element array stops Catalyst from inlining the search into later filters,
    # where the expression size would double with every step.
    df = df.withColumn(_SLICE_COLUMN, explode(array(_SLICE_COLUMN))).drop(
        _BOUNDARIES_COLUMN
    )
    return OrderedGroups(df, keys, order_by, has_cuts=True)


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a consecutive, zero-based row index in the given total order."""
    return ordered_groups(df, [], order_by).with_sums_before(**{name: lit(1)}).rows


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = desc if backwards else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
