"""Deterministic random sampling based on a seed and a row key.

Unlike ``rand``, the values do not depend on row order or partitioning, so they are reproducible
across task retries and cluster sizes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    expr,
    floor,
    get,
    lit,
    log1p,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

DEFAULT_SEED = 91

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class SeededRandom:
    """Random value generator keyed on the ``key`` column. Different tags give independent draws."""

    key: str
    seed: int = DEFAULT_SEED

    def uniform(self, tag: str) -> Column:
        """Sample uniformly from [0, 1)."""
        key_hash = xxhash64(self.key, lit(f"{self.seed}/{tag}"))
        return shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)

    def below(self, tag: str, upper_bound: Column | int) -> Column:
        """Sample an integer uniformly from [0, ``upper_bound``)."""
        return floor(self.uniform(tag) * upper_bound)

    def one_of(self, tag: str, values: Column) -> Column:
        """Sample an array element uniformly, or return null if the array is empty."""
        return get(values, self.below(tag, size(values)).cast("int"))

    def weighted(
        self, tag: str, pools: Sequence[tuple[Sequence[int], Column | float]]
    ) -> Column:
        """Sample an integer with probability proportional to its weight.

        Each pool is a ``(values, weight)`` pair whose weight applies to each value. Weights are
        summed for values in several pools. The expression grows with the number of pools, not
        the number of values.
        """
        *bounds, total_weight = accumulate(
            weight * len(values) for values, weight in pools
        )
        draw = self.uniform(f"{tag} pool") * total_weight
        pool_index = sum(((draw >= bound).cast("int") for bound in bounds), lit(0))
        arrays_sql = ", ".join(
            f"array({', '.join(map(str, values))})" for values, _ in pools
        )
        return self.one_of(
            tag, expr(f"CAST(array({arrays_sql}) AS ARRAY<ARRAY<BIGINT>>)")[pool_index]
        )

    def triangular(self, tag: str, mode: float) -> Column:
        """Sample from a triangular distribution on [0, 1) using its inverse CDF."""
        u = self.uniform(tag)
        left = sqrt(u * mode)
        right = 1 - sqrt((1 - u) * (1 - mode))
        return when(u < mode, left).otherwise(right)

    def normal(self, tag: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log1p(-self.uniform(f"{tag} radius")))
        return radius * cos(math.tau * self.uniform(f"{tag} angle"))
