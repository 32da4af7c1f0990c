"""Bitsets of ids stored as 64-bit words, built with ``bit_or`` and counted with ``bit_count``.

Dense ids need one row per 64 ids. Sparse ids still need only one small row each, whereas
``bitmap_construct_agg`` would allocate a 4 KB bitmap for each.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def word_index(id_column: str) -> Column:
    """Return the index of the word containing a 64-bit id. Negative ids are supported."""
    return shiftright(id_column, 6)


def bit_mask(id_column: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return expr(f"shiftleft(1L, CAST({id_column} & 63 AS INT))")
