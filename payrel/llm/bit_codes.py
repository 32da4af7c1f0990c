"""One-bit quantisation of rotated vectors and inner product estimation from packed codes (RaBitQ).

Only the signs of a vector are stored. Together with two scalars, they give an unbiased estimate of
its inner product with any query and a bound on that estimate's error.
"""

import numpy as np

_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)
_MAX_SUM = 30_000
_CODE_BATCH_SIZE = 512


def quantise(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantise each row, returning its packed sign bits, ``scale`` and ``std_bound``.

    For a unit query, ``scale`` times its inner product with the signs estimates its inner product
    with the row, and ``std_bound`` bounds the standard deviation of that estimate.
    """
    n_bits = rotated.shape[1]
    squared_norm = np.square(rotated).sum(axis=1)
    l1_norm = np.abs(rotated).sum(axis=1)
    scale = np.divide(
        squared_norm, l1_norm, out=np.zeros(len(rotated)), where=l1_norm > 0
    )
    std_bound = np.sqrt(np.maximum(scale**2 * n_bits - squared_norm, 0) / (n_bits - 1))
    return np.packbits(rotated > 0, axis=1), scale, std_bound


class InnerProductTable:
    """Lookup tables for inner products between unit queries and codes, without unpacking the codes.

    For each byte position and value, the tables store that byte's contribution to every query's
    inner product as an int16 in units of ``step``. A code costs one addition per byte and query.
    """

    def __init__(self, rotated_queries: np.ndarray):
        n_queries, n_bits = rotated_queries.shape
        self.step = n_bits**0.5 / _MAX_SUM
        subvectors = (
            (rotated_queries / self.step)
            .astype(np.float32)
            .T.reshape(n_bits // 8, 8, n_queries)
        )
        self._tables = np.rint(_BYTE_TO_SIGNS @ subvectors).astype(np.int16)

    @property
    def rounding(self) -> float:
        """Upper bound on the rounding error of an inner product."""
        return self.step * len(self._tables)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Return inner products in units of ``step``, one row per code and one column per query."""
        products = np.zeros((len(codes), self._tables.shape[2]), np.int16)
        for start in range(0, len(codes), _CODE_BATCH_SIZE):
            row_slice = slice(start, start + _CODE_BATCH_SIZE)
            sums = products[row_slice]
            byte_columns = np.ascontiguousarray(codes[row_slice].T, np.intp)
            lookup_buffer = np.empty_like(sums)
            for table, byte_values in zip(self._tables, byte_columns, strict=True):
                sums += table.take(byte_values, axis=0, out=lookup_buffer, mode="clip")
        return products
