"""Vectors of an Arrow column as numpy matrices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ENTRIES = 1 << 20


def longest(vectors: DataFrame, column: str) -> int:
    """The largest number of entries that a vector of the column has, 1 at least."""
    return max(1, vectors.agg(F.max(F.size(column))).first()[0] or 0)


def finite_vectors(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of doubles) of the vectors without null, infinite or NaN entries.

    Null vectors are left out. A vector of fewer than ``width`` entries is filled up with zeros.
    """
    step = max(1, BLOCK_ENTRIES // max(1, width))
    for first in range(0, len(column), step):
        part = column.slice(first, step)
        size = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
        values = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        row = np.repeat(np.arange(len(part)), size)
        whole = part.is_valid().to_numpy(zero_copy_only=False)
        whole[row[~np.isfinite(values)]] = False
        matrix = np.zeros((len(part), width))
        matrix[row, np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)] = values
        if whole.any():
            yield first + np.flatnonzero(whole), matrix[whole]
