"""Columns of vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64) -> np.ndarray:
    """One row for each vector of a list column without nulls; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width), dtype)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column; entries that are not a number become null."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel(), from_pandas=True))
