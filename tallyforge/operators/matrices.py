"""Conversions between Arrow list columns and NumPy matrices, for vector operations inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(
        len(vectors), -1 if len(vectors) else 0
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between left and right rows with a single matrix product."""
    sq_distances = left @ (-2 * right.T)
    sq_distances += (left**2).sum(axis=1)[:, None]
    sq_distances += (right**2).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def uniform_draws(keys: np.ndarray, stream_ids: np.ndarray) -> np.ndarray:
    """Return a uniform value in (0, 1) for each random stream (rows) and 64-bit key (columns).

    Values are deterministic and do not depend on the task or input order.
    """
    hashes = mix_bits(
        mix_bits(keys.view(np.uint64))
        ^ mix_bits(stream_ids.astype(np.uint64) + np.uint64(1))[:, None]
    )
    return ((hashes >> np.uint64(12)) + 0.5) / 2.0**52
