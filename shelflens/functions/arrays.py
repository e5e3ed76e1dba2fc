"""Conversions between Arrow list columns and NumPy matrices, and row-wise top-k selection."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of at most ``max_rows`` rows, to bound memory use in memory-intensive operations."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or byte strings to a matrix."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
            len(column), -1
        )
    return (
        pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return group_values(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))


def group_values(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def factorize_pair(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode two columns as integers so that a left and a right code are equal if and only if their values are."""
    unique_values = pc.unique(right)
    return (
        pc.index_in(left, unique_values).fill_null(-1).to_numpy(),
        pc.index_in(right, unique_values).to_numpy(),
    )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, highest first. Ties go to the lowest index."""
    num_columns = scores.shape[1]
    k = min(k, num_columns)
    if k == 1:
        return scores.argmax(axis=1)[:, None]
    kth_score = np.partition(scores, num_columns - k, axis=1)[:, num_columns - k, None]
    top_k_mask = scores >= kth_score
    excess_counts = np.count_nonzero(top_k_mask, axis=1) - k
    excess_rows = np.flatnonzero(excess_counts)
    if len(excess_rows):
        is_tied = scores[excess_rows] == kth_score[excess_rows]
        ties_from_right = is_tied[:, ::-1].cumsum(axis=1, dtype=np.int32)[:, ::-1]
        top_k_mask[excess_rows] &= ~is_tied | (
            ties_from_right > excess_counts[excess_rows, None]
        )
    indices = np.flatnonzero(top_k_mask).reshape(-1, k) % num_columns
    order = np.argsort(
        -np.take_along_axis(scores, indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(indices, order, axis=1)
