"""Conversions between Arrow list columns and NumPy arrays, for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

_COALESCE_BYTES = 16 << 20


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int = _COALESCE_BYTES
) -> Iterator[pa.Table]:
    """Coalesce a task's batches into tables of about `min_bytes` to improve map-side aggregation before a shuffle."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def flat_values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return (
        pc.list_value_length(lists)
        .fill_null(0)
        .to_numpy(zero_copy_only=False)
        .astype(np.int64)
    )


def as_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert equal-length, finite vectors to a matrix with one row per vector."""
    lengths = list_lengths(vectors)
    values = flat_values(vectors)
    rank = lengths.max(initial=0)
    if (lengths != rank).any() or not np.isfinite(values).all():
        raise ValueError("vectors must have one length and hold only finite numbers")
    return values.astype(np.float64, copy=False).reshape(len(lengths), rank)


def as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's index within its original list."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
