"""Utilities for the byte or word spans to remove from a block's texts."""

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any span. Spans may overlap."""
    starts, ends = merge_spans(starts, ends)
    boundaries = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return each text's maximal runs of true values as `SPANS_TYPE`, relative to its start, and their total length."""
    prev_mask = np.concatenate([[False], mask])
    next_mask = np.concatenate([mask, [False]])
    prev_mask[offsets] = next_mask[offsets] = False
    starts = np.flatnonzero(mask & ~prev_mask[:-1])
    ends = np.flatnonzero(mask & ~next_mask[1:]) + 1
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    total_lengths = np.bincount(text_indices, ends - starts, len(offsets) - 1).astype(
        np.int64
    )
    return (
        pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans),
        total_lengths,
    )
