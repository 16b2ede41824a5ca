"""Samples suffixes that represent all windows of a text, and sorts them within a block.

Each window of `length` bytes selects one of its positions based only on its content (a *minimizer*), so equal
windows select the same relative position. Adjacent windows usually share a minimizer, which gives about one
suffix per `length / 3` bytes. A suffix starts at that position and represents the windows `first` to `last`.
All of these windows contain the suffix's leading bytes, called its *seed*.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from basketloom.llm.texts import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    Texts,
    uint64_windows,
    hash_spans,
    run_offsets,
    expand_ranges,
)

SUFFIX = np.dtype(
    [("start", "i8"), ("first", "i8"), ("last", "i8"), ("seed", "u8"), ("crowded", "?")]
)

_STRETCH_BITS = 16
_SUFFIXES_PER_RUN = 1 << 16


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as strings that sort bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def rebatch(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup arrays into batches of `size` elements. The last batch may be smaller but is never empty."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= size:
            *full_batches, remainder = np.split(
                np.concatenate(buffer), range(size, count + 1, size)
            )
            yield from full_batches
            buffer, count = [remainder], len(remainder)
    if count:
        yield np.concatenate(buffer)


class SuffixRun(NamedTuple):
    """A sorted run of distinct suffixes, with the bytes spanned by their windows.

    `ahead` holds the bytes from each suffix's start onward, and `behind` holds the preceding bytes in reverse order.
    `copies` holds the duplicates that were dropped because an earlier suffix in the run has identical windows.
    """

    suffixes: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class SuffixSampler:
    """Minimizer-based suffix sampler for windows of `length` bytes."""

    length: int

    @property
    def seed_bytes(self) -> int:
        return max(1, self.length // 3)

    @property
    def max_lead(self) -> int:
        """Maximum distance in bytes from the start of a window to the start of its suffix."""
        return self.length - self.seed_bytes

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return each window's leftmost position with the lowest prefix hash, among those where a full seed fits."""
        n_positions = len(data) - self.seed_bytes + 1
        keys = (
            uint64_windows(data)[:n_positions] & LOW_BYTE_MASKS[min(self.seed_bytes, 8)]
        ) * GOLDEN_GAMMA
        keys = keys >> 32 << 32 | np.arange(n_positions, dtype=np.uint64)
        width = 1
        while step := min(width, self.max_lead + 1 - width):
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        return keys.astype(np.int32)

    def suffixes(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield all sampled suffixes in text order, one chunk at a time. Windows never cross a text boundary."""
        text_lengths = np.diff(texts.offsets)
        window_counts = np.maximum(text_lengths - self.length + 1, 0)
        is_valid_start = np.repeat(
            np.tile([True, False], len(text_lengths)),
            np.stack([window_counts, text_lengths - window_counts], axis=1).ravel(),
        )
        for chunk_start in range(
            0, len(texts.data) - self.length + 1, 1 << _STRETCH_BITS
        ):
            data = texts.data[
                chunk_start : chunk_start + (1 << _STRETCH_BITS) + self.length - 1
            ]
            minimizers = self._minimizers(data)
            minimizers[~is_valid_start[chunk_start : chunk_start + len(minimizers)]] = (
                -1
            )
            offsets = run_offsets(minimizers)
            valid_runs = np.flatnonzero(minimizers[offsets[:-1]] >= 0)
            starts = minimizers[offsets[valid_runs]].astype(np.int64)
            sampled = np.zeros(len(valid_runs), SUFFIX)
            sampled["start"] = chunk_start + starts
            sampled["first"], sampled["last"] = (
                chunk_start + offsets[valid_runs],
                chunk_start + offsets[valid_runs + 1] - 1,
            )
            sampled["seed"] = hash_spans(
                data, starts, np.full(len(starts), self.seed_bytes)
            )
            yield sampled

    def reach(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of bytes that each suffix's windows span ahead of and behind its start."""
        return (
            suffixes["last"] + self.length - suffixes["start"],
            suffixes["start"] - suffixes["first"],
        )

    def sorted_runs(
        self, texts: Texts, suffixes: Iterable[np.ndarray]
    ) -> Iterator[SuffixRun]:
        """Sort suffixes into runs of bounded size. Those with a skewed (`crowded`) seed expand to one per window."""
        padded = np.pad(texts.data, (self.max_lead, self.length))
        return self._sorted_runs(
            sliding_window_view(padded, self.max_lead + self.length), suffixes
        )

    def _sorted_runs(
        self, context_view: np.ndarray, suffixes: Iterable[np.ndarray]
    ) -> Iterator[SuffixRun]:
        for batch in rebatch(suffixes, _SUFFIXES_PER_RUN):
            contexts = context_view[batch["start"]]
            extents = np.stack(self.reach(batch), axis=1).astype(np.int32)
            ahead = contexts[:, self.max_lead :] * (
                np.arange(self.length, dtype=np.int32) < extents[:, :1]
            )
            behind = contexts[:, : self.max_lead][:, ::-1] * (
                np.arange(self.max_lead, dtype=np.int32) < extents[:, 1:]
            )
            unique_rows = np.unique(
                as_strings(np.hstack([ahead, behind, extents.view(np.uint8)])),
                return_index=True,
            )[1]
            needs_expansion = batch["crowded"][unique_rows] & (
                extents[unique_rows, 1] > 0
            )
            output_rows = unique_rows[~needs_expansion]
            yield SuffixRun(
                batch[output_rows],
                ahead[output_rows],
                behind[output_rows],
                np.delete(batch, unique_rows),
            )
            skewed_batches = rebatch(
                [batch[np.sort(unique_rows[needs_expansion])]],
                1 + _SUFFIXES_PER_RUN // self.length,
            )
            yield from self._sorted_runs(
                context_view, map(_deduplicate_windows, skewed_batches)
            )


def _deduplicate_windows(suffixes: np.ndarray) -> np.ndarray:
    window_counts = suffixes["last"] - suffixes["first"] + 1
    expanded = np.repeat(suffixes, window_counts)
    expanded["start"] = expanded["first"] = expanded["last"] = expand_ranges(
        suffixes["first"], window_counts
    )
    return expanded
