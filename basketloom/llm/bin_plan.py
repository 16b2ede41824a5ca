"""Bin packing of chunks into sequences: Martello-Toth reduction, then best-fit decreasing.

Chunks of equal length are interchangeable, so both steps work on a histogram of chunk lengths and treat
sequences (bins) with identical contents as one group. Time and memory scale with the capacity rather than
the corpus size, and the plan matches the result of packing all chunks in a single process.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """A run of `sequences` bins starting at `first`, each holding `copies` chunks of `length` starting at `offset`."""

    length: int
    first: int
    sequences: int
    copies: int
    offset: int


class BinPlan(NamedTuple):
    """A packing plan whose `runs` fill `sequences` bins. The first `fixed` bins come from the reduction step."""

    runs: list[PlacementRun]
    sequences: int
    fixed: int


def find_dominant_set(counts: np.ndarray, free_space: int) -> tuple[int, ...] | None:
    """Return up to two lengths that some optimal packing puts in `free_space`, or None if no such set is provable.

    `counts[n]` is the number of other chunks of length `n`. Set A dominates set B if B can be partitioned into
    subsets that each fit in the space of a separate member of A (Martello and Toth, 1990).
    """
    lengths = np.flatnonzero(counts[: free_space + 1])
    if not len(lengths):
        return ()
    longest = int(lengths[-1])
    candidates = np.repeat(lengths, np.minimum(counts[lengths], 3))
    max_chunks = np.searchsorted(np.cumsum(candidates[:3]), free_space, "right")
    if longest == free_space or max_chunks == 1:
        return (longest,)
    if max_chunks > 2:
        return None
    # Pair each chunk with the longest later chunk that still fits; every other pair is dominated by one of these.
    partner_indices = np.searchsorted(candidates, free_space - candidates, "right") - 1
    has_partner = partner_indices > np.arange(len(candidates))
    shorter = candidates[has_partner]
    longer = candidates[partner_indices[has_partner]]
    undominated = shorter[shorter + longer > longest]
    if not len(undominated):
        return (longest,)
    return (
        (longest, int(undominated[-1]))
        if longest + undominated[-1] <= free_space
        else None
    )


def _reduce_by_dominance(
    counts: np.ndarray, capacity: int
) -> tuple[list[PlacementRun], int]:
    """Remove dominant sets from `counts` in place until none remain, and return their runs and bin count."""
    runs, n_fixed, prev_n_fixed = [], 0, None
    while n_fixed != prev_n_fixed:
        prev_n_fixed = n_fixed
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                other_counts = counts.copy()
                other_counts[length] -= 1
                if (
                    dominant_set := find_dominant_set(other_counts, capacity - length)
                ) is None:
                    break
                # Removing chunks only removes alternatives, so the set stays dominant for as long as it can be formed.
                bin_contents, offset = Counter((length, *dominant_set)), 0
                n_bins = min(
                    int(counts[chunk_length]) // copies
                    for chunk_length, copies in bin_contents.items()
                )
                for chunk_length, copies in bin_contents.items():
                    runs.append(
                        PlacementRun(chunk_length, n_fixed, n_bins, copies, offset)
                    )
                    counts[chunk_length] -= n_bins * copies
                    offset += chunk_length * copies
                n_fixed += n_bins
    return runs, n_fixed


def _pack_best_fit_decreasing(
    counts: np.ndarray, capacity: int, n_bins: int
) -> tuple[list[PlacementRun], int]:
    """Place each chunk, longest first, in the fullest bin that fits it. New bins are numbered from `n_bins`."""
    runs, bin_groups = [], []
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            if (group_index := bisect_left(bin_groups, (length,))) < len(bin_groups):
                free_space, first_bin, group_size = bin_groups.pop(group_index)
            else:
                free_space = capacity
                first_bin = n_bins
                group_size = -(-n_remaining // (capacity // length))
                n_bins += group_size
            # Adding a chunk only makes a bin a tighter fit, so place as many in it as possible.
            copies = min(free_space // length, n_remaining)
            n_filled = min(group_size, n_remaining // copies)
            runs.append(
                PlacementRun(length, first_bin, n_filled, copies, capacity - free_space)
            )
            n_remaining -= n_filled * copies
            insort(bin_groups, (free_space - copies * length, first_bin, n_filled))
            if n_filled < group_size:
                insort(
                    bin_groups,
                    (free_space, first_bin + n_filled, group_size - n_filled),
                )
    return runs, n_bins


def plan_bins(counts_by_length: dict[int, int], capacity: int) -> BinPlan:
    """Plan how to pack chunks into sequences of at most `capacity`. Lengths must be between 1 and `capacity`."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(counts_by_length)] = list(counts_by_length.values())
    reduction_runs, n_fixed = _reduce_by_dominance(counts, capacity)
    best_fit_runs, n_bins = _pack_best_fit_decreasing(counts, capacity, n_fixed)
    return BinPlan(sorted(reduction_runs + best_fit_runs), n_bins, n_fixed)
