"""Front coding of sorted string runs, and k-way merging with an LCP loser tree (Bingmann, Eberle and Sanders, 2017).

All strings in a merge are zero-padded to the same width. The *LCP* of a string is the length of
its longest common prefix with the preceding string.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from basketloom.llm.texts import Texts, counts_to_offsets

# A sorted run of (LCP, string) pairs.
LcpStringIterator = Iterator[tuple[int, bytes]]

_EXHAUSTED = (-1, b"")


def neighbour_lcps(rows: np.ndarray) -> np.ndarray:
    """Return the LCP of each row of a byte matrix with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_encode(
    rows: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, Texts]:
    """Encode runs of sorted, padded rows as within-run LCPs and, per run, the unpadded bytes after each LCP."""
    lcps = neighbour_lcps(rows).astype(np.int32)
    positions = np.arange(rows.shape[1], dtype=np.int32)
    lcps[offsets[:-1]] = 0
    tails = rows[
        (positions >= lcps[:, None]) & (positions < lengths.astype(np.int32)[:, None])
    ]
    return lcps, Texts(tails, counts_to_offsets(np.maximum(lengths - lcps, 0))[offsets])


def front_decode(
    lcps: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, tails: bytes, width: int
) -> list[LcpStringIterator]:
    """Return one iterator per run that lazily decodes its strings."""
    prefix_lengths = lcps.tolist()
    tail_offsets = counts_to_offsets(np.maximum(lengths - lcps, 0)).tolist()

    def decode_run(start: int, stop: int) -> LcpStringIterator:
        string = b""
        for row in range(start, stop):
            string = (
                string[: prefix_lengths[row]]
                + tails[tail_offsets[row] : tail_offsets[row + 1]]
            ).ljust(width, b"\0")
            yield prefix_lengths[row], string

    return list(itertools.starmap(decode_run, itertools.pairwise(offsets.tolist())))


def _compare(left: bytes, right: bytes, known_lcp: int) -> tuple[bool, int]:
    """Return whether `left < right` and their LCP, skipping the first `known_lcp` bytes, which must be equal."""
    left_tail = int.from_bytes(left[known_lcp:])
    right_tail = int.from_bytes(right[known_lcp:])
    return (
        left_tail < right_tail,
        len(left) - ((left_tail ^ right_tail).bit_length() + 7) // 8,
    )


def merge_runs(runs: Sequence[LcpStringIterator]) -> Iterator[tuple[int, int, bytes]]:
    """Merge non-empty sorted runs, yielding (run index, LCP in merged order, string).

    Each node stores the loser of its comparison and that loser's LCP with the winner. After the overall
    winner is emitted, the LCPs of its successor and of all losers on its path therefore refer to the same
    string. The longer LCP wins without a byte comparison; only ties compare bytes, starting after the prefix.
    """
    n_runs = len(runs)
    heads = [next(run)[1] for run in runs]
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    loser_lcps = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        left_wins, loser_lcps[node] = _compare(heads[left], heads[right], 0)
        winners[node], losers[node] = (left, right) if left_wins else (right, left)

    winner, lcp = winners[1], 0
    while lcp >= 0:
        yield winner, lcp, heads[winner]
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (n_runs + winner) >> 1
        while node:
            if loser_lcps[node] > lcp:
                winner, losers[node] = losers[node], winner
                lcp, loser_lcps[node] = loser_lcps[node], lcp
            elif loser_lcps[node] == lcp >= 0:
                should_swap, loser_lcps[node] = _compare(
                    heads[losers[node]], heads[winner], lcp
                )
                if should_swap:
                    winner, losers[node] = losers[node], winner
            node >>= 1
