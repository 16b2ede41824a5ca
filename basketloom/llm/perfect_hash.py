"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

The `n` keys are hashed into `n` buckets. A bucket with collisions stores the first *pilot* that maps all its
keys to distinct free slots. A singleton bucket stores the bitwise complement of a remaining free slot.
"""

import itertools

import numpy as np

from basketloom.llm.texts import GOLDEN_GAMMA, run_offsets


def _assign_buckets(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes % np.uint64(size)).astype(np.int64)


def _displace(hashes, pilots, size: int):
    """Map hashes and pilots to slots. Python integers and uint64 arrays give the same result."""
    return (hashes * (2 * pilots + 1) * int(GOLDEN_GAMMA) >> 32 & 0xFFFFFFFF) % size


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map `n` distinct hashes one-to-one onto slots 0 to `n - 1`."""
    size = len(hashes)
    if len(np.unique(hashes)) < size:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = _assign_buckets(hashes, size)
    bucket_sizes = np.bincount(buckets, minlength=size)
    colliding = np.flatnonzero(bucket_sizes[buckets] > 1)
    largest_first = colliding[
        np.lexsort([buckets[colliding], -bucket_sizes[buckets[colliding]]])
    ]
    keys = hashes[largest_first].tolist()
    key_buckets = buckets[largest_first]

    pilots, occupied = np.zeros(size, np.int64), set()
    for start, stop in itertools.pairwise(run_offsets(key_buckets).tolist()):
        for pilot in itertools.count():
            slots = {_displace(key, pilot, size) for key in keys[start:stop]}
            if len(slots) == stop - start and occupied.isdisjoint(slots):
                break
        occupied |= slots
        pilots[key_buckets[start]] = pilot
    pilots[bucket_sizes == 1] = ~np.setdiff1d(np.arange(size), list(occupied))
    return pilots


def lookup_slots(pilots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the slot for each hash. Hashes outside the original key set map to arbitrary slots."""
    pilot = pilots[_assign_buckets(hashes, len(pilots))]
    return np.where(
        pilot < 0,
        ~pilot,
        _displace(hashes, pilot.astype(np.uint64), len(pilots)).astype(np.int64),
    )
