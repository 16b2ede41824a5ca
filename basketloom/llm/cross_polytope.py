"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function rotates a vector using three rounds of random sign flips and a fast Hadamard transform, then
returns the nearest signed axis. A table's bucket key combines several hashes. All but the last identify the *cell*.
Only the last hash is multiprobed, using the next nearest axes, so all probes for a vector fall in the same cell.

A *sketch* stores the sign bits of additional rotations. The expected Hamming distance between two sketches is
proportional to the angle between their vectors (Charikar, 2002).
"""

import math
from dataclasses import dataclass

import numpy as np

from basketloom.llm.texts import mix64

_NUM_TRANSFORMS = 3
# Three transforms approximate a random rotation only if the dimension is high enough.
MIN_WIDTH = 32
# Longer vectors are reduced to this width by summing blocks with random signs, which roughly preserves angles.
MAX_WIDTH = 1024
SKETCH_BITS = 128
_VECTORS_PER_CELL = 1024
_TRIAL_PAIRS, _PAIRS_PER_STEP = 4000, 250


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalised Walsh-Hadamard transform to each column. The column length must be a power of two."""
    buffers = np.empty((2, *columns.shape), columns.dtype)
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = buffers[level % 2]
        sums, differences = columns.reshape(halves.shape).swapaxes(0, 1)
        np.add(halves[:, 0], halves[:, 1], out=sums)
        np.subtract(halves[:, 0], halves[:, 1], out=differences)
    return columns


def _rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for flips in signs:
        columns = hadamard(columns * flips[:, None])
    return columns.T


def _nearest_axes(rotated: np.ndarray, count: int) -> np.ndarray:
    """Return the `count` nearest signed axes in order. Ties use the lowest index, for determinism across machines."""
    magnitudes = np.abs(rotated, order="C")
    rows = np.arange(len(rotated))
    axes = []
    for _ in range(count):
        axis = magnitudes.argmax(axis=1)
        magnitudes[rows, axis] = -1
        axes.append(2 * axis + (rotated[rows, axis] < 0))
    return np.stack(axes, axis=1)


def max_hamming_distance(cosine: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at `cosine` exceeds with probability at most `miss_rate`."""
    flip_prob = max(math.acos(cosine) / math.pi, 1 / SKETCH_BITS)
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob > miss_rate:
            return bits
    return 0


@dataclass(frozen=True)
class CrossPolytopeTables:
    """A set of `tables` LSH tables for vectors padded or reduced to `width`, a power of two.

    The cell key has one hash per entry in `spans`, which gives the number of axes that hash selects from. A hash
    with fewer axes separates fewer similar vectors, so the last span is only as large as necessary.
    """

    width: int
    spans: tuple[int, ...]
    tables: int
    probes: int
    seed: int

    @classmethod
    def design(
        cls,
        width: int,
        num_vectors: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ):
        """Choose enough hashes to keep cells small for `num_vectors`, and enough tables for `recall` at `cosine`."""
        spans = (width,)
        while (
            load_factor := num_vectors
            / _VECTORS_PER_CELL
            / math.prod(2 * span for span in spans)
        ) > 1:
            spans += (min(width, math.ceil(load_factor / 2)),)
        miss_rate = 1 - cls(width, spans, 1, probes, seed)._hit_rate(cosine)
        return cls(
            width,
            spans,
            math.ceil(math.log(1 - recall) / math.log(miss_rate)),
            probes,
            seed,
        )

    def _hit_rate(self, cosine: float) -> float:
        """Conservatively estimate the first table's collision probability, using random pairs at `cosine`."""
        rng, hits = np.random.default_rng(self.seed), 0
        for _ in range(_TRIAL_PAIRS // _PAIRS_PER_STEP):
            base, orthogonal = np.linalg.qr(
                rng.normal(size=(_PAIRS_PER_STEP, self.width, 2))
            ).Q.transpose(2, 0, 1)
            cells, axes = self.locate(base)
            other_cells, other_axes = self.locate(
                cosine * base + math.sqrt(1 - cosine**2) * orthogonal
            )
            hits += np.count_nonzero(
                (cells == other_cells)[:, 0]
                & (axes[:, 0] == other_axes[:, 0, :1]).any(axis=1)
            )
        return max(hits - math.sqrt(hits), 1) / _TRIAL_PAIRS

    def _columns(self, vectors: np.ndarray) -> np.ndarray:
        num_blocks = math.ceil(vectors.shape[1] / self.width)
        columns = np.zeros((num_blocks * self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        if num_blocks > 1:
            columns *= np.random.default_rng([self.seed, 1]).choice(
                np.float32([-1, 1]), (len(columns), 1)
            )
            columns = columns.reshape(num_blocks, self.width, -1).sum(axis=0)
        return columns

    def locate(
        self, vectors: np.ndarray, tables: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the vectors and return `cells[vector, table]` and `axes[vector, table]`.

        Each `axes` entry lists the vector's own bucket within the cell, followed by the other buckets to probe.
        """
        columns = self._columns(vectors)
        shape = (self.tables, len(self.spans) + 1, _NUM_TRANSFORMS, self.width)
        cells, axes = [], []
        for *cell_signs, probe_signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), shape
        )[tables]:
            cell = np.zeros(len(vectors), np.uint64)
            for signs, span in zip(cell_signs, self.spans):
                cell = mix64(
                    cell
                    + _nearest_axes(_rotate(columns, signs)[:, :span], 1)[:, 0].astype(
                        np.uint64
                    )
                )
            cells.append(cell.astype(np.int32))
            axes.append(
                _nearest_axes(_rotate(columns, probe_signs), self.probes).astype(
                    np.int16
                )
            )
        return np.stack(cells, axis=1), np.stack(axes, axis=1)

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sketch as packed bytes."""
        columns = self._columns(vectors)
        shape = (math.ceil(SKETCH_BITS / self.width), _NUM_TRANSFORMS, self.width)
        rotations = np.random.default_rng([self.seed, 2]).choice(
            np.float32([-1, 1]), shape
        )
        return np.packbits(
            np.hstack(
                [_rotate(columns, signs)[:, :SKETCH_BITS] < 0 for signs in rotations]
            ),
            axis=1,
        )
