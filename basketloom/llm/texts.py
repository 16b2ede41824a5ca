"""Batches of texts as flat NumPy arrays, and 64-bit hashes of their words and word windows."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as integer codes in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate values, excluding first occurrences."""
    return np.diff(np.maximum.accumulate(factorize(values)), prepend=-1) == 0


def slice_by_size(
    sizes: np.ndarray, limit: int, max_count: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        n_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1 - start
        )
        stop = start + max(1, min(n_within_limit, max_count or n_within_limit))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`. An oversized row gets its own slice."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes, max_rows
        ):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span. Cost is linear in the total length, regardless of individual span sizes."""
    windows = uint64_windows(data)
    hashes = (
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_span_ids = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, n_chunks)
    offsets = 8 * expand_ranges(np.ones_like(n_chunks), n_chunks)
    chunk_hashes = mix64(
        windows[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(chunk_hashes + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return mix64(hashes)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, family: int = 0
) -> np.ndarray:
    """Compute a rolling hash of each window of consecutive hashes. Hash families 0 and 1 are independent."""
    base = MIX_MULTIPLIERS[family]
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), base)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts])
        * np.cumprod(np.full(len(hashes), inverse))[starts]
    )


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts; text `i` contains words `offsets[i]` to `offsets[i + 1] - 1`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """UTF-8 texts in a contiguous buffer; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return self._replace(
            data=self.data | ((self.data - np.uint8(65) < 26).view(np.uint8) << 5)
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per text."""
        return hash_spans(self.data, self.offsets[:-1], np.diff(self.offsets))

    def words(self) -> WordSpans:
        """Return the spans that match `corpus.WORD_PATTERN`."""
        is_space = (self.data == 32) | (self.data - np.uint8(9) < 5)
        can_start = np.concatenate([[True], is_space])
        can_end = np.concatenate([is_space, [True]])
        can_start[self.offsets] = can_end[self.offsets] = True
        starts = np.flatnonzero(can_start[:-1] & ~is_space)
        return WordSpans(
            starts,
            np.flatnonzero(can_end[1:] & ~is_space) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def word_hashes(self, words: WordSpans) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, words.starts, words.ends - words.starts)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of code points and each text's offset into it."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        return code_points, self.offsets - np.searchsorted(
            continuation_offsets, self.offsets
        )
