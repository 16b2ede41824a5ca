"""Byte-level byte-pair encoding (BPE) and decoding, without a shuffle.

Each pre-token is first looked up whole in a minimal perfect hash of the vocabulary. On a miss, it is
merged from individual bytes, using a linked list of parts and a min-heap of pair ranks.

Edge cases: a null text or id list is treated as empty. Rows are processed independently, regardless of id.
Special tokens are treated as plain text. Empty input gives empty output. Texts are never truncated; a task
needs about 30 times the size of its longest text in memory, and about 110 times its longest pre-token.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.corpus import select_id_and_text
from basketloom.llm.perfect_hash import find_pilots, lookup_slots
from basketloom.llm.pretokens import SPLIT_PATTERN, Splitter, make_splitter
from basketloom.llm.texts import Texts, slice_by_size, split_batches
from basketloom.operators.arrays import list_lengths

# Pre-tokens are deduplicated within each slice of this size, so each is merged only once per slice.
_SLICE_BYTES = 40 << 20
_PRE_TOKENS_PER_STEP = 1 << 16
_TOKENS_PER_OUTPUT = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line. The rank is also the token id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


def merge_bytes(pre_token: bytes, get_rank: Callable[[bytes], int | None]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token; O(n log n).

    Each part is identified by its start offset. Heap entries pack a pair's rank in the high bits and its offset
    in the low bits, and are stale once `pair_ranks` no longer holds that rank at that offset.
    """
    size = len(pre_token)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pair_ranks = [get_rank(pre_token[left : left + 2]) for left in range(size - 1)]
    heap = [
        rank << 32 | left for left, rank in enumerate(pair_ranks) if rank is not None
    ]
    pair_ranks.append(None)
    heapify(heap)
    while heap:
        entry = heappop(heap)
        left = entry & 0xFFFFFFFF
        if pair_ranks[left] != entry >> 32:
            continue
        right = next_start[left]
        end = next_start[left] = next_start[right]
        prev_start[end] = left
        pair_ranks[right] = None
        rank = pair_ranks[left] = (
            get_rank(pre_token[left : next_start[end]]) if end < size else None
        )
        if rank is not None:
            heappush(heap, rank << 32 | left)
        if left:
            prev = prev_start[left]
            rank = pair_ranks[prev] = get_rank(pre_token[prev:end])
            if rank is not None:
                heappush(heap, rank << 32 | prev)
    ids, left = [], 0
    while left < size:
        ids.append(get_rank(pre_token[left : (left := next_start[left])]))
    return ids


class _Encoder:
    """Per-task encoder that tries a perfect hash lookup and falls back to BPE merging."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pilots: np.ndarray,
        slot_tokens: pa.Array,
        slot_ids: np.ndarray,
    ):
        self._rank_of = ranks.get
        self._pilots = pilots
        self._slot_tokens = slot_tokens
        self._slot_ids = slot_ids

    def ids_of(self, pre_tokens: pa.Array) -> pa.ListArray:
        pre_tokens = pre_tokens.cast(pa.binary())
        slots = lookup_slots(self._pilots, Texts.of(pre_tokens).hashes())
        in_vocab = pc.equal(self._slot_tokens.take(slots), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        hit_ids = pa.ListArray.from_arrays(
            np.arange(in_vocab.sum() + 1), self._slot_ids[slots[in_vocab]]
        )
        misses = pre_tokens.filter(~in_vocab).to_pylist()
        merged_ids = pa.array(
            [merge_bytes(pre_token, self._rank_of) for pre_token in misses],
            hit_ids.type,
        )
        indices = (
            np.where(in_vocab, np.cumsum(in_vocab), len(hit_ids) + np.cumsum(~in_vocab))
            - 1
        )
        return pa.concat_arrays([hit_ids, merged_ids]).take(indices)


def _encode_batches(
    tables: Broadcast, split: Splitter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(*tables.value)
    for batch in split_batches(batches, _SLICE_BYTES):
        distinct_pre_tokens, codes, offsets = split(batch["text"])
        pa.default_memory_pool().release_unused()
        step_starts = range(0, len(distinct_pre_tokens) or 1, _PRE_TOKENS_PER_STEP)
        ids = pa.concat_arrays(
            [
                encoder.ids_of(distinct_pre_tokens.slice(start, _PRE_TOKENS_PER_STEP))
                for start in step_starts
            ]
        )
        for rows in slice_by_size(np.diff(offsets), _TOKENS_PER_OUTPUT):
            bounds = offsets[rows.start : rows.stop + 1]
            ordered_ids = ids.take(codes[bounds[0] : bounds[-1]])
            ids_per_doc = pa.ListArray.from_arrays(
                ordered_ids.offsets.take(bounds - bounds[0]), ordered_ids.values
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids_per_doc})


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return (doc_id, ids) per row, encoding each `pattern` match separately. Capture groups are not allowed."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    split = make_splitter(pattern)
    tokens = pa.array(list(ranks), pa.binary())
    hashes = Texts.of(tokens).hashes()
    pilots = find_pilots(hashes)
    slot_order = np.argsort(lookup_slots(pilots, hashes))
    slot_ids = np.fromiter(ranks.values(), np.int32)[slot_order]
    tables = docs.sparkSession.sparkContext.broadcast(
        (dict(ranks), pilots, tokens.take(slot_order), slot_ids)
    )
    return select_id_and_text(docs).mapInArrow(
        partial(_encode_batches, tables, split), "doc_id bigint, ids array<int>"
    )


def _decode_batches(
    tokens: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in slice_by_size(list_lengths(input_batch["ids"]), _TOKENS_PER_OUTPUT)
    ):
        token_bytes = tokens.value.take(batch["ids"].flatten())
        if token_bytes.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        flat_tokens = Texts.of(token_bytes)
        bounds = batch["ids"].offsets.to_numpy()
        decoded = Texts(
            flat_tokens.data, flat_tokens.offsets[bounds - bounds[0]]
        ).to_arrow()
        yield batch.drop_columns("ids").append_column("decoded", decoded)


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace `ids` with a binary `decoded` column, preserving other columns. An unknown id fails the job."""
    tokens_by_id: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens_by_id[rank] = token
    tokens = encoded.sparkSession.sparkContext.broadcast(
        pa.array(tokens_by_id, pa.large_binary())
    )
    encoded = encoded.drop("decoded")
    schema = (
        encoded.drop("ids").withColumn("decoded", F.lit(None).cast("binary")).schema
    )
    return encoded.mapInArrow(partial(_decode_batches, tokens), schema)
