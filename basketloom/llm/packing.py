"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed one.

`chunk_documents` splits documents into pieces, `pack_sequences` assigns each piece a slot, and `assemble`
concatenates them. Token ids are serialised as 4-byte little-endian integers, the format that trainers store.

The planner in `bin_plan` receives only the piece count per length. Pieces are then indexed in length order,
in parallel even when the lengths are heavily skewed, and each index maps to a slot in the plan.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketloom.folders import materialize
from basketloom.llm.bin_plan import BinPlan, plan_bins
from basketloom.llm.corpus import select_id_and_text, get_shuffle_partitions
from basketloom.llm.texts import Texts, slice_by_size, counts_to_offsets, split_batches
from basketloom.operators.arrays import (
    as_lists,
    flat_values,
    list_lengths,
    positions_in_lists,
)
from basketloom.operators.sizing import estimated_bytes

# A lane (salt bucket) targets the average number of pieces per shuffle partition, capped at this value.
PIECES_PER_LANE = 250_000
MAX_REMEMBERED_WORDS = 1 << 20

_STORED_BYTES_PER_TASK = 128 << 20
_SLICE_BYTES = 4 << 20
_CHARACTERS_PER_CALL = 4096
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SPACED_WORDS = " One,\ttwo  it's\n\n3.5\v\f\r"


class _Encoder:
    """Tokenizer wrapper that caches token ids per distinct word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer: Tokenizer, max_words: int):
        self._tokenizer = tokenizer
        self._max_words = max_words
        self._words, self._ids = pa.array([], pa.string()), self._encode([])
        self._by_word = (
            self._encode([_SPACED_WORDS]).values
            == self._encode(_SPACED_WORDS.split()).values
        )

    def _encode(self, strings: list[str]) -> pa.ListArray:
        """Encode each string independently. Unlike the library's batch API, this uses only the task's single core."""
        ids = array("I")
        counts = np.zeros(len(strings), np.int64)
        for batch_slice in slice_by_size(
            np.fromiter(map(len, strings), np.int64), _CHARACTERS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                strings[batch_slice], is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            counts[batch_slice] = np.bincount(
                np.array(encoding.word_ids, np.int64),
                minlength=len(counts[batch_slice]),
            )
        return as_lists(np.asarray(ids, "<u4"), counts)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # The cache is the larger side, so look up the cached words in the input rather than the reverse.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._ids, self._encode(uncached.to_pylist())])
        self._words, self._ids = (
            pa.concat_arrays([self._words, uncached])[: self._max_words],
            ids[: self._max_words],
        )
        return ids.take(cache_indices)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offset of each text within them."""
        if not self._by_word:
            ids_per_text = self._encode(texts.to_pylist())
            return flat_values(ids_per_text), counts_to_offsets(
                list_lengths(ids_per_text)
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            flat_values(ids_per_word),
            counts_to_offsets(list_lengths(ids_per_word))[
                counts_to_offsets(list_lengths(words))
            ],
        )


def _chunk_batches(
    definition: Broadcast,
    capacity: int,
    end_id: int,
    max_words: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = _Encoder(Tokenizer.from_str(definition.value), max_words)
    for batch in split_batches(batches, _SLICE_BYTES):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = positions_in_lists(piece_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": Texts(
                    ids.view(np.uint8), 4 * counts_to_offsets(lengths)
                ).to_arrow(),
            }
        )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids). Token ids come from a `tokenizers` .json file, without special
    tokens, truncation or padding. A null or empty text produces one piece containing `end_id`. Rows with a null or
    duplicate doc_id are processed normally, and empty input gives empty output. Peak task memory is about 300 times
    the size of the longest word, or of the longest text if the tokenizer preserves whitespace.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sc = docs.sparkSession.sparkContext
    chunk_fn = partial(
        _chunk_batches,
        sc.broadcast(tokenizer.to_str()),
        capacity,
        end_id,
        MAX_REMEMBERED_WORDS,
    )
    # Coalesce small partitions, since the word cache hit rate improves as a task processes more text.
    waves = min(
        1 + estimated_bytes(docs) // (_STORED_BYTES_PER_TASK * sc.defaultParallelism),
        10_000,
    )
    return (
        select_id_and_text(docs)
        .coalesce(waves * sc.defaultParallelism)
        .mapInArrow(chunk_fn, _PIECES)
    )


def _index_by_length(
    pieces: DataFrame, counts: dict[int, int], capacity: int
) -> DataFrame:
    """Index materialised (length, draw, row) rows from 0 in length order, salting frequent lengths to avoid skew."""
    histogram = [counts.get(length, 0) for length in range(capacity + 1)]
    bucket_size = min(
        PIECES_PER_LANE,
        1 + sum(histogram) // get_shuffle_partitions(pieces.sparkSession),
    )
    n_buckets = 1 + np.array(histogram) // bucket_size
    length_offsets = np.array([0, *accumulate(histogram)])
    salted = pieces.withColumn(
        "lane", F.pmod("draw", F.lit(n_buckets)[F.col("length")])
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_starts = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("first", F.lit(length_offsets)[F.col("length")] + n_preceding)
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    return salted.join(bucket_starts, ["length", "lane"]).select(
        "row", (F.col("first") + index_in_bucket).alias("number")
    )


def _build_slot_lookup(plan: BinPlan):
    """Return a UDF that maps a piece index to a struct of sequence_id, offset and fixed."""
    length, first_id, n_sequences, copies, offset = (
        np.array(plan.runs, np.int64).reshape(-1, 5).T
    )
    run_starts = counts_to_offsets(n_sequences * copies)
    n_fixed = plan.fixed

    def lookup_slots(indices: pa.Array) -> pa.Array:
        run = np.searchsorted(run_starts, indices.to_numpy(), "right") - 1
        sequence_index, copy_index = np.divmod(
            indices.to_numpy() - run_starts[run], copies[run]
        )
        columns = [
            first_id[run] + sequence_index,
            offset[run] + copy_index * length[run],
            first_id[run] < n_fixed,
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset", "fixed"])

    return F.arrow_udf(lookup_slots, "sequence_id bigint, offset bigint, fixed boolean")


def pack_sequences(pieces: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Add a dense, zero-based `sequence_id` and a contiguous `offset` to each (doc_id, piece, length, ...) row.

    `fixed` marks sequences that the reduction step proved to be part of an optimal packing. Existing columns with
    these three names are replaced; all others pass through. Pieces of equal length are assigned slots by a hash of
    `seed`, doc_id and piece, and duplicate rows each get their own slot. Raises ValueError if a length is null or
    outside 1 to `capacity`. Empty input gives empty output.
    """
    passthrough = pieces.drop("sequence_id", "offset", "fixed")
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .cast("int")
        .alias("length")
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "piece").alias("draw")
    materialized = materialize(
        passthrough.select(length, sort_key, F.struct("*").alias("row"))
    )
    counts = dict(materialized.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    slot = _build_slot_lookup(plan_bins(counts, capacity))("number").alias("slot")
    return (
        _index_by_length(materialized, counts, capacity)
        .select("row", slot)
        .select("row.*", "slot.*")
    )


def assemble(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, ids, doc_ids, offsets), with each document's start offset."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    concat_expr = (
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    return grouped.selectExpr(
        "sequence_id", concat_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )
