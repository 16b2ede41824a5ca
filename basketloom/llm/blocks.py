"""A corpus stored as compressed blocks of whole documents, for operators that make multiple passes.

A block is the unit of pre-aggregation, and results for its documents are routed back to its address.
Blocks are materialized as a table on shared storage, so a retried task reads identical data.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.llm.corpus import (
    select_id_and_text,
    deduplicate_by_key,
    get_shuffle_partitions,
)
from basketloom.llm.parcels import compress, decompress
from basketloom.llm.texts import Texts, split_batches

BLOCK_BYTES = 4 << 20
DOCUMENT_BITS = 16

_PACKED = "n_bytes bigint, n_words bigint, doc_ids binary, offsets binary, data binary, place int"


class Block(NamedTuple):
    """A block of at most `2 ** DOCUMENT_BITS` documents, sorted by id."""

    address: int
    doc_ids: np.ndarray
    texts: Texts


def _serialize_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(
        split_batches(batches, block_bytes, 1 << DOCUMENT_BITS)
    ):
        batch = batch.sort_by("doc_id")
        texts = Texts.of(batch["text"])
        row = {
            "n_bytes": len(texts.data),
            "n_words": len(texts.words().starts),
            "doc_ids": compress(batch["doc_id"].to_numpy()),
            "offsets": compress(texts.offsets),
            "data": compress(texts.data),
            "place": np.int32(block_index),
        }
        yield pa.RecordBatch.from_pylist([row])


def _deserialize_block(rows: pa.Table | pa.RecordBatch, row: int = 0) -> Block:
    doc_ids, offsets, data = (
        decompress(rows[name][row].as_py()) for name in ("doc_ids", "offsets", "data")
    )
    return Block(
        rows["address"][row].as_py(),
        doc_ids.view(np.int64),
        Texts(data, offsets.view(np.int64)),
    )


class BlockedCorpus:
    """Documents stored as blocks after applying `corpus.select_id_and_text` and `corpus.deduplicate_by_key`."""

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        serialized = deduplicate_by_key(select_id_and_text(docs)).mapInArrow(
            partial(_serialize_blocks, BLOCK_BYTES), _PACKED
        )
        blocks = materialize(serialized.withColumn("packer", F.spark_partition_id()))
        totals = blocks.selectExpr(
            "count(*)", "sum(n_bytes)", "sum(n_words)", "max(place) + 1"
        ).first()
        self.count, self.n_bytes, self.n_words, max_blocks_per_partition = (
            total or 0 for total in totals
        )
        # Nearly consecutive addresses partition evenly, whereas hash partitioning so few rows would cause skew.
        self._table = blocks.selectExpr(
            f"packer * {max_blocks_per_partition} + place AS address",
            "doc_ids",
            "offsets",
            "data",
        )

    def map(
        self, func: Callable[[Block], Iterable[pa.Table]], schema: str
    ) -> DataFrame:
        """Apply `func` to each block and return all resulting rows."""

        def map_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    for table in func(_deserialize_block(batch, row)):
                        yield from table.to_batches()

        return self._table.mapInArrow(map_blocks, schema)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
        sample_modulus: int = 1,
    ) -> DataFrame:
        """Cogroup blocks and messages by address and apply `func` to each block, even if it has no messages.

        If `sample_modulus` is greater than 1, only about one in `sample_modulus` blocks is processed.
        """
        is_sampled = (
            F.pmod(F.xxhash64("address"), F.lit(sample_modulus)) == 0
            if sample_modulus > 1
            else F.lit(True)
        )
        n_partitions = max(
            1, min(get_shuffle_partitions(self.spark), 2 * self.count // sample_modulus)
        )
        grouped_blocks, grouped_messages = (
            df.filter(is_sampled)
            .repartitionById(n_partitions, "address")
            .groupBy("address")
            for df in (self._table, messages)
        )
        return grouped_blocks.cogroup(grouped_messages).applyInArrow(
            lambda block, block_messages: func(
                _deserialize_block(block), block_messages
            ),
            schema,
        )
