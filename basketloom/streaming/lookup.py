"""Stateful lookup join between a stream and a large table, with a per-batch cost independent of the table size.

A stream-static join scans the whole table in every micro-batch. Here the table's files are a second streaming
source, read only by the first batch. They bootstrap the state as hash buckets of rows, called pages, and later
batches fetch only the pages for their join keys from the state store. To handle skew, each page is replicated and
stream rows are salted across the replicas, so a hot key with a third of all rows is served by several tasks. Each
replica accessed costs a Python round trip, so when row order is deterministic, only rows of hot pages are salted.

Spark sizes Arrow batches to and from Python by row count alone, although each row may carry a whole page of state.
Worker memory is therefore bounded by `few_pages_at_a_time`, and by emitting at least one row for every page.

Rows are serialized as JSON, which preserves nullable integers and nested values where pandas would not.
"""

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from tempfile import SpooledTemporaryFile
from typing import IO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketloom.operators.arrays import coalesce_batches

ROWS_PER_PAGE = 256
DEFAULT_COPIES = 4
ROWS_PER_ARROW_BATCH = 500

_ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows buffered while their page is being built spill to the worker's disk above this size.
_WAITING_BYTES = 1 << 20
# Hot pages are detected within coalesced batches of this size.
_STRETCH_BYTES = 2 << 20
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@contextmanager
def few_pages_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches at `ROWS_PER_ARROW_BATCH` rows for the lifetime of any stream started in this context."""
    original_limit = int(spark.conf.get(_ARROW_BATCH_ROWS))
    spark.conf.set(
        _ARROW_BATCH_ROWS,
        (
            original_limit
            if 0 < original_limit < ROWS_PER_ARROW_BATCH
            else ROWS_PER_ARROW_BATCH
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_ROWS, original_limit)


def _unsalt_cold_pages(
    share: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reset a row's salt to 0 unless its page accounts for more than `share` of the coalesced batch."""
    for batch in coalesce_batches(batches, _STRETCH_BYTES):
        _, _, page_indices, counts = np.unique_all(batch["page"].to_numpy())
        salt = np.where(
            counts[page_indices] > share * len(batch), batch["copy"].to_numpy(), 0
        )
        yield from batch.set_column(
            batch.column_names.index("copy"), "copy", [salt]
        ).to_batches()


def _store_page_and_replay_chunks(
    chunks: Iterable[list[np.ndarray]], state: GroupState, spill_file: IO[bytes]
) -> Iterator[list[np.ndarray]]:
    """Initialize a page's state from the table rows in `chunks`, then replay all chunks from `spill_file`."""
    page_ids, page_rows, num_chunks = [], [], 0
    for ids, rows, is_table_row in chunks:
        page_ids += ids[is_table_row].tolist()
        page_rows += rows[is_table_row].tolist()
        pickle.dump([ids, rows, is_table_row], spill_file)
        num_chunks += 1
    state.update((page_ids, page_rows))
    spill_file.seek(0)
    return (pickle.load(spill_file) for _ in range(num_chunks))


def _look_up(
    tally: Accumulator | None,
    _key: tuple,
    frames: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    chunks = (
        [pdf[name].to_numpy() for name in ("id", "row", "stored")] for pdf in frames
    )
    has_output = False
    with SpooledTemporaryFile(_WAITING_BYTES) as spill_file:
        if not state.exists:
            chunks = _store_page_and_replay_chunks(chunks, state, spill_file)
        page_ids, page_rows = map(pd.Index, state.get)
        if tally:
            tally.add(len(page_ids))
        for ids, rows, is_table_row in chunks:
            indices = page_ids.get_indexer(ids)
            if (matched := (indices >= 0) & ~is_table_row).any():
                has_output = True
                yield pd.DataFrame(
                    {"asking": rows[matched], "found": page_rows[indices[matched]]}
                )
    if not has_output:
        # State is only flushed with a full batch of output rows, so emit a placeholder to keep pages from accumulating.
        yield pd.DataFrame({"asking": [None], "found": [None]})


@dataclass(frozen=True)
class StateTable:
    """A Parquet lookup table with a unique bigint `key`. Fields must not change between restarts."""

    path: str
    schema: str
    key: str
    pages: int
    copies: int

    @classmethod
    def write(
        cls, lookup_df: DataFrame, key: str, path: str, copies: int = DEFAULT_COPIES
    ) -> "StateTable":
        """Write a lookup table to `path`, which must outlive the streams that use it."""
        lookup_df.write.parquet(path, "overwrite")
        row_count = (
            lookup_df.sparkSession.read.schema(lookup_df.schema).parquet(path).count()
        )
        return cls(
            path,
            lookup_df.schema.toNullable().toDDL(),
            key,
            1 + row_count // ROWS_PER_PAGE,
            copies,
        )

    def join(
        self,
        stream_df: DataFrame,
        tally: Accumulator | None = None,
        stable_order: bool = False,
    ) -> DataFrame:
        """Inner join a stream with the table on `key`. Start the query inside `few_pages_at_a_time`.

        `tally` counts the rows fetched from the state store. `stable_order` reduces those reads, but requires that
        a retried task sees its rows in the same order. That holds for a file source, but not after a shuffle.
        """
        lookup_df = stream_df.sparkSession.readStream.schema(self.schema).parquet(
            self.path
        )
        replicated_df = self._paged(lookup_df, True).withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(self.copies - 1)))
        )
        by_page = (
            self._dealt(stream_df, stable_order)
            .union(replicated_df)
            .groupBy("page", "copy")
        )
        matched_df = by_page.applyInPandasWithState(
            partial(_look_up, tally),
            "asking string, found string",
            "ids array<bigint>, rows array<string>",
            "append",
            GroupStateTimeout.NoTimeout,
        ).where("asking IS NOT NULL")
        return matched_df.select(
            F.from_json("asking", stream_df.schema, _EXACT_TIMES).alias("asking"),
            F.from_json("found", lookup_df.drop(self.key).schema, _EXACT_TIMES).alias(
                "found"
            ),
        ).select("asking.*", "found.*")

    def _dealt(self, stream_df: DataFrame, stable_order: bool) -> DataFrame:
        # Include the input partition id in the salt so that even exact duplicates spread across replicas.
        salt = F.pmod(F.hash("row", F.spark_partition_id()), F.lit(self.copies))
        salted_df = self._paged(stream_df, False).withColumn("copy", salt)
        # A cold page adds at most 1 / copies to a task's average load. With fewer than `min_pages` pages, most are hot.
        min_pages = (
            int(stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            * self.copies
        )
        if stable_order and self.copies > 1 and self.pages > min_pages:
            return salted_df.mapInArrow(
                partial(_unsalt_cold_pages, 1 / min_pages), salted_df.schema
            )
        return salted_df

    def _paged(self, rows: DataFrame, stored: bool) -> DataFrame:
        join_key = F.col(self.key).cast("bigint")
        return rows.where(join_key.isNotNull()).select(
            F.pmod(F.xxhash64(join_key), F.lit(self.pages)).alias("page"),
            join_key.alias("id"),
            F.to_json(F.struct("*"), _EXACT_TIMES).alias("row"),
            F.lit(stored).alias("stored"),
        )
