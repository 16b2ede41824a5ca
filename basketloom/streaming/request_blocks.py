"""State for streams that merge the ranked lists emitted for each request by several upstream scorers (shards).

Input rows are (request_id, shard, emitted_at, item_ids, scores). A shard may emit duplicate lists.

Adjacent request ids are in flight at the same time, so a block of them shares one state row and one vectorized
call. Once its response is final, a request is closed: its lists are evicted from the state, and a single bit
is retained so that redelivered lists are ignored.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.ranked_lists import top_k_entries, zip_scored_items
from basketloom.operators.arrays import positions_in_lists
from basketloom.streaming.base import deduplicate_within_partitions

DEFAULT_SHARDS = 4
BLOCK_BITS = 12
SLOTS_PER_BLOCK = 1 << BLOCK_BITS
NULL_TIME_SENTINEL = 1 << 62
STATE_SCHEMA = "closed binary, lists binary, entries binary"

_MICROSECOND = "INTERVAL '0.000001' SECOND"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# `slot` is a request's offset within its block, and `time` is in epoch microseconds.
_LIST_DTYPE = np.dtype([("slot", "i8"), ("shard", "i8"), ("time", "i8")])
_ENTRY_DTYPE = np.dtype(
    [("slot", "i8"), ("time", "i8"), ("cost", "f8"), ("item_id", "i8")]
)


class RequestBlock:
    """State for one block: a mask of `closed` requests, and the `lists` and `entries` of the open ones."""

    def __init__(
        self,
        closed: bytes = bytes(SLOTS_PER_BLOCK // 8),
        lists: bytes = b"",
        entries: bytes = b"",
    ):
        self.closed = np.unpackbits(np.frombuffer(closed, np.uint8)).view(bool)
        self.lists = np.frombuffer(lists, _LIST_DTYPE)
        self.entries = np.frombuffer(entries, _ENTRY_DTYPE)

    def add(self, incoming_pdf: pd.DataFrame) -> np.ndarray:
        """Add new lists, skipping duplicates and closed requests, and return their slots."""
        lists = np.concatenate(
            [
                self.lists,
                np.rec.fromarrays(
                    [incoming_pdf[name] for name in _LIST_DTYPE.names], _LIST_DTYPE
                ),
            ]
        )
        unique_indices = np.unique(
            lists["slot"] << 32 | lists["shard"], return_index=True
        )[1]
        unique_indices = unique_indices[~self.closed[lists["slot"][unique_indices]]]
        new_indices = unique_indices[unique_indices >= len(self.lists)]
        costs, item_ids = (
            incoming_pdf[name].to_numpy()[new_indices - len(self.lists)]
            for name in ("cost", "item_id")
        )
        parent_lists = np.repeat(
            lists[new_indices],
            incoming_pdf["length"].to_numpy()[new_indices - len(self.lists)],
        )
        if len(parent_lists):
            columns = (
                parent_lists["slot"],
                parent_lists["time"],
                np.concatenate(costs),
                np.concatenate(item_ids),
            )
            self.entries = np.concatenate(
                [self.entries, np.rec.fromarrays(columns, _ENTRY_DTYPE)]
            )
        self.lists = lists[unique_indices]
        return lists["slot"][new_indices]

    def best(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each request's top `k` entries, sorted by slot and rank, and their 1-based ranks."""
        ranked = self.entries[
            np.lexsort([self.entries[name] for name in ("item_id", "cost", "slot")])
        ]
        ranks = positions_in_lists(np.bincount(ranked["slot"])) + 1
        return ranked[ranks <= k], ranks[ranks <= k]

    def opened(self) -> np.ndarray:
        """Return the earliest list timestamp for each slot."""
        times = np.full(SLOTS_PER_BLOCK, NULL_TIME_SENTINEL)
        np.minimum.at(times, self.lists["slot"], self.lists["time"])
        return times

    def heard(self) -> np.ndarray:
        """Return the number of buffered lists for each slot."""
        return np.bincount(self.lists["slot"], minlength=SLOTS_PER_BLOCK)

    def close(self, finished_mask: np.ndarray) -> None:
        """Close the requests selected by `finished_mask` and evict their lists."""
        self.closed |= finished_mask
        self.lists, self.entries = (
            rows[~self.closed[rows["slot"]]] for rows in (self.lists, self.entries)
        )

    def packed(self) -> tuple[bytes, bytes, bytes]:
        """Serialize the state as a tuple of constructor arguments."""
        return (
            np.packbits(self.closed).tobytes(),
            self.lists.tobytes(),
            self.entries.tobytes(),
        )


def prepare_shard_lists(lists_df: DataFrame, num_shards: int, k: int) -> DataFrame:
    """Truncate lists from shards 0 to `num_shards` - 1 to their top `k` and key them by `block` for `RequestBlock`."""
    if num_shards < 1 or k < 1:
        raise ValueError("shards and k must be positive")
    valid_df = lists_df.where(f"shard BETWEEN 0 AND {num_shards - 1}")
    prepared_df = valid_df.withColumn(
        "entries", top_k_entries(zip_scored_items("item_ids", "scores"), k)
    ).selectExpr(
        f"shiftright(request_id, {BLOCK_BITS}) AS block",
        f"request_id & {SLOTS_PER_BLOCK - 1} AS slot",
        "shard",
        f"coalesce((emitted_at - {_EPOCH}) DIV {_MICROSECOND}, {NULL_TIME_SENTINEL}) AS time",
        "size(entries) AS length",
        "entries.cost",
        "entries.item_id",
    )
    return deduplicate_within_partitions(prepared_df, ["block", "slot", "shard"])


def as_timestamp_ntz(time_col: str) -> Column:
    """Convert a column of epoch microseconds to TIMESTAMP_NTZ, mapping the sentinel to null."""
    return F.expr(
        f"{_EPOCH} + {_MICROSECOND} * nullif({time_col}, {NULL_TIME_SENTINEL})"
    )
