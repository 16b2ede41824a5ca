"""Merge candidate lists from upstream scorers with no lateness limit. See `expiry` for a bounded-state alternative."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketloom.operators.recommend import DEFAULT_K
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.versions import BatchLog
from basketloom.streaming.base import StreamJob
from basketloom.streaming.request_blocks import (
    BLOCK_BITS,
    DEFAULT_SHARDS,
    NULL_TIME_SENTINEL,
    SLOTS_PER_BLOCK,
    STATE_SCHEMA,
    RequestBlock,
    prepare_shard_lists,
    as_timestamp_ntz,
)

_RANKED_SCHEMA = "request_id bigint, rank int, item_id bigint, score double"
_DEADLINE_MERGE_SCHEMA = (
    "request_id bigint, opened bigint, shards_on_time int, item_ids array<bigint>"
)
_DEADLINE_OUTPUT_SCHEMA = "request_id bigint, opened_at timestamp_ntz, shards_on_time int, timed_out boolean, item_ids array<bigint>"


def _merge_complete_requests(
    shards: int, k: int, key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    block = RequestBlock(*state.getOption or ())
    for pdf in arrivals:
        block.add(pdf)
    top_k, ranks = block.best(k)
    block.entries = top_k
    block.close(block.heard() == shards)
    state.update(block.packed())
    is_complete = block.closed[top_k["slot"]]
    if is_complete.any():
        ids = (key[0] << BLOCK_BITS) + top_k["slot"][is_complete]
        top_k = top_k[is_complete]
        yield pd.DataFrame(
            {
                "request_id": ids,
                "rank": ranks[is_complete],
                "item_id": top_k["item_id"],
                "score": -top_k["cost"],
            }
        )


def _merge_within_deadline(
    shards: int,
    k: int,
    patience: int,
    key: tuple,
    arrivals: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    block = RequestBlock(*state.getOption or ())
    slots = np.unique(np.concatenate([block.add(pdf) for pdf in arrivals]))
    opened_at = block.opened()
    deadlines = np.minimum(opened_at + patience, NULL_TIME_SENTINEL - 1)
    # Deadlines can only move earlier, so late entries are safe to discard.
    block.entries = block.entries[
        block.entries["time"] <= deadlines[block.entries["slot"]]
    ]
    shards_on_time = np.bincount(
        block.lists["slot"][block.lists["time"] <= deadlines[block.lists["slot"]]],
        minlength=SLOTS_PER_BLOCK,
    )
    top_k, _ = block.best(k)
    block.close(block.heard() == shards)
    state.update(block.packed())
    if len(slots := slots[shards_on_time[slots] > 0]):
        top_k = top_k[np.isin(top_k["slot"], slots)]
        yield pd.DataFrame(
            {
                "request_id": (key[0] << BLOCK_BITS) + slots,
                "opened": opened_at[slots],
                "shards_on_time": shards_on_time[slots],
                "item_ids": np.split(
                    top_k["item_id"].copy(), np.searchsorted(top_k["slot"], slots[1:])
                ),
            }
        )


def _apply_stateful_merge(
    shard_lists: DataFrame,
    shards: int,
    k: int,
    merge_fn: Callable,
    schema: str,
    output_mode: str,
) -> DataFrame:
    blocks = prepare_shard_lists(shard_lists, shards, k).groupBy("block")
    return blocks.applyInPandasWithState(
        merge_fn, schema, STATE_SCHEMA, output_mode, GroupStateTimeout.NoTimeout
    )


class CandidateMerger(StreamJob):
    """Appends each request's merged top k exactly once, after all of its shards have arrived."""

    @property
    def _answers(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/answers", _RANKED_SCHEMA)

    def start(
        self, shard_lists: DataFrame, shards: int = DEFAULT_SHARDS, k: int = DEFAULT_K
    ) -> StreamingQuery:
        """Merge lists from shards 0 to `shards` - 1, ignoring others. Pending requests keep a running top k in state."""
        merged = _apply_stateful_merge(
            shard_lists,
            shards,
            k,
            partial(_merge_complete_requests, shards, k),
            _RANKED_SCHEMA,
            "append",
        )
        return self._launch(merged, "append", self._answers.append)

    def result(self) -> DataFrame:
        return self._answers.read()


class DeadlineMerger(StreamJob):
    """Upserts each request's top k from the lists emitted by its deadline, without waiting for missing shards.

    Lateness depends only on event time (`emitted_at`), so an out-of-order list updates the result.
    """

    @property
    def table(self) -> KeyedTable:
        """The output table of merged recommendations."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/answers",
            _DEADLINE_OUTPUT_SCHEMA,
            ["request_id"],
        )

    def start(
        self,
        shard_lists: DataFrame,
        timeout_seconds: float = 5,
        shards: int = DEFAULT_SHARDS,
        k: int = DEFAULT_K,
    ) -> StreamingQuery:
        """Merge lists emitted within `timeout_seconds` of a request's earliest list. Null timestamps count as late."""
        merge_fn = partial(
            _merge_within_deadline, shards, k, round(timeout_seconds * 1e6)
        )
        merged = _apply_stateful_merge(
            shard_lists, shards, k, merge_fn, _DEADLINE_MERGE_SCHEMA, "update"
        ).select(
            "request_id",
            as_timestamp_ntz("opened").alias("opened_at"),
            "shards_on_time",
            F.expr(f"shards_on_time < {shards} AS timed_out"),
            "item_ids",
        )
        return self._launch(merged, "update", self.table.upsert)

    def result(self) -> DataFrame:
        return self.table.read()
