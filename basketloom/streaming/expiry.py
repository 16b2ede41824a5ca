"""Merge candidate lists from upstream scorers with bounded state.

Expiry is driven by the watermark: the latest `emitted_at` seen minus the allowed lateness. Each request block sets
an event-time timeout for its earliest deadline or, if it has none, for its eviction time. A block is therefore
processed only when it receives new lists or times out, never by a full scan of the state.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketloom.operators.recommend import DEFAULT_K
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

_LISTS_SCHEMA = (
    "missing_shards array<int>, item_ids array<bigint>, scores array<double>"
)
_OUTCOME_SCHEMA = (
    f"request_id bigint, status string, opened_at timestamp_ntz, {_LISTS_SCHEMA}"
)
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class ExpiryPolicy:
    """Request timeout, allowed lateness and state TTL for the merge.

    A request accepts lists emitted up to `timeout` after its first. A list is guaranteed to be processed if it is
    less than `lateness` behind the latest event time. A request block is evicted `memory` after its last list.
    Late lists are ignored until then; after eviction, they would be treated as new requests.
    """

    timeout: timedelta = timedelta(minutes=10)
    lateness: timedelta = timedelta(minutes=1)
    memory: timedelta = timedelta(hours=1)

    def __post_init__(self):
        if not timedelta(
            0
        ) <= self.timeout <= self.memory or self.lateness <= timedelta(0):
            raise ValueError(
                "lateness must be positive, and timeout must lie between 0 and memory"
            )


def _outcomes(
    block: RequestBlock,
    first_request_id: int,
    is_finished: np.ndarray,
    shards: int,
    k: int,
) -> pd.DataFrame:
    slots = np.flatnonzero(is_finished)
    is_missing = np.ones((SLOTS_PER_BLOCK, shards), bool)
    is_missing[block.lists["slot"], block.lists["shard"]] = False
    top_k, _ = block.best(k)
    top_k = top_k[is_finished[top_k["slot"]]]
    split_indices = np.searchsorted(top_k["slot"], slots[1:])
    return pd.DataFrame(
        {
            "request_id": first_request_id + slots,
            "opened": block.opened()[slots],
            "missing_shards": [
                np.flatnonzero(shard_mask).astype(np.int32)
                for shard_mask in is_missing[slots]
            ],
            "item_ids": np.split(top_k["item_id"].copy(), split_indices),
            "scores": np.split(-top_k["cost"], split_indices),
        }
    )


def _merge_or_expire(
    expiry: ExpiryPolicy,
    shards: int,
    k: int,
    key: tuple,
    arrivals: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    last_seen, *block_state = state.getOption or (0,)
    block = RequestBlock(*block_state)
    watermark = 1000 * state.getCurrentWatermarkMs()
    for pdf in () if state.hasTimedOut else arrivals:
        block.add(pdf)
        event_times = pdf["time"].to_numpy()
        last_seen = int(
            event_times[event_times < NULL_TIME_SENTINEL].max(
                initial=max(last_seen, watermark)
            )
        )
    # Lists with null timestamps may arrive before the first watermark. Their block's TTL starts once it is set.
    last_seen = last_seen or watermark

    evict_at = last_seen + expiry.memory // _MICROSECOND
    deadlines = np.minimum(block.opened() + expiry.timeout // _MICROSECOND, evict_at)
    block.lists, block.entries = (
        rows[
            (rows["time"] <= deadlines[rows["slot"]])
            | (rows["time"] == NULL_TIME_SENTINEL)
        ]
        for rows in (block.lists, block.entries)
    )
    if (
        is_finished := (block.heard() == shards)
        | (block.heard() > 0) & (deadlines < watermark)
    ).any():
        yield _outcomes(block, key[0] << BLOCK_BITS, is_finished, shards, k)
        block.close(is_finished)
    if evict_at < watermark:
        state.remove()
    else:
        state.update((last_seen, *block.packed()))
        state.setTimeoutTimestamp(
            max(1, int(deadlines[block.lists["slot"]].min(initial=evict_at)) // 1000)
        )


def merge_or_expire(
    shard_lists: DataFrame,
    expiry: ExpiryPolicy = ExpiryPolicy(),
    shards: int = DEFAULT_SHARDS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return a stream of (request_id, status, opened_at, missing_shards, item_ids, scores), one row per request.

    The `status` is 'complete' as soon as all shards arrive, or 'expired' once the watermark passes the deadline;
    the arrays then hold the top `k` candidates received. A list with a null or out-of-range timestamp is included
    while its request is pending, and a request with only such lists expires when its block is evicted.
    """
    valid_emitted_at = F.when(
        F.year("emitted_at").between(1970, 2199), F.col("emitted_at")
    )
    prepared = prepare_shard_lists(
        shard_lists.withColumn("emitted_at", valid_emitted_at), shards, k
    )
    with_event_time = prepared.withColumn(
        "clock", F.timestamp_micros(F.nullif("time", F.lit(NULL_TIME_SENTINEL)))
    )
    blocks = with_event_time.withWatermark(
        "clock", f"{expiry.lateness // _MICROSECOND} microseconds"
    ).groupBy("block")
    outcomes = blocks.applyInPandasWithState(
        partial(_merge_or_expire, expiry, shards, k),
        f"request_id bigint, opened bigint, {_LISTS_SCHEMA}",
        f"last_heard bigint, {STATE_SCHEMA}",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    status = F.expr("IF(size(missing_shards) = 0, 'complete', 'expired') AS status")
    opened_at = as_timestamp_ntz("opened").alias("opened_at")
    return outcomes.select(
        "request_id", status, opened_at, "missing_shards", "item_ids", "scores"
    )


class ExpiringMerger(StreamJob):
    """Appends each output row of `merge_or_expire` exactly once."""

    @property
    def _outcomes(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/outcomes", _OUTCOME_SCHEMA)

    def start(
        self,
        shard_lists: DataFrame,
        expiry: ExpiryPolicy = ExpiryPolicy(),
        shards: int = DEFAULT_SHARDS,
        k: int = DEFAULT_K,
    ) -> StreamingQuery:
        """Merge lists from shards 0 to `shards` - 1, ignoring others."""
        return self._launch(
            merge_or_expire(shard_lists, expiry, shards, k),
            "append",
            self._outcomes.append,
        )

    def result(self) -> DataFrame:
        return self._outcomes.read()
