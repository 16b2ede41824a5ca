"""Tests for the streaming merge with request timeouts: output rows and state eviction."""

from datetime import timedelta

import pytest

from basketloom.streaming.expiry import ExpiringMerger, ExpiryPolicy
from tests.comparing import rows_of
from tests.made_up import BIG_ID, DST_START
from tests.mailbox import StreamInputFolder


def at(minutes: float):
    return DST_START + timedelta(minutes=minutes)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that restarts a two-shard job on candidate lists and returns new rows and state block IDs."""
    source = StreamInputFolder(spark, tmp_path, "candidate_lists")
    job = ExpiringMerger(spark, f"{tmp_path}/job")

    def run_batch(*candidate_lists: tuple) -> tuple[list[tuple], list[int]]:
        previous_df = job.result()
        source.deliver(candidate_lists)
        job.start(source.stream, shards=2, k=2).awaitTermination()
        state_df = spark.read.format("statestore").load(f"{job.folder}/checkpoint")
        return rows_of(job.result().exceptAll(previous_df)), sorted(
            row.key.block for row in state_df.collect()
        )

    return run_batch


def test_requests_complete_or_expire_once_and_state_is_evicted(deliver):
    complete = [(1, 0, at(0), [20, 10], [1.5, 1.5]), (1, 1, None, [50], [3.0])]
    incomplete = [
        (2, 1, at(0), [10], [3.0]),
        (3, 0, at(0), None, None),
        (-1, 0, None, [5], [1.0]),
    ]
    assert deliver(*complete, *incomplete) == (
        [(1, "complete", at(0), (), (50, 10), (3.0, 1.5))],
        [-1, 0],
    )

    at_deadline = (3, 1, at(10), [7], [1.0])
    past_deadline = (2, 0, at(10.001), [99], [9.0])
    assert deliver(*complete, at_deadline, past_deadline) == (
        [(3, "complete", at(0), (), (7,), (1.0,))],
        [-1, 0],
    )

    # A candidate list for another block advances event time, so the expired request is emitted by the timer alone.
    rows, _ = deliver((BIG_ID, 0, at(12), [1], [1.0]))
    assert rows == [(2, "expired", at(0), (0,), (10,), (3.0,))]
    assert deliver((2, 0, at(20), [99], [9.0]))[0] == []

    rows, blocks = deliver((4096, 0, at(200), [], []))
    assert rows == [
        (-1, "expired", None, (1,), (5,), (1.0,)),
        (BIG_ID, "expired", at(12), (1,), (1,), (1.0,)),
    ]
    assert blocks == [1]
    assert deliver(complete[0], incomplete[0]) == ([], [1])


def test_state_stays_bounded_with_sparse_ids(deliver):
    for day in range(3):
        request_shard_keys = [
            ((100 * day + n) << 20, n % 2 * shard)
            for n in range(40)
            for shard in (0, 1)
        ]
        rows, blocks = deliver(
            *((*key, at(1440 * day), [1], [1.0]) for key in request_shard_keys)
        )
        assert len(blocks) == 40 and len(rows) == (40 if day else 20)


def test_policy_rejects_timeout_longer_than_state_retention():
    with pytest.raises(ValueError, match="between 0 and memory"):
        ExpiryPolicy(timeout=timedelta(hours=2), memory=timedelta(hours=1))
