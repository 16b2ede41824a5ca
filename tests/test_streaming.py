"""Tests for streaming jobs across micro-batches, crashes and restarts."""

import random
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from basketloom.folders import save_table
from basketloom.model import FactorModel
from basketloom.operators.recommend import Recommender, explode_recommendations
from basketloom.plans import live_feed, serving
from basketloom.schemas import FACTORS_SCHEMA
from basketloom.sources.registry import ModelRegistry
from basketloom.sources.tables import TABLE_SCHEMAS, Tables
from basketloom.sources.versions import NumberedFolders
from basketloom.streaming.base import drain
from basketloom.streaming.candidates import CandidateMerger, DeadlineMerger
from basketloom.streaming.conversions import ConversionTracker
from basketloom.streaming.ingest import NewPairs, TransactionIngest, UserVectorUpdates
from basketloom.streaming.request_blocks import RequestBlock
from basketloom.streaming.sales import (
    FrequentProducts,
    StoreLeaderboard,
    TrendingProducts,
)
from basketloom.streaming.serving import (
    RecommendationServer,
    ReleaseSchedule,
    ScheduledServer,
    SwappingServer,
)
from basketloom.streaming.traffic import RequestRates, RequestSessions
from tests import made_up
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.made_up import DST_START, DST_START_EPOCH_DAY
from tests.mailbox import StreamInputFolder, corrupt_files

RELEASE_TABLES = ("model_releases", "release_user_lines", "release_item_lines")


def run_with_crash_recovery(
    spark, base_dir: Path, job_type, table_names: list[str], *static
):
    """Run a job on shuffled rows in two batches, failing the second after it commits output and then retrying it."""
    tables = made_up.make_skewed_tables()
    rng = random.Random(1)
    rows_by_source = {
        StreamInputFolder(spark, base_dir, name): rng.sample(
            tables[name], len(tables[name])
        )
        for name in table_names
    }

    def run_job():
        return job_type(spark, f"{base_dir}/job").catch_up(
            *(source.stream for source in rows_by_source), *static
        )

    def commit_then_fail(output, number, commit=NumberedFolders._commit):
        commit(output, number)
        raise InterruptedError

    for source, rows in rows_by_source.items():
        source.deliver(rows[::2])
    run_job()
    for source, rows in rows_by_source.items():
        source.deliver(rows[1::2])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(NumberedFolders, "_commit", commit_then_fail)
        run_job()
    return run_job()


def read_block_state(spark, job) -> RequestBlock:
    return RequestBlock(
        *spark.read.format("statestore")
        .load(f"{job.folder}/checkpoint")
        .first()
        .value.groupState
    )


def nothing(_tables: Tables) -> list:
    return []


def scheduled(tables: Tables) -> list:
    return [
        ReleaseSchedule(
            tables.model(), lambda: tuple(tables[name] for name in RELEASE_TABLES)
        )
    ]


@pytest.mark.parametrize(
    "job_type, streams, static, statement",
    [
        (
            CandidateMerger,
            ["candidate_lists"],
            nothing,
            serving.STREAM_MERGE_CANDIDATES_SQL,
        ),
        (
            DeadlineMerger,
            ["candidate_lists"],
            nothing,
            serving.STREAM_CANDIDATES_WITH_DEADLINE_SQL,
        ),
        (
            StoreLeaderboard,
            ["txn_lines"],
            nothing,
            live_feed.STREAM_STORE_LEADERBOARD_SQL,
        ),
        (
            TrendingProducts,
            ["txn_lines"],
            nothing,
            live_feed.STREAM_TRENDING_PRODUCTS_SQL,
        ),
        (
            NewPairs,
            ["txn_lines"],
            lambda tables: [tables["receipts"]],
            live_feed.STREAM_NEW_PAIRS_SQL,
        ),
        (
            RequestSessions,
            ["request_lines"],
            nothing,
            serving.STREAM_REQUEST_SESSIONS_SQL,
        ),
        (
            RequestRates,
            ["request_lines"],
            lambda tables: [tables.user_vectors()],
            serving.STREAM_REQUEST_RATES_SQL,
        ),
        (
            ConversionTracker,
            ["request_lines", "txn_lines"],
            lambda tables: [tables["catalogue"], Recommender(tables.model())],
            serving.STREAM_RECOMMENDATION_CONVERSIONS_SQL,
        ),
        (ScheduledServer, ["request_lines"], scheduled, serving.STREAM_MODEL_SWAP_SQL),
    ],
    ids=[
        "merge",
        "deadline",
        "leaderboard",
        "trending",
        "new_pairs",
        "sessions",
        "rates",
        "conversions",
        "releases",
    ],
)
def test_crash_recovery_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job_type, streams, static, statement
):
    result = run_with_crash_recovery(
        spark, tmp_path, job_type, streams, *static(Tables(spark, awkward_dir))
    )
    assert_same_rows(result, run_sql(awkward_dir, statement))


def test_serving_responds_exactly_once_after_crash(spark, awkward_dir, tmp_path):
    recommender = Recommender(Tables(spark, awkward_dir).model())
    responses = run_with_crash_recovery(
        spark, tmp_path, RecommendationServer, ["request_lines"], recommender
    )
    assert_same_rows(
        explode_recommendations(responses),
        run_sql(awkward_dir, serving.SERVE_RECOMMENDATIONS_JOB_SQL),
    )


def test_ingest_quarantines_exactly_once_after_crash(spark, awkward_dir, tmp_path):
    receipts = run_with_crash_recovery(
        spark, tmp_path, TransactionIngest, ["txn_lines"]
    )
    expected = run_sql(awkward_dir, live_feed.STREAM_INGEST_TRANSACTIONS_SQL)
    assert_same_rows(receipts.select(expected.column_names), expected)
    assert set(
        receipts.select("customer_location.city", "store_location.city").collect()
    ) == {("Town", "Port")}
    assert TransactionIngest(spark, f"{tmp_path}/job").quarantine.read().count() == 10


def test_user_vectors_count_each_item_once_after_crash(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    static = tables["catalogue"], tables.item_vectors()
    recovered = rows_of(
        run_with_crash_recovery(
            spark, tmp_path, UserVectorUpdates, ["txn_lines"], *static
        )
    )
    baseline = rows_of(
        UserVectorUpdates(spark, f"{tmp_path}/smooth").catch_up(
            tables.as_stream("txn_lines"), *static
        )
    )
    assert recovered == [
        (key, pytest.approx(vector), item_count) for key, vector, item_count in baseline
    ]


def test_completed_request_is_emitted_and_its_candidates_evicted(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "candidate_lists")
    job = CandidateMerger(spark, f"{tmp_path}/job")
    first_shard_rows = [
        (1, 0, None, [20, 10], [1.5, 1.5]),
        (2, 0, None, [10, 20], [3.0, 1.0]),
    ]
    last_shard_rows = [(1, 1, None, [50, 30], [3.0, 0.5])]
    merged = [(1, 1, 50, 3.0), (1, 2, 10, 1.5)]
    for rows, expected in [
        (first_shard_rows, []),
        (last_shard_rows, merged),
        (first_shard_rows + last_shard_rows, merged),
    ]:
        source.deliver(rows)
        job.start(source.stream, shards=2, k=2).awaitTermination()
        assert rows_of(job.result()) == expected

    assert read_block_state(spark, job).entries["slot"].tolist() == [2, 2]


def test_deadline_merger_emits_completed_request_once_and_evicts_its_lists(
    spark, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "candidate_lists")
    job = DeadlineMerger(spark, f"{tmp_path}/job")
    candidate_lists = [
        (1, 0, DST_START, [20], [1.0]),
        (1, 1, DST_START, [30], [2.0]),
        (2, 0, DST_START, [10], [3.0]),
    ]
    for _ in range(2):
        source.deliver(candidate_lists)
        job.start(source.stream, shards=2).awaitTermination()
    assert rows_of(job.result()) == [
        (1, DST_START, 2, False, (30, 20)),
        (2, DST_START, 1, True, (10,)),
    ]
    assert spark.read.parquet(f"{tmp_path}/job/answers/changes/batch=1").isEmpty()
    block = read_block_state(spark, job)
    assert (
        block.lists["slot"].tolist() == block.entries["slot"].tolist() == [2]
        and block.closed[1]
    )


def test_new_pairs_does_not_reread_archive_in_later_batches(spark, tmp_path):
    receipts = made_up.make_df(
        spark, [(1, ["A"])], "customer_id bigint, products array<string>"
    )
    receipts = save_table(receipts, f"{tmp_path}/receipts")
    source = StreamInputFolder(spark, tmp_path, "txn_lines")
    job = NewPairs(spark, f"{tmp_path}/job")
    job.catch_up(source.stream, receipts)
    corrupt_files(
        tmp_path.glob("receipts/*.parquet"), tmp_path.glob("job/archived/*/*.parquet")
    )
    source.deliver([(0, made_up.make_feed_line(customer=1, products="AB"))])
    assert rows_of(job.catch_up(source.stream, receipts)) == [(1, "B")]


def test_conversion_tracker_skips_unrelated_partitions_and_factor_files_in_later_batches(
    spark, tmp_path
):
    vectors = made_up.make_df(spark, [(7, [1.0])], FACTORS_SCHEMA)
    recommender = Recommender(
        FactorModel(save_table(vectors, f"{tmp_path}/users"), vectors)
    ).hold_ready()
    catalogue = made_up.make_df(spark, [(7, {})], TABLE_SCHEMAS["catalogue"])
    requests, feed = (
        StreamInputFolder(spark, tmp_path, table)
        for table in ("request_lines", "txn_lines")
    )

    def run_job():
        return ConversionTracker(spark, f"{tmp_path}/job").catch_up(
            requests.stream, feed.stream, catalogue, recommender
        )

    requests.deliver([(n, DST_START + timedelta(days=100 * n), "7") for n in range(3)])
    run_job()
    _, middle_partition, _ = sorted(tmp_path.glob("job/events/commit=0/part=*"))
    corrupt_files(middle_partition.glob("*.parquet"), tmp_path.glob("users/*.parquet"))
    feed.deliver(
        [
            (
                n,
                made_up.make_feed_line(
                    7, day=DST_START_EPOCH_DAY + 1 + 100 * n, products=["{}"]
                ),
            )
            for n in (0, 2)
        ]
    )
    assert rows_of(run_job().select("request_id", "converted")) == [
        (0, True),
        (1, False),
        (2, True),
    ]
    recommender.release()


def test_late_request_merges_sessions_across_midnight_and_rewrites_one_partition(
    spark, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "request_lines")
    job = RequestSessions(spark, f"{tmp_path}/job")
    before, after, later = (
        DST_START + timedelta(minutes=minutes) for minutes in (-30, 30, 100_000)
    )
    source.deliver([(0, before, "7"), (1, after, "7"), (2, later, "7")])
    assert job.catch_up(source.stream).count() == 3
    source.deliver([(3, DST_START, "7")])
    assert rows_of(job.catch_up(source.stream)) == [
        (7, before, after, 3),
        (7, later, later, 1),
    ]
    assert len(list(tmp_path.glob("job/sessions/commit=1/part=*"))) == 1


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "txn_lines")
    job = FrequentProducts(spark, f"{tmp_path}/job")
    for batch in range(2):
        baskets = [
            [f"{batch}-{n}-{position}" for position in range(199)] + ["steady"]
            for n in range(200)
        ]
        source.deliver(
            enumerate(made_up.make_feed_line(products=basket) for basket in baskets)
        )
        report = job.catch_up(source.stream)
    assert rows_of(report) == [("steady", pytest.approx(400, abs=40), 80_000)]


def test_trending_results_can_be_filtered_to_recent_windows(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "txn_lines")
    job = TrendingProducts(spark, f"{tmp_path}/job")
    source.deliver(
        enumerate(
            [
                made_up.make_feed_line(day=9.5, products="AA"),
                made_up.make_feed_line(day=10, products="B"),
            ]
        )
    )
    job.start(source.stream, days=2, k=1).awaitTermination()
    recent = job.result(since=date(1970, 1, 10))
    assert rows_of(recent) == [
        (date(1970, 1, 10), 1, "A", 2),
        (date(1970, 1, 11), 1, "B", 1),
    ]


def test_new_sale_reranks_only_affected_windows(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "txn_lines")
    job = TrendingProducts(spark, f"{tmp_path}/job")
    source.deliver([(0, made_up.make_feed_line(day=10))])
    initial_files = job.catch_up(source.stream).inputFiles()
    corrupt_files(tmp_path.glob("job/units/*/*/*.parquet"))
    source.deliver([(1, made_up.make_feed_line(day=300))])
    rankings = job.catch_up(source.stream)
    assert rankings.count() == 14 and set(initial_files) < set(rankings.inputFiles())


def test_server_ignores_partially_published_model_and_unpersists_replaced_model(
    spark, tmp_path
):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def make_model(weight: float) -> FactorModel:
        return FactorModel(
            *(
                made_up.make_df(spark, [(key, [weight])], FACTORS_SCHEMA)
                for key in (7, 10)
            )
        )

    source = StreamInputFolder(spark, tmp_path, "request_lines")
    registry = ModelRegistry(spark, f"{tmp_path}/models", rank=1)
    server = SwappingServer(spark, f"{tmp_path}/job", interval="100 milliseconds")
    registry.publish(make_model(2.0))
    existing_rdd_ids = get_cached_rdd_ids()
    query = server.start(source.stream, registry)
    try:
        shutil.copytree(
            tmp_path / "models/version=0/users", tmp_path / "models/version=1/users"
        )
        source.deliver([(1, None, "7"), (2, None, "x")])
        drain(query)
        (first_users_rdd_id,) = get_cached_rdd_ids() - existing_rdd_ids
        registry.publish(make_model(3.0))
        source.deliver([(3, None, "7"), (4, None, "8")])
        drain(query)
        (second_users_rdd_id,) = get_cached_rdd_ids() - existing_rdd_ids
        assert second_users_rdd_id != first_users_rdd_id
    finally:
        query.stop()
    assert rows_of(server.result()) == [
        (1, 7, (10,), (4.0,), "ok", 0),
        (2, None, None, None, "malformed", 0),
        (3, 7, (10,), (9.0,), "ok", 1),
        (4, 8, None, None, "unknown_user", 1),
    ]


def test_running_stream_loads_release_only_when_complete(spark, tmp_path):
    def read_releases():
        return tuple(
            spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tmp_path}/{name}")
            for name in RELEASE_TABLES
        )

    requests, releases, users, items = (
        StreamInputFolder(spark, tmp_path, name)
        for name in ("request_lines", *RELEASE_TABLES)
    )
    saved_model = FactorModel(
        *(made_up.make_df(spark, [(key, [2.0])], FACTORS_SCHEMA) for key in (7, 10))
    )
    server = ScheduledServer(spark, f"{tmp_path}/job", interval="100 milliseconds")
    query = server.start(
        requests.stream, ReleaseSchedule(saved_model, read_releases, rank=1)
    )
    try:
        releases.deliver([(4, DST_START), (5, DST_START)])
        users.deliver([(0, 4, "(7,1)"), (1, 5, "(7,3)")])
        items.deliver([(0, 5, "(20,")])
        requests.deliver([(1, DST_START, "7")])
        drain(query)
        items.deliver([(1, 4, "(30,1)"), (2, 5, "(20,3)")])
        requests.deliver(
            [
                (2, DST_START, "7"),
                (3, DST_START - timedelta.resolution, "7"),
                (4, DST_START, "x"),
                (5, None, "8"),
            ]
        )
        drain(query)
    finally:
        query.stop()
    assert rows_of(server.result()) == [
        (1, 7, (10,), (4.0,), "ok", None),
        (2, 7, (20,), (9.0,), "ok", 5),
        (3, 7, (10,), (4.0,), "ok", None),
        (4, None, None, None, "malformed", 5),
        (5, 8, None, None, "unknown_user", None),
    ]
