"""Test the response stream: its stateful keyed lookup, sinks and downstream impression counts."""

import shutil
import tracemalloc
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from basketloom import cli
from basketloom.folders import materialize
from basketloom.jobs import serve
from basketloom.model import FactorModel
from basketloom.plans.recommendations import RECOMMEND_BATCH_SQL
from basketloom.plans.serving import STREAM_SERVED_IMPRESSIONS_SQL
from basketloom.schemas import FACTORS_SCHEMA
from basketloom.sources.lines import filter_valid_rows
from basketloom.sources.requests import RequestSource, parse_requests
from basketloom.sources.sinks import Sink
from basketloom.sources.tables import Tables
from basketloom.streaming import lookup
from basketloom.streaming.answers import ServingModel
from basketloom.streaming.base import drain
from tests import made_up
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.made_up import BIG_ID, DST_START, make_df, write_text
from tests.mailbox import StreamInputFolder, corrupt_files


@pytest.fixture
def mailbox(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path, "request_lines")


def make_model(spark, num_users: int) -> FactorModel:
    user_factors = materialize(
        spark.range(num_users).selectExpr("id", "array(double(id)) AS features")
    )
    return FactorModel(user_factors, make_df(spark, [(10, [2.0])], FACTORS_SCHEMA))


def test_responses_and_counts_recover_from_stop_before_checkpoint_commit(
    spark, awkward_dir, tmp_path, mailbox
):
    tables = Tables(spark, awkward_dir)
    rows = made_up.make_skewed_tables()["request_lines"]

    def process_available_requests() -> None:
        for query in serve.start_counted_serving(
            spark,
            requests=RequestSource(f"{tmp_path}/request_lines", "parquet"),
            user_factors=tables["user_factor_lines"],
            item_factors=tables["item_factor_lines"],
            output_path=f"{tmp_path}/job",
            sink=Sink("parquet", f"{tmp_path}/answers"),
        ):
            query.awaitTermination()

    for batch in (rows[::2], rows[1::2]):
        mailbox.deliver(batch)
        process_available_requests()
    # Without these commit files, Spark treats the second batch as uncommitted even though its output was written.
    commit_files = list(tmp_path.glob("job/**/commits/*1*"))
    for commit_file in commit_files:
        commit_file.unlink()
    process_available_requests()
    assert commit_files and all(commit_file.exists() for commit_file in commit_files)
    expected = run_sql(awkward_dir, RECOMMEND_BATCH_SQL)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/answers").select(expected.column_names),
        expected,
    )
    impressions_df = serve.read_impressions(spark, f"{tmp_path}/job")
    assert_same_rows(
        impressions_df, run_sql(awkward_dir, STREAM_SERVED_IMPRESSIONS_SQL)
    )


def start_counted_serving_job(
    spark, tables: Tables, tmp_path, sink: Sink, interval: str | None = None
) -> list:
    return serve.start_counted_serving(
        spark,
        requests=RequestSource(f"{tmp_path}/request_lines", "parquet"),
        user_factors=tables["user_factor_lines"],
        item_factors=tables["item_factor_lines"],
        output_path=f"{tmp_path}/job",
        sink=sink,
        interval=interval,
    )


def test_impression_counts_track_responses_without_second_lookup(
    spark, awkward_dir, tmp_path, mailbox
):
    rows = made_up.make_skewed_tables()["request_lines"]
    sink = Sink("parquet", f"{tmp_path}/answers")
    serving_query, impressions_query = start_counted_serving_job(
        spark, Tables(spark, awkward_dir), tmp_path, sink, "100 milliseconds"
    )
    try:
        for batch in (rows[::2], rows[1::2]):
            mailbox.deliver(batch)
            drain(serving_query)
            drain(impressions_query)
        impressions_df = serve.read_impressions(spark, f"{tmp_path}/job")
        assert_same_rows(
            impressions_df, run_sql(awkward_dir, STREAM_SERVED_IMPRESSIONS_SQL)
        )
        assert (
            serving_query.lastProgress.stateOperators
            and not impressions_query.lastProgress.stateOperators
        )
    finally:
        serving_query.stop()
        impressions_query.stop()


def test_impression_counts_resume_after_switching_to_parquet_sink(
    spark, awkward_dir, tmp_path, mailbox
):
    rows = made_up.make_skewed_tables()["request_lines"]
    for batch, sink in (
        (rows[::2], Sink("noop")),
        (rows[1::2], Sink("parquet", f"{tmp_path}/answers")),
    ):
        mailbox.deliver(batch)
        for query in start_counted_serving_job(
            spark, Tables(spark, awkward_dir), tmp_path, sink
        ):
            query.awaitTermination()
    impressions_df = serve.read_impressions(spark, f"{tmp_path}/job")
    assert_same_rows(
        impressions_df, run_sql(awkward_dir, STREAM_SERVED_IMPRESSIONS_SQL)
    )


def test_downstream_reader_ignores_uncommitted_files(spark, tmp_path, mailbox):
    sink = Sink("parquet", f"{tmp_path}/delivered")
    rows = [(1, None, "7"), (1, None, "7"), (2, DST_START, "")]
    mailbox.deliver(rows)
    sink.start(mailbox.stream, f"{tmp_path}/first").awaitTermination()
    shutil.copy(
        tmp_path / "request_lines/0.parquet",
        tmp_path / "delivered/part-unfinished.parquet",
    )
    Sink("memory", "followed").start(
        sink.follow(mailbox.stream), f"{tmp_path}/second"
    ).awaitTermination()
    assert rows_of(spark.table("followed")) == rows


def test_vectors_read_per_request_do_not_grow_with_user_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "ROWS_PER_PAGE", 50)

    def count_vectors_read(num_users: int) -> int:
        (run_dir := tmp_path / str(num_users)).mkdir()
        source = StreamInputFolder(spark, run_dir, "request_lines")
        read_counter = spark.sparkContext.accumulator(0)
        model = ServingModel(make_model(spark, num_users), f"{run_dir}/model", copies=1)
        responses_df = model.answers(
            filter_valid_rows(parse_requests(source.stream)), read_counter
        )
        sink = Sink("json", f"{run_dir}/answers")
        sink.start(responses_df, f"{run_dir}/checkpoint").awaitTermination()
        corrupt_files(run_dir.glob("model/*/users/*.parquet"))
        source.deliver((n, None, str(7 * n)) for n in range(10))
        read_counter.value = 0
        with monkeypatch.context() as patch:
            for action in ("collect", "toArrow", "count"):
                patch.setattr(type(responses_df), action, None)
            sink.start(responses_df, f"{run_dir}/checkpoint").awaitTermination()
        assert rows_of(spark.read.json(sink.target).select("scores")) == [
            ((14.0 * n,),) for n in range(10)
        ]
        return read_counter.value

    assert count_vectors_read(1000) == pytest.approx(10 * 50, rel=0.35)
    assert count_vectors_read(100_000) == pytest.approx(10 * 50, rel=0.15)


def test_hot_key_is_spread_across_tasks_and_all_columns_are_preserved(
    spark, tmp_path, mailbox
):
    sent_at = DST_START + timedelta(hours=2, microseconds=1)
    mailbox.deliver((BIG_ID + n, sent_at, "3") for n in range(200))
    extra_columns = (
        "IF(request_id % 2 = 0, request_id, NULL) AS id",
        "map('é', array(double('nan'), 0.1D)) AS more",
    )
    requests_df = filter_valid_rows(parse_requests(mailbox.stream)).selectExpr(
        "*", *extra_columns
    )
    responses_df = ServingModel(
        make_model(spark, 5), f"{tmp_path}/model", copies=8
    ).answers(requests_df)
    served_df = responses_df.selectExpr("*", "spark_partition_id() AS task")
    for _ in range(2):
        Sink("memory", "served").start(
            served_df, f"{tmp_path}/checkpoint"
        ).awaitTermination()

    input_df = spark.read.parquet(f"{tmp_path}/request_lines").selectExpr(
        "request_id", "sent_at", "3L AS user_id", *extra_columns
    )
    expected_df = input_df.selectExpr(
        "*", "array(10L) AS item_ids", "array(6D) AS scores"
    )
    string_exprs = "to_json(struct(*)) AS row", "string(sent_at)"
    assert_same_rows(
        spark.table("served").drop("task").selectExpr(*string_exprs),
        expected_df.selectExpr(*string_exprs),
    )
    assert spark.table("served").select("task").distinct().count() > 1


def test_counted_serving_reads_cold_pages_once_and_spreads_hot_key_across_replicas(
    spark, tmp_path, mailbox, monkeypatch
):
    page_reads = spark.sparkContext.accumulator(0)
    hot_key_reads = spark.sparkContext.accumulator(0)

    def lookup_spy(read_counter, key, batches, state, original_lookup=lookup._look_up):
        pdf = pd.concat(batches)
        requested_ids = set(pdf["id"][~pdf["stored"]])
        page_reads.add(int(bool(requested_ids)))
        hot_key_reads.add(int(3 in requested_ids))
        return original_lookup(read_counter, key, [pdf], state)

    monkeypatch.setattr(lookup, "_look_up", lookup_spy)
    monkeypatch.setattr(lookup, "ROWS_PER_PAGE", 10)
    num_users, num_pages = 500, 51
    valid_requests = [(n, DST_START, str(n % num_users)) for n in range(2000)] + [
        (BIG_ID + n, DST_START, "3") for n in range(1000)
    ]
    valid_requests += [valid_requests[0], (-1, None, "7"), (None, DST_START, "+08")]
    mailbox.deliver(
        [
            *valid_requests,
            (-2, DST_START, None),
            (-3, DST_START, ""),
            (-4, DST_START, str(num_users)),
        ]
    )
    for query in serve.start_counted_serving(
        spark,
        requests=RequestSource(f"{tmp_path}/request_lines", "parquet"),
        user_factors=write_text(
            tmp_path / "users",
            [f"({user_id},{user_id})" for user_id in range(num_users)],
        ),
        item_factors=write_text(tmp_path / "items", ["(10,2)"]),
        output_path=f"{tmp_path}/job",
        sink=Sink("parquet", f"{tmp_path}/answers"),
        rank=1,
    ):
        query.awaitTermination()

    responses_df = spark.read.parquet(f"{tmp_path}/answers").select(
        "request_id", "sent_at", "user_id", "item_ids", "scores"
    )
    expected = [
        (request_id, sent_at, int(line), [10], [2.0 * int(line)])
        for request_id, sent_at, line in valid_requests
    ]
    assert_same_rows(responses_df, spark.createDataFrame(expected, responses_df.schema))
    assert (
        hot_key_reads.value == lookup.DEFAULT_COPIES
        and page_reads.value < num_pages + lookup.DEFAULT_COPIES
    )


class FakeGroupState:
    exists = False

    def update(self, value: tuple) -> None:
        self.get = value


def test_unrequested_page_emits_placeholder_row_to_count_towards_batch_size():
    page = pd.DataFrame({"id": [3], "row": ["vector"], "stored": True})
    state = FakeGroupState()
    (result_pdf,) = lookup._look_up(None, (), [page], state)
    assert result_pdf.to_numpy().tolist() == [[None, None]] and state.get == (
        [3],
        ["vector"],
    )


def test_memory_is_bounded_when_requests_arrive_before_their_page():
    def generate_batches():
        for _ in range(200):
            yield pd.DataFrame(
                {"id": 3, "row": [f"{n:0200}" for n in range(500)], "stored": False}
            )
        yield pd.DataFrame({"id": [3], "row": ["vector"], "stored": True})

    tracemalloc.start()
    try:
        matched_count = sum(
            (pdf["found"] == "vector").sum()
            for pdf in lookup._look_up(None, (), generate_batches(), FakeGroupState())
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matched_count == 100_000 and peak_bytes < 5 << 20


@pytest.mark.parametrize("start", [serve.start_serving, serve.start_counted_serving])
def test_serving_limits_arrow_batch_size_without_changing_session_config(
    spark, tmp_path, mailbox, monkeypatch, start
):
    oversized_batches = spark.sparkContext.accumulator(0)
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"

    def lookup_spy(read_counter, key, batches, state, original_lookup=lookup._look_up):
        batches = list(batches)
        oversized_batches.add(sum(len(pdf) > 500 for pdf in batches))
        return original_lookup(read_counter, key, batches, state)

    monkeypatch.setattr(lookup, "_look_up", lookup_spy)
    mailbox.deliver((n, DST_START, "7") for n in range(4000))
    factors_path = write_text(tmp_path / "factors", ["(7,3)"])
    original_batch_size = spark.conf.get(config_key)
    query_or_queries = start(
        spark,
        requests=RequestSource(f"{tmp_path}/request_lines", "parquet"),
        user_factors=factors_path,
        item_factors=factors_path,
        output_path=f"{tmp_path}/job",
        sink=Sink("parquet", f"{tmp_path}/answers"),
        rank=1,
    )
    for query in (
        query_or_queries if isinstance(query_or_queries, list) else [query_or_queries]
    ):
        query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/answers").count() == 4000
    assert (
        oversized_batches.value == 0
        and spark.conf.get(config_key) == original_batch_size
    )


def test_console_sink_prints_every_response(spark, tmp_path):
    factors_path = write_text(tmp_path / "factors", ["(7,3)"])
    requests_path = write_text(tmp_path / "requests", ["7", "x"] * 500)
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    stdout_path = tmp_path / "console.txt"
    original_stdout = console.out()
    console.setOutDirect(spark._jvm.java.io.PrintStream(str(stdout_path)))
    try:
        input_args = f"--users {factors_path} --items {factors_path} --rank 1 --requests {requests_path}"
        cli.main(f"serve {input_args} --output {tmp_path}/job --sink console".split())
    finally:
        console.setOutDirect(original_stdout)
    assert stdout_path.read_text().count("[9.0]") == 500
    with pytest.raises(StreamingQueryException, match="malformed line"):
        cli.main(
            f"serve {input_args} --output {tmp_path}/strict --sink noop --strict".split()
        )


def test_existing_model_directory_rejects_different_model(spark, tmp_path):
    ServingModel(make_model(spark, 3), str(tmp_path))
    with pytest.raises(ValueError, match="another model"):
        ServingModel(make_model(spark, 4), str(tmp_path))
