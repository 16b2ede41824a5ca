"""Tests for text formats, scratch storage and versioned output. The malformed lines are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from basketloom import folders, schemas
from basketloom.sources import factors, pairs
from basketloom.sources.lines import MalformedLineError, read_lines
from basketloom.sources.monthly import MonthlyArchive
from basketloom.sources.replay import replay_as_stream
from basketloom.sources.requests import RequestSource, parse_requests
from basketloom.sources.tables import Tables
from basketloom.sources.versions import BatchLog, VersionedOutput
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import BIG_ID, make_df, make_lines_df, read_output_lines, write_text


def test_pair_files_are_validated_line_by_line(spark, tmp_path):
    malformed_lines = [
        "",
        "customer,product",
        "1",
        "1,2,3",
        '"1",2',
        "1,2.0",
        "1,\t2",
        f"{2**63},1",
        "\u0661,2",
    ]
    source = write_text(
        tmp_path / "csv", [" +007 , -2 ", f"{-(2**63)},{BIG_ID}", *malformed_lines]
    )
    assert rows_of(pairs.load_pairs(spark, source, f"{tmp_path}/bad")) == [
        (-(2**63), BIG_ID),
        (7, -2),
    ]
    assert sorted(
        row.line for row in spark.read.parquet(f"{tmp_path}/bad").collect()
    ) == sorted(malformed_lines)
    with pytest.raises(MalformedLineError):
        pairs.load_pairs(spark, source, f"{tmp_path}/bad", strict=True)


def test_load_factors_keeps_last_valid_line_per_id_across_files(spark, tmp_path):
    write_text(
        tmp_path / "text",
        ["(7,0,0)", "(3,9,9)", "(3,0.5, 5.0E-1)", "(3,NaN,1)", "(9,1)"],
        "a.txt",
    )
    source = write_text(tmp_path / "text", ["( 7 , 1.0,0.0)", "(8,1e100,0)"], "b.txt")
    factors_df = factors.load_factors(
        read_lines(spark, source), f"{tmp_path}/bad", rank=2
    )
    assert rows_of(factors_df) == [(3, (0.5, 0.5)), (7, (1.0, 0.0))]
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 3


def test_factor_text_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (-1, (5e-324, -9.999999999999999e99, 0.1 + 0.2)),
        (BIG_ID, (2e23, 1e7, 0.0)),
    ]
    factors.write_factors(
        make_df(spark, rows, schemas.FACTORS_SCHEMA), str(tmp_path), single_file=True
    )
    assert len(list(tmp_path.glob("part-*"))) == 1
    assert read_output_lines(tmp_path)[0].startswith("(-1,4.9E-324,")
    assert rows_of(factors.read_factors(spark, str(tmp_path), rank=3)) == rows


def test_request_line_must_be_exactly_one_integer(spark):
    expected = {
        "+7": 7,
        "007": 7,
        "-7": -7,
        " 7": None,
        "7\n": None,
        "7.0": None,
        "": None,
        str(2**63): None,
    }
    assert (
        dict(
            parse_requests(make_lines_df(spark, list(expected)))
            .select("line", "user_id")
            .collect()
        )
        == expected
    )


def test_socket_source_returns_stream_of_lines(spark):
    # The stream is never started, so nothing connects to this dummy address.
    stream = RequestSource("socket://requests.invalid:9999").open(spark)
    assert stream.isStreaming and stream.columns == ["line"]


def test_replay_delivers_all_rows_across_micro_batches(spark, sample_dir, tmp_path):
    requests = Tables(spark, sample_dir)["request_lines"]
    log = BatchLog(spark, f"{tmp_path}/log", schemas.REQUEST_LINE_SCHEMA)
    writer = (
        replay_as_stream(requests, batches=3)
        .writeStream.foreachBatch(log.append)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
    assert log.committed() == [0, 1, 2]
    assert_same_rows(log.read(), requests)


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    folder = folders.create_scratch_folder(spark, "test")
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_cleanup_removes_only_temporary_tables_and_superseded_checkpoints(spark):
    def is_stored(df) -> bool:
        return folders.exists(spark, df.inputFiles()[0])

    persistent_df = folders.materialize(spark.range(1))
    checkpoint = folders.RollingCheckpoint()
    with folders.temporary_tables(spark):
        temporary_df = folders.materialize(persistent_df)
        first_df = checkpoint.advance(temporary_df)
        second_df = checkpoint.advance(first_df)
    assert [
        is_stored(df) for df in (persistent_df, temporary_df, first_df, second_df)
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path))
    versions.publish(spark.range(2))
    with pytest.raises(InterruptedError), versions.publishing() as folder:
        spark.range(9).write.parquet(folder)
        raise InterruptedError
    assert rows_of(versions.read()) == [(0,), (1,)]

    versions.publish(versions.read().filter("id > 0"))
    assert rows_of(versions.read()) == [(1,)]


def test_reload_overwrites_only_target_month_partition(spark, awkward_dir, tmp_path):
    def list_part_files() -> set[Path]:
        return set(tmp_path.glob("month=*/part-*"))

    receipts = Tables(spark, awkward_dir)["receipts"]
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.write(receipts)
    files_before = list_part_files()
    archive.reload(receipts, "2023-04")
    assert {path.parent.name for path in files_before ^ list_part_files()} == {
        "month=2023-04"
    }
    assert_same_rows(archive.read().drop("month"), receipts)
