"""Tests for keyed tables: upsert results, incremental writes and rows scanned by lookups."""

import pytest
from pyspark.sql import DataFrame

from basketloom.folders import materialize
from basketloom.jobs.upkeep import StoreMonthCounts
from basketloom.operators import stores
from basketloom.schemas import TRANSACTION_KEY
from basketloom.sources import keyed
from basketloom.sources.feed import parse_transactions
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.versions import NumberedFolders
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import make_feed_line, make_df, make_lines_df


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows output by its Parquet scans."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.collect()
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("version, latest", [(None, "last"), ("revision", "highest")])
def test_upserts_survive_retries_and_compaction(spark, tmp_path, version, latest):
    schema = "key int, revision int, rank string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], version)
    assert table.read().isEmpty()
    batches = [
        [(1, 1, "first"), (2, 1, "only"), (None, 1, "a")],
        [(1, 9, "highest")],
        [(1, 2, "last"), (None, 1, "b")],
    ]
    for batch_id in (0, 1, 1):
        table.upsert(make_df(spark, batches[batch_id], schema), batch_id)
    table.compact()
    table.upsert(make_df(spark, batches[2], schema), 2)
    expected = [(None, "b"), (1, latest), (2, "only")]
    assert rows_of(table.read().select("key", "rank")) == expected

    table.compact()
    assert rows_of(table.read().select("key", "rank")) == expected
    assert all("/base/version=1/" in file for file in table.read().inputFiles())


def test_small_upserts_neither_rewrite_nor_shuffle_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.load(spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    base_files = set(table.read().inputFiles())
    for batch_id in range(8):
        table.upsert(
            make_df(spark, [(7, batch_id)], "key bigint, value bigint"), batch_id
        )

    current_df = table.read()
    assert spark.read.parquet(*set(current_df.inputFiles()) ^ base_files).count() == 8
    assert current_df.count() == 20_000 and rows_of(current_df.filter("key = 7")) == [
        (7, 7)
    ]
    assert (
        "BroadcastHashJoin"
        in current_df._jdf.queryExecution().executedPlan().toString()
    )
    with pytest.raises(ValueError, match="does not follow"):
        table.upsert(current_df, 11)


def test_lookup_returns_all_matches_when_keys_exceed_max_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_PAGE", 10)
    monkeypatch.setattr(keyed, "MAX_RANGES", 9)
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    source_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS value"
    )
    table.load(source_df)
    keys_df = spark.range(0, 12_000, 100).toDF("key")
    assert_same_rows(table.rows_for(keys_df), source_df.join(keys_df, "key"))
    assert table.rows_for(keys_df.limit(0)).isEmpty()


def test_small_feed_scans_under_ten_percent_of_large_archive(
    spark, tmp_path, monkeypatch
):
    num_rows, scanned_row_counts = 3_000_000, []

    def spy_rows_for(
        table: KeyedTable, keys_df: DataFrame, original=KeyedTable.rows_for
    ) -> DataFrame:
        scanned_row_counts.append(
            count_scanned_rows(matched_df := original(table, keys_df))
        )
        return matched_df

    columns = (
        "IF(id % 3 = 0, 0, id DIV 20) AS customer_id",
        "id AS transaction_id",
        "id % 7 AS store_id",
    )
    receipts_df = spark.range(num_rows).selectExpr(*columns, "id % 500D AS date_time")
    counts = StoreMonthCounts(spark, str(tmp_path))
    counts.rebuild(receipts_df)
    transaction_ids = range(0, num_rows * 11 // 10, 33_001)
    lines_df = make_lines_df(
        spark,
        [
            make_feed_line(n // 20 if n % 3 else 0, n, store=9, day=40)
            for n in transaction_ids
        ],
    )
    monkeypatch.setattr(KeyedTable, "rows_for", spy_rows_for)
    monkeypatch.setattr(KeyedTable, "read", None)
    refreshed_df = counts.apply(lines_df)
    assert len(transaction_ids) == 100 and 0 < sum(scanned_row_counts) < num_rows / 10

    changes_df = materialize(parse_transactions(lines_df).select(receipts_df.columns))
    merged_df = receipts_df.join(changes_df, TRANSACTION_KEY, "left_anti").union(
        changes_df
    )
    assert_same_rows(refreshed_df, stores.store_month_counts(merged_df))


def test_failed_refresh_preserves_previous_counts(spark, tmp_path, monkeypatch):
    counts = StoreMonthCounts(spark, str(tmp_path))
    corrections_df = make_lines_df(spark, [make_feed_line(0, 0, store=2)])
    counts.rebuild(
        parse_transactions(make_lines_df(spark, [make_feed_line(0, 0, store=1)]))
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(NumberedFolders, "_commit", None)
        counts.apply(corrections_df)
    assert rows_of(counts.per_store()) == [(1, 1)]
    counts.apply(corrections_df)
    counts.compact()
    counts.apply(corrections_df)
    assert rows_of(counts.per_store()) == [(2, 1)]
