"""Tests for the join, ranking and query plan properties needed to scale to large and skewed tables."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.model import FactorModel
from basketloom.operators import ranking, sizing, skew
from basketloom.operators.recommend import Recommender
from basketloom.plans import archive, customers, feed, matrix, stores
from tests.comparing import assert_same_rows, rows_of
from tests.limits import lowered_size_limits


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return a skewed fact table in which half of the rows have key 0 and one sixth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id END AS key"
    return spark.range(0, 1200, numPartitions=12).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, how):
    dimension = spark.range(600).selectExpr("id AS key", "-id AS value")
    with lowered_size_limits(spark):
        assert_same_rows(
            skew.join_dimension(facts, dimension, "key", how),
            facts.join(dimension, "key", how),
        )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, facts):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with lowered_size_limits(spark):
            joined_df = skew.join_dimension(
                facts, spark.range(600).toDF("key"), "key", "left"
            )
            key_partitions = rows_of(joined_df.select("key", F.spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(0, 0), (0, 1), (None, 0), (None, 1)} <= set(key_partitions)


@pytest.mark.parametrize(
    "rows, filler", [(3_000_000, "''"), (2_000, "array(map('a', repeat('x', 10000)))")]
)
def test_table_is_not_broadcast_when_uncompressed_size_exceeds_limit(
    spark, facts, tmp_path, rows, filler
):
    df = spark.range(rows).selectExpr("id AS key", f"{filler} AS filler")
    df.write.option("parquet.writer.version", "v2").parquet(
        f"{tmp_path}/table", compression="zstd"
    )
    parquet_df = spark.read.parquet(f"{tmp_path}/table")
    assert (
        sizing.estimated_bytes(parquet_df)
        < sizing.broadcast_limit(spark)
        < sizing.measure_bytes(parquet_df)
    )
    assert "SortMergeJoin" in get_query_plan(
        skew.join_dimension(facts, parquet_df, "key")
    )
    assert "SortMergeJoin" not in get_query_plan(
        skew.join_dimension(facts, parquet_df.filter("key < 10"), "key")
    )


def test_archive_encoding_with_large_dictionary_scans_receipts_once(spark, sample_dir):
    with lowered_size_limits(spark):
        assert (
            get_query_plan(matrix.archive_interactions(spark, sample_dir)).count(
                "receipts.parquet"
            )
            == 1
        )


def test_archive_encoding_with_large_dictionary_avoids_sort_merge_join(
    spark, sample_dir
):
    with lowered_size_limits(spark):
        assert "SortMergeJoin" not in get_query_plan(
            matrix.archive_interactions(spark, sample_dir)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit, value",
    [("FACTS_PER_JOIN_TASK", 100), ("DIMENSION_BYTES_PER_JOIN_TASK", 2000)],
)
def test_join_with_key_counts_sets_partition_count_from_larger_side(
    spark, facts, monkeypatch, how, limit, value
):
    monkeypatch.setattr(skew, limit, value)
    dimension = spark.range(600).selectExpr("id AS key", "-id AS value")
    with lowered_size_limits(spark):
        joined_df = skew.join_dimension(
            facts, dimension, "key", how, counts=facts.groupBy("key").count()
        )
        assert_same_rows(joined_df, facts.join(dimension, "key", how))
        assert len(set(rows_of(joined_df.select(F.spark_partition_id())))) == 12


def test_small_request_batch_against_large_model_avoids_shuffle(spark):
    users = spark.range(10**9).selectExpr("id", "array(1D) AS features")
    responses = Recommender(FactorModel(users, users.limit(3))).answer(
        spark.range(5).toDF("user_id")
    )
    assert "hashpartitioning" not in get_query_plan(responses)


def test_dense_ids_are_independent_of_row_order_and_partitioning(spark):
    keys = spark.range(20_000).selectExpr("string(id) AS key")
    assigned_ids = rows_of(ranking.assign_dense_ids(keys, "key", "n", first_id=5))
    assert sorted(n for _, n in assigned_ids) == list(range(5, 20_005))
    assert (
        rows_of(
            ranking.assign_dense_ids(
                keys.orderBy(F.desc("key")).repartition(7), "key", "n", first_id=5
            )
        )
        == assigned_ids
    )


def test_sequential_ids_follow_scan_order(spark):
    df = spark.range(0, 300, 3, numPartitions=7)
    assert rows_of(ranking.assign_ids_in_scan_order(df, "n", first_id=2**40)) == [
        (3 * n, 2**40 + n) for n in range(100)
    ]


def test_descending_rank_matches_window_rank_across_ranges_and_ties(spark):
    amounts = spark.range(500).selectExpr(
        "id", "IF(id < 200, 0, (id DIV 3) * 10000) AS amount"
    )
    expected = amounts.selectExpr(
        "*", "bigint(rank() OVER (ORDER BY amount DESC)) AS place"
    )
    assert_same_rows(ranking.with_descending_rank(amounts, "amount", "place"), expected)


def test_top_per_group_applies_limit_before_shuffle(facts):
    plan = get_query_plan(ranking.top_per_group(facts, ["key"], ["id"], 10))
    assert "WindowGroupLimit" in plan and "10, Partial" in plan


def test_time_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(archive.trim_and_shift_times(spark, sample_dir))
    assert "GreaterThan(date_time,19448.0), LessThan(date_time,19548.0)" in plan
    assert "Exchange" not in plan


def test_scans_prune_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<date_time:double>" in get_query_plan(
        stores.monthly_transaction_counts(spark, sample_dir)
    )
    assert "coordinates" not in get_query_plan(
        customers.zipcode_penetration(spark, sample_dir)
    )


def test_feed_lines_are_parsed_once(spark, sample_dir):
    plan = get_query_plan(
        feed.parse_transactions(spark, sample_dir).filter("customer_id > 5")
    )
    assert plan.count("from_json(") == 1
