"""Test exact deduplication against Python and SQL reference implementations."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketloom.llm import exact_dedup, queries
from basketloom.llm.__main__ import main
from basketloom.llm.corpus import ascii_lower
from tests.comparing import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.made_up import (
    make_corpus_with_duplicates,
    documents,
    with_clashing_columns,
)
from tests.plan_watch import only_scalable_plans


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_reference_using_only_native_operators(
    spark, keep, choose
):
    long_prefix = "x" * 2_000_000
    texts = make_corpus_with_duplicates(1) | {
        3001: long_prefix + "a",
        3002: long_prefix + "b",
        3003: long_prefix.upper() + "A",
    }
    texts |= {
        doc_id: "Crowded" if doc_id % 2 else "crowded" for doc_id in range(5000, 5400)
    }
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[
            hashlib.sha256(brute_force.ascii_lower(text).encode()).hexdigest()
        ].append(doc_id)

    docs = with_clashing_columns(documents(spark, texts))
    with only_scalable_plans(spark, brute_force.NON_NATIVE_OPERATORS):
        actual = rows_of(exact_dedup.find_duplicates(docs, keep=keep))
        deduplicated = exact_dedup.drop_duplicates(docs, keep=keep)
        expected_ids = sorted(map(choose, groups.values()))
        assert rows_of(deduplicated.select("doc_id", "text")) == [
            (doc_id, texts[doc_id]) for doc_id in expected_ids
        ]
    assert deduplicated.columns == docs.columns
    assert actual == sorted(
        (doc_id, choose(ids), len(ids), doc_id == choose(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    )


def test_checksum_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("bigint"))
    texts = {doc_id: "x" * 40 + suffix for doc_id, suffix in enumerate("abAcb")}
    result = exact_dedup.find_duplicates(documents(spark, texts)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert rows_of(result) == [(0, 0, 2), (1, 1, 2), (2, 0, 2), (3, 3, 1), (4, 1, 2)]


def test_hot_key_is_sorted_across_multiple_partitions(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'same' AS text")
    runs = exact_dedup._sorted_runs(docs, ascii_lower, "smallest")
    assert runs.select(F.spark_partition_id()).distinct().count() == 2


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c"), (None, "c")]
    )
    assert rows_of(exact_dedup.drop_duplicates(docs)) == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
    ]
    result = exact_dedup.find_duplicates(docs)
    assert result.count() == 6
    assert rows_of(result.filter("kept").select("doc_id", "group_size")) == [
        (None, 2),
        (1, 1),
        (1, 3),
    ]
    assert exact_dedup.find_duplicates(documents(spark, {})).isEmpty()


def test_cli_output_matches_reference_sql(spark, sample_dir, tmp_path):
    main(["exact_dedup", "--tables", sample_dir, "--output", f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        brute_force.run_sql(sample_dir, queries.EXACT_DEDUP_SQL),
    )
