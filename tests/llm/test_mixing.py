"""Test mix targets against iterative redistribution, and the splitting tree against the hypergeometric distribution."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketloom.llm import queries
from basketloom.llm.mixing import CorpusMix, MixSettings, assign_cyclic_weights
from basketloom.llm.splitting_tree import assign_blocks_to_shards, hypergeometric
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, with_clashing_columns
from tests.made_up import make_df
from tests.plan_watch import only_scalable_plans

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def compute_source_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(report: list) -> None:
    sizes = Counter()
    for row in report:
        sizes[row.source] += row.size
    for source, target in compute_source_targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in source_rows
        )


def test_mix_meets_targets_with_balanced_shards_using_only_native_operators(
    spark, at_any_size
):
    rng = random.Random(1)
    sources = (
        ["Z"] * 3
        + ["a"] * 40
        + ["hot"] * 500
        + ["Ａ"] * 70
        + ["\U0001f415"] * 9
        + [None] * 60
    )
    rows = [("w " * rng.randrange(1, 30), source) for source in sources] + [
        (text, "a") for text in EDGE_CASE_TEXTS
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate([*rows, (None, "blank")])]
    docs = with_clashing_columns(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    settings = MixSettings(block_words=40, shard_words=2200)
    with only_scalable_plans(spark, brute_force.NON_NATIVE_OPERATORS):
        mix = CorpusMix(docs, assign_cyclic_weights(docs, (5, 2, 1)), settings)
        report = mix.report().collect()
        mixed = mix.documents()
        sampled_rows = mixed.select(
            "doc_id", "source", F.spark_partition_id().alias("shard")
        ).collect()

    sizes = {doc_id: len(brute_force.words(text)) for doc_id, text, _ in rows}
    assert {
        row.doc_id: row.size for row in report
    } == sizes and mixed.columns == docs.columns
    assert_meets_targets(report)
    reported_assignments = Counter(
        (row.doc_id, shard) for row in report for shard in row.shards
    )
    assert (
        Counter((row.doc_id, row.shard) for row in sampled_rows) == reported_assignments
    )
    assert mix.shards == 5
    for shard in range(5):
        shard_rows = [row for row in sampled_rows if row.shard == shard]
        assert sum(sizes[row.doc_id] for row in shard_rows) == pytest.approx(
            sum(sizes.values()) / 5, rel=0.06
        )
        assert len({row.source for row in shard_rows[:25]}) >= 3


def test_short_documents_fill_target_when_long_ones_do_not_fit(spark):
    sizes = [60_000, 30_000, 2500, 2400, 2300] + [10] * 400
    rows = [
        (1000 * source + i, "w " * size, str(source))
        for source in range(6)
        for i, size in enumerate(sizes)
    ]
    docs = make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    report = (
        CorpusMix(
            docs,
            assign_cyclic_weights(docs, (1,)),
            MixSettings(share=0.03, block_words=100),
        )
        .report()
        .collect()
    )
    for source in "012345":
        source_rows = [row for row in report if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            0.03 * sum(sizes), rel=0.01
        )
        assert all(row.taken in (0, row.size) for row in source_rows)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "'one two' AS text", "string(id % 4) AS source"
    )
    weights = make_df(
        spark,
        [("0", 1.0), ("1", 2.0), ("2", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    baseline, repartitioned, reseeded = (
        rows_of(CorpusMix(df, weights, MixSettings(share=0.3, seed=seed)).draws())
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded
    assert Counter(doc_id % 4 for doc_id, *_ in baseline) == {0: 20, 1: 40}


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, None, None)], [(1, 0, 0, 0.0, 0)]),
        (
            [(1, "a " * 10**6, "s")] * 2 + [(None, "b", "s")],
            [(1, 10**6, 10**6, 1e6, 10**6)],
        ),
    ],
    ids=["empty", "blank", "repeated"],
)
def test_report_handles_edge_case_inputs(spark, rows, expected):
    docs = make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    assert (
        rows_of(
            CorpusMix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
            .report()
            .drop("source", "shards")
        )
        == expected
    )


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(num_trials: int, *sizes: int):
        outcome = hypergeometric(
            *(F.lit(size).cast("bigint") for size in sizes), F.col("id")
        )
        return spark.range(num_trials).select(outcome.alias("k"))

    counts = dict(draw_samples(20_000, 12, 7, 8).groupBy("k").count().collect())
    expected_pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert {k: count / 20_000 for k, count in counts.items()} == pytest.approx(
        expected_pmf, abs=0.01
    )
    mean, stddev = (
        draw_samples(400, 10**6, 300_000, 500_000)
        .selectExpr("avg(k)", "stddev(k)")
        .first()
    )
    assert mean == pytest.approx(150_000, abs=40) and stddev == pytest.approx(
        math.sqrt(500_000 * 0.21 / 2), rel=0.12
    )


def test_splitting_tree_assigns_each_block_once_and_balances_shards(spark):
    quotas = {0: 2000, 1: 0, 2: 1, 3: 999}
    assignments = rows_of(
        assign_blocks_to_shards(
            make_df(spark, quotas.items(), "source_no int, quota bigint"),
            shards=700,
            seed=1,
        )
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source, quota in quotas.items() for block in range(quota)
    ]
    blocks_per_shard = Counter(shard for *_, shard in assignments)
    assert blocks_per_shard.keys() == set(range(700)) and set(
        blocks_per_shard.values()
    ) == {4, 5}


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir)
    assert_meets_targets(report.collect())
    assert (
        report.groupBy("source", "target")
        .sum("taken")
        .filter("abs(`sum(taken)` / target - 1) > 0.01")
        .isEmpty()
    )
