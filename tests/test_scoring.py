"""Compare exact top-k search with brute-force scoring in plain Python."""

import math
import random
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from basketloom.folders import materialize
from basketloom.model import FactorModel
from basketloom.operators import scoring
from basketloom.operators.arrays import as_vectors
from basketloom.operators.norm_index import NormIndex
from basketloom.operators.recommend import (
    Recommender,
    merge_candidates,
    find_nearest_neighbours,
    explode_recommendations,
    with_fallback,
)
from basketloom.schemas import FACTORS_SCHEMA, PAIR_SCHEMA
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import BIG_ID, make_df

USERS = [(7, [1.0, 0.0]), (3, [0.5, 0.5]), (9, [-1.0, 2.0])]
ITEMS = [
    (10, [3.0, 0.0]),
    (20, [1.0, 2.0]),
    (30, [0.0, 1.0]),
    (40, [-1.0, -1.0]),
    (50, [2.0, 4.0]),
]


def dot(left, right) -> float:
    return reduce(lambda acc, pair: acc + pair[0] * pair[1], zip(left, right), 0.0)


def cosine(left, right) -> float:
    return dot(left, right) / (
        math.sqrt(dot(left, left)) * math.sqrt(dot(right, right))
    )


def make_near_tie_vectors(seed: int, count: int) -> list[tuple]:
    """Generate vectors whose scores often tie or differ only by floating-point summation order."""
    rng = random.Random(seed)
    weights = [0.1, 0.2, 0.3, -0.1, 0.0, 1.0] + [1e16, -1e16] * (seed % 2)
    return [
        (BIG_ID * (n % 3 - 1) + n, [0.1, *rng.choices(weights, k=5)])
        for n in range(count)
    ]


def brute_force_top_k(queries, targets, k, score_fn, excluded=()) -> list[tuple]:
    ranked_rows = []
    for key, vector in queries:
        top_k = sorted(
            (-score_fn(vector, target), match)
            for match, target in targets
            if (key, match) not in excluded
        )[:k]
        ranked_rows += [
            (key, rank, match, -negated_score)
            for rank, (negated_score, match) in enumerate(top_k, 1)
        ]
    return sorted(ranked_rows)


@pytest.fixture
def model(spark) -> FactorModel:
    return FactorModel(
        make_df(spark, USERS, FACTORS_SCHEMA), make_df(spark, ITEMS, FACTORS_SCHEMA)
    )


@pytest.mark.parametrize(
    "metric, score, seed", [(scoring.DOT_PRODUCT, dot, 1), (scoring.COSINE, cosine, 2)]
)
def test_all_strategies_return_exact_top_k(spark, at_any_size, metric, score, seed):
    queries = make_near_tie_vectors(4, 40)
    targets = make_near_tie_vectors(seed, 90)
    query_df = make_df(spark, queries, FACTORS_SCHEMA)
    target_df = make_df(spark, targets, FACTORS_SCHEMA)
    for top_k in (
        scoring.Scorer(target_df, metric).top(query_df, 7),
        scoring.top_k_for_small_query_set(query_df, target_df, 7, metric),
    ):
        assert rows_of(scoring.explode_ranked_lists(top_k)) == brute_force_top_k(
            queries, targets, 7, score
        )


def test_exclusions_apply_before_ranking(spark, at_any_size):
    queries = [*make_near_tie_vectors(4, 20), (0, [0.0] * 6)]
    targets = make_near_tie_vectors(2, 40)
    excluded = {
        (key, match)
        for n, (key, _) in enumerate(queries[::-1])
        for match, _ in targets[: 2 * n]
    } | {(0, -5)}
    excluded_df = make_df(spark, excluded, "id bigint, match_id bigint")
    top_k = scoring.Scorer(make_df(spark, targets, FACTORS_SCHEMA)).top(
        make_df(spark, queries, FACTORS_SCHEMA), 5, excluded_df
    )
    assert rows_of(scoring.explode_ranked_lists(top_k)) == brute_force_top_k(
        queries, targets, 5, dot, excluded
    )


def make_scaled_vectors(seed: int, count: int) -> list[tuple]:
    """Scale `make_near_tie_vectors` by random factors, including zero, negative, huge and ones whose squares underflow."""
    scales = random.Random(seed).choices(
        [0, 1e-200, 1e-3, 0.5, 0.5, 1, 1, 2, -1, 1e90], k=count
    )
    return [
        (key, [scale * x for x in vector])
        for scale, (key, vector) in zip(scales, make_near_tie_vectors(seed, count))
    ]


@pytest.mark.parametrize("k", [1, 10, 400, 2000])
def test_pruning_low_norm_targets_preserves_top_k(k):
    queries = make_scaled_vectors(4, 60)
    targets = make_scaled_vectors(2, 1500)
    excluded = {
        key: [match for match, _ in targets[n::3]] * (n % 2)
        for n, (key, _) in enumerate(queries)
    }
    query_table, target_table = (
        pa.table(list(map(list, zip(*rows))), ["id", "features"])
        for rows in (queries, targets)
    )
    top_k = NormIndex(target_table, scoring.DOT_PRODUCT).search(
        query_table.append_column("excluded", [[*excluded.values()]]), k
    )
    results = zip(excluded, *(column.to_pylist() for column in top_k.values()))
    actual = sorted(
        (key, rank, *entry)
        for key, *arrays in results
        for rank, entry in enumerate(zip(*arrays), 1)
    )
    assert actual == brute_force_top_k(
        queries, targets, k, dot, {(key, n) for key in excluded for n in excluded[key]}
    )


@pytest.mark.parametrize("broadcast", [20, 400])
def test_norm_bands_beyond_broadcast_limit_preserve_top_k(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_VECTORS", broadcast)
    queries = make_scaled_vectors(4, 60)
    targets = make_scaled_vectors(2, 600)
    excluded = {(key, match) for key, _ in queries[::2] for match, _ in targets[::2]}
    excluded_df = make_df(spark, excluded, "id bigint, match_id bigint")
    top_k = scoring.Scorer(make_df(spark, targets, FACTORS_SCHEMA)).top(
        make_df(spark, queries, FACTORS_SCHEMA), 3, excluded_df
    )
    assert rows_of(scoring.explode_ranked_lists(top_k)) == brute_force_top_k(
        queries, targets, 3, dot, excluded
    )


@pytest.mark.parametrize("broadcast", [100_000, 300])
def test_few_pairs_are_scored_when_most_items_have_low_norm(
    spark, monkeypatch, broadcast
):
    def make_factors_df(vectors: np.ndarray):
        table = pa.table({"id": range(len(vectors)), "features": as_vectors(vectors)})
        return materialize(spark.createDataFrame(table))

    monkeypatch.setattr(scoring, "MAX_BROADCAST_VECTORS", broadcast)
    rng = np.random.default_rng(1)
    pair_counter = spark.sparkContext.accumulator(0)
    users = rng.normal(size=(60, 10)) * (np.arange(60) % 3 > 0)[:, None]
    items = rng.normal(size=(100_000, 10)) * rng.lognormal(0, 0.5, (100_000, 1))
    top_k = rows_of(
        scoring.Scorer(make_factors_df(items), tally=pair_counter).top(
            make_factors_df(users), 10
        )
    )
    assert [ids for _, ids, _ in top_k] == [
        tuple(np.argsort(-items @ user, kind="stable")[:10]) for user in users
    ]
    assert 0 < pair_counter.value < 0.02 * len(users) * len(items)


@pytest.mark.parametrize("vector", [[1.0], [1.0, math.nan], [1.0, None]])
def test_invalid_vectors_are_rejected(spark, model, vector):
    with pytest.raises(PythonException, match="one length and hold only finite"):
        scoring.Scorer(make_df(spark, [*ITEMS, (60, vector)], FACTORS_SCHEMA)).top(
            model.users, 2
        ).collect()


def test_requests_from_known_users_return_top_scoring_items(spark, model):
    requests = make_df(
        spark, enumerate([7, 3, 7, 999, 9]), "request_id bigint, user_id bigint"
    )
    assert rows_of(Recommender(model, k=2).answer(requests)) == [
        (0, 7, (10, 50), (3.0, 2.0)),
        (1, 3, (50, 10), (3.0, 1.5)),
        (2, 7, (10, 50), (3.0, 2.0)),
        (4, 9, (50, 20), (6.0, 3.0)),
    ]


def test_short_lists_are_not_padded(model):
    recommendations = Recommender(model).lists().filter("user_id = 7")
    assert rows_of(recommendations) == [
        (7, (10, 50, 20, 30, 40), (3.0, 2.0, 1.0, 0.0, -1.0))
    ]


def test_popularity_fallback_is_not_applied_to_known_users(spark, model):
    requests = make_df(spark, [(1, 7), (2, 8)], "request_id bigint, user_id bigint")
    model_without_items = FactorModel(model.users, model.items.limit(0))
    responses = with_fallback(
        requests,
        model_without_items,
        make_df(spark, [(1, 5), (2, 5), (1, 4)], PAIR_SCHEMA),
    )
    assert rows_of(explode_recommendations(responses)) == [
        (2, 8, "popular", 1, 5, 2.0),
        (2, 8, "popular", 2, 4, 1.0),
    ]


def test_nearest_neighbours_include_duplicate_vectors_but_exclude_self(spark):
    vectors = make_df(
        spark, [*((n, [1.0, 0.0]) for n in range(5)), (9, [0.0, 0.0])], FACTORS_SCHEMA
    )
    actual = [
        (key, neighbour_id)
        for key, _, neighbour_id, _ in rows_of(find_nearest_neighbours(vectors, k=2))
    ]
    assert actual == [
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 2),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, 0),
        (4, 1),
    ]


def test_merging_per_shard_top_k_matches_scoring_all_items(model):
    def score_shard(shard: int):
        items = model.items.filter(f"id DIV 10 % 2 = {shard}")
        recommendations = Recommender(FactorModel(model.users, items), k=3).lists()
        return recommendations.selectExpr(
            "user_id AS request_id", f"{shard} AS shard", "item_ids", "scores"
        )

    expected = explode_recommendations(
        Recommender(model, k=3).lists()
    ).withColumnRenamed("user_id", "request_id")
    assert_same_rows(
        merge_candidates(score_shard(0).union(score_shard(1)), k=3), expected
    )
