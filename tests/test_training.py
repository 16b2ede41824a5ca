"""Tests that compare factor models with a dense NumPy solver and MLlib, and check ranking quality."""

import json
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from basketloom.jobs import release, train
from basketloom.model import RANKING_SETTINGS, FactorModel, ModelSettings
from basketloom.operators import factorization, least_squares
from basketloom.operators.recommend import Recommender
from basketloom.plans import live_feed, models
from basketloom.plans.shared_sql import (
    ENTRIES_CTE,
    FEED_CTES,
    ITEM_IDS_CTE,
    ITEM_FACTOR_CTES,
    PAIRS_CTE,
    USER_FACTOR_CTES,
)
from basketloom.schemas import FACTORS_SCHEMA, PAIR_SCHEMA
from basketloom.sources.factors import read_model
from basketloom.sources.registry import ModelRegistry
from basketloom.sources.tables import Tables
from tests.comparing import rows_of, run_sql
from tests.made_up import make_feed_line, make_df, make_lines_df, read_output_lines

# Two clusters of 20 customers. Each customer buys 9 of the 10 items in their cluster.
CLUSTERED_PAIRS = [
    (user, item)
    for user in range(40)
    for item in range(20)
    if user // 20 == item // 10 and (user - item) % 10
]


def by_id(rows) -> dict[int, np.ndarray]:
    return {key: np.array(vector) for key, vector, *_ in rows}


def weights_to_vectors(rows) -> dict[int, np.ndarray]:
    weights = defaultdict(list)
    for key, _, weight, *_ in sorted(rows):
        weights[key].append(weight)
    return by_id(weights.items())


def split_user_item_rows(rows) -> tuple[list, list]:
    return [row[1:] for row in rows if row[0] == "user"], [
        row[1:] for row in rows if row[0] == "item"
    ]


def select(folder: str, statement: str) -> list[tuple]:
    return rows_of(
        run_sql(
            folder,
            f"WITH {PAIRS_CTE}, {USER_FACTOR_CTES}, {ITEM_FACTOR_CTES}, {FEED_CTES}, {ENTRIES_CTE}, {ITEM_IDS_CTE} {statement}",
        )
    )


def solve_ridge_vectors(
    pairs, fixed_factors: dict, settings: ModelSettings
) -> dict[int, np.ndarray]:
    """Solve the factors for the first ID of each pair by weighted ridge regression over dense rows."""
    interactions = defaultdict(set)
    for key, fixed_id in pairs:
        if fixed_id in fixed_factors:
            interactions[key].add(fixed_id)
    design = np.array(list(fixed_factors.values()))
    solved = {}
    for key, observed_ids in interactions.items():
        preferences = np.array(
            [fixed_id in observed_ids for fixed_id in fixed_factors], dtype=float
        )
        weights = 1 + settings.alpha * preferences if settings.implicit else preferences
        ridge = settings.penalty * len(observed_ids) * np.eye(settings.rank)
        solved[key] = np.linalg.solve(
            (design.T * weights) @ design + ridge, design.T @ (weights * preferences)
        )
    return solved


def run_reference_als(pairs, items: dict, settings: ModelSettings) -> tuple[dict, dict]:
    pairs = [(user, item) for user, item in pairs if item in items]
    items = {item: items[item] for _, item in pairs}
    for _ in range(settings.iterations):
        users = solve_ridge_vectors(pairs, items, settings)
        items = solve_ridge_vectors([pair[::-1] for pair in pairs], users, settings)
    return users, items


def assert_close(actual: dict, expected: dict, tolerance: float = 1e-9) -> None:
    assert actual.keys() == expected.keys() and actual
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(expected.values()),
        rtol=tolerance,
        atol=tolerance,
    )


def compute_dense_scores(
    pairs, users: dict, items: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the user-item score matrix (dot products summed left to right) and a mask of the given pairs."""
    pair_set = set(pairs)
    purchase_mask = np.array(
        [[(user, item) in pair_set for item in items] for user in users]
    )
    return (
        sum(
            map(
                np.outer,
                np.transpose(list(users.values())),
                np.transpose(list(items.values())),
            )
        ),
        purchase_mask,
    )


def count_top_ten_hits(scores: np.ndarray, relevance_mask: np.ndarray) -> int:
    return np.take_along_axis(
        relevance_mask, np.argsort(-scores, axis=1, kind="stable")[:, :10], axis=1
    ).sum()


@pytest.fixture
def pairs(folder) -> list[tuple]:
    return select(folder, "SELECT customer_id, item_id FROM pairs")


@pytest.mark.parametrize(
    "settings", [ModelSettings(iterations=2), replace(RANKING_SETTINGS, iterations=2)]
)
def test_single_and_multi_block_training_match_dense_solver(
    spark, awkward_dir, at_any_size, settings
):
    tables = Tables(spark, awkward_dir)
    model = factorization.warm_start_model(
        tables.pairs(), tables.item_vectors(), settings
    )
    users, items = run_reference_als(
        rows_of(tables.pairs()), by_id(rows_of(tables.item_vectors())), settings
    )
    assert_close(by_id(rows_of(model.users)), users)
    assert_close(by_id(rows_of(model.items)), items)


@pytest.mark.parametrize("implicit", [False, True])
def test_loss_function_matches_mllib(spark, implicit):
    settings = ModelSettings(rank=3, iterations=2, penalty=0.1, implicit=implicit)
    pairs = make_df(spark, CLUSTERED_PAIRS, PAIR_SCHEMA)
    als = ALS(
        rank=3,
        maxIter=2,
        regParam=0.1,
        implicitPrefs=implicit,
        alpha=40,
        numUserBlocks=1,
        numItemBlocks=1,
    )
    mllib_model = als.fit(
        pairs.selectExpr("customer_id AS user", "item_id AS item", "1.0 AS rating")
    )
    items = mllib_model.itemFactors.selectExpr("id", "CAST(features AS array<double>)")
    users = least_squares.solve_side(pairs, "customer_id", items, settings)
    assert_close(
        by_id(rows_of(users)), by_id(rows_of(mllib_model.userFactors)), tolerance=1e-5
    )


def test_training_recovers_clusters_and_is_invariant_to_row_order_and_block_size(
    spark, monkeypatch
):
    settings = replace(RANKING_SETTINGS, rank=2)
    model = factorization.train(make_df(spark, CLUSTERED_PAIRS, PAIR_SCHEMA), settings)
    for user, recommended_items, _ in rows_of(Recommender(model).lists()):
        assert {item // 10 for item in recommended_items} == {user // 20}

    # This block size is small enough to split every customer's pairs across multiple blocks.
    monkeypatch.setattr(factorization, "PAIRS_PER_BLOCK", 17)
    short_run_settings = replace(settings, iterations=2)
    multi_block_model = factorization.train(
        make_df(spark, CLUSTERED_PAIRS[:45][::-1], PAIR_SCHEMA), short_run_settings
    )
    monkeypatch.undo()
    model = factorization.train(
        make_df(spark, CLUSTERED_PAIRS[:45], PAIR_SCHEMA), short_run_settings
    )
    assert_close(by_id(rows_of(multi_block_model.items)), by_id(rows_of(model.items)))


def test_training_does_not_solve_on_driver(spark, monkeypatch):
    monkeypatch.setattr(np.linalg, "solve", None)
    assert (
        factorization.train(
            make_df(spark, CLUSTERED_PAIRS, PAIR_SCHEMA), ModelSettings(iterations=2)
        ).items.count()
        == 20
    )


def test_large_magnitude_vectors_give_finite_solutions(spark):
    items = make_df(spark, [(1, [1e99, 1e99])], FACTORS_SCHEMA)
    solved = least_squares.solve_side(
        make_df(spark, [(5, 1)], PAIR_SCHEMA),
        "customer_id",
        items,
        ModelSettings(rank=2),
    )
    np.testing.assert_allclose(solved.first().features, [5e-100, 5e-100])


def test_training_job_minimises_loss(spark, folder, pairs):
    users, items = map(
        by_id,
        split_user_item_rows(rows_of(models.train_factor_model_job(spark, folder))),
    )
    assert users.keys() == {user for user, _ in pairs}
    assert_close(
        items,
        solve_ridge_vectors([pair[::-1] for pair in pairs], users, ModelSettings()),
    )

    user_vectors, item_vectors = np.array(
        [(users[user], items[item]) for user, item in pairs]
    ).transpose(1, 0, 2)
    scores = (user_vectors * item_vectors).sum(axis=1)
    assert scores.mean() > 0
    assert (
        (1 - scores) ** 2 + 0.9 * (user_vectors**2 + item_vectors**2).sum(axis=1)
    ).mean() <= 1.01


def test_implicit_model_outperforms_popularity_baseline(spark, folder, pairs):
    users, items = map(
        by_id,
        split_user_item_rows(rows_of(models.train_implicit_factors(spark, folder))),
    )
    scores, purchase_mask = compute_dense_scores(pairs, users, items)
    assert purchase_mask.sum() == len(pairs)
    assert (
        np.mean(
            [
                (row[user_mask][:, None] > row[~user_mask]).mean()
                for row, user_mask in zip(scores, purchase_mask)
            ]
        )
        >= 0.9
    )
    assert count_top_ten_hits(scores, purchase_mask) > count_top_ten_hits(
        np.broadcast_to(purchase_mask.sum(axis=0), scores.shape), purchase_mask
    )


def test_warm_start_matches_ten_dense_als_iterations(spark, folder, pairs):
    expected = run_reference_als(
        pairs, by_id(select(folder, "FROM items")), ModelSettings()
    )
    for actual_rows, expected_vectors in zip(
        split_user_item_rows(rows_of(models.refine_factor_model(spark, folder))),
        expected,
    ):
        assert_close(weights_to_vectors(actual_rows), expected_vectors)


def test_only_users_without_a_vector_are_folded_in(spark, awkward_dir, at_any_size):
    pairs = select(
        awkward_dir,
        "SELECT customer_id, item_id FROM pairs ANTI JOIN users ON id = customer_id",
    )
    expected = solve_ridge_vectors(
        pairs, by_id(select(awkward_dir, "FROM items")), ModelSettings()
    )
    assert_close(
        weights_to_vectors(rows_of(models.fold_in_new_users(spark, awkward_dir))),
        expected,
    )


def test_streaming_vectors_match_batch_solution(spark, awkward_dir):
    purchases_join = (
        "feed_entries JOIN item_ids USING (product) JOIN items ON id = item_id"
    )
    pairs = select(
        awkward_dir, f"SELECT DISTINCT customer_id, id FROM {purchases_join}"
    )
    items = by_id(select(awkward_dir, "FROM items"))
    actual = rows_of(live_feed.stream_user_vector_updates(spark, awkward_dir))
    assert_close(
        weights_to_vectors(actual), solve_ridge_vectors(pairs, items, ModelSettings())
    )
    assert all(
        count == sum(pair_user == user for pair_user, _ in pairs)
        for user, _, _, count in actual
    )


def test_tuning_evaluates_on_held_out_pairs_and_saves_best_model(
    spark, folder, sample_dir, pairs, tmp_path
):
    trials = train.run_tuning(
        Tables(spark, folder).pairs(), output_path=str(tmp_path)
    ).collect()
    (best_trial,) = [trial for trial in trials if trial.chosen]
    assert len(trials) == 6
    assert best_trial.recall == max(trial.recall for trial in trials)
    # Only the sample dataset has learnable preferences; the pairs in awkward_dir are random.
    assert best_trial.recall > best_trial.baseline_recall or folder != sample_dir
    assert json.loads(*read_output_lines(tmp_path / "settings")) == best_trial.asDict()

    users, items = (
        by_id(rows_of(factors))
        for factors in read_model(spark, f"{tmp_path}/model", best_trial.rank)
    )
    train_pairs = [(user, item) for user, item in pairs if (user - item) % 5]
    settings = replace(
        RANKING_SETTINGS, rank=best_trial.rank, penalty=best_trial.penalty
    )
    assert_close(
        items,
        solve_ridge_vectors([pair[::-1] for pair in train_pairs], users, settings),
    )

    scores, train_mask = compute_dense_scores(train_pairs, users, items)
    _, test_mask = compute_dense_scores(set(pairs) - set(train_pairs), users, items)
    assert best_trial.test_pairs == test_mask.sum()
    assert (
        best_trial.recall
        == count_top_ten_hits(np.where(train_mask, -np.inf, scores), test_mask)
        / test_mask.sum()
    )
    popularity = np.where(train_mask, -np.inf, train_mask.sum(axis=0))
    assert (
        best_trial.baseline_recall
        == count_top_ten_hits(popularity, test_mask) / test_mask.sum()
    )


def test_release_job_counts_hits_on_held_out_purchases(spark, folder):
    purchases_sql = "SELECT DISTINCT customer_id, item_id FROM {} JOIN item_ids USING (product) WHERE customer_id IS NOT NULL"
    train_pairs = select(folder, purchases_sql.format("entries"))
    test_pairs = set(select(folder, purchases_sql.format("feed_entries"))) - set(
        train_pairs
    )

    def count_hits(users: dict, items: dict) -> int:
        (scores, train_mask), (_, test_mask) = (
            compute_dense_scores(pairs, users, items)
            for pairs in (train_pairs, test_pairs)
        )
        return count_top_ten_hits(np.where(train_mask, -np.inf, scores), test_mask)

    actual = rows_of(models.retrain_and_publish_job(spark, folder))
    users, items = map(by_id, split_user_item_rows(actual))
    assert users.keys() == {user for user, _ in train_pairs}
    assert_close(
        items,
        solve_ridge_vectors(
            [pair[::-1] for pair in train_pairs], users, RANKING_SETTINGS
        ),
    )
    saved_hits = count_hits(
        by_id(select(folder, "FROM users")), by_id(select(folder, "FROM items"))
    )
    assert {row[3:] for row in actual} == {
        (saved_hits, count_hits(users, items), count_hits(users, items) > saved_hits)
    }


def test_release_publishes_only_improved_models_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    catalogue = make_df(
        spark,
        [(1, {"n": "1"}), (2, {"n": "2"})],
        "item_id bigint, attributes map<string, string>",
    )
    receipts = make_df(
        spark,
        [(7, ["{n=1}"]), (8, ["{n=2}"])],
        "customer_id bigint, products array<string>",
    )
    feed = make_lines_df(spark, [make_feed_line(customer=7, products=["{n=2}"])])
    registry = ModelRegistry(spark, f"{tmp_path}/live", rank=1)

    def run_job(saved_item: int) -> release.ReleaseResult:
        saved_model = FactorModel(
            *(make_df(spark, [(key, [1.0])], FACTORS_SCHEMA) for key in (7, saved_item))
        )
        paths = {"output_path": f"{tmp_path}/runs", "registry_path": f"{tmp_path}/live"}
        return release.run_release(
            receipts,
            feed,
            catalogue,
            saved_model,
            **paths,
            settings=ModelSettings(1, 1),
        )

    assert run_job(saved_item=2)[1:] == (1, 1)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(release.evaluation, "hits", None)
        run_job(saved_item=1)
    with pytest.raises(FileNotFoundError):
        registry.latest()

    result = run_job(saved_item=1)
    assert result.published and run_job(saved_item=1).published
    assert registry.latest() == 0 and rows_of(registry.read(0).stacked()) == rows_of(
        result.model.stacked()
    )
    assert json.loads((tmp_path / "runs/version=1/backtest.json").read_text()) == {
        "saved_hits": 0,
        "new_hits": 1,
    }
    assert not (tmp_path / "runs/version=2").exists()
