"""Tests for training on ratings: agreement with a dense weighted solver, and message passing between nodes."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from basketloom import cli
from basketloom.folders import materialize
from basketloom.jobs import train
from basketloom.model import RANKING_SETTINGS, ModelSettings
from basketloom.operators import factorization, relays
from basketloom.operators.arrays import as_vectors
from basketloom.operators.factorization import PurchaseMatrix
from basketloom.plans import models
from basketloom.plans.shared_sql import ENTRIES_CTE, ITEM_IDS_CTE
from basketloom.schemas import FACTORS_SCHEMA
from basketloom.sources.factors import read_model
from tests.comparing import rows_of, run_sql
from tests.made_up import make_df

RATING_SCHEMA = "customer_id bigint, item_id bigint, rating double"


def build_dense_matrices(
    ratings: list[tuple], settings: ModelSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return dense weight and target matrices and a mask of rated cells, with customers and items sorted by id."""
    customers, items, values = zip(*ratings)
    indices = (
        np.unique_inverse(customers).inverse_indices,
        np.unique_inverse(items).inverse_indices,
    )
    rating_matrix, mask = np.zeros((2, len(set(customers)), len(set(items))))
    rating_matrix[indices], mask[indices] = values, 1
    return (
        (1 + settings.alpha * rating_matrix, mask, mask)
        if settings.implicit
        else (mask, rating_matrix, mask)
    )


def solve_factors(
    weights, targets, mask, fixed_factors: np.ndarray, penalty: float
) -> np.ndarray:
    ridge = penalty * mask.sum(axis=1)[:, None, None] * np.eye(fixed_factors.shape[1])
    systems = (
        np.einsum("ui,ia,ib->uab", weights, fixed_factors, fixed_factors, optimize=True)
        + ridge
    )
    return np.linalg.solve(systems, ((weights * targets) @ fixed_factors)[:, :, None])[
        :, :, 0
    ]


def matrix_of(vectors) -> np.ndarray:
    return np.array(
        [features for _, features in rows_of(vectors.select("id", "features"))]
    )


@pytest.mark.parametrize(
    "base", [ModelSettings(), RANKING_SETTINGS], ids=["explicit", "implicit"]
)
def test_fit_on_ratings_matches_dense_solver(spark, at_any_size, base):
    rng = random.Random(1)
    settings = replace(base, rank=3, iterations=2)
    pairs = [
        (user, item)
        for user in range(30)
        for item in range(25)
        if user == 0 or item == 0 or rng.random() < 0.2
    ]
    ratings = [(*pair, rng.choice([0.0, 0.5, 1.0, 1.0, 7.0])) for pair in pairs]
    items = np.random.default_rng(1).normal(size=(25, 3))
    initial_factors = make_df(spark, enumerate(items.tolist()), FACTORS_SCHEMA)
    model = PurchaseMatrix(make_df(spark, ratings, RATING_SCHEMA)).fit(
        settings, initial_factors
    )

    matrices = build_dense_matrices(ratings, settings)
    for _ in range(settings.iterations):
        users = solve_factors(*matrices, items, settings.penalty)
        items = solve_factors(
            *(matrix.T for matrix in matrices), users, settings.penalty
        )
    np.testing.assert_allclose(matrix_of(model.users), users, atol=1e-9)
    np.testing.assert_allclose(matrix_of(model.items), items, atol=1e-9)


def test_training_on_purchase_counts_reaches_low_loss(spark, sample_dir):
    counts_sql = "SELECT customer_id, item_id, count(*) FROM entries JOIN item_ids USING (product) GROUP BY ALL"
    ratings = [
        row
        for row in rows_of(
            run_sql(sample_dir, f"WITH {ENTRIES_CTE}, {ITEM_IDS_CTE} {counts_sql}")
        )
        if None not in row
    ]
    vectors = materialize(models.train_on_ratings_job(spark, sample_dir))
    for feedback, settings, max_loss_ratio in (
        ("explicit", ModelSettings(), 0.8),
        ("implicit", RANKING_SETTINGS, 0.12),
    ):
        factor_dfs = [
            vectors.filter(f"feedback = '{feedback}' AND side = '{side}'")
            for side in ("user", "item")
        ]
        (users, items), (weights, targets, mask) = map(
            matrix_of, factor_dfs
        ), build_dense_matrices(ratings, settings)
        np.testing.assert_allclose(
            items,
            solve_factors(weights.T, targets.T, mask.T, users, settings.penalty),
            atol=1e-8,
        )
        squared_norms = (users**2).sum(axis=1)[:, None] + (items**2).sum(axis=1)
        loss = (
            weights * (targets - users @ items.T) ** 2
            + settings.penalty * mask * squared_norms
        )
        assert loss.sum() <= max_loss_ratio * (weights * targets**2).sum()
        rating_sums = [
            total for _, total in rows_of(factor_dfs[1].select("id", "rating_sum"))
        ]
        assert (
            rating_sums
            == build_dense_matrices(ratings, ModelSettings())[1].sum(axis=0).tolist()
        )


@pytest.mark.parametrize(
    "flag, pooled, refused", [("--implicit", 4.0, 5), ("--no-implicit", 2.0, 4)]
)
def test_job_aggregates_duplicate_pairs_and_quarantines_invalid_rows(
    spark, tmp_path, flag, pooled, refused
):
    invalid_rows = [
        (None, 1, 1.0),
        (1, None, 1.0),
        (3, 3, None),
        (3, 3, float("nan")),
        (2, 5, -1.0),
    ]
    make_df(
        spark, [(1, 5, 1.0), (1, 5, 3.0), (2, 6, 2.0), *invalid_rows], RATING_SCHEMA
    ).write.parquet(f"{tmp_path}/in")
    cli.main(
        f"rate --input {tmp_path}/in --output {tmp_path}/out --rank 2 --iterations 1 {flag}".split()
    )
    actual = rows_of(read_model(spark, f"{tmp_path}/out", rank=2).stacked())
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == refused

    clean_df = make_df(
        spark, [(1, 5, pooled), (2, 6, 2.0), *invalid_rows[refused:]], RATING_SCHEMA
    )
    settings = ModelSettings(rank=2, iterations=1, implicit=flag == "--implicit")
    expected_model = train.run_rating_training(
        clean_df, output_path=f"{tmp_path}/out", settings=settings
    )
    assert rows_of(expected_model.stacked()) == actual


def test_message_count_scales_linearly_and_fan_in_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(factorization, "PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(relays, "FAN_IN", 4)
    monkeypatch.setattr(relays, "VALUES_PER_NODE", 400)

    def measure_messages(num_customers: int) -> tuple[int, int]:
        """Return the number of rows sent between nodes and the maximum fan-in when every customer buys item 0."""
        shuffles = []

        def by_address_spy(df, num_nodes: int, by_address=factorization.by_address):
            df = materialize(df)
            shuffles.append(rows_of(df.select("address", "sender")))
            return by_address(df, num_nodes)

        monkeypatch.setattr(relays, "by_address", by_address_spy)
        pairs = spark.range(num_customers).selectExpr(
            "id AS customer_id", "explode(array(0, 1 + id % 20)) AS item_id"
        )
        factorization.train(pairs, replace(RANKING_SETTINGS, rank=2, iterations=2))
        fan_ins = [
            np.bincount([address for address, _ in set(rows)]).max()
            for rows in shuffles
        ]
        return sum(map(len, shuffles)), max(fan_ins)

    (messages_8_blocks, _), (messages_16_blocks, max_fan_in) = measure_messages(
        400
    ), measure_messages(800)
    assert (
        messages_16_blocks <= 2.1 * messages_8_blocks
        and max_fan_in <= 2 * relays.FAN_IN
    )


@pytest.mark.parametrize("senders, items", [(64, 1000), (640, 100)])
def test_node_sums_messages_in_sender_order_without_copying(senders, items):
    rng = np.random.default_rng(1)
    partial_sums = rng.normal(size=(senders, items * 66))
    arrival_order = rng.permutation(senders)
    ids = as_vectors(np.tile(np.arange(items), (senders, 1)))
    messages = pa.table(
        {
            "sender": arrival_order,
            "ids": ids,
            "values": as_vectors(partial_sums[arrival_order]),
        }
    )
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        inbox = relays.Inbox(messages)
        sums = inbox.sums(66)
        allocated_bytes = (
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(sums.ravel(), sum(partial_sums))
    assert allocated_bytes < messages.nbytes / 4


@pytest.mark.parametrize("items_per_block, items", [(1000, 1000), (200_000, 10**9)])
def test_aggregation_tree_size_is_bounded_for_100_billion_pairs(items_per_block, items):
    tree = relays.Tree.sized(400_000, 400_000 * items_per_block, items, width=66)
    assert tree.top == 3 and tree.ranges[1] <= 4 * relays.FAN_IN
    assert all(tree.nodes(level) <= 4 * tree.blocks for level in range(4))
