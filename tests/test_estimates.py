"""Tests that compare sketches, approximate search and segmentation with exact results."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from basketloom.operators import approximate, recommend, scoring, segments
from basketloom.operators.arrays import as_matrix, as_vectors
from basketloom.plans import estimates, models
from basketloom.plans.shared_sql import (
    BASKET_CENTS_EXPR,
    DAY_EXPR,
    ENTRIES_CTE,
    FEED_CTES,
    VALID_TIME_PREDICATE,
)
from basketloom.schemas import FACTORS_SCHEMA
from basketloom.sources.tables import Tables
from tests.comparing import rows_of, run_sql
from tests.made_up import make_df


def is_near(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def compute_hit_rate(
    results: list[tuple], queries: list[tuple], targets: list[tuple], by_cosine: bool
) -> float:
    """Validate the ranks and scores of (id, rank, match, score) rows and return the fraction in the exact top 10."""
    (query_ids, query_matrix), (target_ids, target_matrix) = (
        map(np.array, zip(*side)) for side in (queries, targets)
    )
    scores = query_matrix @ target_matrix.T
    if by_cosine:
        scores /= np.outer(
            *(np.linalg.norm(side, axis=1) for side in (query_matrix, target_matrix))
        )
        np.fill_diagonal(scores, -np.inf)
    keys, ranks, matches, actual_scores = map(np.array, zip(*results))
    assert list(zip(keys, ranks)) == [
        (key, rank) for key in query_ids for rank in range(1, 11)
    ]
    assert len(set(zip(keys, matches))) == len(results)
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    rows = np.searchsorted(query_ids, keys)
    np.testing.assert_allclose(
        actual_scores, scores[rows, np.searchsorted(target_ids, matches)], atol=1e-9
    )
    return np.mean(actual_scores >= np.sort(scores, axis=1)[rows, -10] - 1e-9)


def make_skewed_vectors(seed: int, count: int) -> list[tuple]:
    """Generate random vectors that are unclustered except for one third that share the same direction."""
    points = np.random.default_rng(seed).normal(size=(count, 10))
    points[::3] = points[0] * np.arange(1, len(points[::3]) + 1)[:, None] / count
    return list(enumerate(points.tolist()))


def test_matrix_size_estimates(spark, folder):
    exact_sql = f"""WITH {ENTRIES_CTE}
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT customer_id), count(DISTINCT product),
               count(DISTINCT (customer_id, product))
        FROM (SELECT *, strftime({DAY_EXPR}, '%Y-%m') AS month FROM entries WHERE customer_id IS NOT NULL AND {VALID_TIME_PREDICATE})
        GROUP BY ROLLUP (month)"""
    actual = rows_of(estimates.approx_dataset_summary(spark, folder))
    for row, expected in zip(actual, rows_of(run_sql(folder, exact_sql)), strict=True):
        assert row[:2] == expected[:2] and all(map(is_near, row[2:5], expected[2:]))
        assert row[5] == pytest.approx(1 - row[4] / (row[2] * row[3]))


def test_store_reach_estimates(spark, folder):
    exact_sql = f"""SELECT store_id, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime({DAY_EXPR}, '%Y-%m'), year({DAY_EXPR}) || '-Q' || quarter({DAY_EXPR}), 'all']) AS period
              FROM receipts WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND {VALID_TIME_PREDICATE})
        GROUP BY ALL"""
    actual = rows_of(estimates.approx_store_reach(spark, folder))
    for row, expected in zip(actual, rows_of(run_sql(folder, exact_sql)), strict=True):
        assert row[:3] == expected[:3] and is_near(row[3], expected[3])


def test_basket_value_quantiles(spark, folder):
    exact_sql = f"SELECT store_id, list({BASKET_CENTS_EXPR}::BIGINT) FROM receipts WHERE products IS NOT NULL GROUP BY 1"
    values = {
        store: np.array(cents)
        for store, cents in rows_of(run_sql(folder, exact_sql))
        if store is not None
    }
    actual = rows_of(estimates.approx_basket_value_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (store, percentile) for store in values for percentile in (50, 90, 99)
    ]
    for store, percentile, basket_count, cents in actual:
        assert basket_count == len(values[store]) and cents in values[store]
        assert (values[store] < cents).sum() <= (
            percentile + 1
        ) / 100 * basket_count + 1
        assert (values[store] <= cents).sum() >= (
            percentile - 1
        ) / 100 * basket_count - 1


def test_frequent_products(spark, folder):
    units = dict(
        rows_of(
            run_sql(
                folder,
                f"WITH {FEED_CTES} SELECT product, count(*) FROM feed_entries GROUP BY 1",
            )
        )
    )
    total = sum(units.values())
    actual = rows_of(estimates.approx_frequent_products(spark, folder))
    assert (
        {row[0] for row in actual}
        >= {product for product in units if units[product] >= 0.005 * total}
        != set()
    )
    for product, estimate, reported_total in actual:
        assert reported_total == total and units[product] >= 0.004 * total
        assert abs(estimate - units[product]) <= 0.001 * total


def test_approximate_recommendations(spark, folder):
    users, items = map(rows_of, Tables(spark, folder).model())
    assert (
        compute_hit_rate(
            rows_of(estimates.approx_recommendations(spark, folder)),
            users,
            items,
            by_cosine=False,
        )
        >= 0.9
    )


def test_approximate_similar_users(spark, folder):
    users = [
        row for row in rows_of(Tables(spark, folder).user_vectors()) if any(row[1])
    ]
    assert (
        compute_hit_rate(
            rows_of(estimates.approx_similar_users(spark, folder)),
            users,
            users,
            by_cosine=True,
        )
        >= 0.9
    )


def test_search_maintains_recall_on_unclustered_vectors(spark):
    users = make_skewed_vectors(1, 3000)
    items = make_skewed_vectors(2, 3000)
    ranked_df = approximate.CellSearch(
        make_df(spark, users, FACTORS_SCHEMA), make_df(spark, items, FACTORS_SCHEMA), 10
    ).lists()
    assert (
        compute_hit_rate(
            rows_of(scoring.explode_ranked_lists(ranked_df)),
            users,
            items,
            by_cosine=False,
        )
        >= 0.9
    )
    neighbours_df = recommend.find_nearest_neighbours(
        make_df(spark, users, FACTORS_SCHEMA), exact=False
    )
    assert compute_hit_rate(rows_of(neighbours_df), users, users, by_cosine=True) >= 0.9


@pytest.mark.parametrize(
    "metric", [scoring.DOT_PRODUCT, scoring.COSINE], ids=["dot_product", "cosine"]
)
def test_large_unclustered_search_prunes_most_pairs(spark, metric):
    count = 100_000
    queries, targets = np.random.default_rng(3).normal(size=(2, count, 10))
    tables = [
        pa.table({"id": np.arange(count), "features": as_vectors(side)})
        for side in (queries, targets)
    ]
    search = approximate.CellSearch(*map(spark.createDataFrame, tables), 10, metric)
    assert search.pairs_scored() < 0.06 * count**2

    results = search.lists().toArrow().sort_by("id")
    assert as_matrix(results["scores"]).shape == (count, 10)
    tenth_best = np.partition(
        metric.embed(queries[::250]) @ metric.embed(targets).T, -10
    )[:, [-10]]
    assert np.mean(as_matrix(results["scores"])[::250] >= tenth_best - 1e-9) >= 0.9


def test_nearly_parallel_vectors_are_not_pruned(spark):
    targets_df = make_df(
        spark, [(n, [1.0, n * 1e-8]) for n in range(40)], FACTORS_SCHEMA
    )
    search = approximate.CellSearch(
        make_df(spark, [(0, [0.0, 1.0])], FACTORS_SCHEMA), targets_df, 3, scoring.COSINE
    )
    assert search.lists().first().match_ids == [39, 38, 37]


def test_segments_are_compact_and_numbered_by_min_user_id(spark, sample_dir):
    user_ids, points = map(
        np.array, zip(*rows_of(Tables(spark, sample_dir).user_vectors()))
    )
    actual_ids, labels, distances = map(
        np.array, zip(*rows_of(models.segment_users(spark, sample_dir)))
    )
    assert list(actual_ids) == list(user_ids)
    assert list(dict.fromkeys(labels)) == list(range(8))

    centroid_distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(8)],
        axis=2,
    )
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(points)), labels], atol=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert (distances**2).sum() <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "values", [[0.1], [0.1, 0.2, 7.0], [10.0**power for power in range(0, 40, 4)]]
)
def test_segment_count_is_capped_by_distinct_vector_count(spark, values):
    rows = [(n, [value, 1.0]) for n, value in enumerate(values + values[:1] * 200)]
    segments_by_value = defaultdict(set)
    for key, segment, _ in segments.segment_vectors(
        make_df(spark, rows, FACTORS_SCHEMA), rank=2
    ).collect():
        segments_by_value[rows[key][1][0]].add(segment)
    assert all(len(segment_ids) == 1 for segment_ids in segments_by_value.values())
    assert set.union(*segments_by_value.values()) == set(range(min(8, len(values))))
