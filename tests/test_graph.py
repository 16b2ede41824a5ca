"""Tests that compare k-cores, connected components and co-purchase counts with plain Python on small graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketloom.operators import cooccurrence, copurchase, graph
from basketloom.plans import matrix
from basketloom.schemas import PAIR_SCHEMA
from basketloom.sources.tables import Tables
from tests.comparing import rows_of
from tests.made_up import BIG_ID, make_df


def make_random_pairs(
    seed: int, num_customers: int, num_items: int, count: int
) -> set[tuple]:
    rng = random.Random(seed)
    return {
        (rng.randrange(1, num_customers), rng.randrange(num_items))
        for _ in range(count)
    }


def compute_expected_k_core(pairs) -> list[tuple]:
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in pairs), Counter(
            item for _, item in pairs
        )
        remaining_pairs = [
            (user, item)
            for user, item in pairs
            if min(user_degrees[user], item_degrees[item]) >= 3
        ]
        if len(remaining_pairs) == len(pairs):
            return sorted(
                (user, item, user_degrees[user], item_degrees[item])
                for user, item in remaining_pairs
            )
        pairs = remaining_pairs


def compute_expected_components(pairs) -> list[tuple]:
    adjacency = defaultdict(set)
    for user, item in pairs:
        adjacency["user", user].add(("item", item))
        adjacency["item", item].add(("user", user))
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        users = [node_id for node_type, node_id in component if node_type == "user"]
        rows += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    return sorted(rows)


def make_chain_graph(length: int) -> list[tuple]:
    items = random.Random(3).sample(range(-length, length), length + 1)
    return [(BIG_ID - n, item) for n in range(length) for item in items[n : n + 2]]


def test_k_core_and_components_on_sample_data(spark, sample_dir):
    pairs = rows_of(Tables(spark, sample_dir).pairs())
    assert rows_of(
        matrix.dense_core_pairs(spark, sample_dir)
    ) == compute_expected_k_core(pairs)
    assert rows_of(
        matrix.purchase_graph_components(spark, sample_dir)
    ) == compute_expected_components(pairs)


def test_k_core_and_components_on_edge_case_data(spark, awkward_dir, at_any_size):
    pairs = rows_of(Tables(spark, awkward_dir).pairs())
    assert rows_of(
        matrix.dense_core_pairs(spark, awkward_dir)
    ) == compute_expected_k_core(pairs)
    assert rows_of(
        matrix.purchase_graph_components(spark, awkward_dir)
    ) == compute_expected_components(pairs)


def test_k_core_pruning_cascades_through_long_band_graph(spark):
    band_edges = [(user, user + step) for user in range(2000) for step in range(3)]
    core_edges = [(user, item) for user in range(-3, 0) for item in range(-3, 0)]
    assert rows_of(
        graph.compute_k_core(make_df(spark, band_edges + core_edges, PAIR_SCHEMA))
    ) == [(*pair, 3, 3) for pair in core_edges]


@pytest.mark.parametrize("margin", [0, 16])
def test_k_core_is_independent_of_lookahead_margin(spark, monkeypatch, margin):
    monkeypatch.setattr(graph, "_FRAGILE_MARGIN", margin)
    pairs = make_random_pairs(6, 100, 100, 400)
    assert (
        rows_of(graph.compute_k_core(make_df(spark, pairs, PAIR_SCHEMA)))
        == compute_expected_k_core(pairs)
        != []
    )


def test_long_chain_is_single_component(spark):
    pairs = [*make_chain_graph(3000), (7, 7000), (7000, 7001)]
    assert rows_of(
        graph.find_connected_components(make_df(spark, pairs, PAIR_SCHEMA))
    ) == compute_expected_components(pairs)


def test_star_contraction_converges_without_partition_local_merging(spark, monkeypatch):
    monkeypatch.setattr(graph, "_local_stars", lambda batches: batches)
    pairs = [
        *make_chain_graph(12),
        *((user + 100, item + 100) for user, item in make_random_pairs(1, 30, 40, 45)),
    ]
    assert rows_of(
        graph.find_connected_components(make_df(spark, pairs, PAIR_SCHEMA))
    ) == compute_expected_components(pairs)


def test_cooccurrences_are_counted_across_partitions_and_stripes(
    spark, at_any_size, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "_TERMS_PER_STRIPE", 50)
    pairs = make_random_pairs(2, 20, 25, 120) | {
        (0, item) for item in [*range(22), -BIG_ID, BIG_ID]
    }
    baskets = [
        sorted(item for customer, item in pairs if customer == user)
        for user in range(20)
    ]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    counts_df = cooccurrence.within_groups(
        make_df(spark, pairs, PAIR_SCHEMA), "customer_id", "item_id"
    )
    assert rows_of(counts_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


@pytest.mark.parametrize(
    "search",
    [
        copurchase.similar_items,
        lambda pairs_df, k: copurchase.recommend(pairs_df, k, k),
    ],
)
def test_results_are_independent_of_hub_threshold(spark, monkeypatch, search):
    rng = random.Random(4)
    hub_pairs = {
        (-hub, item)
        for hub in range(10)
        for item in rng.sample(range(200), 160 if hub < 2 else 30)
    }
    pairs_df = make_df(
        spark, make_random_pairs(5, 60, 120, 200) | hub_pairs, PAIR_SCHEMA
    )
    expected = rows_of(search(pairs_df, 3))
    monkeypatch.setattr(copurchase, "HUB_ITEMS", 15)
    assert rows_of(search(pairs_df, 3)) == expected


def test_customer_with_all_items_does_not_cause_quadratic_blowup(spark):
    hub_pairs_df = spark.range(100_000).selectExpr("0L AS customer_id", "id AS item_id")
    similar_df = copurchase.similar_items(
        hub_pairs_df.union(make_df(spark, [(1, 0), (1, 77)], PAIR_SCHEMA)), k=2
    )
    assert rows_of(similar_df.filter("item_id IN (77, 99999)")) == [
        (77, 1, 0, 2, 1.0),
        (77, 2, 1, 1, 0.5),
        (99999, 1, 1, 1, 1.0),
        (99999, 2, 2, 1, 1.0),
    ]


def test_multiple_hubs_do_not_generate_all_item_pairs(spark, monkeypatch):
    num_items, pair_counts = 30_000, []

    def spy_within_groups(
        memberships_df, *columns, original=cooccurrence.within_groups
    ):
        pair_counts.append(
            memberships_df.groupBy(columns[0])
            .count()
            .selectExpr("sum(count * count)")
            .first()[0]
            or 0
        )
        return original(memberships_df, *columns)

    monkeypatch.setattr(cooccurrence, "within_groups", spy_within_groups)
    all_pairs_df = spark.range(num_items).selectExpr(
        "explode(sequence(0L, 9L)) AS customer_id", "id AS item_id"
    )
    candidates_df = copurchase.find_top_k_candidates(
        all_pairs_df.filter("xxhash64(customer_id, item_id) > 0"), 2, ["item_id"]
    )
    assert candidates_df.count() <= num_items * 10 * 3
    assert sum(pair_counts) <= 10 * 512**2
