"""Item similarity and recommendations from co-purchase counts, with no trained model.

A *hub* is a high-degree customer, such as a walk-in account, that links nearly all items. Enumerating
its item pairs is quadratic in its purchases, and dropping it would change the result. Instead, each
item stores the hubs that bought it, so their contribution to any pair is a set intersection. Items
with the same hubs form a *class*. They all have the same overlap with an item that shares no other
buyer with them, so only the first few of each class can reach that item's top k. The result is exact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.operators import cooccurrence
from basketloom.operators.ranking import top_k, top_per_group
from basketloom.operators.skew import join_dimension, summarise_per_key

# A customer is a hub if their item count exceeds both this threshold and the square root of the
# number of matrix entries. That square root therefore also bounds the number of hubs.
HUB_ITEMS = 1_024


def _symmetrize_pairs(cells: DataFrame, column_names: str) -> DataFrame:
    return cells.selectExpr(
        f"stack(2, low, high, high, low) AS ({column_names})", "together"
    )


def _find_hub_candidates(
    items: DataFrame, k: int, class_order: Sequence[str]
) -> DataFrame:
    """Pair each item with its top k + 1 candidates for each number of shared hubs, excluding self-pairs."""
    hub_items = items.filter("size(hubs) > 0").withColumn("class", F.xxhash64("hubs"))
    top_items = materialize(top_per_group(hub_items, ["class"], class_order, k + 1))
    representatives = top_items.filter("rank = 1")
    overlaps = cooccurrence.within_groups(
        representatives.selectExpr("class", "explode(hubs) AS hub"), "hub", "class"
    )
    class_pairs = _symmetrize_pairs(overlaps, "own_class, class").union(
        representatives.selectExpr("class", "class", "size(hubs)")
    )

    def select_top_candidates(classes: DataFrame, class_items: DataFrame) -> DataFrame:
        joined = classes.select("own_class", "class", "together").join(
            class_items.drop("hubs"), "class"
        )
        return top_per_group(joined, ["own_class", "together"], class_order, k + 1)

    candidates_by_class = select_top_candidates(
        select_top_candidates(class_pairs, representatives), top_items
    ).groupBy(F.col("own_class").alias("class"))
    candidates = join_dimension(
        hub_items,
        materialize(candidates_by_class.agg(F.expr("collect_list(item_id) AS others"))),
        "class",
    )
    return candidates.selectExpr(
        "item_id", "explode(others) AS other_id", "0L AS together"
    ).filter("item_id != other_id")


def find_top_k_candidates(
    pairs: DataFrame, k: int, class_order: Sequence[str]
) -> DataFrame:
    """Return (item_id, other_id, common_buyers, buyers, other_buyers) for all item pairs that can be in a top k.

    `pairs` must be materialized. `class_order` must match the caller's ranking of items tied on common buyers.
    """
    hub_threshold = max(HUB_ITEMS, math.isqrt(pairs.count()))
    hub_ids = [
        hub_id
        for hub_id, _ in pairs.groupBy("customer_id")
        .count()
        .filter(f"count > {hub_threshold}")
        .collect()
    ]
    is_hub = F.col("customer_id").isin(hub_ids)
    item_hubs = F.sort_array(F.collect_list(F.when(is_hub, F.col("customer_id"))))
    items = materialize(
        pairs.groupBy("item_id").agg(
            F.expr("count(*) AS buyers"), item_hubs.alias("hubs")
        )
    )
    candidates = _symmetrize_pairs(
        cooccurrence.within_groups(pairs.filter(~is_hub), "customer_id", "item_id"),
        "item_id, other_id",
    )
    if hub_ids:
        combined = candidates.unionByName(_find_hub_candidates(items, k, class_order))
        candidates = combined.groupBy("item_id", "other_id").agg(
            F.expr("max(together) AS together")
        )
    other_items = items.toDF("other_id", "other_buyers", "other_hubs")
    common_buyers = (
        "together + size(array_intersect(hubs, other_hubs)) AS common_buyers"
    )
    return join_dimension(
        join_dimension(candidates, items, "item_id"), other_items, "other_id"
    ).selectExpr("item_id", "other_id", common_buyers, "buyers", "other_buyers")


def similar_items(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's `k` most similar items by Jaccard similarity of their buyers. `pairs` must be distinct."""
    scored = find_top_k_candidates(
        materialize(pairs), k, class_order=["buyers", "item_id"]
    ).selectExpr(
        "item_id",
        "other_id AS similar_item_id",
        "common_buyers",
        "common_buyers / (buyers + other_buyers - common_buyers) AS similarity",
    )
    top_matches = top_per_group(
        scored, ["item_id"], [F.desc("similarity"), "similar_item_id"], k
    )
    return top_matches.select(
        "item_id", "rank", "similar_item_id", "common_buyers", "similarity"
    )


def recommend(pairs: DataFrame, k: int = 10, n_neighbours: int = 20) -> DataFrame:
    """Return each customer's top `k` unpurchased items. `pairs` must be distinct.

    Each purchased item contributes to the scores of the `n_neighbours` items that share the most
    buyers with it, weighted by the number of shared buyers.
    """
    pairs = materialize(pairs)
    candidates = find_top_k_candidates(pairs, n_neighbours, class_order=["item_id"])
    top_neighbours = top_per_group(
        candidates, ["item_id"], [F.desc("common_buyers"), "other_id"], n_neighbours
    )
    neighbour_lists = materialize(
        top_neighbours.groupBy("item_id").agg(
            F.expr("collect_list(struct(other_id, common_buyers)) AS votes")
        )
    )
    # A null weight marks the item itself as already purchased, which avoids an anti-join against the pairs.
    purchased_marker = (
        "struct(item_id AS other_id, CAST(NULL AS bigint) AS common_buyers)"
    )

    def rank_candidates(purchases: DataFrame) -> DataFrame:
        contributions = join_dimension(
            purchases, neighbour_lists, "item_id"
        ).selectExpr(
            "customer_id",
            f"inline(array_append(votes, {purchased_marker})) AS (item_id, weight)",
        )
        scores = contributions.groupBy("customer_id", "item_id").agg(
            F.expr("sum(weight) AS score"), F.expr("any(weight IS NULL) AS owned")
        )
        return top_k(scores.filter("NOT owned"), ["customer_id"], k)

    return summarise_per_key(pairs, "customer_id", rank_candidates)
