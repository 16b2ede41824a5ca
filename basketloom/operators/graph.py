"""K-core and connected components of the bipartite customer-item graph. Both iterate until convergence."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import RollingCheckpoint, materialize, temporary_tables
from basketloom.operators import matrix
from basketloom.operators.arrays import coalesce_batches
from basketloom.operators.skew import join_dimension

# Nodes at most this far above the minimum degree are pruning candidates. The margin affects only the number of passes.
_FRAGILE_MARGIN = 16
_PAIRS_PER_SLICE = 400_000

_SIDES = {
    "user": ("customer_id", "customer_degree"),
    "item": ("item_id", "item_degree"),
}


def _with_degrees(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    for side, (key, degree) in reversed(_SIDES.items()):
        pairs = join_dimension(
            pairs,
            degrees.filter(f"side = '{side}'").select("id", "degree").toDF(key, degree),
            key,
        )
    return pairs.select("customer_id", "item_id", "customer_degree", "item_degree")


def _find_prunable_nodes(
    min_degree: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run k-core peeling on each bounded batch. Pairs outside it are assumed to remain, so pruning is conservative."""
    for pairs in coalesce_batches(batches):
        ids, endpoints, degrees = {}, {}, {}
        for side, (key, degree) in _SIDES.items():
            ids[side], first_indices, endpoints[side] = np.unique(
                pairs[key], return_index=True, return_inverse=True
            )
            degrees[side] = pairs[degree].to_numpy()[first_indices]
        while (
            is_pruned := np.minimum(
                *(degrees[side][endpoints[side]] for side in _SIDES)
            )
            < min_degree
        ).any():
            for side in _SIDES:
                np.subtract.at(degrees[side], endpoints[side][is_pruned], 1)
                endpoints[side] = endpoints[side][~is_pruned]
        for side in _SIDES:
            prunable_ids = ids[side][degrees[side] < min_degree]
            yield pa.record_batch(
                {"side": pa.repeat(side, len(prunable_ids)), "id": prunable_ids}
            )


def _find_cascading_removals(
    pairs: DataFrame, degrees: DataFrame, min_degree: int
) -> DataFrame:
    """Return (side, id) of nodes safe to prune. Uses few, large partitions because cascades cannot cross them."""
    candidates = degrees.filter(f"degree <= {min_degree + _FRAGILE_MARGIN}")
    # Each side's degree sum is an upper bound on the number of pairs between candidates.
    max_pairs = (
        candidates.groupBy("side")
        .sum("degree")
        .toDF("side", "n")
        .selectExpr("min(n)")
        .first()[0]
    )
    partitioned = _with_degrees(pairs, candidates).repartitionByRange(
        1 + max_pairs // _PAIRS_PER_SLICE, "item_id"
    )
    return partitioned.mapInArrow(
        partial(_find_prunable_nodes, min_degree), "side string, id bigint"
    )


def compute_k_core(pairs: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the largest subset of distinct pairs in which every customer and item has at least `min_degree` pairs.

    Pruning a node lowers its neighbours' degrees, so removals cascade. To avoid a full pass per
    step, tasks propagate removals locally over the few pairs whose endpoints both have low degree.
    """
    pairs_checkpoint = RollingCheckpoint()
    degrees_checkpoint = RollingCheckpoint()
    pairs = pairs_checkpoint.advance(pairs)
    while True:
        degrees = degrees_checkpoint.advance(matrix.compute_degrees(pairs))
        low_degree_nodes = degrees.filter(f"degree < {min_degree}").drop("degree")
        if low_degree_nodes.isEmpty():
            return _with_degrees(pairs, degrees)
        with temporary_tables(pairs.sparkSession):
            removed = materialize(
                low_degree_nodes.union(
                    _find_cascading_removals(pairs, degrees, min_degree)
                )
            )
            for side, (key, _) in _SIDES.items():
                pairs = join_dimension(
                    pairs,
                    removed.filter(f"side = '{side}'").select("id").toDF(key),
                    key,
                    "left_anti",
                )
            pairs = pairs_checkpoint.advance(pairs)


def compute_component_labels(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `size - 1` with the minimum node id in their component, given undirected edges (src, dst)."""
    root = np.arange(size)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _local_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded batch of edges with stars rooted at the minimum node of each local component."""
    for edges in coalesce_batches(batches):
        nodes, (high, low) = np.unique(
            [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
        )
        root = compute_component_labels(len(nodes), high, low)
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch({"high": nodes[leaves], "low": nodes[root[leaves]]})


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = _min_neighbours(edges).toDF("low", "lowest")
    return (
        join_dimension(edges, minima, "low", "left")
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        nodes.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def reduce_to_stars(edges: DataFrame) -> DataFrame:
    """Reduce edges (high, low) to one edge from each node to the minimum node of its component.

    Alternating large-star and small-star steps (Kiveris et al., 2014) takes few passes even on long chains.
    Each task first reduces its own edges to stars, so most graphs converge much faster.
    """
    checkpoint = RollingCheckpoint()
    while True:
        # Sort for determinism: a retried task gets the same batch boundaries and emits the same stars.
        stars = edges.sortWithinPartitions("low", "high").mapInArrow(
            _local_stars, "high bigint, low bigint"
        )
        edges = checkpoint.advance(stars.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint.advance(_large_star(edges)))


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Label every customer and item with its component's minimum customer id and its user and item counts.

    A customer only connects the items they bought, so the algorithm runs on a much smaller item
    graph that links each customer's items to the one with the minimum id.
    """
    pairs = materialize(pairs)
    anchors = materialize(
        pairs.groupBy("customer_id").agg(F.expr("min(item_id) AS anchor"))
    )
    item_edges = join_dimension(pairs, anchors, "customer_id").selectExpr(
        "item_id AS high", "anchor AS low"
    )
    components = reduce_to_stars(item_edges.filter("high != low")).selectExpr(
        "high AS anchor", "low AS island"
    )

    customers = anchors.selectExpr("'user' AS side", "customer_id AS id", "anchor")
    items = (
        pairs.select("item_id")
        .distinct()
        .selectExpr("'item' AS side", "item_id AS id", "item_id AS anchor")
    )
    nodes = join_dimension(
        customers.union(items), components, "anchor", "left"
    ).selectExpr("side", "id", "coalesce(island, anchor) AS island")
    component_stats = nodes.groupBy("island").agg(
        F.expr("min(id) FILTER (WHERE side = 'user') AS component"),
        F.expr("count_if(side = 'user') AS component_users"),
        F.expr("count_if(side = 'item') AS component_items"),
    )
    return join_dimension(nodes, materialize(component_stats), "island").drop("island")
