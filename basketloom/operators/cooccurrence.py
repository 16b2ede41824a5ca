"""Co-occurrence counts: how many groups (baskets, customers) each pair of members (products, items) shares.

The counts are the product of the sparse group-member matrix with its own transpose. Each task
multiplies its slice of the matrix in bounded memory and emits only pre-aggregated counts, so the
pairs within a group are never exploded into rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.operators.arrays import (
    flat_values,
    coalesce_batches,
    list_lengths,
    positions_in_lists,
)
from basketloom.operators.sizing import repartition_without_coalescing
from basketloom.operators.skew import join_dimension

# Groups with more members than this are split into parts that are processed by separate tasks.
MEMBERS_PER_PART = 2_048

_TERMS_PER_STRIPE = 1 << 18


def _tally(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    min_cell = cells.min()
    if cells.max() - min_cell > 4 * len(cells):
        return np.unique(cells, return_counts=True)
    counts = np.bincount(cells - min_cell)
    nonzero_bins = np.flatnonzero(counts)
    return nonzero_bins + min_cell, counts[nonzero_bins]


def _count_pairs(groups: pa.Table) -> Iterator[pa.RecordBatch]:
    sizes = list_lengths(groups["members"])
    ids, columns = np.unique(flat_values(groups["members"]), return_inverse=True)
    # Pair each entry with the later members of its group. In a split group, pair only across the split.
    positions = positions_in_lists(sizes)
    split = np.repeat(groups["split"].to_numpy(), sizes)
    offsets = np.where(split > 0, split - positions, 1)
    n_pairs = np.where(offsets > 0, np.repeat(sizes, sizes) - positions - offsets, 0)

    # Sort entries by member so the matrix product is computed one stripe of rows at a time.
    entries = np.flatnonzero(n_pairs)
    entries = entries[np.argsort(columns[entries])]
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(n_pairs[entries]) // _TERMS_PER_STRIPE)) + 1
    )
    for stripe in filter(len, np.split(entries, boundaries)):
        right_entries = np.repeat(
            stripe + offsets[stripe], n_pairs[stripe]
        ) + positions_in_lists(n_pairs[stripe])
        cells, counts = _tally(
            np.repeat(columns[stripe] * len(ids), n_pairs[stripe])
            + columns[right_entries]
        )
        left = ids[cells // len(ids)]
        right = ids[cells % len(ids)]
        yield pa.record_batch(
            {
                "low": np.minimum(left, right),
                "high": np.maximum(left, right),
                "together": counts,
            }
        )


def _sum_pair_counts(blocks: DataFrame) -> DataFrame:
    def count_partition_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in coalesce_batches(batches):
            yield from _count_pairs(groups)

    partial_counts = blocks.mapInArrow(
        count_partition_pairs, "low bigint, high bigint, together bigint"
    )
    return partial_counts.groupBy("low", "high").agg(
        F.expr("sum(together) AS together")
    )


def _to_unsplit_groups(groups: DataFrame) -> DataFrame:
    return groups.filter("size(members) > 1").selectExpr(
        "sort_array(members) AS members", "0 AS split"
    )


def count_pairs_in_lists(groups: DataFrame) -> DataFrame:
    """Return (low, high, together) pair counts, given one row per group with an array of distinct `members` ids."""
    return _sum_pair_counts(_to_unsplit_groups(groups))


def within_groups(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Return (low, high, together) pair counts for groups of any size, given materialized, distinct memberships."""
    part_counts = memberships.groupBy(group).agg(
        F.expr(f"ceil(count(*) / {MEMBERS_PER_PART}) AS parts")
    )
    large_groups = materialize(part_counts.filter("parts > 1"))
    members = F.expr(f"collect_list({member}) AS members")
    if large_groups.isEmpty():
        return count_pairs_in_lists(memberships.groupBy(group).agg(members))

    part = F.expr(f"pmod(xxhash64({member}), parts) AS part")
    parts = materialize(
        join_dimension(memberships, large_groups, group, "left")
        .groupBy(group, "parts", part)
        .agg(members)
    )
    later_parts = parts.filter("part > 0").selectExpr(
        group, "members", "part AS later", "explode(sequence(0, part - 1)) AS earlier"
    )
    earlier_parts = parts.filter("part < parts - 1").selectExpr(
        group,
        "members AS others",
        "part AS earlier",
        "explode(sequence(part + 1, parts - 1)) AS later",
    )
    join_keys = [group, "earlier", "later"]
    part_pairs = repartition_without_coalescing(later_parts, *join_keys).join(
        earlier_parts.hint("merge"), join_keys
    )
    return _sum_pair_counts(
        _to_unsplit_groups(parts).union(
            part_pairs.selectExpr("concat(members, others)", "size(members)")
        )
    )
