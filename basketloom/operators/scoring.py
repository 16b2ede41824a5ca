"""Exact top-k search: finds the highest-scoring target vectors for each query vector.

Queries and targets are tables of (id, features). Results are (id, match_ids, scores) in descending score
order, with ties broken by lowest id. The query-target cross join is never materialized: tasks multiply
blocks of vectors, prune targets whose norm is too small (`norm_index`), and emit only the top k.
The execution strategy depends on the measured input sizes:

* A small target set is broadcast, and queries are scored against it without a shuffle (`Scorer`).
* For a larger target set, the highest-norm targets are broadcast. This resolves most queries, and the
  rest are routed only to the norm bands that could still contribute to their top k.
* A small query set is broadcast, and each task emits its local top k (`top_k_for_small_query_set`).
* Otherwise both sides are partitioned into bounded tiles, whose results are merged (`top_k_within_cells`).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.folders import materialize
from basketloom.functions.vectors import dot, is_zero
from basketloom.operators.arrays import coalesce_batches
from basketloom.operators.norm_index import MIN_NORM, Metric, NormIndex
from basketloom.operators.ranking import top_per_group
from basketloom.operators.sizing import collect_if_small, repartition_without_coalescing
from basketloom.operators.skew import join_dimension

# Maximum vectors to broadcast, and maximum average vectors on each side of a tile.
MAX_BROADCAST_VECTORS = 200_000
TILE_VECTORS = 50_000
EARTH_RADIUS_KM = 6371.0
MATCHES = "match_ids array<bigint>, scores array<double>"
LISTS = f"id bigint, {MATCHES}"

_FEW_COPIES = 4
_BANDS_PER_DOUBLING = 4


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = np.zeros(len(left))
    for terms in (left * right).T:
        total += terms
    return total


def _norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(_dot(vectors, vectors))


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """Normalise non-zero vectors to unit length."""
    return vectors / _norm(vectors)[:, None]


def _cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dot(left, right) / (_norm(left) * _norm(right))


def _to_unit_sphere(places: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(places).T
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def _negative_haversine_km(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    lat_term, lon_term = (np.sin(np.radians(right - left) / 2) ** 2).T
    haversine = (
        lat_term
        + np.cos(np.radians(left[:, 0])) * np.cos(np.radians(right[:, 0])) * lon_term
    )
    return -2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


DOT_PRODUCT = Metric(np.asarray, _dot)
COSINE = Metric(unit_length, _cosine)
# Expects [latitude, longitude] in degrees. The score is the negated great-circle distance in km.
NEARNESS = Metric(_to_unit_sphere, _negative_haversine_km)


class _LocalSearcher:
    """Task-local index over a table of targets, reusable across query batches."""

    def __init__(
        self, targets: pa.Table, metric: Metric, tally: Accumulator | None = None
    ):
        sections = (
            pc.unique(targets["section"])
            if "section" in targets.column_names
            else [None]
        )
        section_tables = (
            targets if name is None else targets.filter(pc.field("section") == name)
            for name in sections
        )
        self._indexes = [
            (name, NormIndex(table, metric))
            for name, table in zip(sections, section_tables)
        ]
        self._tally = tally

    def lists(
        self, queries: pa.Table, k: int, passthrough_cols: Sequence[str] = ("id",)
    ) -> pa.Table:
        """Return each query's `passthrough_cols` and top-k lists. Rows that share an id are scored once."""
        _, first_indices, inverse, _ = np.unique_all(queries["id"].to_numpy())
        unique_queries = queries.take(first_indices)
        tables = []
        for section, index in self._indexes:
            pairs_before = index.pairs_scored
            columns = {name: queries[name] for name in passthrough_cols}
            columns |= {
                name: lists.take(inverse)
                for name, lists in index.search(unique_queries, k).items()
            }
            tables.append(
                pa.table(
                    columns
                    | (
                        {}
                        if section is None
                        else {"section": pa.repeat(section, len(inverse))}
                    )
                )
            )
            if self._tally:
                self._tally.add(index.pairs_scored - pairs_before)
        return pa.concat_tables(tables) if tables else pa.table({})


def _section_columns(targets: DataFrame) -> list[str]:
    return ["section"] if "section" in targets.columns else []


def _result_schema(targets: DataFrame, base_schema: str = LISTS) -> str:
    return (
        f"{base_schema}, section string" if _section_columns(targets) else base_schema
    )


def _exclusion_lists(excluded: DataFrame, targets: DataFrame, *keys: str) -> DataFrame:
    matched = join_dimension(
        excluded, targets.selectExpr("id AS match_id", *keys), "match_id"
    )
    return matched.groupBy("id", *keys).agg(F.expr("collect_set(match_id) AS excluded"))


def explode_ranked_lists(
    lists: DataFrame, ids: str = "match_ids", id_column: str = "match_id"
) -> DataFrame:
    """Explode the parallel arrays `ids` and `scores` into rows of rank (1-based), id and score."""
    passthrough_cols = [name for name in lists.columns if name not in (ids, "scores")]
    exploded = lists.selectExpr(
        *passthrough_cols, "scores", f"posexplode({ids}) AS (place, {id_column})"
    )
    return exploded.selectExpr(
        *passthrough_cols, "place + 1 AS rank", id_column, "scores[place] AS score"
    )


def _merge_top_k(partial_lists: DataFrame, k: int) -> DataFrame:
    section_cols = _section_columns(partial_lists)
    candidates = explode_ranked_lists(partial_lists).drop("rank")
    top_k = top_per_group(
        candidates, ["id", *section_cols], [F.desc("score"), "match_id"], k
    )
    lists = top_k.groupBy("id", *section_cols).agg(
        F.expr("sort_array(collect_list(struct(rank, match_id, score))) AS best")
    )
    return lists.selectExpr(
        "id", "best.match_id AS match_ids", "best.score AS scores", *section_cols
    )


def top_k_within_cells(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    metric: Metric = DOT_PRODUCT,
    excluded: DataFrame | None = None,
    tally: Accumulator | None = None,
) -> DataFrame:
    """Return each query's top `k` targets within the same `cell`, for tables of any size.

    Large cells are split into query blocks and target shards, and each block-shard pair is scored
    independently. Both inputs are read more than once, so they should be materialized. If `excluded`
    pairs are given, each target must belong to only one cell.
    """
    tagged = queries.selectExpr("cell", "1 AS asking").unionByName(
        targets.selectExpr("cell", "0 AS asking")
    )
    grid = materialize(
        tagged.groupBy("cell")
        .agg(
            F.expr(f"ceil(sum(asking) / {TILE_VECTORS}) AS blocks"),
            F.expr(f"ceil(sum(1 - asking) / {TILE_VECTORS}) AS shards"),
        )
        .filter("blocks > 0 AND shards > 0")
    )
    max_blocks, max_shards = grid.selectExpr(
        "coalesce(max(blocks), 1)", "coalesce(max(shards), 1)"
    ).first()
    # Repartition a small side before heavy replication, so the few tasks that read it do not do all the copying.
    queries = (
        repartition_without_coalescing(queries, "id")
        if max_shards > _FEW_COPIES
        else queries
    )
    targets = (
        repartition_without_coalescing(targets, "id")
        if max_blocks > _FEW_COPIES
        else targets
    )
    left = queries.join(grid, "cell").selectExpr(
        *queries.columns,
        "pmod(xxhash64(id), blocks) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    sharded = targets.join(grid, "cell").selectExpr(
        "*", "pmod(xxhash64(id), shards) AS shard"
    )
    right = sharded.selectExpr(
        "cell",
        "id",
        "features",
        *_section_columns(targets),
        "shard",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    if excluded is not None:
        left = left.join(
            _exclusion_lists(excluded, sharded, "cell", "shard"),
            ["id", "cell", "shard"],
            "left",
        )

    def score_tile(query_block: pa.Table, target_shard: pa.Table) -> pa.Table:
        return (
            _LocalSearcher(target_shard, metric, tally).lists(query_block, k)
            if query_block
            else pa.table({})
        )

    tile_keys = ["cell", "block", "shard"]
    lists = (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(score_tile, _result_schema(targets))
    )
    return lists if max_shards == 1 else _merge_top_k(lists, k)


def assign_single_cell(vectors: DataFrame) -> DataFrame:
    """Assign all vectors to the same `cell` and materialize the result."""
    return materialize(vectors.withColumn("cell", F.lit(0)))


def _norm_column() -> Column:
    return F.sqrt(dot("features", "features")) + MIN_NORM


def _norm_band(length: Column) -> Column:
    return F.floor(_BANDS_PER_DOUBLING * F.log2(length))


class _NormBands:
    """Splits a target set too large to broadcast into a highest-norm `head` and a materialized rest, banded by norm."""

    def __init__(self, targets: DataFrame):
        banded = materialize(targets.withColumn("cell", _norm_band(_norm_column())))
        # Safe to collect: the range of a double limits the number of bands to a few thousand.
        self._bands, sizes = zip(
            *sorted(
                banded.groupBy("cell").count().collect(),
                key=lambda row: -(row.cell or 0),
            )
        )
        if None in self._bands:
            raise ValueError("vectors must hold only finite numbers")
        # Include the lowest ids in the head, since they rank first when all scores tie.
        lowest_ids = banded.orderBy("id").limit(MAX_BROADCAST_VECTORS // 100)
        capacity = MAX_BROADCAST_VECTORS - MAX_BROADCAST_VECTORS // 100
        cutoff, num_above = min(
            (band, n)
            for band, n in zip(self._bands, accumulate(sizes, initial=0))
            if n <= capacity
        )
        highest_norm = banded.filter(F.col("cell") > cutoff).union(
            banded.filter(F.col("cell") == cutoff).limit(capacity - num_above)
        )
        self.head = materialize(
            highest_norm.union(lowest_ids).dropDuplicates(["id"]).drop("cell")
        )
        self._rest = banded.join(F.broadcast(self.head.select("id")), "id", "left_anti")
        self._lowest_id = self._rest.agg(F.min("id")).first()[0]

    def complete(
        self,
        lists: DataFrame,
        k: int,
        excluded: DataFrame | None,
        tally: Accumulator | None,
    ) -> DataFrame:
        """Extend the (id, features, match_ids, scores) results from the head to the top `k` over all targets."""
        kth_score = F.get("scores", k - 1)
        required_norm = F.when(kth_score > 0, kth_score / _norm_column() * (1 - 1e-9))
        candidate_bands = F.filter(
            F.lit(np.array(self._bands)),
            lambda band: band >= F.coalesce("least_band", band),
        )
        resolved_by_tiebreak = is_zero("features") & (
            F.get("match_ids", k - 1) < self._lowest_id
        )
        with_bounds = lists.withColumns(
            {"floor": kth_score, "least_band": _norm_band(required_norm)}
        )
        lists = materialize(
            with_bounds.withColumn(
                "cells",
                F.when(resolved_by_tiebreak, F.array()).otherwise(candidate_bands),
            )
        )

        band_queries = lists.select(
            "id", "features", "floor", F.explode("cells").alias("cell")
        )
        band_lists = top_k_within_cells(
            band_queries, self._rest, k, DOT_PRODUCT, excluded, tally
        )
        resolved, unresolved = (
            lists.filter(f"size(cells) {cond}").select(band_lists.columns)
            for cond in ("= 0", "> 0")
        )
        return resolved.union(_merge_top_k(unresolved.union(band_lists), k))


class Scorer:
    """Top-k search over a target table that is loaded once and reused across query tables.

    If the targets have a string column `section`, each query gets one list per section. The optional `tally`
    accumulator counts the pairs scored. `is_broadcast` is true if every executor holds all targets.
    """

    def __init__(
        self,
        targets: DataFrame,
        metric: Metric = DOT_PRODUCT,
        tally: Accumulator | None = None,
    ):
        targets = targets.select("id", "features", *_section_columns(targets))
        table = collect_if_small(targets, MAX_BROADCAST_VECTORS)
        self.is_broadcast = table is not None
        self._metric = metric
        self._tally = tally
        self._bands = None
        if table is None and metric is DOT_PRODUCT and not _section_columns(targets):
            self._bands = _NormBands(targets)
            targets = self._bands.head
            table = self._bands.head.toArrow()
        self._targets = assign_single_cell(targets) if table is None else targets
        self._shared = (
            None
            if table is None
            else targets.sparkSession.sparkContext.broadcast(table)
        )

    def top(
        self, queries: DataFrame, k: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return each query's top `k` targets, omitting the (id, match_id) pairs in `excluded`."""
        if k < 1:
            raise ValueError("k must be positive")
        queries = queries.select("id", "features")
        if self._shared is None:
            return top_k_within_cells(
                assign_single_cell(queries),
                self._targets,
                k,
                self._metric,
                excluded,
                self._tally,
            )
        if excluded is not None:
            queries = queries.join(
                _exclusion_lists(excluded, self._targets), "id", "left"
            )
        if self._bands is None:
            return self._past_shared(queries, k, ["id"])
        return self._bands.complete(
            self._past_shared(queries, k, ["id", "features"]), k, excluded, self._tally
        )

    def annotate(self, rows: DataFrame, k: int) -> DataFrame:
        """Replace `features` with top-k lists, allowing duplicate ids. This is map-only, so it supports streaming."""
        if k < 1 or not self.is_broadcast:
            raise ValueError(
                "k must be positive, and the targets few enough to be broadcast"
            )
        return self._past_shared(rows, k, rows.drop("features").columns)

    def _past_shared(
        self, queries: DataFrame, k: int, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        broadcast_targets = self._shared
        metric = self._metric
        pair_counter = self._tally

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = None
            for batch in batches:
                searcher = searcher or _LocalSearcher(
                    broadcast_targets.value, metric, pair_counter
                )
                yield from searcher.lists(
                    pa.table(batch), k, passthrough_cols
                ).to_batches()

        base_schema = f"{StructType([queries.schema[name] for name in passthrough_cols]).toNullable().toDDL()}, {MATCHES}"
        return queries.mapInArrow(
            score_batches, _result_schema(self._targets, base_schema)
        )

    def release(self) -> None:
        """Unpersist the broadcast targets from the executors. They are rebroadcast if needed."""
        if self._shared is not None:
            self._shared.unpersist()


def top_k_for_small_query_set(
    queries: DataFrame, targets: DataFrame, k: int, metric: Metric = DOT_PRODUCT
) -> DataFrame:
    """Return each query's top `k` matches in a large target table, broadcasting the queries if they fit."""
    table = collect_if_small(queries.select("id", "features"), MAX_BROADCAST_VECTORS)
    if table is None:
        return Scorer(targets, metric).top(queries, k)
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(table)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in coalesce_batches(batches):
            yield from _LocalSearcher(shard, metric).lists(
                broadcast_queries.value, k
            ).to_batches()

    return _merge_top_k(targets.mapInArrow(score_batches, _result_schema(targets)), k)
