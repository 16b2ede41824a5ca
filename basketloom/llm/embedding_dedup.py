"""Finds near-duplicate vectors with multiprobe cross-polytope LSH, verifying candidate pairs in double precision.

1. Identical vectors are deduplicated. Only ids, buckets and sketches are shuffled to the hash table cells.
2. A pair is a *candidate* if the vector with the smaller id probes the other's bucket and their sketches are close.
   Each cell emits the connected components (*groups*) of its candidates. Groups are deduplicated across tables.
3. Embeddings are fetched for group members only, along with their buckets in every table. A pair is verified only
   for the first table in which it collides, so each link is counted once.

Pairs are never shuffled, and oversized cells are split into bounded-size tiles that together cover all their pairs.
Candidate generation and verification both run in *waves* that clean up their temporary files, so disk usage does
not grow with the number of tables.

Edge cases: vectors that are null, empty or zero, contain a null or non-finite component, or have a null label are
never linked. Vectors of different lengths are never linked, and a vector of any length adds no overhead for the
others. Ids are deduplicated with `corpus.deduplicate_by_key`. Empty input produces empty output.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import (
    materialize_with_cleanup,
    materialize,
    short_lived_shuffles,
)
from basketloom.llm.corpus import deduplicate_by_key
from basketloom.llm.cross_polytope import (
    MIN_WIDTH,
    MAX_WIDTH,
    CrossPolytopeTables,
    max_hamming_distance,
)
from basketloom.llm.linking import map_tiles, resolve_components
from basketloom.llm.texts import (
    Texts,
    slice_by_size,
    factorize,
    mix64,
    run_offsets,
    expand_ranges,
)
from basketloom.operators.arrays import (
    as_vectors,
    flat_values,
    coalesce_batches,
    list_lengths,
)
from basketloom.operators.graph import compute_component_labels
from basketloom.operators.sizing import repartition_without_coalescing
from basketloom.operators.skew import join_dimension

VECTORS_PER_PART = 1024
TABLES_PER_WAVE = 6
# Each wave fetches half the total number of vectors, subject to this minimum.
LEAST_FETCHES_PER_WAVE = 250_000
# Fraction of the false-negative budget allocated to the sketch filter. The hash tables get the rest.
_SKETCH_MISSES = 0.1
# Groups up to this size are batched together for verification.
_SMALL_GROUP = 32
_COMPONENTS_PER_STEP = 1 << 16
_OUTPUT_BYTES = 1 << 18

_MEMBERS = (
    "vec_id bigint, group bigint, members int, part bigint, facing bigint, table int"
)
_PEAK = "greatest(array_max(embedding), -array_min(embedding))"
# A null component makes `array_contains` return null.
_USABLE = f"""label IS NOT NULL AND NOT array_contains(embedding, float('nan'))
    AND {_PEAK} > 0 AND {_PEAK} < double('inf')"""


def _pad_and_scale(vectors: pa.ListArray) -> np.ndarray:
    """Zero-pad vectors to a common length and scale them by powers of two to prevent overflow without rounding."""
    lengths = np.diff(vectors.offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_binary(matrix: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(matrix).view(np.uint8).ravel()
    return Texts(data, matrix[0].nbytes * np.arange(len(matrix) + 1)).to_arrow()


def _from_binary(column: pa.Array, dtype: type) -> np.ndarray:
    return Texts.of(column).data.view(dtype).reshape(len(column), -1)


def _slice_by_width(
    designs: list[CrossPolytopeTables], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[CrossPolytopeTables, pa.RecordBatch]]:
    """Yield bounded-size slices of rows with the LSH tables for their width, skipping rows with no matching design."""
    for batch in batches:
        for design in designs:
            if rows := batch.filter(batch["width"].to_numpy() == design.width):
                sizes = np.maximum(list_lengths(rows["embedding"]), design.width)
                yield from (
                    (design, rows[chunk])
                    for chunk in slice_by_size(sizes, _COMPONENTS_PER_STEP)
                )


def _sketch_batches(
    designs: list[CrossPolytopeTables], wave: slice, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for design, rows in _slice_by_width(
        [design for design in designs if design.tables > wave.start], batches
    ):
        vectors = _pad_and_scale(rows["embedding"])
        cells, axes = design.locate(vectors, wave)
        codes = {
            "cells": as_vectors(cells),
            "axes": _to_binary(axes),
            "sketch": _to_binary(design.sketch(vectors)),
        }
        yield pa.record_batch(
            {"vec_id": rows["vec_id"], "scope": rows["scope"]} | codes
        )


def _assign_cells(
    designs: list[CrossPolytopeTables], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for design, rows in _slice_by_width(designs, batches):
        _, first_indices, inverse, _ = np.unique_all(rows["vec_id"].to_numpy())
        cells, axes = design.locate(
            _pad_and_scale(rows["embedding"].take(first_indices))
        )
        yield rows.append_column("cells", _to_binary(cells[inverse])).append_column(
            "axes", _to_binary(axes[inverse])
        )


def _assign_tiles(cell_rows: DataFrame) -> DataFrame:
    """Assign rows to tiles. Oversized cells are split into parts, and their rows replicated once per `facing` part."""
    oversized = (
        cell_rows.groupBy("cell")
        .agg(F.ceil(F.count("*") / VECTORS_PER_PART).alias("parts"))
        .filter("parts > 1")
    )
    return (
        join_dimension(cell_rows, materialize(oversized), "cell", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .selectExpr(
            "*",
            "pmod(xxhash64(vec_id), parts) AS part",
            "explode(sequence(0L, parts - 1)) AS facing",
        )
        .selectExpr(
            "* EXCEPT (cell, parts)",
            "xxhash64(cell, least(part, facing), greatest(part, facing)) AS tile",
        )
    )


def _batch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `tile` so each batch holds one large tile or enough complete tiles to fill a part."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = run_offsets(rows["tile"].to_numpy())[:-1]
        yield from (
            rows[starts[chunk.start] : starts[chunk.stop]]
            for chunk in slice_by_size(np.diff(starts), VECTORS_PER_PART)
        )
        pending = [rows[starts[-1] :]]
    yield from pending


def _find_probe_pairs(
    tile: pa.RecordBatch, rows: np.ndarray, key: str, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of `rows` where the smaller id's probed `axes` include the other row's first axis.

    Both rows must have the same `key`, and the `facing` value of one must match the `part` of the other.
    """
    ids, parts, facing, keys = (
        tile[name].to_numpy() for name in ("vec_id", "part", "facing", key)
    )
    buckets = factorize(keys[rows]).astype(np.int64)[:, None] * 2 * MAX_WIDTH + axes
    bucket_order = np.argsort(buckets[:, 0])
    starts, ends = (
        np.searchsorted(buckets[bucket_order, 0], buckets, side)
        for side in ("left", "right")
    )
    left = np.repeat(rows, (ends - starts).sum(axis=1))
    right = rows[bucket_order][expand_ranges(starts.ravel(), (ends - starts).ravel())]
    is_valid = (ids[left] < ids[right]) & (facing[left] == parts[right])
    return left[is_valid], right[is_valid]


def _group_tile(max_distance: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return `_MEMBERS` rows for a batch of complete tiles. A group id is a hash of its members and their parts."""
    left, right = _find_probe_pairs(
        tile, np.arange(len(tile)), "tile", _from_binary(tile["axes"], np.int16)
    )
    sketch_words = _from_binary(tile["sketch"], np.uint64).T
    is_close = (
        sum(np.bitwise_count(word[left] ^ word[right]) for word in sketch_words)
        <= max_distance
    )
    roots = compute_component_labels(len(tile), left[is_close], right[is_close])
    ids, parts, facing = (
        tile[name].to_numpy().view(np.uint64) for name in ("vec_id", "part", "facing")
    )
    group_ids = np.zeros(len(tile), np.uint64)
    sizes = np.bincount(roots).astype(np.int32)[roots]
    np.add.at(group_ids, roots, mix64(mix64(mix64(~ids) + parts + 1) + facing))
    columns = {
        "vec_id": tile["vec_id"],
        "group": group_ids.view(np.int64)[roots],
        "members": sizes,
    }
    return pa.record_batch(
        columns | {name: tile[name] for name in ("part", "facing", "table")}
    ).filter(sizes > 1)


def _group_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    member_batches = filter(
        len, (_group_tile(max_distance, tiles) for tiles in _batch_by_tile(batches))
    )
    for members in coalesce_batches(member_batches, _OUTPUT_BYTES):
        yield from members.combine_chunks().to_batches()


def _iter_first_collisions(
    tile: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each table with groups in this tile, yield the in-group pairs that collide in it but in no earlier table."""
    cells = _from_binary(tile["cells"], np.int32)
    axes = _from_binary(tile["axes"], np.int16).reshape(*cells.shape, -1)
    tables = flat_values(tile["tables"])
    row_indices = np.repeat(np.arange(len(tile)), list_lengths(tile["tables"]))
    for table in np.unique(tables):
        rows = row_indices[tables == table]
        left, right = _find_probe_pairs(tile, rows, "group", axes[rows, table])
        for prev_table in range(table):
            is_probed = (axes[left, prev_table] == axes[right, prev_table, :1]).any(
                axis=1
            )
            is_new = ~is_probed | (cells[left, prev_table] != cells[right, prev_table])
            left, right = left[is_new], right[is_new]
        yield left, right


def _link_tile(threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    tile = tile.sort_by("vec_id")
    left, right = map(np.concatenate, zip(*_iter_first_collisions(tile)))
    vectors = _pad_and_scale(tile["embedding"])
    squared_norms = np.vecdot(vectors, vectors)
    dot_products = np.empty(len(left))
    chunk_size = 1 + _COMPONENTS_PER_STEP // vectors.shape[1]
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    ):
        dot_products[chunk] = np.vecdot(vectors[left[chunk]], vectors[right[chunk]])
    is_similar = (
        dot_products / np.sqrt(squared_norms[left] * squared_norms[right]) >= threshold
    )
    left, right = left[is_similar], right[is_similar]

    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = (
        np.bincount(left, copies[right], len(tile))
        + np.bincount(right, copies[left], len(tile))
    ).astype(np.int64)
    linked = np.flatnonzero(link_counts)
    component_ids = ids[compute_component_labels(len(tile), left, right)]
    return pa.record_batch(
        {
            "vec_id": ids[linked],
            "lowest": component_ids[linked],
            "links": link_counts[linked],
        }
    )


class VectorSearch:
    """Similarity search within each scope, over materialized rows of (vec_id, scope, width, embedding, copies)."""

    def __init__(
        self,
        distinct_vectors: DataFrame,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ):
        self._spark = distinct_vectors.sparkSession
        self._distinct = distinct_vectors
        self._threshold = threshold
        self._probes = min(probes, MIN_WIDTH)
        sketch_miss_rate = (1 - recall) * _SKETCH_MISSES
        self._max_distance = max_hamming_distance(threshold, sketch_miss_rate)
        scope_counts = (
            distinct_vectors.groupBy("scope", "width").count().filter("count > 1")
        )
        width_stats = scope_counts.groupBy("width").agg(
            F.max("count"), F.sum("count")
        ).collect() or [(MIN_WIDTH, 0, 0)]
        self._fetches_per_wave = max(
            sum(total for *_, total in width_stats) // 2, LEAST_FETCHES_PER_WAVE
        )
        self._designs = [
            CrossPolytopeTables.design(
                width,
                max_scope_size,
                threshold,
                recall + sketch_miss_rate,
                self._probes,
                seed,
            )
            for width, max_scope_size, _ in width_stats
        ]

    def _screen(self, first_table: int) -> DataFrame:
        """Return the candidate group members for the wave of tables starting at `first_table`."""
        sketch_fn = partial(
            _sketch_batches,
            self._designs,
            slice(first_table, first_table + TABLES_PER_WAVE),
        )
        schema = (
            "vec_id bigint, scope bigint, cells array<int>, axes binary, sketch binary"
        )
        hashed = materialize(
            self._distinct.select("vec_id", "scope", "width", "embedding").mapInArrow(
                sketch_fn, schema
            )
        )
        cell_rows = hashed.selectExpr(
            "*", "posexplode(cells) AS (place, code)"
        ).selectExpr(
            "vec_id",
            "sketch",
            f"substr(axes, 1 + place * {2 * self._probes}, {2 * self._probes}) AS axes",
            f"{first_table} + place AS table",
            "xxhash64(scope, place, code) AS cell",
        )
        tiles = repartition_without_coalescing(
            _assign_tiles(cell_rows), "tile"
        ).sortWithinPartitions("tile")
        return tiles.mapInArrow(
            partial(_group_candidates, self._max_distance), _MEMBERS
        )

    def groups(self) -> DataFrame:
        """Return a row per vector to fetch: (vec_id, group, members, part, facing) and the `tables` that emitted it."""
        wave_starts = range(
            0, max(design.tables for design in self._designs), TABLES_PER_WAVE
        )
        candidates = reduce(
            DataFrame.union,
            (
                materialize_with_cleanup(self._spark, partial(self._screen, start))
                for start in wave_starts
            ),
        )
        members = candidates.groupBy("vec_id", "group", "members", "part", "facing")
        return members.agg(F.collect_set("table").alias("tables"))

    def _verify(self, groups: DataFrame, num_fetches: int) -> DataFrame:
        shared_tile = f"xxhash64(size(embedding), pmod(xxhash64(group), {1 + num_fetches // VECTORS_PER_PART}))"
        with_embeddings = groups.join(
            self._distinct.select("vec_id", "width", "embedding", "copies"), "vec_id"
        ).selectExpr(
            "* EXCEPT (members)",
            f"IF(members > {_SMALL_GROUP}, group, {shared_tile}) AS tile",
        )
        schema = f"{with_embeddings.schema.toDDL()}, cells binary, axes binary"
        tiles = with_embeddings.mapInArrow(
            partial(_assign_cells, self._designs), schema
        )
        return map_tiles(
            tiles,
            partial(_link_tile, self._threshold),
            "vec_id bigint, lowest bigint, links bigint",
        )

    def classes(self) -> DataFrame:
        """Return the input rows with `links` and `component_id` added, both null for unlinked vectors.

        `links` is the number of other vectors a row is linked to, including their exact duplicates.
        """
        groups = materialize_with_cleanup(self._spark, self.groups)
        num_fetches = groups.count()
        num_waves = max(1, math.ceil(num_fetches / self._fetches_per_wave))
        shards = (
            groups.filter(F.pmod("group", num_waves) == wave)
            for wave in range(num_waves)
        )
        verified = reduce(
            DataFrame.union,
            (
                materialize(self._verify(shard, num_fetches // num_waves))
                for shard in shards
            ),
        )
        link_counts = verified.groupBy("vec_id").agg(F.sum("links").alias("links"))
        components = resolve_components(verified.select("vec_id", "lowest"))
        return self._distinct.join(link_counts, "vec_id", "left").join(
            components, "vec_id", "left"
        )


def _distinct(vectors: DataFrame) -> DataFrame:
    padded_width = F.pow(2, F.ceil(F.log2(F.size("embedding"))))
    return (
        vectors.filter("digest IS NOT NULL")
        .groupBy(
            "digest",
            "embedding",
            F.xxhash64("label", F.size("embedding")).alias("scope"),
        )
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn(
            "width",
            F.least(F.greatest(padded_width, F.lit(MIN_WIDTH)), F.lit(MAX_WIDTH)).cast(
                "int"
            ),
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    probes: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Link rows of (vec_id, embedding, label) with the same label and a cosine similarity of at least `threshold`.

    Returns vec_id, n_links, component_id (the smallest id in the connected component) and `kept` (true for the
    vector with that id). Pairs exactly at the threshold are found with probability `recall`, and more similar pairs
    with higher probability. Pairs below the threshold are never linked.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    digest_sql = f"IF({_USABLE}, struct(xxhash64(label, embedding), xxhash64(1, label, embedding)), NULL)"
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding").withColumn(
        "digest", F.expr(digest_sql)
    )

    def find_components_by_digest() -> DataFrame:
        search = VectorSearch(
            materialize(_distinct(vectors)), threshold, recall, probes, seed
        )
        return (
            search.classes()
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS lowest",
            )
            .filter("n_links > 0")
        )

    with short_lived_shuffles(vectors.sparkSession):
        components = materialize_with_cleanup(
            vectors.sparkSession, find_components_by_digest
        )
    return join_dimension(
        vectors.select("vec_id", "digest"), components, "digest", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(lowest, vec_id) AS component_id",
        "vec_id = coalesce(lowest, vec_id) AS kept",
    )
