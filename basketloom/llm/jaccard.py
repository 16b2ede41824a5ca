"""Exact Jaccard self-join on word shingles, using T-occurrence search to find near-duplicate pairs or clusters.

1. Compute each shingle's document frequency and apply prefix filtering: similar documents must share one of
   their rarest shingles, so each is assigned to the *cell* (candidate bucket) of every such shingle. Shingles with
   the same `Census` witness share a cell, so most documents have at most one. Identical sets are deduplicated.
2. Build an inverted index per cell and use DivideSkip to find the documents that meet the overlap threshold
   with each member. When clustering, the search skips documents already in the member's component, so a group
   of near-duplicates costs about one search, not one per pair. A bitmap filter (Sandes, Teodoro and Melo, 2020)
   also prunes candidates that are provably too different, which covers most templated documents.
3. Split large cells into parts that all contain one typical member, the *pivot*. Members outside the pivot's
   component (outliers) are then searched against all other parts, so no edge between components is missed.

Shingles are compared by 64-bit hashes of their words, after ASCII lower-casing.

Edge cases: a text with fewer words than a shingle is treated as a single shingle. A text that is null or
has no words has no shingles and matches nothing. Ids follow `corpus.deduplicate_by_key`. Empty input gives
empty output. Texts are never truncated; a task needs about 30 times the size of its longest text in memory.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.llm.blocks import Block, BlockedCorpus
from basketloom.llm.census import Census, HashOccurrences
from basketloom.llm.corpus import deduplicate_by_key, get_shuffle_partitions
from basketloom.llm.divide_skip import InvertedIndex
from basketloom.llm.linking import map_tiles, resolve_components
from basketloom.llm.parcels import MESSAGE_SCHEMA
from basketloom.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    factorize,
    hash_windows,
    mix64,
    counts_to_offsets,
    duplicate_mask,
    expand_ranges,
)
from basketloom.operators.skew import join_dimension

# The target part size is the total shingle weight per shuffle partition, clamped to these bounds.
MIN_SHINGLES_PER_PART = 8_000
MAX_SHINGLES_PER_PART = 500_000
# A minimum weight per document also bounds the number of documents in a part.
_WEIGHT = "sum(greatest(n_shingles, 128))"

_DESCRIPTION = """doc_id bigint, n_shingles bigint, digest binary, typicality double,
    cells array<struct<cell: bigint, max_partner: bigint>>, text binary"""


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie between 1 and 100"
            )

    def required_overlap(self, size, other_size):
        """Return the minimum number of shared shingles for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set that matches one of `size`, given `overlap` shared shingles."""
        return overlap * (100 + self.percent) // self.percent - size

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, hash) arrays for the distinct shingles of each text, in text order."""
        words = texts.words()
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        starts = expand_ranges(words.offsets[:-1], counts)
        widths = np.minimum(n_words, self.shingle_words)[doc_indices]
        hashes = hash_windows(texts.ascii_lower().word_hashes(words), starts, widths)
        is_first = ~duplicate_mask(hashes + doc_indices.view(np.uint64) * GOLDEN_GAMMA)
        return doc_indices[is_first], hashes[is_first]


@dataclass(frozen=True)
class _CellAssigner:
    """Assigns documents to cells in two passes over each block: `report`, then `describe`."""

    similarity: SimilaritySettings
    census: Census

    def report(self, block: Block) -> list[pa.Table]:
        doc_indices, hashes = self.similarity.shingles(block.texts)
        return [self.census.report(block.address, hashes, doc_indices)]

    def describe(self, block: Block, responses: pa.Table) -> pa.Table:
        """Return one `_DESCRIPTION` row per document. Digest and text are null for documents with no cell."""
        doc_indices, hashes = self.similarity.shingles(block.texts)
        sizes = np.bincount(doc_indices, minlength=len(block.doc_ids))
        repeats = self.census.repeats(self.census.open(responses), hashes)
        cells = self._cells(sizes, doc_indices[repeats.places], repeats)
        hash_sums = np.zeros((2, len(sizes)), np.uint64)
        np.add.at(hash_sums[0], doc_indices, hashes)
        np.add.at(hash_sums[1], doc_indices, mix64(hashes))
        digests = Texts(
            hash_sums.T.copy().view(np.uint8).ravel(), 16 * np.arange(len(sizes) + 1)
        )
        candidate_indices = pa.array(
            np.arange(len(sizes)), mask=np.diff(cells.offsets) == 0
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_shingles": sizes,
                "digest": digests.to_arrow().take(candidate_indices),
                "typicality": np.bincount(
                    doc_indices[repeats.places], repeats.counts, len(sizes)
                )
                / np.maximum(sizes, 1),
                "cells": cells,
                "text": block.texts.to_arrow().take(candidate_indices),
            }
        )

    def _cells(
        self, sizes: np.ndarray, doc_indices: np.ndarray, repeats: HashOccurrences
    ) -> pa.ListArray:
        """Prefix filter: sort shingles by frequency, then witness, and assign cells while enough remain to match."""
        percent = self.similarity.percent
        n_shared = np.bincount(doc_indices, minlength=len(sizes))
        n_shared[100 * n_shared < percent * sizes] = 0
        order = np.flatnonzero(n_shared[doc_indices])
        order = order[
            np.lexsort(
                [repeats.witnesses[order], repeats.counts[order], doc_indices[order]]
            )
        ]
        doc_indices = doc_indices[order]
        witnesses = repeats.witnesses[order]
        remaining = -expand_ranges(-n_shared, n_shared)
        prefix = np.flatnonzero(100 * remaining >= percent * sizes[doc_indices])
        prefix = prefix[
            ~duplicate_mask(
                mix64(witnesses[prefix].view(np.uint64))
                + doc_indices[prefix].view(np.uint64)
            )
        ]
        max_partner = self.similarity.largest_partner(
            sizes[doc_indices[prefix]], remaining[prefix]
        )
        cells = pa.StructArray.from_arrays(
            [witnesses[prefix], max_partner], ["cell", "max_partner"]
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(doc_indices[prefix], minlength=len(sizes))),
            cells,
        )


class _Tile:
    """Documents searched together, sorted by descending typicality. Equal `labels` imply the same component."""

    def __init__(self, rows: pa.RecordBatch, similarity: SimilaritySettings):
        self.rows = rows = rows.sort_by(
            [("typicality", "descending"), ("doc_id", "descending")]
        )
        self.queries = np.flatnonzero(rows["is_query"]).tolist()
        self.labels = rows["label"].to_numpy().copy()
        self._similarity = similarity
        self._sizes = rows["n_shingles"].to_numpy()
        self._max_partner = rows["max_partner"].to_numpy()
        doc_indices, hashes = similarity.shingles(Texts.of(rows["text"]))
        self._owners, self._hashes, self._offsets = (
            doc_indices,
            hashes,
            counts_to_offsets(self._sizes),
        )
        self._unsearched = np.ones(len(rows), bool)
        hash_bits = max(6, int(self._sizes.mean()).bit_length() + 1)
        bit_matrix = np.zeros((len(rows), 1 << hash_bits), bool)
        bit_matrix[doc_indices, (hashes >> 64 - hash_bits).view(np.int64)] = True
        self._bitmaps = np.packbits(bit_matrix, axis=1).view(np.uint64)

    @cached_property
    def _tokens_and_index(self) -> tuple[np.ndarray, InvertedIndex]:
        tokens = factorize(self._hashes)
        return tokens, InvertedIndex(tokens, self._owners)

    def _within_reach(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the bitmap filter. Each differing bit implies an unshared shingle."""
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query]
        ).sum(axis=1, dtype=np.int64)
        percent = self._similarity.percent
        return candidates[
            distances * (100 + percent)
            <= (self._sizes[candidates] + self._sizes[query]) * (100 - percent)
        ]

    def matches(self, query: int) -> Iterator[tuple[int, int]]:
        """Yield (document index, overlap) for matches that have a different label and have not been queried yet."""
        sizes = self._sizes
        labels = self.labels
        required_overlap = self._similarity.required_overlap
        self._unsearched[query] = False
        size_mask = (sizes <= self._max_partner[query]) & (
            sizes[query] <= self._max_partner
        )
        eligible = np.flatnonzero(
            self._unsearched & size_mask & (labels != labels[query])
        )
        if not len(eligible) or not (
            candidates := self._within_reach(query, eligible).tolist()
        ):
            return

        def next_candidate(doc_index: int) -> int | None:
            remaining = (
                candidates[i]
                for i in range(bisect_left(candidates, doc_index), len(candidates))
            )
            return next(
                (
                    candidate
                    for candidate in remaining
                    if labels[candidate] != labels[query]
                ),
                None,
            )

        all_tokens, index = self._tokens_and_index
        tokens = all_tokens[self._offsets[query] : self._offsets[query + 1]]
        min_overlap = int(required_overlap(sizes[query], sizes[candidates].min()))
        for candidate, overlap in index.search(
            tokens[index.lengths[tokens] > 1], min_overlap, next_candidate
        ):
            if overlap >= required_overlap(sizes[query], sizes[candidate]):
                yield candidate, overlap


def _find_tile_components(
    similarity: SimilaritySettings, columns: list[str], rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Assign each row the minimum `label` in its component and flag rows `outside` the pivot's component."""
    tile = _Tile(rows, similarity)
    for query in tile.queries:
        for neighbor, _ in tile.matches(query):
            low, high = sorted(tile.labels[[query, neighbor]])
            tile.labels[tile.labels == high] = low
    # Only the pivot is in every part. It may not sort first: a member too long to be the pivot can be more typical.
    pivot = np.flatnonzero(tile.rows["is_pivot"])[0]
    updated_columns = {
        "label": tile.labels,
        "outside": tile.labels != tile.labels[pivot],
    }
    return pa.record_batch(
        {name: updated_columns.get(name, tile.rows[name]) for name in columns}
    )


def _find_tile_links(
    similarity: SimilaritySettings, rows: pa.RecordBatch
) -> pa.RecordBatch:
    tile = _Tile(rows, similarity)
    matches = [
        (query, *match) for query in tile.queries for match in tile.matches(query)
    ]
    queries, neighbors, overlaps = np.array(matches, np.int64).reshape(-1, 3).T
    low, high = np.sort([tile.labels[queries], tile.labels[neighbors]], axis=0)
    return pa.record_batch(
        {"doc_id": low, "other_id": high, "overlap": overlaps.copy()}
    )


def _partition_cells(representatives: DataFrame, part_weight: int) -> DataFrame:
    """Hash-partition each cell that could contain a matching pair into parts of bounded weight."""
    members = representatives.selectExpr(
        "doc_id", "n_shingles", "typicality", "inline(cells)"
    )
    # The smaller set of a matching pair must have a `max_partner` of at least its own size.
    smaller_set_filter = "FILTER (WHERE n_shingles <= max_partner)"
    cells = members.groupBy("cell").agg(
        F.expr("count(*) AS members"),
        F.expr(f"min(n_shingles) {smaller_set_filter} AS smallest"),
        F.expr(
            f"max_by(doc_id, struct(typicality, doc_id)) {smaller_set_filter} AS pivot"
        ),
        F.expr(f"ceil({_WEIGHT} / {part_weight}) AS parts"),
    )
    candidates = join_dimension(
        members, materialize(cells.filter("members > 1")), "cell"
    ).filter("smallest <= max_partner")
    return candidates.selectExpr(
        "* EXCEPT (members, smallest, pivot)",
        "doc_id = pivot AS is_pivot",
        "explode(IF(doc_id = pivot, sequence(0L, parts - 1), array(pmod(xxhash64(doc_id), parts)))) AS part",
    ).selectExpr(
        "*",
        "doc_id AS label",
        "false AS outside",
        "xxhash64(cell, part) AS tile",
        "true AS is_query",
    )


def _build_outlier_tiles(
    members: DataFrame, outliers: DataFrame, part_weight: int
) -> DataFrame:
    """Split each cell's outliers into bounded groups and build tiles that pair them with the cell's other parts."""
    group_counts = materialize(
        outliers.groupBy("cell").agg(
            F.expr(f"ceil({_WEIGHT} / {part_weight}) AS parties")
        )
    )
    index_side = join_dimension(members, group_counts, "cell").selectExpr(
        "*", "part AS host", "explode(sequence(0L, parties - 1)) AS party"
    )
    query_side = join_dimension(outliers, group_counts, "cell").selectExpr(
        "*",
        "explode(sequence(0L, parts - 1)) AS host",
        "pmod(xxhash64(doc_id, cell), parties) AS party",
    )
    return index_side.union(query_side.filter("host != part")).selectExpr(
        "* EXCEPT (parties, host, party)",
        "xxhash64(cell, host, party) AS tile",
        "host != part AS is_query",
    )


class JaccardJoin:
    """Jaccard self-join of a document table. The smallest id represents documents with identical shingle sets."""

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
    ):
        blocks = BlockedCorpus(docs)
        assigner = _CellAssigner(
            similarity, Census.filter(blocks.n_words, witnessed=True)
        )
        responses = assigner.census.answer(blocks.map(assigner.report, MESSAGE_SCHEMA))
        self._similarity = similarity
        self._described = materialize(
            blocks.deliver(responses, assigner.describe, _DESCRIPTION)
        )

        candidates = self._described.filter("digest IS NOT NULL")
        first_doc = F.min(
            F.struct("doc_id", "n_shingles", "typicality", "cells")
        ).alias("first")
        self._texts = candidates.select("doc_id", "text").hint("merge")
        self._representatives = materialize(
            candidates.groupBy("digest").agg(first_doc).select("digest", "first.*")
        )
        weight_per_task = (
            self._representatives.selectExpr(_WEIGHT).first()[0] or 0
        ) // get_shuffle_partitions(blocks.spark)
        self._part_weight = min(
            max(weight_per_task, MIN_SHINGLES_PER_PART), MAX_SHINGLES_PER_PART
        )

    def members(self) -> DataFrame:
        """Return (doc_id, n_shingles, representative_id) for each document."""
        return self._per_document(
            self._representatives.selectExpr("digest", "doc_id AS found"),
            "representative_id",
        )

    def links(self) -> DataFrame:
        """Return (doc_id, other_id, overlap) for each matching pair of representatives, smaller id first.

        The output is quadratic in the size of a near-duplicate group. `classes` avoids that cost.
        """
        members = materialize(
            _partition_cells(self._representatives, self._part_weight)
        )
        multipart = members.filter("parts > 1").drop("tile", "is_query")
        tiles = members.unionByName(
            _build_outlier_tiles(
                multipart,
                multipart.dropDuplicates(["cell", "doc_id"]),
                self._part_weight,
            )
        )
        search = partial(_find_tile_links, self._similarity)
        schema = "doc_id bigint, other_id bigint, overlap bigint"
        return map_tiles(tiles.join(self._texts, "doc_id"), search, schema).distinct()

    def link_counts(self) -> DataFrame:
        """Return (doc_id, n_links) for each document, where n_links counts the other documents it matches directly.

        Costs the same as `links`. Exact duplicates are counted via their representative, never expanded into pairs.
        """
        members = materialize(self.members().select("doc_id", "representative_id"))
        group_sizes = materialize(members.groupBy("representative_id").count())
        directed_edges = materialize(self.links()).selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (partner_id, representative_id)"
        )
        neighbor_counts = join_dimension(
            directed_edges, group_sizes, "representative_id"
        ).select("partner_id", "count")
        totals = (
            group_sizes.union(neighbor_counts)
            .groupBy("representative_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return join_dimension(
            members, materialize(totals), "representative_id", counts=group_sizes
        ).select("doc_id", "n_links")

    def classes(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id) per document; a connected component's id is its smallest doc_id."""
        labelled = self._local_classes(
            _partition_cells(self._representatives, self._part_weight)
        )
        outliers = labelled.filter("outside AND parts > 1")
        if not outliers.isEmpty():
            labelled = labelled.unionByName(
                self._local_classes(
                    _build_outlier_tiles(labelled, outliers, self._part_weight)
                )
            )
        components = self._representatives.join(
            resolve_components(labelled.select("doc_id", "label")), "doc_id", "left"
        )
        return self._per_document(
            components.selectExpr("digest", "nvl(component_id, doc_id) AS found"),
            "component_id",
        )

    def _local_classes(self, tiles: DataFrame) -> DataFrame:
        schema = tiles.drop("tile", "is_query").schema
        search = partial(_find_tile_components, self._similarity, schema.names)
        return materialize(map_tiles(tiles.join(self._texts, "doc_id"), search, schema))

    def _per_document(self, per_digest: DataFrame, name: str) -> DataFrame:
        joined = join_dimension(
            self._described.select("doc_id", "n_shingles", "digest"),
            per_digest,
            "digest",
            "left",
        )
        return joined.selectExpr(
            "doc_id", "n_shingles", f"coalesce(found, doc_id) AS {name}"
        )


def drop_near_copies(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each component. All columns are preserved."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = materialize(
        JaccardJoin(docs, similarity)
        .classes()
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )
