"""Exact top-k inner product search within one task, pruning targets by their norm.

A dot product is bounded by the product of the two norms. Targets are therefore scanned in buckets by descending
norm, and a query stops once the next bucket's bound is below its k-th score (Teflioudi, Gemulla and Mykytiuk,
2015). Bounds are rounded up and a query stays active on equality, so ties break as in a brute-force search.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketloom.operators.arrays import (
    as_lists,
    as_matrix,
    flat_values,
    list_lengths,
    positions_in_lists,
)

# Added to every norm, because the squares of smaller components can underflow.
MIN_NORM = 1e-150

_SCORES_PER_MATMUL = 1 << 18
_TOP_K_SLOTS_PER_BLOCK = 4096
_FIRST_BUCKET_SIZE = 256
# Well above the relative error of a matrix product, regardless of the library's summation order.
_MATMUL_TOLERANCE = 1e-12
_NO_CUTOFF = np.finfo(float).min


class Metric(NamedTuple):
    """A similarity metric between queries and targets.

    `embed` transforms vectors so that their matrix product ranks targets correctly, up to rounding
    error. `exact` computes row-wise scores, which determine the final order of the candidates.
    """

    embed: Callable[[np.ndarray], np.ndarray]
    exact: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1) + MIN_NORM


class _TopKBuffer:
    """Running top-k matches for a block of queries, one row per query. Empty slots score negative infinity."""

    def __init__(self, num_queries: int, k: int):
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores, self.products = np.full((2, num_queries, k), -np.inf)

    def offer(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        products: np.ndarray,
    ) -> None:
        unique_rows, candidate_counts = np.unique_counts(rows)
        buffers = (self.ids, self.scores, self.products)
        k = self.ids.shape[1]
        merged = [
            np.concatenate([buf[unique_rows].ravel(), new])
            for buf, new in zip(buffers, (ids, scores, products))
        ]
        order = np.lexsort(
            (merged[0], -merged[1], np.concatenate([np.repeat(unique_rows, k), rows]))
        )
        top_indices = order[positions_in_lists(candidate_counts + k) < k].reshape(-1, k)
        for buf, values in zip(buffers, merged):
            buf[unique_rows] = values[top_indices]


class NormIndex:
    """An index of (id, features) sorted by descending norm. `pairs_scored` counts the dot products computed so far."""

    def __init__(self, targets: pa.Table, metric: Metric):
        vectors = as_matrix(targets["features"])
        embedded = metric.embed(vectors) if len(vectors) else vectors
        order = np.argsort(-_lengths(embedded))
        self._metric = metric
        self._ids = targets["id"].to_numpy()[order]
        self._vectors = vectors[order]
        self._embedded, self._lengths, self._by_id = (
            embedded[order],
            _lengths(embedded)[order],
            np.argsort(self._ids),
        )
        self.pairs_scored = 0

    def search(self, queries: pa.Table, k: int) -> dict[str, pa.Array]:
        """Return the top-k `match_ids` and `scores` for each query's `features`, by descending score, then lowest id.

        An optional `excluded` column lists target ids to omit for each query. An optional `floor` column
        filters out dot products that fall below it by more than the rounding tolerance.
        """
        results, k = [(np.empty(0, np.int64), np.empty(0))], min(k, len(self._ids))
        match_counts = np.zeros(len(queries), np.int64)
        vectors = as_matrix(queries["features"])
        block_size = 1 + _TOP_K_SLOTS_PER_BLOCK // max(k, 4)
        for block in (
            slice(start, start + block_size)
            for start in range(0, len(queries) if k else 0, block_size)
        ):
            top_k = self._search_block(queries[block], vectors[block], k)
            is_filled = top_k.scores > -np.inf
            match_counts[block] = is_filled.sum(axis=1)
            results.append((top_k.ids[is_filled], top_k.scores[is_filled]))
        ids, scores = map(np.concatenate, zip(*results))
        return {
            "match_ids": as_lists(ids, match_counts),
            "scores": as_lists(scores, match_counts),
        }

    def _barred(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the excluded pairs as parallel arrays of query rows and target indices."""
        if "excluded" not in queries.column_names:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        target_idx = self._by_id[
            np.searchsorted(
                self._ids, flat_values(queries["excluded"]), sorter=self._by_id
            )
        ]
        return (
            np.repeat(np.arange(len(queries)), list_lengths(queries["excluded"])),
            target_idx,
        )

    def _search_block(
        self, queries: pa.Table, vectors: np.ndarray, k: int
    ) -> _TopKBuffer:
        embedded = self._metric.embed(vectors)
        top_k = _TopKBuffer(len(vectors), k)
        size = len(self._ids)
        norms, (excluded_rows, excluded_idx) = _lengths(embedded), self._barred(queries)
        tolerance = _MATMUL_TOLERANCE * norms * self._lengths[0]
        floors = (
            queries["floor"].fill_null(_NO_CUTOFF).to_numpy()
            if "floor" in queries.column_names
            else _NO_CUTOFF
        )

        def add_candidates(
            rows: np.ndarray, target_idx: np.ndarray, products: np.ndarray
        ) -> None:
            top_k.offer(
                rows,
                self._ids[target_idx],
                self._metric.exact(vectors[rows], self._vectors[target_idx]),
                products,
            )

        # All targets tie for a zero query vector, so select the lowest ids.
        is_zero = ~embedded.any(axis=1)
        num_candidates = is_zero * np.minimum(
            size, k + np.bincount(excluded_rows, minlength=len(vectors))
        )
        rows, target_idx = (
            np.repeat(np.arange(len(vectors)), num_candidates),
            self._by_id[positions_in_lists(num_candidates)],
        )
        is_allowed = ~np.isin(
            rows * size + target_idx,
            (excluded_rows * size + excluded_idx)[is_zero[excluded_rows]],
        )
        add_candidates(
            rows[is_allowed], target_idx[is_allowed], np.zeros(is_allowed.sum())
        )

        start = 0
        while start < size:
            cutoffs = np.maximum(top_k.products[:, -1], floors) - tolerance
            is_active = ~is_zero & (norms * self._lengths[start] >= cutoffs)
            if not len(active := np.flatnonzero(is_active)):
                break
            stop = start + min(
                max(start, _FIRST_BUCKET_SIZE, 4 * k), _SCORES_PER_MATMUL // len(active)
            )
            products, cutoffs = (
                embedded[active] @ self._embedded[start:stop].T,
                cutoffs[active],
            )
            in_bucket = (
                is_active[excluded_rows]
                & (excluded_idx >= start)
                & (excluded_idx < stop)
            )
            products[
                np.searchsorted(active, excluded_rows[in_bucket]),
                excluded_idx[in_bucket] - start,
            ] = -np.inf
            if products.shape[1] > k and cutoffs.min() == _NO_CUTOFF:
                cutoffs = np.maximum(
                    cutoffs,
                    np.partition(products, -k, axis=1)[:, -k] - tolerance[active],
                )
            rows, columns = np.divmod(
                np.flatnonzero(products >= cutoffs[:, None]), products.shape[1]
            )
            add_candidates(active[rows], start + columns, products[rows, columns])
            self.pairs_scored += products.size
            start = stop
        return top_k
