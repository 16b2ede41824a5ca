"""Approximate top-k search that scores each query against a small subset of the targets.

Sampled queries serve as *pivots*. Each query is assigned to the cell of its nearest pivot by cosine
similarity and scored exactly against only that cell's candidates: the targets that score above the
pivot's *threshold*. Pivots follow the data distribution, so dense regions get more cells.

A threshold is the pivot's `depth`-th highest score over a sample of targets. The depth is calibrated to
the requested recall using the exact results of a few hundred queries. The pivot count and sample size
grow as sqrt(n) for n input rows, and the total cost as roughly n^1.5. The same code path handles inputs
of every size and shape.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom import schemas
from basketloom.folders import materialize
from basketloom.functions import vectors
from basketloom.functions.draws import uniform_int
from basketloom.operators.arrays import as_lists, as_matrix, as_vectors
from basketloom.operators.ranking import top_per_group
from basketloom.operators.scoring import (
    COSINE,
    DOT_PRODUCT,
    Metric,
    Scorer,
    assign_single_cell,
    top_k_for_small_query_set,
    top_k_within_cells,
    unit_length,
)

DEFAULT_RECALL = 0.96

# With this many calibration queries, the measured recall is within about 0.01 of the true recall.
_CALIBRATION_QUERIES = 500
_PIVOTS_PER_ROOT = 2
_SAMPLED_TARGETS_PER_ROOT = 32
# Maximum number of vectors collected to the driver at once; the sample reaches it at a billion targets.
_MAX_SAMPLE = 1_000_000
_SCORES_PER_BLOCK = 1 << 18
# Relative tolerance within which scores are treated as tied.
_TIE_TOLERANCE = 1e-12
_CELL_ASSIGNMENT_SCHEMA = f"{schemas.FACTORS_SCHEMA}, cells array<bigint>"


def _sample(df: DataFrame, n_rows: int, sample_size: int, salt: str) -> pa.Table:
    sample_size = min(sample_size, _MAX_SAMPLE)
    # Pre-filter so that each task does not send a full-size sample to the global limit.
    candidates = df.filter(
        uniform_int(max(n_rows, 1), 0, salt, "id") < 2 * sample_size + 100
    )
    return (
        candidates.orderBy(F.xxhash64(F.lit(salt), "id"), "id")
        .limit(sample_size)
        .toArrow()
        .sort_by("id")
    )


def _pivot_scores(points: np.ndarray, pivots: np.ndarray) -> Iterator[np.ndarray]:
    return (
        block @ pivots.T
        for block in np.array_split(
            points, 1 + len(points) * len(pivots) // _SCORES_PER_BLOCK
        )
    )


def _find_nearest_pivots(
    queries: pa.Table | pa.RecordBatch, pivots: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            scores.argmax(axis=1)
            for scores in _pivot_scores(as_matrix(queries["features"]), pivots)
        ]
    )


def _assign_query_cells(
    pivots: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        batch.append_column("cell", pa.array(_find_nearest_pivots(batch, pivots.value)))
        for batch in batches
    )


def _assign_target_cells(
    index: Broadcast, metric: Metric, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots, thresholds = index.value
    for batch in batches:
        score_blocks = _pivot_scores(metric.embed(as_matrix(batch["features"])), pivots)
        assignments = [
            (np.nonzero(mask := scores > thresholds)[1], mask.sum(axis=1))
            for scores in score_blocks
        ]
        yield batch.append_column(
            "cells", as_lists(*map(np.concatenate, zip(*assignments)))
        )


class CellSearch:
    """Approximate search for each query's top `k` targets. Both inputs are DataFrames of (id, features)."""

    def __init__(
        self,
        queries: DataFrame,
        targets: DataFrame,
        k: int,
        metric: Metric = DOT_PRODUCT,
        recall: float = DEFAULT_RECALL,
    ):
        self._spark = queries.sparkSession
        self._k = k
        self._metric = metric
        self._all_targets = materialize(targets)
        queries = self._all_targets if queries is targets else materialize(queries)
        # Among targets that tie for every query, only the k lowest ids can appear in the results.
        tie_key = (
            vectors.direction_key("features") if metric is COSINE else F.col("features")
        )
        eligible_targets = top_per_group(
            self._all_targets.withColumn("likeness", tie_key), ["likeness"], ["id"], k
        )
        targets = materialize(eligible_targets.select("id", "features"))
        nonzero_queries = queries.filter(vectors.has_nonzero_norm("features"))
        n_queries = nonzero_queries.count()
        n_targets = targets.count()

        sample = _sample(
            targets,
            n_targets,
            k + _SAMPLED_TARGETS_PER_ROOT * math.isqrt(n_targets),
            "sample",
        )
        sample_df = self._spark.createDataFrame(sample)
        if not n_queries or not n_targets:
            # All targets tie for a zero-vector query, so any k of them are a valid result.
            self._queries = assign_single_cell(queries)
            self._candidates = assign_single_cell(sample_df.orderBy("id").limit(k))
            self._index_pairs = 0
            return

        pivot_sample = _sample(
            nonzero_queries,
            n_queries,
            _PIVOTS_PER_ROOT * math.isqrt(min(n_queries, n_targets)),
            "pivot",
        )
        pivots = unit_length(
            np.unique(
                unit_length(as_matrix(pivot_sample["features"])).round(12), axis=0
            )
        )
        trial_queries = _sample(
            nonzero_queries, n_queries, _CALIBRATION_QUERIES, "trial"
        )
        assign_cells = partial(
            _assign_query_cells, self._spark.sparkContext.broadcast(pivots)
        )
        self._queries = materialize(
            queries.mapInArrow(assign_cells, f"{schemas.FACTORS_SCHEMA}, cell bigint")
        )
        self._candidates = self._fill_cells(
            targets,
            sample_df,
            pivots,
            self._depth(trial_queries, sample, pivots, recall),
        )
        self._index_pairs = len(pivots) * (n_queries + n_targets) + len(
            trial_queries
        ) * (n_targets + len(sample))

    def _depth(
        self, queries: pa.Table, sample: pa.Table, pivots: np.ndarray, recall: float
    ) -> int:
        """Estimate how many sampled targets a cell needs to reach `recall` on the calibration queries' exact top-k."""
        exact_matches = (
            top_k_for_small_query_set(
                self._spark.createDataFrame(queries),
                self._all_targets,
                self._k,
                self._metric,
            )
            .selectExpr("id AS trial", "explode(match_ids) AS id")
            .hint("broadcast")
            .join(self._all_targets, "id")
            .toArrow()
            .sort_by("trial")
        )
        sample_vectors, match_vectors = (
            self._metric.embed(as_matrix(table["features"]))
            for table in (sample, exact_matches)
        )
        ranks = []
        for pivot, matches in zip(
            pivots[_find_nearest_pivots(queries, pivots)],
            np.split(match_vectors, len(queries)),
        ):
            scores = matches @ pivot
            ranks.append(
                np.count_nonzero(
                    sample_vectors @ pivot
                    > (scores + _TIE_TOLERANCE * np.abs(scores))[:, None],
                    axis=1,
                )
            )
        return self._k + int(np.quantile(ranks, recall, method="higher"))

    def _fill_cells(
        self, targets: DataFrame, sample_df: DataFrame, pivots: np.ndarray, depth: int
    ) -> DataFrame:
        """Assign each cell its pivot's top `depth` sampled targets and all unsampled targets above its threshold.

        The sampled targets guarantee enough candidates to fill every result list.
        """
        pivots_df = self._spark.createDataFrame(
            pa.table({"id": np.arange(len(pivots)), "features": as_vectors(pivots)})
        )
        top_matches = materialize(Scorer(sample_df, self._metric).top(pivots_df, depth))
        thresholds = (
            top_matches.selectExpr("id", "array_min(scores) AS bar")
            .toArrow()
            .sort_by("id")["bar"]
            .to_numpy()
        )
        index = self._spark.sparkContext.broadcast(
            (pivots, thresholds + _TIE_TOLERANCE * np.abs(thresholds))
        )
        unsampled = targets.join(F.broadcast(sample_df.select("id")), "id", "left_anti")
        assigned = materialize(
            unsampled.mapInArrow(
                partial(_assign_target_cells, index, self._metric),
                _CELL_ASSIGNMENT_SCHEMA,
            )
        )
        sampled_candidates = top_matches.selectExpr(
            "id AS cell", "explode(match_ids) AS id"
        ).join(sample_df, "id")
        return assigned.selectExpr(
            "id", "features", "explode(cells) AS cell"
        ).unionByName(sampled_candidates)

    def lists(self) -> DataFrame:
        """Return (id, match_ids, scores) for each query, with exact scores and the best match first."""
        return top_k_within_cells(
            self._queries, self._candidates, self._k, self._metric
        )

    def pairs_scored(self) -> int:
        """Count the vector pairs scored by the search, including index construction."""
        cell_sizes = [
            df.groupBy("cell").count() for df in (self._queries, self._candidates)
        ]
        pair_count = (
            cell_sizes[0]
            .join(cell_sizes[1].toDF("cell", "offered"), "cell")
            .selectExpr("sum(count * offered)")
        )
        return self._index_pairs + (pair_count.first()[0] or 0)
