"""One alternating least squares (ALS) half-step: solve for one side's factors while the other side is fixed.

The solution for a customer (or item) depends on its neighbours' vectors `v` only through their
*moments*: the summed outer product of `[v, 1]` with itself, which holds sum(v v'), sum(v) and the
count. Moments are additive, so even a hot key with a third of all pairs is aggregated across many tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom import schemas
from basketloom.folders import materialize
from basketloom.model import ModelSettings
from basketloom.operators.arrays import as_matrix, as_vectors
from basketloom.operators.skew import join_dimension, summarise_per_key


def _sum_moments(features_column: str, rank: int) -> Column:
    """Aggregate a vector column into `moments`, packed as an upper triangle in row-major order."""
    terms = [f"{features_column}[{i}]" for i in range(rank)] + ["1D"]
    sums = [f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(rank + 1))]
    return F.expr(f"array({', '.join(sums)}) AS moments")


def unpack_upper_triangles(triangles: np.ndarray, rank: int) -> np.ndarray:
    """Expand a batch of packed upper triangles into full symmetric moment matrices."""
    rows, columns = np.triu_indices(rank + 1)
    moments = np.empty((len(triangles), rank + 1, rank + 1))
    moments[:, rows, columns] = moments[:, columns, rows] = triangles
    return moments


def gram_matrix(fixed_factors: DataFrame, settings: ModelSettings) -> np.ndarray:
    """Return the Gram matrix sum(v v'), which covers unobserved pairs in an implicit model, or zeros otherwise."""
    if not settings.implicit:
        return np.zeros((settings.rank, settings.rank))
    total_moments = (
        fixed_factors.agg(_sum_moments("features", settings.rank)).first().moments
    )
    return unpack_upper_triangles(
        np.array([total_moments], dtype=float), settings.rank
    )[0, :-1, :-1]


def solve_normal_equations(
    moments: np.ndarray, settings: ModelSettings, gram: np.ndarray
) -> np.ndarray:
    """Solve the normal equations for each moment matrix. Implicit models also need the fixed side's `gram` matrix."""
    lhs = moments[:, :-1, :-1]
    rhs = moments[:, :-1, -1:]
    count = moments[:, -1:, -1:]
    if settings.implicit:
        lhs = gram + settings.alpha * lhs
        rhs = (1 + settings.alpha) * rhs
    lhs = lhs + settings.penalty * count * np.eye(settings.rank)
    try:
        return np.linalg.solve(lhs, rhs)[:, :, 0]
    except np.linalg.LinAlgError:
        # With very large vectors the regularisation term can be lost to rounding, leaving the system singular.
        return (np.linalg.pinv(lhs, hermitian=True) @ rhs)[:, :, 0]


def _solve_moments(
    moments: DataFrame, settings: ModelSettings, gram: np.ndarray
) -> DataFrame:
    """Map (id, moments) to (id, features, partners), where `partners` is the number of vectors aggregated."""

    def solve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stack = unpack_upper_triangles(as_matrix(batch["moments"]), settings.rank)
            features = as_vectors(solve_normal_equations(stack, settings, gram))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "features": features,
                    "partners": stack[:, -1, -1].astype(int),
                }
            )

    return moments.mapInArrow(
        solve_batches, f"{schemas.FACTORS_SCHEMA}, partners bigint"
    )


def solve_side(
    pairs: DataFrame, key: str, fixed_factors: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Solve for (id, features, partners) per `key` ('customer_id' or 'item_id'), given distinct pairs.

    `fixed_factors` holds the other side's vectors. Pairs without a matching vector are ignored.
    """
    join_key = "item_id" if key == "customer_id" else "customer_id"
    joined = join_dimension(
        pairs, fixed_factors.selectExpr(f"id AS {join_key}", "features"), join_key
    ).select(key, "features")
    moments_agg = _sum_moments("features", settings.rank)
    moments = summarise_per_key(
        joined, key, lambda df: df.groupBy(key).agg(moments_agg), census=pairs
    )
    return _solve_moments(
        moments.withColumnRenamed(key, "id"),
        settings,
        gram_matrix(fixed_factors, settings),
    )


def fold_in(
    pairs: DataFrame, users: DataFrame, items: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Compute factors for customers in `pairs` that are missing from `users`, without retraining the model."""
    new_user_pairs = join_dimension(
        pairs, users.selectExpr("id AS customer_id"), "customer_id", "left_anti"
    )
    return solve_side(materialize(new_user_pairs), "customer_id", items, settings).drop(
        "partners"
    )
