"""Vector expressions over `array<double>` columns, passed by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int | None = None) -> Column:
    """Compute the dot product, summing left to right. If `rank` is given, unroll the sum for codegen."""
    if rank:
        return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(rank)))
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    )


def distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance between two vectors."""
    squared_diffs = f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))"
    return F.expr(f"sqrt(aggregate({squared_diffs}, 0D, (total, x) -> total + x))")


def is_zero(vector: str) -> Column:
    """Return whether every element is 0."""
    return F.expr(f"forall({vector}, x -> x = 0)")


def direction_key(vector: str) -> Column:
    """Return a key that non-zero vectors share only if they have the same direction, up to rounding error."""
    max_abs = f"greatest(array_max({vector}), -array_min({vector}))"
    return F.expr(
        f"transform({vector}, x -> CAST(rint(x / {max_abs} * 1e13) AS bigint))"
    )


def has_nonzero_norm(vector: str) -> Column:
    """Return whether the vector has a non-zero norm, as required for cosine similarity."""
    return F.expr(f"exists({vector}, x -> x * x > 0)")
