"""Matrix factorization model and its hyperparameters."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

DEFAULT_RANK = 10


class FactorModel(NamedTuple):
    """User and item factors, each a DataFrame of (id, features)."""

    users: DataFrame
    items: DataFrame

    def stacked(self) -> DataFrame:
        """Union the user and item factors into one DataFrame of (side, id, features)."""
        return self.users.selectExpr("'user' AS side", "id", "features").unionByName(
            self.items.selectExpr("'item' AS side", "id", "features")
        )


@dataclass(frozen=True)
class ModelSettings:
    """Loss function and training hyperparameters for a factor model.

    The loss for a pair with rating `r` is `(r - u.v)^2 + penalty * (|u|^2 + |v|^2)`, and unobserved pairs are ignored
    (Zhou et al., 2008). If all ratings are 1, a constant fits them, so that model ranks poorly. With `implicit`, the
    error term is `(1 + alpha * r) * (1 - u.v)^2` for observed pairs and `(u.v)^2` for unobserved pairs (Hu, Koren and
    Volinsky, 2008).
    """

    rank: int = DEFAULT_RANK
    iterations: int = 10
    penalty: float = 0.9
    implicit: bool = False
    alpha: float = 40.0
    seed: int = 42

    def __post_init__(self):
        if (
            self.rank < 1
            or self.iterations < 1
            or not self.penalty > 0
            or not self.alpha >= 0
        ):
            raise ValueError(
                "rank, iterations and penalty must be positive, and alpha not negative"
            )


# Settings that give useful rankings on purchase data.
RANKING_SETTINGS = ModelSettings(penalty=0.1, implicit=True)
