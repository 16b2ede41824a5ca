"""Factor model evaluation: prediction error, ranking metrics, item exposure, audits and hyperparameter tuning."""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from basketloom.folders import materialize
from basketloom.functions import vectors
from basketloom.model import FactorModel, ModelSettings
from basketloom.operators import matrix
from basketloom.operators.factorization import PurchaseMatrix
from basketloom.operators.recommend import (
    DEFAULT_K,
    Recommender,
    explode_recommendations,
)
from basketloom.operators.skew import join_dimension


def score_pairs(
    pairs: DataFrame, model: FactorModel, rank: int | None = None
) -> DataFrame:
    """Return each pair's predicted rating and squared error against 1. Both are null if a vector is missing."""
    user_factors = model.users.selectExpr("id AS customer_id", "features AS taste")
    item_factors = model.items.selectExpr("id AS item_id", "features AS traits")
    joined = join_dimension(
        join_dimension(pairs, user_factors, "customer_id", "left"),
        item_factors,
        "item_id",
        "left",
    )
    scored = joined.select(
        "customer_id", "item_id", vectors.dot("taste", "traits", rank).alias("score")
    )
    return scored.selectExpr("*", "(1 - score) * (1 - score) AS squared_error")


def compute_ranking_metrics(
    pairs: DataFrame, model: FactorModel, k: int = DEFAULT_K
) -> DataFrame:
    """Compute precision, recall and NDCG at `k` for each user, with their distinct pairs as ground truth."""
    purchases = materialize(pairs.selectExpr("customer_id AS user_id", "item_id"))
    recommendations = Recommender(model, k).lists(purchases).drop("scores")
    ranked_purchases = join_dimension(purchases, recommendations, "user_id").selectExpr(
        "*", "nullif(array_position(item_ids, item_id), 0) AS rank"
    )
    user_totals = ranked_purchases.groupBy("user_id").agg(
        F.expr("count(*) AS bought"),
        F.expr("count(rank) AS hits"),
        F.expr("coalesce(sum(1 / log2(rank + 1)), 0) AS gain"),
    )
    ideal_dcgs = ", ".join(
        f"{dcg!r}D"
        for dcg in accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    return user_totals.selectExpr(
        "* EXCEPT (gain)",
        f"hits / {k} AS precision_at_{k}",
        f"hits / bought AS recall_at_{k}",
        f"gain / element_at(array({ideal_dcgs}), CAST(least(bought, {k}) AS int)) AS ndcg_at_{k}",
    )


def compute_item_exposure(
    pairs: DataFrame, model: FactorModel, k: int = DEFAULT_K
) -> DataFrame:
    """Return recommendation counts and mean rank across all users, plus the buyer count, for each item in the model."""
    exposure = (
        explode_recommendations(Recommender(model, k).lists())
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS listed"),
            F.expr("count_if(rank = 1) AS listed_first"),
            F.expr("avg(rank) AS mean_rank"),
        )
    )
    return (
        model.items.selectExpr("id AS item_id")
        .join(exposure, "item_id", "left")
        .join(matrix.count_buyers_per_item(pairs), "item_id", "left")
        .fillna(0, ["listed", "listed_first", "buyers"])
    )


def audit_factors(parsed_lines: DataFrame, required_ids: DataFrame) -> DataFrame:
    """Return a one-row summary of a parsed factor file's data quality and coverage of the required `id` values."""
    lines = parsed_lines.select(
        F.expr("IF(reason IS NULL, id, NULL) AS id"),
        "line_id",
        vectors.is_zero("features").alias("is_zero"),
    )
    id_stats = (
        lines.unionByName(
            required_ids.selectExpr("id", "true AS needed"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.expr("count(line_id) AS lines"),
            F.expr("max_by(is_zero, line_id) AS is_zero"),
            F.expr("count(needed) > 0 AS needed"),
        )
        .selectExpr("*", "id IS NOT NULL AND lines > 0 AS has_vector")
    )
    return id_stats.selectExpr(
        "coalesce(sum(lines), 0) AS total_lines",
        "coalesce(sum(lines) FILTER (WHERE id IS NULL), 0) AS malformed",
        "coalesce(sum(lines - 1) FILTER (WHERE has_vector), 0) AS superseded",
        "count_if(has_vector) AS vectors",
        "count_if(has_vector AND is_zero) AS zero_vectors",
        "count_if(needed AND NOT has_vector) AS missing",
        "count_if(has_vector AND NOT needed) AS unused",
    )


def hits(
    model: FactorModel,
    train_pairs: DataFrame,
    test_pairs: DataFrame,
    k: int = DEFAULT_K,
) -> int:
    """Count the distinct `test_pairs` in their customer's top k, with `train_pairs` excluded from recommendations."""
    test_pairs = test_pairs.selectExpr("customer_id AS user_id", "item_id")
    return (
        explode_recommendations(
            Recommender(model, k).lists(test_pairs, bought=train_pairs)
        )
        .join(test_pairs, ["user_id", "item_id"])
        .count()
    )


def compare_recommendations(
    old_model: FactorModel, new_model: FactorModel, k: int = DEFAULT_K
) -> DataFrame:
    """Return each user's top k from two models, their overlap (`kept`) and the `rank_shift` summed over both lists.

    An item missing from a list has rank k + 1 there. If a model lacks the user, its list and both metrics are null.
    """
    old_lists, new_lists = (
        Recommender(model, k)
        .lists()
        .selectExpr("user_id", f"item_ids AS {prefix}_item_ids")
        for prefix, model in (("old", old_model), ("new", new_model))
    )
    old_rank, new_rank = (
        f"coalesce(nullif(array_position({prefix}_item_ids, item), 0), {k + 1})"
        for prefix in ("old", "new")
    )
    rank_shifts = f"transform(array_union(old_item_ids, new_item_ids), item -> int(abs({old_rank} - {new_rank})))"
    return old_lists.join(new_lists, "user_id", "full").selectExpr(
        "*",
        "array_size(array_intersect(old_item_ids, new_item_ids)) AS kept",
        f"aggregate({rank_shifts}, 0, (total, shift) -> total + shift) AS rank_shift",
    )


class HoldoutResult(NamedTuple):
    """A model fitted on the training split, with its recall on the held-out pairs."""

    settings: ModelSettings
    model: FactorModel
    recall: float


class HoldoutEvaluator:
    """Splits distinct pairs into training and test sets to compare models on unseen purchases.

    A pair is held out if its two ids are equal modulo `folds`. It is included in the test set
    only if its customer and its item both occur in the training set.
    """

    def __init__(self, pairs: DataFrame, folds: int = 5, k: int = DEFAULT_K):
        pairs = materialize(pairs)
        is_held_out = F.expr(f"pmod(customer_id, {folds}) = pmod(item_id, {folds})")
        self._k = k
        self._training = PurchaseMatrix(pairs.filter(~is_held_out))
        test_set = pairs.filter(is_held_out)
        for join_key in ("item_id", "customer_id"):
            test_set = join_dimension(
                test_set,
                self._training.pairs.select(join_key).distinct(),
                join_key,
                "left_semi",
            )
        self._tests = materialize(test_set)
        self.test_pairs = self._tests.count()

    def recall(self, model: FactorModel) -> float:
        """Return the fraction of test pairs in their customer's top k, with training pairs excluded."""
        return (
            hits(model, self._training.pairs, self._tests, self._k) / self.test_pairs
            if self.test_pairs
            else 0.0
        )

    def baseline_recall(self) -> float:
        """Return the recall of a popularity baseline: a rank-1 model that scores items by training buyer count."""
        user_factors = (
            self._tests.selectExpr("customer_id AS id")
            .distinct()
            .selectExpr("id", "array(1D) AS features")
        )
        buyer_counts = matrix.count_buyers_per_item(self._training.pairs)
        item_factors = buyer_counts.selectExpr(
            "item_id AS id", "array(double(buyers)) AS features"
        )
        return self.recall(FactorModel(user_factors, item_factors))

    def run_trials(
        self, grid: Sequence[ModelSettings], parallelism: int = 6
    ) -> list[HoldoutResult]:
        """Run a grid search and sort results by descending recall, breaking ties by lower rank, then lower penalty."""

        @inheritable_thread_target(self._tests.sparkSession)
        def run_trial(settings: ModelSettings) -> HoldoutResult:
            model = self._training.fit(settings)
            return HoldoutResult(settings, model, self.recall(model))

        with ThreadPoolExecutor(parallelism) as pool:
            trials = list(pool.map(run_trial, grid))
        return sorted(
            trials,
            key=lambda trial: (
                -trial.recall,
                trial.settings.rank,
                trial.settings.penalty,
            ),
        )
