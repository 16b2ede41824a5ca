"""Jobs that write factor text files: training, warm-start training, fold-in, tuning and cleanup.

Returned vectors are read back from the written files, and a rerun overwrites those files.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.folders import save_table
from basketloom.jobs.parameters import validate_output_paths, require_non_empty
from basketloom.model import DEFAULT_RANK, RANKING_SETTINGS, FactorModel, ModelSettings
from basketloom.operators import factorization, least_squares, matrix
from basketloom.operators.evaluation import HoldoutEvaluator
from basketloom.sources.factors import (
    load_factors,
    read_factors,
    save_model,
    write_factors,
    write_model,
)
from basketloom.sources.pairs import load_pairs


def run_training(
    spark: SparkSession,
    *,
    input_path: str,
    users_path: str,
    items_path: str,
    quarantine_path: str,
    settings: ModelSettings = ModelSettings(),
    single_file: bool = False,
    strict: bool = False,
) -> FactorModel:
    """Assign each distinct pair a rating of 1, factorise the matrix and return the model read back from its files.

    The user and item factors overwrite their directories. `single_file` writes each through a single task, so it
    only suits models that are small enough to copy manually.
    """
    require_non_empty(
        input_path=input_path,
        users_path=users_path,
        items_path=items_path,
        quarantine_path=quarantine_path,
    )
    validate_output_paths(
        spark, [input_path], [users_path, items_path, quarantine_path]
    )
    ratings = matrix.assign_unit_ratings(
        load_pairs(spark, input_path, quarantine_path, strict)
    )
    model = factorization.train(ratings, settings)
    write_factors(model.users, users_path, single_file)
    write_factors(model.items, items_path, single_file)
    return FactorModel(
        read_factors(spark, users_path, settings.rank),
        read_factors(spark, items_path, settings.rank),
    )


def run_rating_training(
    ratings: DataFrame, *, output_path: str, settings: ModelSettings = ModelSettings()
) -> FactorModel:
    """Factorise a DataFrame of (customer_id, item_id, rating) and save the model under `users` and `items`.

    Ratings for duplicate pairs are averaged if explicit (target values) and summed if implicit (confidence
    weights). Rows with a null, a non-finite rating or a negative implicit rating are written to `quarantine`.
    """
    require_non_empty(output_path=output_path)
    validate_output_paths(
        ratings.sparkSession,
        [ratings],
        [f"{output_path}/{name}" for name in ("users", "items", "quarantine")],
    )
    typed_ratings = ratings.select(
        F.col("customer_id").cast("bigint"), F.col("item_id").cast("bigint"), "rating"
    )
    rating = F.col("rating").cast("double")
    in_range = (F.abs(rating) < math.inf) & (
        (rating >= 0) | F.lit(not settings.implicit)
    )
    is_valid = F.expr(
        "customer_id IS NOT NULL AND item_id IS NOT NULL"
    ) & in_range.eqNullSafe(True)
    save_table(typed_ratings.filter(~is_valid), f"{output_path}/quarantine")
    rating_agg = (F.sum if settings.implicit else F.avg)(rating).alias("rating")
    model = factorization.train(
        typed_ratings.filter(is_valid)
        .groupBy("customer_id", "item_id")
        .agg(rating_agg),
        settings,
    )
    return save_model(model, output_path, settings.rank)


def run_warm_start_training(
    pairs: DataFrame,
    item_factors: DataFrame,
    *,
    output_path: str,
    settings: ModelSettings = ModelSettings(),
) -> FactorModel:
    """Retrain on distinct pairs and save the model, warm-starting from saved item factors to stay near the old one."""
    require_non_empty(output_path=output_path)
    return save_model(
        factorization.warm_start_model(pairs, item_factors, settings),
        output_path,
        settings.rank,
    )


def run_fold_in(
    pairs: DataFrame,
    model: FactorModel,
    *,
    output_path: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute and save factors for new customers from their distinct pairs, without retraining the model."""
    require_non_empty(output_path=output_path)
    validate_output_paths(pairs.sparkSession, [pairs, *model], [output_path])
    write_factors(
        least_squares.fold_in(pairs, model.users, model.items, settings), output_path
    )
    return read_factors(pairs.sparkSession, output_path, settings.rank)


def run_factor_cleanup(
    user_lines: DataFrame,
    item_lines: DataFrame,
    *,
    output_path: str,
    rank: int = DEFAULT_RANK,
    strict: bool = False,
) -> FactorModel:
    """Rewrite factor text with one well-formed line per id; malformed lines are quarantined or refused."""
    require_non_empty(output_path=output_path)
    user_factors = load_factors(
        user_lines, f"{output_path}/quarantine/users", rank, strict
    )
    item_factors = load_factors(
        item_lines, f"{output_path}/quarantine/items", rank, strict
    )
    return save_model(FactorModel(user_factors, item_factors), output_path, rank)


def run_tuning(
    pairs: DataFrame,
    *,
    output_path: str,
    ranks: Sequence[int] = (5, 10, 20),
    penalties: Sequence[float] = (0.1, 0.9),
    base: ModelSettings = RANKING_SETTINGS,
) -> DataFrame:
    """Grid-search ranks and regularisation penalties, evaluating on held-out pairs, and return one row per trial.

    The `chosen` trial's factors are written to `model` under the output path, and its row to `settings`.
    """
    require_non_empty(output_path=output_path)
    evaluator = HoldoutEvaluator(pairs)
    trials = evaluator.run_trials(
        [
            replace(base, rank=rank, penalty=penalty)
            for rank in ranks
            for penalty in penalties
        ]
    )
    shared_metrics = {
        "test_pairs": evaluator.test_pairs,
        "baseline_recall": evaluator.baseline_recall(),
    }
    rows = [
        {
            **asdict(trial.settings),
            **shared_metrics,
            "recall": trial.recall,
            "chosen": trial is trials[0],
        }
        for trial in trials
    ]
    report = pairs.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    write_model(trials[0].model, f"{output_path}/model")
    report.filter("chosen").write.mode("overwrite").json(f"{output_path}/settings")
    return report
