"""End-to-end ETL, training and serving pipeline. Each stage reads the previous stage's output files."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketloom import folders
from basketloom.jobs.etl import EtlOutput, run_pair_export
from basketloom.jobs.parameters import require_non_empty
from basketloom.jobs.train import run_training
from basketloom.model import RANKING_SETTINGS, FactorModel, ModelSettings
from basketloom.operators.recommend import DEFAULT_K, Recommender
from basketloom.sources.factors import read_model
from basketloom.sources.requests import RequestSource
from basketloom.streaming.serving import DescriptorServer


class _StageTracker:
    """Tracks completed stages and the run's parameters using marker files."""

    def __init__(self, spark: SparkSession, folder: str, parameters: tuple):
        self._spark = spark
        self._folder = folder
        params_marker = f"{folder}/parameters-{hashlib.sha256(repr(parameters).encode()).hexdigest()[:16]}"
        if not folders.glob_paths(spark, f"{folder}/parameters-*"):
            folders.touch(spark, params_marker)
        elif not folders.exists(spark, params_marker):
            raise ValueError(
                "the output path holds a run with other parameters; choose a new one"
            )

    def once(self, stage: str, run: Callable[[], object]) -> None:
        """Run a stage unless it has already completed."""
        marker = f"{self._folder}/{stage}-finished"
        if not folders.exists(self._spark, marker):
            run()
            folders.touch(self._spark, marker)


def run_pipeline(
    spark: SparkSession,
    *,
    input_path: str,
    requests: RequestSource,
    output_path: str,
    settings: ModelSettings = RANKING_SETTINGS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Run the pipeline on feed files and return (request_id, user_id, rank, product, score) for all pending requests.

    A rerun with the same parameters skips completed stages and processes only new requests.
    """
    require_non_empty(input_path=input_path, requests=requests, output_path=output_path)
    tracker = _StageTracker(
        spark, f"{output_path}/progress", (input_path, requests.location, settings, k)
    )
    etl_path = f"{output_path}/etl"
    model_path = f"{output_path}/model"
    etl_output = EtlOutput(spark, etl_path)

    tracker.once(
        "etl",
        lambda: run_pair_export(spark, input_path=input_path, output_path=etl_path),
    )
    tracker.once(
        "training",
        lambda: run_training(
            spark,
            input_path=etl_output.pairs_path,
            users_path=f"{model_path}/users",
            items_path=f"{model_path}/items",
            quarantine_path=f"{model_path}/quarantine",
            settings=settings,
        ),
    )
    model = read_model(spark, model_path, settings.rank)
    recommender = Recommender(
        FactorModel(folders.materialize(model.users), model.items), k
    ).hold_ready()
    server = DescriptorServer(spark, f"{output_path}/serving")
    try:
        return server.catch_up(
            requests.open(spark), recommender, etl_output.dictionary()
        )
    finally:
        recommender.release()
