"""Release job that retrains a model and publishes it only if it outperforms the live model in a backtest."""

import hashlib
import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom import folders
from basketloom.jobs.parameters import require_non_empty
from basketloom.model import RANKING_SETTINGS, FactorModel, ModelSettings
from basketloom.operators import evaluation, factorization, matrix
from basketloom.sources.factors import read_model, save_model
from basketloom.sources.feed import load_feed
from basketloom.sources.registry import ModelRegistry
from basketloom.sources.versions import VersionedOutput


class ReleaseResult(NamedTuple):
    """The persisted retrained model, with hit counts on held-out purchases for it and the baseline model."""

    model: FactorModel
    saved_hits: int
    new_hits: int

    @property
    def published(self) -> bool:
        """Whether the new model outperformed the baseline and was therefore published for serving."""
        return self.new_hits > self.saved_hits


def _compute_fingerprint(settings: ModelSettings, *tables: DataFrame) -> str:
    """Hash the settings and input tables, independently of row order."""
    checksums = [
        table.select(F.sum(F.xxhash64("*").cast("decimal(38)"))).first()[0]
        for table in tables
    ]
    return hashlib.sha256(repr((settings, checksums)).encode()).hexdigest()[:32]


def run_release(
    receipts: DataFrame,
    feed_lines: DataFrame,
    catalogue: DataFrame,
    baseline: FactorModel,
    *,
    output_path: str,
    registry_path: str,
    settings: ModelSettings = RANKING_SETTINGS,
) -> ReleaseResult:
    """Train on archived customer-item pairs and evaluate on feed pairs that are not in the archive.

    Each run saves its factors and `backtest.json` as a new version under the output path. The model is published
    to the registry that `SwappingServer` watches only if it outperforms the baseline, so an interrupted run or a
    rejected model leaves the registry unchanged. Reruns on the same input are idempotent: they reuse the saved
    version and do not publish a duplicate.
    """
    require_non_empty(output_path=output_path, registry_path=registry_path)
    spark = receipts.sparkSession
    item_ids = folders.materialize(matrix.build_catalogue_dictionary(catalogue))
    train_df = folders.materialize(matrix.build_interactions(receipts, item_ids))
    feed_pairs = matrix.build_interactions(
        load_feed(feed_lines, f"{output_path}/quarantine", brief=True), item_ids
    )
    test_df = folders.materialize(
        feed_pairs.join(train_df, ["customer_id", "item_id"], "left_anti")
    )
    baseline = FactorModel(*map(folders.materialize, baseline))

    runs = VersionedOutput(spark, output_path)
    tag = _compute_fingerprint(settings, train_df, test_df, baseline.stacked())
    if runs.tagged(tag) is None:
        with runs.publishing(tag) as folder:
            new_model = save_model(
                factorization.train(train_df, settings), folder, settings.rank
            )
            models_by_metric = {"saved_hits": baseline, "new_hits": new_model}
            hits = {
                metric: evaluation.hits(model, train_df, test_df)
                for metric, model in models_by_metric.items()
            }
            folders.write_text(spark, f"{folder}/backtest.json", json.dumps(hits))

    folder = runs.folder(runs.tagged(tag))
    metrics = json.loads(folders.read_text(spark, f"{folder}/backtest.json"))
    release = ReleaseResult(read_model(spark, folder, settings.rank), **metrics)
    if release.published:
        ModelRegistry(spark, registry_path, settings.rank).publish(release.model, tag)
    return release
