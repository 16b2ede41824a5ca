"""A file-based model registry for serving, and loaders for tables of past releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.model import DEFAULT_RANK, FactorModel
from basketloom.sources import factors
from basketloom.sources.lines import filter_valid_rows
from basketloom.sources.versions import VersionedOutput


class ModelRegistry:
    """Versioned models stored as text. A single commit marker publishes user and item factors atomically."""

    def __init__(self, spark: SparkSession, path: str, rank: int = DEFAULT_RANK):
        self._versions = VersionedOutput(spark, path)
        self._rank = rank

    def publish(self, model: FactorModel, tag: str | None = None) -> None:
        """Publish a model as the next version, unless a version with the same `tag` already exists."""
        if tag is None or self._versions.tagged(tag) is None:
            with self._versions.publishing(tag) as folder:
                factors.write_model(model, folder)

    def latest(self) -> int:
        """Return the latest committed version."""
        return self._versions.latest()

    def read(self, version: int) -> FactorModel:
        """Read a published model version."""
        return factors.read_model(
            self._versions.spark, self._versions.folder(version), self._rank
        )


def load_release_model(
    user_lines: DataFrame, item_lines: DataFrame, version: int, rank: int = DEFAULT_RANK
) -> FactorModel | None:
    """Load the model for one `model_version`, or return None if it lacks valid user or item vectors."""
    version_lines = [
        lines.filter(F.col("model_version") == version)
        for lines in (user_lines, item_lines)
    ]
    if any(
        filter_valid_rows(factors.parse_factors(lines, rank)).isEmpty()
        for lines in version_lines
    ):
        return None
    return FactorModel(
        *(factors.parse_latest_factors(lines, rank) for lines in version_lines)
    )


def find_latest_release(
    releases: DataFrame,
    user_lines: DataFrame,
    item_lines: DataFrame,
    rank: int = DEFAULT_RANK,
) -> tuple[int, FactorModel] | None:
    """Return the highest complete `model_version` in `releases` and its model, or None if there is none."""
    versions = (
        releases.select("model_version").dropna().orderBy(F.desc("model_version"))
    )
    for (version,) in versions.toLocalIterator():
        if model := load_release_model(user_lines, item_lines, version, rank):
            return version, model
    return None
