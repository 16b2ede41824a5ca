"""Partitioned Parquet tables with incremental commits.

An expression assigns every row to a partition, such as a week. A commit adds a *layer* of files to each affected
partition and publishes a manifest of all active layers. Files are immutable, so an interrupted commit
leaves the table unchanged. Reads open only the files of the requested partitions.
"""

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom import folders
from basketloom.sources.versions import NumberedFolders


def get_period_partition(date_expr: str, period_days: int) -> str:
    """Build a partition expression that buckets a date or timestamp_ntz into periods of `period_days` days."""
    return f"floor(unix_date(date({date_expr})) / {period_days})"


class PartitionCommit(NamedTuple):
    """Identifies a layer: the files that one commit wrote to one partition."""

    part: int
    commit: int


class PartitionedTable(NumberedFolders):
    """A partitioned table tracked by a manifest. Commit ids are consecutive from 0, and retries are idempotent."""

    label = "commit"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: str
    ):
        super().__init__(spark, path)
        self._schema = schema
        self._part = partition_expr

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct partition values of `rows`. The partition expression must have low cardinality."""
        return [
            partition
            for (partition,) in rows.selectExpr(self._part).distinct().collect()
        ]

    def layers(self, partitions: Iterable[int] | None = None) -> list[PartitionCommit]:
        """List the active layers of the given partitions (default: all), oldest first."""
        num_commits = self.count()
        manifest = (
            json.loads(
                folders.read_text(
                    self.spark, f"{self.folder(num_commits - 1)}/_MANIFEST"
                )
            )
            if num_commits
            else []
        )
        partition_filter = None if partitions is None else set(partitions)
        return [
            layer
            for layer in map(PartitionCommit._make, manifest)
            if partition_filter is None or layer.part in partition_filter
        ]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        return self._rows_of(self.layers(partitions))

    def added_by(self, commit_id: int) -> DataFrame:
        """Read the rows written by a commit, excluding those replaced by later commits."""
        return self._rows_of(
            [layer for layer in self.layers() if layer.commit == commit_id]
        )

    def write(
        self,
        rows: DataFrame,
        commit_id: int,
        layers_to_replace: Sequence[PartitionCommit] = (),
    ) -> None:
        """Commit `rows` as new layers and remove `layers_to_replace` from the manifest."""
        if self._is_repeated(rows, commit_id):
            return
        if commit_id != self.count():
            raise ValueError(
                f"commit {commit_id} does not follow the last one under {self.path}"
            )
        folder = self.folder(commit_id)
        with_partition = rows.withColumn("part", F.expr(self._part))
        with_partition.hint("rebalance", "part").write.parquet(
            folder, "overwrite", "part"
        )
        partition_paths = folders.glob_paths(self.spark, f"{folder}/part=*")
        added_layers = [
            PartitionCommit(int(path.rpartition("=")[2]), commit_id)
            for path in partition_paths
        ]
        replaced_layers = set(layers_to_replace)
        retained_layers = [
            layer for layer in self.layers() if layer not in replaced_layers
        ]
        folders.write_text(
            self.spark,
            f"{folder}/_MANIFEST",
            json.dumps(retained_layers + added_layers),
        )
        self._commit(commit_id)

    def merge(self, rows: DataFrame, changed_keys: DataFrame, commit_id: int) -> None:
        """Rewrite the affected partitions, replacing records that match the materialized `changed_keys` with `rows`."""
        layers = self.layers(self.parts_of(changed_keys))
        unchanged_rows = self._rows_of(layers).join(
            changed_keys, changed_keys.columns, "left_anti"
        )
        self.write(unchanged_rows.unionByName(rows), commit_id, layers)

    def _rows_of(self, layers: Sequence[PartitionCommit]) -> DataFrame:
        return self._scan(
            [f"{self.folder(layer.commit)}/part={layer.part}" for layer in layers],
            self._schema,
        )
