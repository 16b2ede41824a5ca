"""Parquet output with atomic commits, safe for concurrent reads and for retries after a failure.

Each write goes to its own numbered directory and becomes visible only once its commit marker exists. A
directory supports one writer at a time. Superseded directories are retained for readers still using them.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketloom import folders

_COMMIT_MARKER = "_COMMITTED"


class NumberedFolders:
    """Base class for writes numbered sequentially from 0, each stored in a `label=number` directory."""

    label: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, write_id: int) -> str:
        """Return the directory for the given write."""
        return f"{self.path}/{self.label}={write_id}"

    def committed(self) -> list[int]:
        """Return the IDs of the committed writes in ascending order."""
        markers = folders.glob_paths(
            self.spark, f"{self.path}/{self.label}=*/{_COMMIT_MARKER}"
        )
        return sorted(
            int(marker.removesuffix(f"/{_COMMIT_MARKER}").rpartition("=")[2])
            for marker in markers
        )

    def count(self) -> int:
        """Return the first uncommitted ID, using exponential search to avoid listing every write."""
        bound = 1
        while self.is_committed(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            bound // 2,
            key=lambda write_id: not self.is_committed(write_id),
        )

    def is_committed(self, write_id: int) -> bool:
        """Return whether the given write has been committed."""
        return folders.exists(self.spark, f"{self.folder(write_id)}/{_COMMIT_MARKER}")

    def _commit(self, write_id: int) -> None:
        folders.touch(self.spark, f"{self.folder(write_id)}/{_COMMIT_MARKER}")

    def _is_repeated(self, df: DataFrame, write_id: int) -> bool:
        """Return whether an earlier attempt committed this write. If so, evaluate `df` and discard the result."""
        if already_committed := self.is_committed(write_id):
            # Upstream stateful operators only commit their state when the batch is consumed.
            df.write.format("noop").mode("overwrite").save()
        return already_committed

    def _scan(self, paths: Sequence[str], schema: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


class VersionedOutput(NumberedFolders):
    """Output that is replaced atomically. Readers see the previous version until the new one is committed."""

    label = "version"

    def latest(self) -> int:
        """Return the latest committed version number."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"nothing has been published under {self.path}")
        return versions[-1]

    def tagged(self, tag: str) -> int | None:
        """Return the version number published with `tag`, or None if there is no match."""
        for version in self.committed():
            tag_path = f"{self.folder(version)}/_TAG"
            if (
                folders.exists(self.spark, tag_path)
                and folders.read_text(self.spark, tag_path) == tag
            ):
                return version
        return None

    @contextmanager
    def publishing(self, tag: str | None = None) -> Iterator[str]:
        """Yield the next version's directory and commit it if the block exits without an error."""
        version = max(self.committed(), default=-1) + 1
        yield self.folder(version)
        folders.write_text(self.spark, f"{self.folder(version)}/_TAG", tag or "")
        self._commit(version)

    def publish(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next version and read it back. It may be derived from the previous version."""
        with self.publishing() as version_path:
            return folders.save_table(df, version_path)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.spark.read.parquet(self.folder(self.latest()))


class BatchLog(NumberedFolders):
    """Append-only streaming output that stores each micro-batch exactly once."""

    label = "batch"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless an earlier attempt already committed it."""
        if not self._is_repeated(df, batch_id):
            df.write.mode("overwrite").parquet(self.folder(batch_id))
            self._commit(batch_id)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.committed() if batch_ids is None else batch_ids
        return self._scan(
            [self.folder(batch_id) for batch_id in batch_ids], self.schema
        )
