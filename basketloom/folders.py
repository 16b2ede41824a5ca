"""Hadoop filesystem utilities and scratch space management on shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    path = f"{_get_checkpoint_dir(spark)}/basketloom-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by `create_scratch_folder` in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet in overwrite mode and read it back."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back to avoid recomputation.

    Unlike a cache, the copy survives executor loss and gives the planner accurate size statistics.
    """
    folder = create_scratch_folder(frame.sparkSession, "table")
    _temporary_folders.get([]).append(folder)
    return save_table(frame, folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block. Required for long-running jobs."""
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            _delete_scratch_folder(spark, folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `build_fn`, then delete its intermediate tables."""
    folder = create_scratch_folder(spark, "table")
    _temporary_folders.get([]).append(folder)
    with temporary_tables(spark):
        return save_table(build_fn(), folder)


class RollingCheckpoint:
    """Truncates lineage between iterations, keeping only the latest checkpoint in scratch space."""

    def __init__(self):
        self._folder: str | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Write a new checkpoint and delete the previous one, invalidating any DataFrames derived from it."""
        folder = create_scratch_folder(frame.sparkSession, "loop")
        checkpoint_df = save_table(frame, folder)
        if self._folder:
            _delete_scratch_folder(frame.sparkSession, self._folder)
        self._folder = folder
        return checkpoint_df
