"""Replay a persisted table as a stream, for backfills and for testing streaming jobs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize, create_scratch_folder

DEFAULT_BATCHES = 3
# Split a batch across multiple files only if each would contain at least this many rows.
_MIN_ROWS_PER_FILE = 4_000


@dataclass(frozen=True)
class ReplayDirectory:
    """A directory of Parquet files and the number of files to read per micro-batch."""

    path: str
    files_per_batch: int


def write_replay_files(
    df: DataFrame, batches: int = DEFAULT_BATCHES
) -> ReplayDirectory:
    """Write all rows, without a shuffle, to files sized for approximately `batches` micro-batches."""
    spark = df.sparkSession
    rows_per_batch = max(1, math.ceil(df.count() / batches))
    target_files_per_batch = min(
        spark.sparkContext.defaultParallelism,
        max(1, rows_per_batch // _MIN_ROWS_PER_FILE),
    )
    path = create_scratch_folder(spark, "inbox")
    df.write.mode("overwrite").option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / target_files_per_batch)
    ).parquet(path)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return ReplayDirectory(path, max(1, math.ceil(num_files / batches)))


def replay_as_stream(df: DataFrame, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Replay all rows as a file stream of approximately `batches` micro-batches."""
    replay_dir = write_replay_files(df, batches)
    reader = df.sparkSession.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", replay_dir.files_per_batch).parquet(
        replay_dir.path
    )


def replay_in_order(
    df: DataFrame, order_col: Column, batches: int = DEFAULT_BATCHES
) -> Iterator[DataFrame]:
    """Replay rows by numeric `order_col`, nulls first, for jobs whose watermark would drop late data.

    Yields the same stream after each batch is appended. Callers should process all available data before advancing.
    """
    spark = df.sparkSession
    with_sort_key = materialize(df.withColumn("_order", order_col))
    path = create_scratch_folder(spark, "inbox")
    boundaries = set(
        with_sort_key.approxQuantile(
            "_order", [i / batches for i in range(1, batches)], 0.01
        )
    )
    batch_id_expr = sum(
        (
            (F.col("_order") > boundary).eqNullSafe(True).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    for batch_id in range(len(boundaries) + 1):
        with_sort_key.filter(batch_id_expr == batch_id).drop("_order").write.parquet(
            path, "append"
        )
        yield spark.readStream.schema(df.schema).parquet(path)
