"""Base class and shared utilities for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketloom.folders import temporary_tables
from basketloom.operators.arrays import coalesce_batches
from basketloom.sources.sinks import create_stream_writer


def drain(query: StreamingQuery) -> None:
    """Block until the query has committed all input that was available before this call."""
    # The first wait can return early if a poll listed the source just before the input arrived.
    for _ in range(2):
        query.processAllAvailable()


def register_cleanup(
    query: StreamingQuery, cleanup: Callable[[], None]
) -> StreamingQuery:
    """Run `cleanup` in a background thread when the query stops or fails, unless Spark has also shut down."""

    def await_and_clean_up() -> None:
        with suppress(Py4JError):
            with suppress(StreamingQueryException):
                query.awaitTermination()
            cleanup()

    threading.Thread(target=await_and_clean_up, daemon=True).start()
    return query


def stop_after_upstream(upstream: StreamingQuery, downstream: StreamingQuery) -> None:
    """Drain and stop `downstream` in the background once `upstream`, whose output it reads, has terminated."""

    def drain_and_stop() -> None:
        try:
            # A downstream failure is still raised to any caller awaiting that query.
            with suppress(StreamingQueryException):
                drain(downstream)
        finally:
            downstream.stop()

    register_cleanup(upstream, drain_and_stop)


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and output in one directory and resumes from it on restart.

    With a trigger `interval` such as '10 seconds', the job runs until stopped. Without one, it
    processes the input available at startup and then stops.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, *inputs) -> StreamingQuery:
        """Start the job in the background."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches committed so far. Safe to read while the job is running."""

    def catch_up(self, *inputs) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        query = self.start(*inputs)
        try:
            drain(query)
        finally:
            query.stop()
        return self.result()

    def _launch(
        self,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
        prepare: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Call `write_batch` on each micro-batch, then drop its temporary tables. Tables from `prepare` are kept."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if prepare:
                prepare()
            with temporary_tables(self.spark):
                write_batch(batch_df, batch_id)

        writer = (
            create_stream_writer(stream, self.interval)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


def deduplicate_within_partitions(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with duplicate keys within each partition.

    Stateful operators other than aggregations have no map-side combine, so all duplicates of a hot
    key would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            indexed = table.select(keys).append_column(
                "_row", [np.arange(table.num_rows)]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield from table.take(first_indices["_row_min"]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys` across all batches and restarts."""
    return deduplicate_within_partitions(stream, keys).dropDuplicates(list(keys))
