"""Streaming output to Spark's built-in sinks, selected by format."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketloom.folders import create_scratch_folder

# By default, the console sink truncates output to 20 rows per batch and 20 characters per value.
_CONSOLE_OPTIONS = {"numRows": str(2**31 - 1), "truncate": "false"}


def create_stream_writer(stream: DataFrame, interval: str | None) -> DataStreamWriter:
    """Create a writer that triggers every `interval` or, if unset, processes the available input and stops."""
    return stream.writeStream.trigger(
        **({"processingTime": interval} if interval else {"availableNow": True})
    )


@dataclass(frozen=True)
class Sink:
    """A streaming sink of any `format`. The `target` is a directory for file formats or a view name for 'memory'.

    File sinks are exactly-once across restarts, provided Spark reads the output directory as a whole. The console
    sink reprints an interrupted batch. A memory view is session-scoped, so its query always starts from the
    beginning. The console and memory sinks collect all rows to the driver and are only suitable for debugging.
    """

    format: str
    target: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, spec: str) -> "Sink":
        """Parse a sink specification of the form `FORMAT` or `FORMAT:TARGET`."""
        sink_format, _, target = spec.partition(":")
        return cls(sink_format, target or None)

    def start(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start an append-mode query in the background, resuming from `checkpoint` if it exists."""
        writer = (
            create_stream_writer(stream, interval)
            .outputMode("append")
            .format(self.format)
        )
        if self.format == "console":
            writer = writer.options(**_CONSOLE_OPTIONS)
        elif self.format == "memory":
            writer = writer.queryName(self.target)
            checkpoint = create_scratch_folder(stream.sparkSession, "view")
        elif self.target:
            writer = writer.option("path", self.target)
        return writer.options(**self.options).start(checkpointLocation=checkpoint)

    @property
    def can_be_followed(self) -> bool:
        """Whether the sink is a Parquet directory, which can be read back losslessly."""
        return self.format == "parquet" and bool(self.target)

    def follow(self, stream: DataFrame) -> DataFrame:
        """Read the output that `stream` writes to this sink as a new stream, picking up each committed batch.

        Spark runs a stream's full plan once per query. Queries on the returned stream only read the output files.
        """
        if not self.can_be_followed:
            raise ValueError("only a folder of Parquet files can be followed")
        return stream.sparkSession.readStream.schema(stream.schema).parquet(self.target)
