"""Recommendation requests: one user id per line."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom import schemas
from basketloom.sources.lines import INTEGER_PATTERN, block_filter_pushdown


def parse_requests(lines: DataFrame) -> DataFrame:
    """Add `user_id` and `reason` columns. The entire line must be an integer; whitespace is not trimmed."""
    user_id = F.expr(
        rf"IF(line RLIKE r'\A{INTEGER_PATTERN}\z', try_cast(line AS bigint), NULL)"
    )
    parsed = block_filter_pushdown(lines.withColumn("user_id", user_id), "user_id")
    return parsed.selectExpr("*", "IF(user_id IS NULL, 'not_an_id', NULL) AS reason")


@dataclass(frozen=True)
class RequestSource:
    """A streaming source of request lines: `socket://host:port`, or a folder monitored for new files.

    Files contain plain text or, for any other `file_format`, rows of (request_id, sent_at, line).
    Sockets are not replayable, so only a file source lets a restarted job recover missed requests.
    """

    location: str
    file_format: str = "text"
    files_per_batch: int | None = None

    @property
    def is_socket(self) -> bool:
        """Whether the location is a socket rather than a folder."""
        return self.location.startswith("socket://")

    def open(self, spark: SparkSession) -> DataFrame:
        """Return the requests as a streaming DataFrame. Socket and text sources have only a `line` column."""
        if self.is_socket:
            address = urlsplit(self.location)
            return spark.readStream.load(
                format="socket", host=address.hostname, port=address.port
            ).toDF("line")
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.file_format == "text":
            return reader.text(self.location).toDF("line")
        return reader.load(
            self.location, format=self.file_format, schema=schemas.REQUEST_LINE_SCHEMA
        )
