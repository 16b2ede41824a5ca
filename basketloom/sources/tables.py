"""Readers for the retail chain's Parquet tables, each stored as `NAME.parquet` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from basketloom import schemas
from basketloom.folders import create_scratch_folder
from basketloom.model import FactorModel
from basketloom.operators.sizing import spread
from basketloom.sources.factors import parse_latest_factors
from basketloom.sources.lines import filter_valid_rows, write_lines
from basketloom.sources.pairs import parse_pairs
from basketloom.sources.replay import replay_as_stream
from basketloom.sources.requests import parse_requests

_LINES_SCHEMA = "line_id bigint, line string"
_RELEASE_LINES_SCHEMA = "line_id bigint, model_version bigint, line string"

TABLE_SCHEMAS = {
    "txn_lines": _LINES_SCHEMA,
    "receipts": schemas.RECEIPT_SCHEMA,
    "shoppers": f"customer_id bigint, customer_name array<string>, customer_location {schemas.LOCATION_SCHEMA}",
    "stores": f"store_id bigint, store_name string, store_location {schemas.LOCATION_SCHEMA}",
    "catalogue": "item_id bigint, attributes map<string, string>",
    "txn_headers": "customer_id bigint, transaction_id bigint, store_id bigint, date_time double",
    "basket_entries": "customer_id bigint, transaction_id bigint, pos int, attributes map<string, string>",
    "pair_lines": _LINES_SCHEMA,
    "user_factor_lines": _LINES_SCHEMA,
    "item_factor_lines": _LINES_SCHEMA,
    "model_releases": "model_version bigint, published_at timestamp_ntz",
    "release_user_lines": _RELEASE_LINES_SCHEMA,
    "release_item_lines": _RELEASE_LINES_SCHEMA,
    "request_lines": schemas.REQUEST_LINE_SCHEMA,
    "candidate_lists": (
        "request_id bigint, shard int, emitted_at timestamp_ntz, item_ids array<bigint>, scores array<double>"
    ),
}


class Tables:
    """Provides raw tables by name, as in `tables["receipts"]`, and parsed views shared across queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def feed_lines(self) -> DataFrame:
        """Return the raw feed with enough partitions to parse it on all cores."""
        return spread(self["txn_lines"])

    def pairs(self) -> DataFrame:
        """Return the distinct (customer_id, item_id) pairs from the valid pair lines."""
        return (
            filter_valid_rows(parse_pairs(self["pair_lines"]))
            .select("customer_id", "item_id")
            .distinct()
        )

    def user_vectors(self) -> DataFrame:
        """Return the saved model's user factors as (id, features)."""
        return parse_latest_factors(self["user_factor_lines"])

    def item_vectors(self) -> DataFrame:
        """Return the saved model's item factors as (id, features)."""
        return parse_latest_factors(self["item_factor_lines"])

    def model(self) -> FactorModel:
        """Load the saved model."""
        return FactorModel(self.user_vectors(), self.item_vectors())

    def requests(self) -> DataFrame:
        """Return the valid requests as (request_id, sent_at, user_id)."""
        return filter_valid_rows(parse_requests(self["request_lines"]))

    def as_stream(self, name: str) -> DataFrame:
        """Replay a table as a stream of several micro-batches."""
        return replay_as_stream(self[name])

    def as_text_folder(self, name: str) -> str:
        """Export a table of lines to temporary text files and return the path, for jobs that read a directory."""
        path = create_scratch_folder(self._spark, name)
        write_lines(self[name], path)
        return path
