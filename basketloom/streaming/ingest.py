"""Streaming ETL and fold-in jobs over the transaction feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketloom import schemas
from basketloom.folders import materialize
from basketloom.model import ModelSettings
from basketloom.operators import least_squares, matrix
from basketloom.operators.transactions import purchases
from basketloom.sources.feed import (
    parse_feed,
    parse_transactions,
    clear_valid_line_text,
)
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.lines import filter_valid_rows, rejected
from basketloom.sources.versions import BatchLog
from basketloom.streaming.base import StreamJob, deduplicate_stream

_PAIR_SCHEMA = "customer_id bigint, product string"


class TransactionIngest(StreamJob):
    """Upserts receipts, keeping the valid record with the highest `line_id` for each transaction."""

    @property
    def table(self) -> KeyedTable:
        """The output table of receipts."""
        schema = f"line_id bigint, {schemas.RECEIPT_SCHEMA}"
        return KeyedTable(
            self.spark,
            f"{self.folder}/receipts",
            schema,
            schemas.TRANSACTION_KEY,
            version="line_id",
        )

    @property
    def quarantine(self) -> BatchLog:
        """The malformed lines, each stored once with its reason."""
        return BatchLog(
            self.spark,
            f"{self.folder}/quarantine",
            "line_id bigint, reason string, line string",
        )

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Ingest a stream of (line_id, line). The job keeps no state outside its output table."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed = materialize(batch_df)
            self.table.upsert(filter_valid_rows(parsed), batch_id)
            self.quarantine.append(rejected(parsed), batch_id)

        return self._launch(
            clear_valid_line_text(parse_feed(lines)), "append", write_batch
        )

    def result(self) -> DataFrame:
        return self.table.read()


class NewPairs(StreamJob):
    """Appends each (customer_id, product) pair from the feed exactly once, unless it is already in the archive."""

    @property
    def _pairs(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/pairs", _PAIR_SCHEMA)

    def start(self, lines: DataFrame, receipts: DataFrame) -> StreamingQuery:
        """Detect pairs in the feed that do not appear in the static `receipts`.

        The receipts are read only on the first start. Their pairs seed the deduplication state in the
        first batch, and later batches rely on that state alone.
        """
        pair_key = ["customer_id", "product"]
        archive = BatchLog(self.spark, f"{self.folder}/archived", _PAIR_SCHEMA)
        if not archive.is_committed(0):
            archive.append(
                purchases(receipts, "customer_id").select(pair_key).dropna().distinct(),
                0,
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_pairs = batch_df.filter("NOT archived").select(pair_key)
            if batch_id == 0:
                # In the first batch, deduplication may have kept a feed pair instead of its archived duplicate.
                new_pairs = materialize(new_pairs).join(
                    archive.read(), pair_key, "left_anti"
                )
            self._pairs.append(new_pairs, batch_id)

        seed_pairs = (
            self.spark.readStream.schema(_PAIR_SCHEMA)
            .parquet(archive.folder(0))
            .selectExpr(*pair_key, "true AS archived")
        )
        feed_pairs = purchases(
            parse_transactions(lines, brief=True), "customer_id"
        ).selectExpr(*pair_key, "false AS archived")
        return self._launch(
            deduplicate_stream(feed_pairs.union(seed_pairs), pair_key),
            "append",
            write_batch,
        )

    def result(self) -> DataFrame:
        return self._pairs.read()


class UserVectorUpdates(StreamJob):
    """Maintains (id, features, partners) for each customer by solving least squares against fixed item vectors.

    The state is each customer's set of item IDs, bounded by the catalogue size. Each batch recomputes
    and upserts vectors only for the customers it contains.
    """

    @property
    def table(self) -> KeyedTable:
        """The output table of user vectors."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/vectors",
            f"{schemas.FACTORS_SCHEMA}, partners bigint",
            ["id"],
        )

    def start(
        self,
        lines: DataFrame,
        catalogue: DataFrame,
        item_vectors: DataFrame,
        settings: ModelSettings = ModelSettings(),
    ) -> StreamingQuery:
        """Update user vectors from the feed. Each catalogue item with a vector counts once per customer."""
        item_vectors = materialize(item_vectors)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            pairs = materialize(
                batch_df.selectExpr("customer_id", "explode(item_ids) AS item_id")
            )
            self.table.upsert(
                least_squares.solve_side(pairs, "customer_id", item_vectors, settings),
                batch_id,
            )

        line_items = purchases(parse_transactions(lines, brief=True), "customer_id")
        purchased_items = line_items.join(
            materialize(matrix.build_catalogue_dictionary(catalogue)), "product"
        )
        items_by_customer = purchased_items.groupBy("customer_id").agg(
            F.expr("collect_set(item_id) AS item_ids")
        )
        return self._launch(items_by_customer, "update", write_batch)

    def result(self) -> DataFrame:
        return self.table.read()
