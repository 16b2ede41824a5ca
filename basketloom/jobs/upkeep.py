"""Jobs that incrementally update stored tables from the feed.

Each publishes a new version or a batch of changes under its output path. A job can therefore read the current
table as its input, an interrupted run leaves that table readable, and reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.folders import materialize, save_table, temporary_tables
from basketloom.operators import matrix, merges
from basketloom.operators.transactions import purchases
from basketloom.schemas import RECEIPT_SCHEMA, TRANSACTION_KEY
from basketloom.sources.feed import load_feed
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.lines import quarantine
from basketloom.sources.pairs import parse_pairs, write_pairs
from basketloom.sources.versions import VersionedOutput


def _load_valid_feed(lines: DataFrame, output_path: str, brief: bool) -> DataFrame:
    return load_feed(lines, f"{output_path}/quarantine/feed", brief)


class ReceiptArchive:
    """A receipt table into which the feed's new, resent and corrected transactions are upserted.

    `origin` is 'kept' for initially loaded rows, 'updated' for rows that replaced them, and 'inserted' for new keys.
    `table` supports lookups by transaction key, and should be compacted once many changes have accumulated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self.table = KeyedTable(
            spark, path, f"{RECEIPT_SCHEMA}, origin string", TRANSACTION_KEY
        )

    def load(self, receipts: DataFrame) -> None:
        """Overwrite the archive with the given receipts."""
        self.table.load(receipts.withColumn("origin", F.lit("kept")))

    def merge(self, feed_lines: DataFrame) -> DataFrame:
        """Upsert a feed and return the archive. Reads only pages near the feed's keys and writes only its rows."""
        feed = _load_valid_feed(feed_lines, self._path, brief=False)
        matched_keys = (
            self.table.rows_for(feed)
            .filter("origin != 'inserted'")
            .select(*TRANSACTION_KEY)
            .distinct()
        )
        changes = merges.get_latest_transactions(feed).join(
            matched_keys.withColumn("origin", F.lit("updated")),
            matched_keys.columns,
            "left",
        )
        self.table.upsert(
            changes.drop("line_id").fillna("inserted", "origin"),
            self.table.next_batch(),
        )
        return self.table.read()


def upsert_shoppers(
    shoppers: DataFrame, feed_lines: DataFrame, output_path: str
) -> DataFrame:
    """Publish the customer table with the latest names and locations from the feed."""
    merged = merges.merge_shoppers(
        shoppers, _load_valid_feed(feed_lines, output_path, brief=False)
    )
    return VersionedOutput(shoppers.sparkSession, output_path).publish(merged)


def extend_dictionary(
    dictionary: DataFrame, catalogue: DataFrame, feed_lines: DataFrame, output_path: str
) -> DataFrame:
    """Assign ids to the feed's new products and publish the extended dictionary.

    New ids start above the maximum id in both the dictionary and the catalogue, because a model may use
    catalogue ids that have no descriptor.
    """
    existing_ids = dictionary.select("product_id").union(catalogue.select("item_id"))
    next_id = existing_ids.selectExpr("coalesce(max(product_id) + 1, 0)").first()[0]
    extended = matrix.extend_dictionary(
        dictionary, _load_valid_feed(feed_lines, output_path, brief=True), next_id
    )
    return VersionedOutput(dictionary.sparkSession, output_path).publish(extended)


def upsert_pairs(
    pair_lines: DataFrame, catalogue: DataFrame, feed_lines: DataFrame, output_path: str
) -> DataFrame:
    """Publish the pairs CSV with the feed's purchases added, and return the pairs with an `is_new` flag.

    Malformed lines and products missing from the catalogue are written under `quarantine`.
    """
    feed = _load_valid_feed(feed_lines, output_path, brief=True)
    item_ids = matrix.build_catalogue_dictionary(catalogue)
    units_by_product = (
        purchases(feed).groupBy("product").agg(F.expr("count(*) AS units"))
    )
    save_table(
        units_by_product.join(item_ids, "product", "left_anti"),
        f"{output_path}/quarantine/products",
    )

    existing_pairs = quarantine(
        parse_pairs(pair_lines), f"{output_path}/quarantine/pairs"
    )
    merged = materialize(
        merges.merge_pairs(existing_pairs, matrix.build_interactions(feed, item_ids))
    )
    with VersionedOutput(
        pair_lines.sparkSession, output_path
    ).publishing() as version_path:
        write_pairs(merged, version_path)
    return merged


class StoreMonthCounts:
    """Transaction counts per store and calendar month, updated incrementally from the feed.

    An index records the store and time under which each transaction is counted, so a correction can retract the old
    count by reading only the pages near its key. New counts become visible only after the index commits their feed.
    """

    _PLACEMENT = [*TRANSACTION_KEY, "store_id", "date_time"]

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._builds = VersionedOutput(spark, path)

    def rebuild(self, receipts: DataFrame) -> DataFrame:
        """Recompute the counts from the full archive and publish them."""
        with self._builds.publishing() as version_path:
            save_table(
                merges.count_by_store_month(receipts), f"{version_path}/counts=0"
            )
            self._index(version_path).load(receipts.select(self._PLACEMENT))
        return self.read()

    def apply(self, feed_lines: DataFrame) -> DataFrame:
        """Apply a feed and publish the updated counts."""
        index = self._index(self._folder())
        with temporary_tables(self._spark):
            feed = _load_valid_feed(feed_lines, self._builds.path, brief=True).select(
                "line_id", *self._PLACEMENT
            )
            changes = materialize(merges.get_latest_transactions(feed).drop("line_id"))
            batch_id = index.next_batch()
            updated_counts = merges.update_store_month_counts(
                self._counts(), index.rows_for(changes), changes
            )
            save_table(updated_counts, f"{self._folder()}/counts={batch_id + 1}")
            index.upsert(changes, batch_id)
        return self.read()

    def compact(self) -> None:
        """Compact the applied feeds into the sorted index. Until then, each new feed must scan their keys."""
        self._index(self._folder()).compact()

    def read(self) -> DataFrame:
        """Return the current (store_id, month_start, transaction_count) for transactions with a store and valid time."""
        return self._counts().dropna()

    def per_store(self) -> DataFrame:
        """Return the current (store_id, transaction_count), including transactions without a valid time."""
        return merges.sum_transaction_counts(
            self._counts().dropna(subset="store_id"), "store_id"
        )

    def per_month(self) -> DataFrame:
        """Return the current (month, transaction_count), regardless of store or year. January is month 0."""
        dated_counts = self._counts().dropna(subset="month_start")
        return merges.sum_transaction_counts(
            dated_counts.withColumn("month", F.month("month_start") - 1), "month"
        )

    def _folder(self) -> str:
        return self._builds.folder(self._builds.latest())

    def _index(self, version_path: str) -> KeyedTable:
        schema = "customer_id bigint, transaction_id bigint, store_id bigint, date_time double"
        return KeyedTable(self._spark, f"{version_path}/index", schema, TRANSACTION_KEY)

    def _counts(self) -> DataFrame:
        reader = self._spark.read.schema(
            "store_id bigint, month_start date, transaction_count bigint"
        )
        return reader.parquet(
            f"{self._folder()}/counts={self._index(self._folder()).next_batch()}"
        )
