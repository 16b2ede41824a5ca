"""Merges parsed feed records into stored tables. Later records have a higher `line_id`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import dates
from basketloom.operators.ranking import latest_per_key
from basketloom.schemas import TRANSACTION_KEY


def get_latest_transactions(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping the latest record for each transaction."""
    return latest_per_key(feed, TRANSACTION_KEY, ["line_id"])


def merge_shoppers(shoppers: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert shoppers with the name and location from each customer's most recent transaction in the feed.

    `origin` is 'kept', 'updated' or 'inserted', and `moved` indicates whether a non-null zipcode changed.
    """
    attributes = ["customer_name", "customer_location"]
    updates = feed.select("customer_id", "date_time", "line_id", *attributes)
    latest = latest_per_key(updates, ["customer_id"], ["date_time", "line_id"])
    existing = shoppers.select("customer_id", F.struct(*attributes).alias("old"))
    incoming = latest.select("customer_id", F.struct(*attributes).alias("new"))
    return existing.join(incoming, "customer_id", "full").selectExpr(
        "customer_id",
        *(f"coalesce(new, old).{name} AS {name}" for name in attributes),
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS origin",
        "(old.customer_location.zipcode != new.customer_location.zipcode) IS TRUE AS moved",
    )


def merge_pairs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate both tables' pairs, setting `is_new` for those not in `existing`."""
    combined = existing.selectExpr("customer_id", "item_id", "false AS is_new").union(
        incoming.selectExpr("customer_id", "item_id", "true AS is_new")
    )
    return combined.groupBy("customer_id", "item_id").agg(
        F.expr("every(is_new) AS is_new")
    )


def sum_transaction_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum `transaction_count` by key, keeping only positive totals."""
    totals = counts.groupBy(*keys).agg(
        F.expr("sum(transaction_count) AS transaction_count")
    )
    return totals.filter("transaction_count > 0")


def _count_deltas(receipts: DataFrame, delta: int) -> DataFrame:
    month = dates.month_start("date_time").alias("month_start")
    count = F.lit(delta).alias("transaction_count")
    return receipts.select("store_id", month, count)


def count_by_store_month(receipts: DataFrame) -> DataFrame:
    """Count transactions per `store_id` and `month_start`. Missing stores and invalid timestamps group under null."""
    return sum_transaction_counts(_count_deltas(receipts, 1), "store_id", "month_start")


def update_store_month_counts(
    counts: DataFrame, replaced: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Incrementally update stored `count_by_store_month` totals without recounting unchanged transactions.

    `upserts` holds one new row per inserted or updated transaction, and `replaced` holds the
    receipts they supersede. Store-month rows whose count falls to 0 are dropped.
    """
    combined = counts.unionByName(_count_deltas(upserts, 1)).unionByName(
        _count_deltas(replaced, -1)
    )
    return sum_transaction_counts(combined, "store_id", "month_start")
