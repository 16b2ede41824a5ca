"""Queries that merge the feed into persisted tables and return the updated contents."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.folders import create_scratch_folder
from basketloom.jobs import upkeep
from basketloom.operators import matrix
from basketloom.plans.shared_sql import (
    FEED_CTES,
    ITEM_IDS_CTE,
    MONTH_START_EXPR,
    PAIRS_CTE,
    VALID_TIME_PREDICATE,
    timestamp_sql,
)
from basketloom.schemas import TRANSACTION_KEY
from basketloom.sources.tables import Tables


def upsert_receipts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the archive, inserting new transactions and replacing resent or corrected ones."""
    tables = Tables(spark, sf_dir)
    archive = upkeep.ReceiptArchive(spark, create_scratch_folder(spark, "receipts"))
    archive.load(tables["receipts"])
    return archive.merge(tables.feed_lines()).select(
        *TRANSACTION_KEY, "store_id", "date_time", "products", "origin"
    )


_MERGED_RECEIPTS_CTE = """merged AS (
    SELECT customer_id, transaction_id, store_id, date_time, products, 'kept' AS origin
    FROM receipts ANTI JOIN last_versions USING (customer_id, transaction_id)
    UNION ALL
    SELECT customer_id, transaction_id, store_id, date_time, products, 'updated'
    FROM last_versions SEMI JOIN receipts USING (customer_id, transaction_id)
    UNION ALL
    SELECT customer_id, transaction_id, store_id, date_time, products, 'inserted'
    FROM last_versions ANTI JOIN receipts USING (customer_id, transaction_id))"""

UPSERT_RECEIPTS_SQL = f"WITH {FEED_CTES}, {_MERGED_RECEIPTS_CTE} SELECT * FROM merged"


def upsert_shoppers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the name and location from each customer's latest transaction into the customer table."""
    tables = Tables(spark, sf_dir)
    merged = upkeep.upsert_shoppers(
        tables["shoppers"],
        tables.feed_lines(),
        create_scratch_folder(spark, "shoppers"),
    )
    return merged.selectExpr(
        "customer_id",
        "get(customer_name, 0) AS first_name",
        "get(customer_name, 1) AS last_name",
        "customer_location.zipcode",
        "customer_location.city",
        "customer_location.state",
        "origin",
        "moved",
    )


UPSERT_SHOPPERS_SQL = f"""
WITH {FEED_CTES},
seen AS (
    SELECT customer_id, field['$.customer.name[0]'] AS first_name, field['$.customer.name[1]'] AS last_name,
           field['$.customer.location.zipcode'] AS zipcode, field['$.customer.location.city'] AS city,
           field['$.customer.location.state'] AS state
    FROM feed QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date_time DESC, line_id DESC) = 1)
SELECT seen.*, if(s.customer_id IS NULL, 'inserted', 'updated') AS origin,
       coalesce(s.customer_location.zipcode != seen.zipcode, false) AS moved
FROM seen LEFT JOIN shoppers s ON seen.customer_id = s.customer_id
UNION ALL
SELECT customer_id, customer_name[1], customer_name[2],
       customer_location.zipcode, customer_location.city, customer_location.state, 'kept', false
FROM shoppers ANTI JOIN seen USING (customer_id)
"""


def extend_product_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend the catalogue dictionary with ids for the feed's new products, preserving existing ids."""
    tables = Tables(spark, sf_dir)
    folder = create_scratch_folder(spark, "dictionary")
    existing_dictionary = matrix.build_catalogue_dictionary(
        tables["catalogue"]
    ).withColumnRenamed("item_id", "product_id")
    return upkeep.extend_dictionary(
        existing_dictionary, tables["catalogue"], tables.feed_lines(), folder
    )


def merge_new_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed's purchases into the training pairs, so retraining does not require a full-history ETL."""
    tables = Tables(spark, sf_dir)
    folder = create_scratch_folder(spark, "pairs")
    return upkeep.upsert_pairs(
        tables["pair_lines"], tables["catalogue"], tables.feed_lines(), folder
    )


MERGE_NEW_PAIRS_SQL = f"""
WITH {FEED_CTES}, {ITEM_IDS_CTE}, {PAIRS_CTE}
SELECT customer_id, item_id, false AS is_new FROM pairs
UNION ALL
SELECT DISTINCT customer_id, item_id, true
FROM feed_entries JOIN item_ids USING (product) ANTI JOIN pairs USING (customer_id, item_id)
"""


def refresh_store_month_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the persisted transaction counts per store and month, before and after applying the feed."""
    tables = Tables(spark, sf_dir)
    counts = upkeep.StoreMonthCounts(spark, create_scratch_folder(spark, "counts"))
    old_counts = counts.rebuild(tables["receipts"]).withColumnRenamed(
        "transaction_count", "old_count"
    )
    new_counts = counts.apply(tables.feed_lines()).withColumnRenamed(
        "transaction_count", "new_count"
    )
    return old_counts.join(new_counts, ["store_id", "month_start"], "full").fillna(
        0, ["old_count", "new_count"]
    )


REFRESH_STORE_MONTH_COUNTS_SQL = f"""
WITH {FEED_CTES}, {_MERGED_RECEIPTS_CTE}
SELECT store_id, {MONTH_START_EXPR} AS month_start,
       count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM (SELECT store_id, date_time, true AS is_old FROM receipts UNION ALL SELECT store_id, date_time, false FROM merged)
WHERE store_id IS NOT NULL AND {VALID_TIME_PREDICATE} GROUP BY ALL
"""


def refresh_store_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transaction counts per store after an incremental update from the feed."""
    tables = Tables(spark, sf_dir)
    counts = upkeep.StoreMonthCounts(spark, create_scratch_folder(spark, "counts"))
    counts.rebuild(tables["receipts"])
    counts.apply(tables.feed_lines())
    return counts.per_store()


REFRESH_STORE_COUNTS_SQL = f"""
WITH {FEED_CTES}, {_MERGED_RECEIPTS_CTE} SELECT store_id, count(*) AS transaction_count FROM merged WHERE store_id IS NOT NULL GROUP BY 1
"""


def refresh_monthly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transaction counts by month of year after an incremental update from the feed."""
    tables = Tables(spark, sf_dir)
    counts = upkeep.StoreMonthCounts(spark, create_scratch_folder(spark, "counts"))
    counts.rebuild(tables["receipts"])
    counts.apply(tables.feed_lines())
    return counts.per_month()


REFRESH_MONTHLY_COUNTS_SQL = f"""
WITH {FEED_CTES}, {_MERGED_RECEIPTS_CTE}
SELECT (month({timestamp_sql()}) - 1)::INT AS month, count(*) AS transaction_count FROM merged WHERE {VALID_TIME_PREDICATE} GROUP BY 1
"""
