"""Queries that replay the transaction feed as a stream, and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.folders import create_scratch_folder
from basketloom.plans.shared_sql import (
    DAY_EXPR,
    ENTRIES_CTE,
    FEED_CTES,
    MONTH_START_EXPR,
)
from basketloom.schemas import TRANSACTION_KEY
from basketloom.sources.factors import explode_weights
from basketloom.sources.tables import Tables
from basketloom.streaming.ingest import NewPairs, TransactionIngest, UserVectorUpdates
from basketloom.streaming.sales import StoreLeaderboard, TrendingProducts


def stream_ingest_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the feed into a typed table and return the latest version of each transaction."""
    job = TransactionIngest(spark, create_scratch_folder(spark, "ingest"))
    receipts = job.catch_up(Tables(spark, sf_dir).as_stream("txn_lines"))
    return receipts.select(
        *TRANSACTION_KEY, "line_id", "date_time", "store_id", "store_name", "products"
    )


STREAM_INGEST_TRANSACTIONS_SQL = f"""
WITH {FEED_CTES} SELECT customer_id, transaction_id, line_id, date_time, store_id, store_name, products FROM last_versions
"""


def stream_store_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streamed transactions per store and month, and flag each month's busiest stores."""
    job = StoreLeaderboard(spark, create_scratch_folder(spark, "leaderboard"))
    return job.catch_up(Tables(spark, sf_dir).as_stream("txn_lines"))


STREAM_STORE_LEADERBOARD_SQL = f"""
WITH {FEED_CTES}
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY transaction_count DESC) = 1 AS is_best
FROM (SELECT {MONTH_START_EXPR} AS month_start, store_id, min(store_name) AS store_name, count(*) AS transaction_count
      FROM feed GROUP BY ALL)
"""


def stream_new_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed's customer-product pairs that are not in the archive, emitting each pair once."""
    tables = Tables(spark, sf_dir)
    job = NewPairs(spark, create_scratch_folder(spark, "new-pairs"))
    return job.catch_up(tables.as_stream("txn_lines"), tables["receipts"])


STREAM_NEW_PAIRS_SQL = f"""
WITH {FEED_CTES}, {ENTRIES_CTE} SELECT customer_id, product FROM feed_entries EXCEPT SELECT customer_id, product FROM entries
"""


def stream_trending_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten best-selling products in each 7-day sliding window."""
    job = TrendingProducts(spark, create_scratch_folder(spark, "trending"))
    return job.catch_up(Tables(spark, sf_dir).as_stream("txn_lines"))


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {FEED_CTES},
sold AS (
    SELECT {DAY_EXPR} - age::INT AS window_start, product, count(*) AS units
    FROM feed_entries, range(7) t(age) GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product)::INT AS rank,
       product, units
FROM sold QUALIFY rank <= 10
"""


def stream_user_vector_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update user vectors from streamed purchases, using the saved item vectors."""
    tables = Tables(spark, sf_dir)
    job = UserVectorUpdates(spark, create_scratch_folder(spark, "vectors"))
    user_vectors = job.catch_up(
        tables.as_stream("txn_lines"), tables["catalogue"], tables.item_vectors()
    )
    return explode_weights(user_vectors).selectExpr(
        "id AS user_id", "dim", "weight", "partners AS item_count"
    )
