"""Store sales queries over the receipt archive."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators import stores
from basketloom.plans.shared_sql import (
    DAY_EXPR,
    ENTRIES_CTE,
    MONTH_START_EXPR,
    VALID_TIME_PREDICATE,
    attribute_sql,
    price_cents_sql,
)
from basketloom.sources.tables import Tables


def store_transaction_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transactions per store."""
    return stores.transaction_counts(Tables(spark, sf_dir)["receipts"])


STORE_TRANSACTION_COUNTS_SQL = """
SELECT store_id, min(store_name) AS store_name, count(*) AS transaction_count
FROM receipts WHERE store_id IS NOT NULL GROUP BY store_id
"""


def max_store_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the maximum transaction count across stores."""
    return stores.max_transaction_count(
        stores.transaction_counts(Tables(spark, sf_dir)["receipts"])
    )


MAX_STORE_COUNT_SQL = f"SELECT max(transaction_count) AS transaction_count FROM ({STORE_TRANSACTION_COUNTS_SQL})"


def best_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the store with the most transactions, including ties."""
    return stores.best_stores(Tables(spark, sf_dir)["receipts"])


BEST_STORES_SQL = f"""
SELECT * FROM ({STORE_TRANSACTION_COUNTS_SQL}) QUALIFY transaction_count = max(transaction_count) OVER ()
"""


def monthly_transaction_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transactions by month of year (0 = January), aggregated across years."""
    return stores.monthly_counts(Tables(spark, sf_dir)["receipts"])


MONTHLY_TRANSACTION_COUNTS_SQL = f"""
SELECT (month({DAY_EXPR}) - 1)::INT AS month, count(*) AS transaction_count FROM receipts WHERE {VALID_TIME_PREDICATE} GROUP BY 1
"""


def best_stores_by_state_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stores with the most transactions per state and calendar month."""
    tables = Tables(spark, sf_dir)
    return stores.top_stores_by_state_month(tables["receipts"], tables["stores"])


BEST_STORES_BY_STATE_MONTH_SQL = f"""
WITH counts AS (
    SELECT s.store_location.state AS state, {MONTH_START_EXPR} AS month_start, store_id, s.store_name,
           count(*) AS transaction_count
    FROM receipts JOIN stores s USING (store_id) WHERE {VALID_TIME_PREDICATE} AND s.store_location.state IS NOT NULL GROUP BY ALL)
SELECT *, transaction_count / sum(transaction_count) OVER (PARTITION BY state, month_start) AS share
FROM counts QUALIFY transaction_count = max(transaction_count) OVER (PARTITION BY state, month_start)
"""


def store_daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gap-filled daily transaction counts per store, with a 7-day moving average and a running total."""
    return stores.daily_trend(Tables(spark, sf_dir)["receipts"])


STORE_DAILY_TREND_SQL = f"""
WITH counts AS (
    SELECT store_id, {DAY_EXPR} AS day, count(*) AS n FROM receipts WHERE store_id IS NOT NULL AND {VALID_TIME_PREDICATE} GROUP BY ALL),
calendar AS (
    SELECT store_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM counts GROUP BY store_id)
SELECT store_id, day, coalesce(n, 0) AS transactions,
       avg(coalesce(n, 0)) OVER (PARTITION BY store_id ORDER BY day ROWS 6 PRECEDING) AS mean_7d,
       sum(n) OVER (PARTITION BY store_id ORDER BY day)::BIGINT AS running_total
FROM calendar LEFT JOIN counts USING (store_id, day)
"""


def revenue_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate units and revenue by store, month and product category, with subtotals."""
    return stores.revenue_rollup(Tables(spark, sf_dir)["receipts"])


REVENUE_ROLLUP_SQL = f"""
WITH {ENTRIES_CTE},
priced AS (
    SELECT store_id, {MONTH_START_EXPR} AS month_start,
           coalesce({attribute_sql("product", "category")}, '(none)') AS category, {price_cents_sql("product")} AS cents
    FROM entries WHERE store_id IS NOT NULL AND {VALID_TIME_PREDICATE})
SELECT CASE WHEN store_id IS NULL THEN 'total' WHEN month_start IS NULL THEN 'store'
            WHEN category IS NULL THEN 'month' ELSE 'category' END AS level,
       store_id, month_start, category, count(*) AS units, count(*) - count(cents) AS unpriced_units,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM priced GROUP BY ROLLUP (store_id, month_start, category) HAVING count(*) > 0
"""


def top_products_per_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 products per store by units sold."""
    return stores.top_products(Tables(spark, sf_dir)["receipts"])


TOP_PRODUCTS_PER_STORE_SQL = f"""
WITH {ENTRIES_CTE}
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, product)::INT AS rank,
       product, count(*) AS units, count(DISTINCT customer_id) AS buyers
FROM entries WHERE store_id IS NOT NULL GROUP BY store_id, product QUALIFY rank <= 10
"""
