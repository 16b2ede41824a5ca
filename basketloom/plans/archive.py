"""Queries that transform and validate the receipts archive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.folders import create_scratch_folder
from basketloom.functions import dates
from basketloom.operators import quality, transactions
from basketloom.plans.shared_sql import (
    ITEM_IDS_CTE,
    VALID_TIME_PREDICATE,
    timestamp_sql,
)
from basketloom.schemas import TRANSACTION_KEY
from basketloom.sources.monthly import MonthlyArchive
from basketloom.sources.tables import Tables

# The archive time range to replay, and the timestamp that its start is shifted to.
REPLAY_FROM = datetime(2023, 4, 1, tzinfo=timezone.utc)
REPLAY_DAYS = 100
REPLAY_AT = datetime(2026, 1, 1, 6, tzinfo=timezone.utc)


def flatten_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each receipt's nested fields and add its timestamp and month."""
    return transactions.flatten(Tables(spark, sf_dir)["receipts"])


FLATTEN_TRANSACTIONS_SQL = f"""
SELECT (month({timestamp_sql()}) - 1)::INT AS month, {timestamp_sql()} AS occurred_at,
       customer_id, customer_name[1] AS first_name, customer_name[2] AS last_name,
       transaction_id, store_id, store_name, store_location.city AS store_city, products
FROM receipts
"""


def trim_and_shift_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 100 days of the archive and shift them to a new start time for replay."""
    start_day = dates.datetime_to_days(REPLAY_FROM)
    receipts_in_range = transactions.filter_time_range(
        Tables(spark, sf_dir)["receipts"], start_day, start_day + REPLAY_DAYS
    )
    shifted_receipts = transactions.shift_times(
        receipts_in_range, dates.datetime_to_days(REPLAY_AT) - start_day
    )
    occurred_at = dates.days_to_timestamp("date_time").alias("occurred_at")
    return shifted_receipts.select(
        *TRANSACTION_KEY, "store_id", "date_time", occurred_at, "products"
    )


TRIM_AND_SHIFT_TIMES_SQL = f"""
SELECT customer_id, transaction_id, store_id, moved AS date_time, {timestamp_sql("moved")} AS occurred_at, products
FROM (SELECT *, date_time + 1006.25 AS moved FROM receipts WHERE date_time > 19448 AND date_time < 19548)
"""


def explode_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per non-null basket entry, with its position in the basket."""
    return transactions.purchases(Tables(spark, sf_dir)["receipts"], *TRANSACTION_KEY)


EXPLODE_PURCHASES_SQL = """
SELECT * FROM (
    SELECT customer_id, transaction_id, (generate_subscripts(products, 1) - 1)::INT AS pos, unnest(products) AS product
    FROM receipts)
WHERE product IS NOT NULL
"""


def archive_receipts_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive partitioned by month, reload the latest month, and return counts per partition."""
    receipts = Tables(spark, sf_dir)["receipts"]
    archive = MonthlyArchive(spark, create_scratch_folder(spark, "monthly"))
    archive.write(receipts)
    if months := archive.dated_months():
        archive.reload(receipts, months[-1])
    return (
        archive.read()
        .groupBy("month")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("coalesce(sum(array_size(products)), 0) AS entries"),
            F.expr("count(DISTINCT customer_id) AS customers"),
        )
    )


ARCHIVE_RECEIPTS_BY_MONTH_SQL = f"""
SELECT coalesce(strftime({timestamp_sql()}, '%Y-%m'), 'unknown') AS month, count(*) AS transactions,
       coalesce(sum(len(products)), 0)::BIGINT AS entries, count(DISTINCT customer_id) AS customers
FROM receipts GROUP BY 1
"""


def receipt_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate transaction keys and flag those with conflicting versions."""
    return quality.find_duplicate_keys(Tables(spark, sf_dir)["receipts"])


RECEIPT_KEY_CONFLICTS_SQL = """
SELECT customer_id, transaction_id, count(*) AS copies,
       count(DISTINCT (store_id, date_time, products)) AS versions, versions > 1 AS conflicting
FROM receipts WHERE customer_id IS NOT NULL GROUP BY customer_id, transaction_id HAVING copies > 1
"""


def receipt_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count receipts that lack a required field or are inconsistent with the customer, store and product tables."""
    tables = Tables(spark, sf_dir)
    return quality.report(
        tables["receipts"], tables["shoppers"], tables["stores"], tables["catalogue"]
    )


RECEIPT_QUALITY_REPORT_SQL = f"""
WITH {ITEM_IDS_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM receipts),
failures AS (
    SELECT count(*) AS total,
           count(*) FILTER (r.customer_id IS NULL) AS null_customer,
           count(*) FILTER (r.store_id IS NULL) AS null_store,
           count(*) FILTER (r.customer_id IS NOT NULL AND c.customer_id IS NULL) AS unknown_customer,
           count(*) FILTER (r.store_id IS NOT NULL AND s.store_id IS NULL) AS unknown_store,
           count(*) FILTER ({VALID_TIME_PREDICATE} IS NOT TRUE) AS unusable_time,
           count(*) FILTER (products IS NULL) AS null_basket,
           count(*) FILTER (len(products) = 0) AS empty_basket,
           count(*) FILTER (len(products) > list_count(products)) AS null_entry,
           count(*) FILTER (n IN (
               SELECT n FROM (SELECT n, unnest(products) AS product FROM numbered)
               ANTI JOIN item_ids USING (product) WHERE product IS NOT NULL)) AS unknown_product,
           count(*) FILTER (r.store_name != s.store_name) AS store_name_differs
    FROM numbered r LEFT JOIN shoppers c ON r.customer_id = c.customer_id LEFT JOIN stores s ON r.store_id = s.store_id)
SELECT rule, failing, failing / nullif(total, 0) AS share
FROM failures UNPIVOT (failing FOR rule IN (COLUMNS(* EXCLUDE total)))
"""
