"""Customer analytics queries over the receipts archive."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators import customers
from basketloom.plans.shared_sql import (
    BASKET_CENTS_EXPR,
    DAY_EXPR,
    ENTRIES_CTE,
    MONTH_START_EXPR,
    VALID_TIME_PREDICATE,
    attribute_sql,
)
from basketloom.sources.tables import Tables


def customer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each registered customer's recency, frequency, spend, most visited store and spend rank."""
    tables = Tables(spark, sf_dir)
    return customers.build_customer_profiles(tables["shoppers"], tables["receipts"])


CUSTOMER_SUMMARY_SQL = f"""
WITH totals AS (
    SELECT customer_id, count(*) AS n, min({DAY_EXPR}) AS first_day, max({DAY_EXPR}) AS last_day,
           list_unique(flatten(list(products))) AS kinds, sum({BASKET_CENTS_EXPR}) AS cents
    FROM receipts WHERE {VALID_TIME_PREDICATE} GROUP BY customer_id),
usual AS (
    SELECT customer_id, store_id FROM receipts WHERE {VALID_TIME_PREDICATE} AND store_id IS NOT NULL GROUP BY customer_id, store_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id) = 1)
SELECT customer_id, coalesce(n, 0) AS transactions, first_day, last_day,
       coalesce(kinds, 0)::BIGINT AS distinct_products, coalesce(cents, 0)::BIGINT AS spend_cents,
       store_id AS usual_store_id, rank() OVER (ORDER BY coalesce(cents, 0) DESC) AS spend_rank
FROM shoppers LEFT JOIN totals USING (customer_id) LEFT JOIN usual USING (customer_id)
"""


def customer_address_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each customer's address history (SCD Type 2) from the locations on their receipts."""
    return customers.address_history(Tables(spark, sf_dir)["receipts"])


CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, zipcode IS DISTINCT FROM lag(zipcode) OVER (PARTITION BY customer_id ORDER BY date_time, zipcode) AS moved
    FROM (SELECT customer_id, date_time, customer_location.zipcode AS zipcode FROM receipts)
    WHERE customer_id IS NOT NULL AND zipcode IS NOT NULL AND {VALID_TIME_PREDICATE}),
numbered AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY customer_id ORDER BY date_time, zipcode)::INT AS stay FROM marked)
SELECT customer_id, stay, zipcode, min(date_time) AS valid_from,
       lead(min(date_time)) OVER (PARTITION BY customer_id ORDER BY stay) AS valid_to, count(*) AS transactions
FROM numbered GROUP BY customer_id, stay, zipcode
"""


def repurchase_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute repurchase intervals and the next expected purchase date per customer and category."""
    return customers.repurchase_intervals(Tables(spark, sf_dir)["receipts"])


REPURCHASE_INTERVALS_SQL = f"""
WITH {ENTRIES_CTE},
days AS (
    SELECT DISTINCT customer_id, {attribute_sql("product", "category")} AS category, {DAY_EXPR} AS day
    FROM entries WHERE customer_id IS NOT NULL AND {VALID_TIME_PREDICATE}),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, category ORDER BY day) AS gap FROM days)
SELECT customer_id, category, count(*) AS purchase_days, max(day) AS last_day, median(gap) AS median_gap,
       max(gap)::INT AS max_gap, max(day) + ceil(median(gap))::INT AS due_day
FROM gaps WHERE category IS NOT NULL GROUP BY customer_id, category HAVING count(*) > 1
"""


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts, grouped by month of first purchase."""
    return customers.cohort_retention(Tables(spark, sf_dir)["receipts"])


COHORT_RETENTION_SQL = f"""
WITH months AS (
    SELECT DISTINCT customer_id, {MONTH_START_EXPR} AS month FROM receipts WHERE customer_id IS NOT NULL AND {VALID_TIME_PREDICATE}),
cohorts AS (
    SELECT customer_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM months GROUP BY customer_id)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(*) AS active, cohort_size,
       count(*) / cohort_size AS retention
FROM months JOIN cohorts USING (customer_id) GROUP BY cohort, month, cohort_size
"""


def nearest_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each customer's nearest store, with their transaction counts at that store and overall."""
    tables = Tables(spark, sf_dir)
    return customers.find_nearest_stores(
        tables["shoppers"], tables["stores"], tables["receipts"]
    )


NEAREST_STORE_SQL = """
WITH distances AS (
    SELECT customer_id, store_id, 2 * 6371 * asin(sqrt(least(1, sin(radians(b[1] - a[1]) / 2) ** 2
           + cos(radians(a[1])) * cos(radians(b[1])) * sin(radians(b[2] - a[2]) / 2) ** 2))) AS distance_km
    FROM (SELECT customer_id, customer_location.coordinates AS a FROM shoppers),
         (SELECT store_id, store_location.coordinates AS b FROM stores)
    WHERE len(a) = 2 AND abs(a[1]) <= 90 AND abs(a[2]) <= 180 AND len(b) = 2 AND abs(b[1]) <= 90 AND abs(b[2]) <= 180
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance_km, store_id) = 1)
SELECT customer_id, d.store_id, distance_km, count(transaction_id) AS transactions,
       count(*) FILTER (r.store_id = d.store_id) AS transactions_there
FROM distances d LEFT JOIN receipts r USING (customer_id) GROUP BY ALL
"""


def zipcode_penetration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return buyer counts and spend per ZIP code, with its population and income."""
    return customers.zipcode_penetration(Tables(spark, sf_dir)["receipts"])


ZIPCODE_PENETRATION_SQL = f"""
SELECT *, CASE WHEN population > 0 THEN 1000 * buyers / population END AS buyers_per_1000
FROM (SELECT zipcode, max(population) AS population,
             max(median_household_income) FILTER (isfinite(median_household_income)) AS income,
             count(DISTINCT customer_id) AS buyers, count(*) AS transactions, sum(cents)::BIGINT AS spend_cents
      FROM (SELECT customer_id, unnest(customer_location), {BASKET_CENTS_EXPR} AS cents FROM receipts)
      WHERE zipcode IS NOT NULL GROUP BY zipcode)
"""
