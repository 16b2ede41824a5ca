"""Transformations that assemble, flatten, explode and time-shift transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions import dates, descriptors
from basketloom.operators.skew import join_dimension
from basketloom.schemas import TRANSACTION_KEY


def flatten(receipts: DataFrame) -> DataFrame:
    """Flatten nested fields into top-level columns and add the timestamp and the month of the year."""
    return receipts.select(
        dates.month_index("date_time").alias("month"),
        dates.days_to_timestamp("date_time").alias("occurred_at"),
        "customer_id",
        F.expr("get(customer_name, 0) AS first_name"),
        F.expr("get(customer_name, 1) AS last_name"),
        "transaction_id",
        "store_id",
        "store_name",
        F.expr("store_location.city AS store_city"),
        "products",
    )


def purchases(receipts: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode baskets into one row of `columns`, `pos` and `product` per non-null entry, keeping duplicates."""
    return receipts.select(
        *columns, F.expr("posexplode(products) AS (pos, product)")
    ).filter("product IS NOT NULL")


def filter_time_range(
    receipts: DataFrame, start_day: float, end_day: float
) -> DataFrame:
    """Return rows whose `date_time` is strictly between `start_day` and `end_day`."""
    return receipts.filter(
        (F.col("date_time") > start_day) & (F.col("date_time") < end_day)
    )


def shift_times(receipts: DataFrame, offset_days: float) -> DataFrame:
    """Add `offset_days` to every `date_time`."""
    return receipts.withColumn("date_time", F.col("date_time") + offset_days)


def build_product_descriptors(entries: DataFrame) -> DataFrame:
    """Format each basket entry's attribute map as a `product` descriptor and drop duplicate rows."""
    return entries.select(
        *TRANSACTION_KEY, "pos", descriptors.describe("attributes").alias("product")
    ).distinct()


def attach_customer_and_store(
    headers: DataFrame, shoppers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Left-join deduplicated headers to customers and stores, setting `reason` if either is unmatched."""
    flagged_shoppers = shoppers.withColumn("has_customer", F.lit(True))
    flagged_stores = stores.withColumn("has_store", F.lit(True))
    with_customer = join_dimension(
        headers.distinct(), flagged_shoppers, "customer_id", "left"
    )
    return join_dimension(with_customer, flagged_stores, "store_id", "left").selectExpr(
        "* EXCEPT (has_customer, has_store)",
        """CASE WHEN has_customer IS NULL THEN 'unknown_customer'
                WHEN has_store IS NULL THEN 'unknown_store' END AS reason""",
    )


def attach_baskets(headers: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `products` array of descriptors in basket order, which is empty for headers with no entries."""
    baskets = (
        build_product_descriptors(entries.filter("attributes IS NOT NULL"))
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.expr("sort_array(collect_list(struct(pos, product))).product AS products")
        )
    )
    return headers.join(baskets, TRANSACTION_KEY, "left").withColumn(
        "products", F.expr("coalesce(products, array())")
    )
