"""Sales metrics by store and month. Each receipt row counts as a transaction, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.functions import dates, descriptors
from basketloom.operators.ranking import top_per_group
from basketloom.operators.skew import join_dimension
from basketloom.operators.transactions import purchases

NO_CATEGORY = "(none)"


def _filter_valid_store_and_time(receipts: DataFrame) -> DataFrame:
    return receipts.filter("store_id IS NOT NULL").filter(
        dates.is_valid_time("date_time")
    )


def transaction_counts(receipts: DataFrame) -> DataFrame:
    """Count transactions per store. If a store has several names, use the first in code point order."""
    # Pre-aggregate by name to keep the large aggregation hash-based; min() on a string forces a sort.
    counts_by_name = (
        receipts.filter("store_id IS NOT NULL")
        .groupBy("store_id", "store_name")
        .count()
    )
    return counts_by_name.groupBy("store_id").agg(
        F.expr("min(store_name) AS store_name"),
        F.expr("coalesce(sum(count), 0) AS transaction_count"),
    )


def max_transaction_count(store_counts: DataFrame) -> DataFrame:
    """Return one row with the maximum `transaction_count`, which is null if there are no stores."""
    return store_counts.agg(F.expr("max(transaction_count) AS transaction_count"))


def best_stores(receipts: DataFrame) -> DataFrame:
    """Return the store with the most transactions, including ties."""
    counts = transaction_counts(receipts)
    return counts.join(
        F.broadcast(max_transaction_count(counts)), "transaction_count", "left_semi"
    ).select(counts.columns)


def monthly_counts(receipts: DataFrame) -> DataFrame:
    """Count transactions per month of the year (January is 0), across all years."""
    valid_receipts = receipts.filter(dates.is_valid_time("date_time"))
    return valid_receipts.groupBy(dates.month_index("date_time").alias("month")).agg(
        F.expr("count(*) AS transaction_count")
    )


def store_months(receipts: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, `store_id` and `month_start` from receipts with a store ID and a valid time."""
    return _filter_valid_store_and_time(receipts).select(
        *columns, "store_id", dates.month_start("date_time").alias("month_start")
    )


def store_month_counts(receipts: DataFrame) -> DataFrame:
    """Count transactions per store and calendar month."""
    return (
        store_months(receipts)
        .groupBy("store_id", "month_start")
        .agg(F.expr("count(*) AS transaction_count"))
    )


def top_stores_by_state_month(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the stores with the most transactions per state and calendar month, with their share of the total."""
    stores_with_state = stores.selectExpr(
        "store_id", "store_name", "store_location.state AS state"
    ).filter("state IS NOT NULL")
    store_shares = (
        store_month_counts(receipts)
        .join(stores_with_state, "store_id")
        .selectExpr(
            "*",
            "max(transaction_count) OVER (PARTITION BY state, month_start) AS highest",
            "transaction_count / sum(transaction_count) OVER (PARTITION BY state, month_start) AS share",
        )
    )
    return store_shares.filter("transaction_count = highest").select(
        "state", "month_start", "store_id", "store_name", "transaction_count", "share"
    )


def daily_trend(receipts: DataFrame) -> DataFrame:
    """Return daily transaction counts per store, with a 7-day moving average and a running total.

    Missing days between a store's first and last transaction are filled with zero. The windows run
    over daily aggregates rather than receipts, so high-volume stores do not cause skew.
    """
    window_spec = "PARTITION BY store_id ORDER BY day"
    daily_counts = (
        _filter_valid_store_and_time(receipts)
        .groupBy("store_id", dates.days_to_utc_date("date_time").alias("day"))
        .count()
        .selectExpr(
            "*",
            f"coalesce(date_sub(lead(day) OVER ({window_spec}), 1), day) AS quiet_until",
        )
    )
    gap_filled_counts = daily_counts.selectExpr(
        "*", "explode(sequence(0, datediff(quiet_until, day))) AS later"
    ).selectExpr(
        "store_id",
        "date_add(day, later) AS day",
        "IF(later = 0, count, 0) AS transactions",
    )
    return gap_filled_counts.selectExpr(
        "*",
        f"avg(transactions) OVER ({window_spec} ROWS 6 PRECEDING) AS mean_7d",
        f"sum(transactions) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS running_total",
    )


def revenue_rollup(receipts: DataFrame) -> DataFrame:
    """Aggregate units and revenue by store, month and category, with month and store subtotals and a grand total."""
    product = F.col("product")
    receipts_with_month = _filter_valid_store_and_time(receipts).withColumn(
        "month_start", dates.month_start("date_time")
    )
    entries = purchases(receipts_with_month, "store_id", "month_start").withColumns(
        {
            "category": F.coalesce(
                descriptors.attribute(product, "category"), F.lit(NO_CATEGORY)
            ),
            "cents": descriptors.price_cents(product),
        }
    )
    keys = ["store_id", "month_start", "category"]
    # Pre-aggregate at the finest grain so the rollup does not replicate every entry once per level.
    category_totals = entries.groupBy(*keys).agg(
        F.expr("count(*) AS units"),
        F.expr("count(cents) AS priced"),
        F.expr("sum(cents) AS cents"),
    )
    rollup_totals = category_totals.rollup(*keys).agg(
        F.expr(
            "decode(grouping_id(), 0, 'category', 1, 'month', 3, 'store', 'total') AS level"
        ),
        F.expr("sum(units) AS units"),
        F.expr("sum(units - priced) AS unpriced_units"),
        F.expr("coalesce(sum(cents), 0) AS revenue_cents"),
    )
    return rollup_totals.select(
        "level", *keys, "units", "unpriced_units", "revenue_cents"
    )


def top_products(receipts: DataFrame, k: int = 10) -> DataFrame:
    """Return each store's `k` best-selling products, with units sold and distinct buyer counts.

    Buyers are counted in a second pass over the top `k` products only, which avoids shuffling every
    other combination of store, product and customer.
    """
    keys = ["store_id", "product"]
    entries = purchases(
        receipts.filter("store_id IS NOT NULL"), "store_id", "customer_id"
    )
    units_sold = entries.groupBy(*keys).agg(F.expr("count(*) AS units"))
    top_k_products = materialize(
        top_per_group(units_sold, ["store_id"], [F.desc("units"), "product"], k)
    )
    return (
        join_dimension(entries, top_k_products, keys)
        .groupBy("store_id", "rank", "product", "units")
        .agg(F.expr("count(DISTINCT customer_id) AS buyers"))
    )
