"""Approximate aggregates from mergeable, bounded-size sketches, each built in one pass over the receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import dates, descriptors
from basketloom.operators import matrix
from basketloom.operators.transactions import purchases

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
_REGISTER_BITS = 14
# Quantile rank error is at most 1/2000 of a group's row count.
_QUANTILE_ACCURACY = 2_000


def _hll_sketch_sql(*columns: str) -> str:
    # Hash the input, because the sketch skips empty strings and accepts only one column.
    return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {_REGISTER_BITS})"


def _with_month_start(receipts: DataFrame) -> DataFrame:
    valid_receipts = receipts.filter("customer_id IS NOT NULL").filter(
        dates.is_valid_time("date_time")
    )
    return valid_receipts.withColumn("month_start", dates.month_start("date_time"))


def estimate_matrix_size(receipts: DataFrame) -> DataFrame:
    """Return exact entry counts and estimated customers, products, pairs and sparsity, per month and for 'all'."""
    sketch_keys = {
        "customers": ["customer_id"],
        "products": ["product"],
        "pairs": ["customer_id", "product"],
    }
    monthly_sketches = (
        purchases(_with_month_start(receipts), "customer_id", "month_start")
        .groupBy("month_start")
        .agg(
            F.expr("count(*) AS entries"),
            *(
                F.expr(f"{_hll_sketch_sql(*key)} AS {name}")
                for name, key in sketch_keys.items()
            ),
        )
    )
    periods = F.explode(F.array(dates.month_label(F.col("month_start")), F.lit("all")))
    sizes = (
        monthly_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.expr("sum(entries) AS entries"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in sketch_keys
            ),
        )
    )
    return sizes.withColumn(
        "sparsity", matrix.sparsity(sizes.pairs, sizes.products, sizes.customers)
    )


def build_reach_sketches(receipts: DataFrame) -> DataFrame:
    """Compute the exact `transactions` count and a `customers` HLL sketch per store and month."""
    return (
        _with_month_start(receipts.filter("store_id IS NOT NULL"))
        .groupBy("store_id", "month_start")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr(f"{_hll_sketch_sql('customer_id')} AS customers"),
        )
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Roll up transaction counts and estimated distinct customers per store by month, quarter and 'all'."""
    quarter = F.expr("concat(year(month_start), '-Q', quarter(month_start))")
    periods = F.explode(
        F.array(dates.month_label(F.col("month_start")), quarter, F.lit("all"))
    )
    return (
        sketches.withColumn("period", periods)
        .groupBy("store_id", "period")
        .agg(
            F.expr("sum(transactions) AS transactions"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers"),
        )
    )


def basket_value_quantiles(
    receipts: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the basket count and approximate basket value in cents per store and percentile."""
    basket_values = receipts.filter(
        "store_id IS NOT NULL AND products IS NOT NULL"
    ).select("store_id", descriptors.basket_cents("products").alias("cents"))
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = basket_values.groupBy("store_id").agg(
        F.expr("count(*) AS baskets"),
        F.percentile_approx("cents", fractions, _QUANTILE_ACCURACY).alias("quantiles"),
    )
    exploded = summaries.selectExpr(
        "store_id", "baskets", "posexplode(quantiles) AS (place, value_cents)"
    )
    percentile_sql = f"array({', '.join(map(str, percentiles))})[place] AS percentile"
    return exploded.selectExpr("store_id", percentile_sql, "baskets", "value_cents")
