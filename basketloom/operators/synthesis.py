"""Generate a large, deterministic table of synthetic transactions from customer, store and product tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.functions import descriptors
from basketloom.functions.draws import uniform_int, uniform_fraction
from basketloom.operators import transactions
from basketloom.operators.ranking import assign_dense_ids
from basketloom.operators.sizing import spread
from basketloom.schemas import TRANSACTION_KEY

MAX_BASKET_SIZE = 5


def _index_choices(choices: DataFrame, key: str) -> tuple[DataFrame, int]:
    return materialize(assign_dense_ids(choices, key, "choice")), choices.count()


def _generate_visits(
    shoppers: DataFrame, seed: int, per_customer: int, start: float, end: float
) -> DataFrame:
    visit_times = F.transform(
        F.sequence(F.lit(1), F.lit(per_customer)),
        lambda visit_number: start
        + (end - start) * uniform_fraction(seed, "time", "customer_id", visit_number),
    )
    visits = shoppers.select(
        "*",
        F.posexplode(F.sort_array(visit_times)).alias("transaction_id", "date_time"),
    )
    return visits.withColumn("transaction_id", F.col("transaction_id").cast("bigint"))


def generate_receipts(
    shoppers: DataFrame,
    stores: DataFrame,
    catalogue: DataFrame,
    *,
    seed: int,
    per_customer: int,
    warm_up: float,
    horizon: float,
    start_day: float,
) -> DataFrame:
    """Generate `per_customer` receipts for each customer, numbered from 0 in time order.

    Times lie strictly between `warm_up` and `horizon` days after `start_day`. Times, stores, basket
    sizes and products are sampled uniformly, and depend only on the seed and the input data.
    The receipts are not shuffled as long as stores and products are small enough to broadcast.
    """
    if per_customer < 1 or not warm_up < horizon:
        raise ValueError(
            "per_customer must be positive and warm_up must come before horizon"
        )
    indexed_stores, store_count = _index_choices(stores, "store_id")
    product_descriptors = catalogue.select(
        "item_id", descriptors.describe("attributes").alias("product")
    )
    indexed_products, product_count = _index_choices(
        product_descriptors.dropna(), "item_id"
    )
    if not (store_count and product_count or shoppers.isEmpty()):
        raise ValueError("there must be a store and a described product to draw from")

    # The margin keeps the bounds exclusive despite floating-point rounding when start_day is added.
    margin = 2 * math.ulp(abs(start_day) + abs(warm_up) + abs(horizon))
    receipts = (
        _generate_visits(
            spread(shoppers, effort=2 * per_customer),
            seed,
            per_customer,
            warm_up + margin,
            horizon - margin,
        )
        .withColumn("choice", uniform_int(store_count, seed, "store", *TRANSACTION_KEY))
        .join(indexed_stores, "choice")
    )
    product_columns = [f"product_{position}" for position in range(MAX_BASKET_SIZE)]
    for column in product_columns:
        with_product_index = receipts.withColumn(
            "choice", uniform_int(product_count, seed, column, *TRANSACTION_KEY)
        )
        receipts = with_product_index.join(
            indexed_products.selectExpr("choice", f"product AS {column}"), "choice"
        )
    basket_size = 1 + uniform_int(MAX_BASKET_SIZE, seed, "size", *TRANSACTION_KEY).cast(
        "int"
    )
    receipts = receipts.withColumn(
        "products", F.slice(F.array(*product_columns), 1, basket_size)
    ).drop("choice", *product_columns)
    return transactions.shift_times(receipts, start_day)
