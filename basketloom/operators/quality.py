"""Data quality checks for the transaction archive."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import dates
from basketloom.operators import matrix
from basketloom.operators.baskets import explode_baskets
from basketloom.operators.skew import join_dimension
from basketloom.schemas import TRANSACTION_KEY


def _valid_pair_sql(column: str, predicate: str = "{} IS NOT NULL") -> str:
    return f"size({column}) = 2 AND {predicate.format(f'get({column}, 0)')} AND {predicate.format(f'get({column}, 1)')}"


def _valid_location_sql(column: str) -> str:
    is_finite = "abs({}) < double('inf')"
    null_checks = [
        f"{column}.{field} IS NOT NULL"
        for field in ("zipcode", "city", "state", "population")
    ]
    finite_checks = [
        _valid_pair_sql(f"{column}.coordinates", is_finite),
        is_finite.format(f"{column}.median_household_income"),
    ]
    return " AND ".join(null_checks + finite_checks)


def validate_for_export(receipts: DataFrame) -> DataFrame:
    """Add `reason`: the first feed field that fails validation, or null if the receipt is valid."""
    rules = {
        "customer": f"customer_id IS NOT NULL AND {_valid_pair_sql('customer_name')} AND {_valid_location_sql('customer_location')}",
        "id": "transaction_id IS NOT NULL",
        "store": f"store_id IS NOT NULL AND store_name IS NOT NULL AND {_valid_location_sql('store_location')}",
        "products": "forall(products, entry -> entry IS NOT NULL)",
    }
    reason = F.when(~dates.is_valid_time("date_time").eqNullSafe(True), "dateTime")
    for field, predicate in rules.items():
        reason = reason.when(F.expr(f"({predicate}) IS NOT TRUE"), field)
    return receipts.withColumn("reason", reason)


def find_duplicate_keys(receipts: DataFrame) -> DataFrame:
    """Return duplicate transaction keys, with the number of distinct (store, time, basket) versions of each.

    Baskets are compared by SHA-256 digest to avoid shuffling their full contents.
    """
    basket_hash = F.expr("unhex(sha2(to_json(products), 256)) AS basket")
    with_customer = receipts.filter("customer_id IS NOT NULL")
    versions = with_customer.groupBy(
        *TRANSACTION_KEY, "store_id", "date_time", basket_hash
    ).count()
    key_counts = versions.groupBy(*TRANSACTION_KEY).agg(
        F.expr("sum(count) AS copies"), F.expr("count(*) AS versions")
    )
    return key_counts.filter("copies > 1").selectExpr(
        "*", "versions > 1 AS conflicting"
    )


def report(
    receipts: DataFrame, shoppers: DataFrame, stores: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return (rule, failing, share): the count and fraction of receipts failing each rule. One may fail several."""
    field_checks = receipts.withColumn(
        "timely", dates.is_valid_time("date_time")
    ).selectExpr(
        "count(*) AS total",
        "count_if(customer_id IS NULL) AS null_customer",
        "count_if(store_id IS NULL) AS null_store",
        "count_if(timely IS NOT TRUE) AS unusable_time",
        "count_if(products IS NULL) AS null_basket",
        "count_if(size(products) = 0) AS empty_basket",
        "count_if(exists(products, entry -> entry IS NULL)) AS null_entry",
    )
    customer_checks = (
        receipts.groupBy("customer_id")
        .agg(F.expr("count(customer_id) AS n"))
        .join(shoppers, "customer_id", "left_anti")
        .selectExpr("sum(n) AS unknown_customer")
    )
    store_checks = (
        receipts.groupBy("store_id", "store_name")
        .agg(F.expr("count(store_id) AS n"))
        .join(
            stores.selectExpr(
                "store_id", "store_name AS listed_name", "true AS listed"
            ),
            "store_id",
            "left",
        )
        .selectExpr(
            "sum(n) FILTER (WHERE listed IS NULL) AS unknown_store",
            "sum(n) FILTER (WHERE store_name != listed_name) AS store_name_differs",
        )
    )
    unmatched = join_dimension(
        explode_baskets(receipts),
        matrix.build_catalogue_dictionary(catalogue),
        "product",
        "left_anti",
    )
    catalogue_checks = unmatched.selectExpr("count(DISTINCT basket) AS unknown_product")

    checks = [field_checks, customer_checks, store_checks, catalogue_checks]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), checks
    )
    totals = combined.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in combined.columns)
    )
    rule_counts = totals.unpivot("total", None, "rule", "failing")
    return rule_counts.selectExpr(
        "rule", "failing", "try_divide(failing, total) AS share"
    )
