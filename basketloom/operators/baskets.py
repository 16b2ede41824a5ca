"""Market basket analysis: product attributes, frequent pairs and frequent itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.functions import descriptors
from basketloom.operators import cooccurrence, matrix
from basketloom.operators.ranking import assign_dense_ids
from basketloom.operators.skew import join_dimension
from basketloom.operators.transactions import purchases


def product_attributes(receipts: DataFrame) -> DataFrame:
    """Parse purchased descriptors into (product, attribute, attribute_value). Duplicate keys keep the first value."""
    entries_expr = "filter(split(substr(product, 2, length(product) - 2), ', '), piece -> contains(piece, '='))"
    keys_expr = "transform(pieces, piece -> substring_index(piece, '=', 1))"
    descriptor_products = matrix.distinct_products(receipts).filter(
        descriptors.is_descriptor(F.col("product"))
    )
    attributes = (
        descriptor_products.selectExpr("product", f"{entries_expr} AS pieces")
        .selectExpr("*", f"{keys_expr} AS keys")
        .selectExpr("*", "explode(array_distinct(keys)) AS attribute")
    )
    first_entry = "pieces[int(array_position(keys, attribute)) - 1]"
    return attributes.selectExpr(
        "product",
        "attribute",
        f"substr({first_entry}, length(attribute) + 2) AS attribute_value",
    )


def explode_baskets(receipts: DataFrame) -> DataFrame:
    """Return (basket, product) for each non-null basket entry.

    Receipts have no reliable key, so `basket` is a surrogate row id. It is only valid within one scan.
    """
    return purchases(
        receipts.select("products", F.monotonically_increasing_id().alias("basket")),
        "basket",
    ).drop("pos")


def _encode_baskets(receipts: DataFrame, item_lookup: DataFrame) -> DataFrame:
    # Each collected set is bounded by the size of its source basket.
    matched_items = join_dimension(
        explode_baskets(receipts), item_lookup.select("product", "item_id"), "product"
    )
    return (
        matched_items.groupBy("basket")
        .agg(F.expr("collect_set(item_id) AS members"))
        .select("members")
    )


def find_frequent_pairs(receipts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` baskets, with confidence and lift.

    Products in fewer baskets cannot form a frequent pair, so the long tail is pruned before pairs are counted.
    """
    basket_items = receipts.selectExpr(
        "posexplode(array_except(products, array(NULL))) AS (place, product)"
    )
    product_counts = materialize(
        basket_items.groupBy("product").agg(
            F.expr("count(*) AS n"), F.expr("count_if(place = 0) AS first")
        )
    )
    n_baskets = product_counts.selectExpr("coalesce(sum(first), 0)").first()[0]
    frequent_items = materialize(
        assign_dense_ids(
            product_counts.filter(f"n >= {min_baskets}"), "product", "item_id"
        )
    )

    baskets = _encode_baskets(receipts.filter("size(products) > 1"), frequent_items)
    pairs = cooccurrence.count_pairs_in_lists(baskets).filter(
        f"together >= {min_baskets}"
    )
    for side in ("low", "high"):
        pairs = join_dimension(
            pairs,
            frequent_items.selectExpr(
                f"item_id AS {side}", f"struct(product, n) AS {side}_product"
            ),
            side,
        )
    ordered_pairs = pairs.selectExpr(
        "least(low_product, high_product) AS a",
        "greatest(low_product, high_product) AS b",
        "together",
    )
    return ordered_pairs.selectExpr(
        "a.product AS product_a",
        "b.product AS product_b",
        "together AS baskets",
        "together / a.n AS confidence_ab",
        "together / b.n AS confidence_ba",
        f"double(together) * {n_baskets} / (double(a.n) * b.n) AS lift",
    )


def _mine_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return (items, freq) for itemsets of two or more `members` that occur in at least `min_baskets` baskets.

    Only items in a frequent pair can belong to such an itemset. Their number is bounded by the total entry count
    divided by `min_baskets`, and pruning all other items keeps FPGrowth's in-memory FP-trees small.
    """
    pairs = cooccurrence.count_pairs_in_lists(baskets).filter(
        f"together >= {min_baskets}"
    )
    candidate_items = [
        row.item
        for row in pairs.selectExpr("explode(array(low, high)) AS item")
        .distinct()
        .collect()
    ]
    pruned_baskets = baskets.select(
        F.filter("members", lambda item: item.isin(candidate_items)).alias("items")
    )
    pruned_baskets = materialize(pruned_baskets.filter("size(items) > 1"))
    if not candidate_items:
        return pruned_baskets.selectExpr("items", "0L AS freq")
    # FPGrowth converts minSupport back to a count; subtracting 0.5 keeps that count exact after rounding.
    model = FPGrowth(minSupport=(min_baskets - 0.5) / pruned_baskets.count()).fit(
        pruned_baskets
    )
    return model.freqItemsets.filter("size(items) > 1")


def frequent_itemsets(
    receipts: DataFrame,
    catalogue: DataFrame,
    support_divisor: int = 1000,
    min_baskets: int = 5,
) -> DataFrame:
    """Find frequent itemsets of two or more catalogue items.

    An itemset must have a support of at least `1 / support_divisor` and occur in at least `min_baskets` baskets.
    Only baskets with a catalogue item count towards the support.
    """
    baskets = materialize(
        _encode_baskets(receipts, matrix.build_catalogue_dictionary(catalogue))
    )
    n_baskets = baskets.count()
    return _mine_itemsets(
        baskets, max(min_baskets, math.ceil(n_baskets / support_divisor))
    ).selectExpr(
        "array_join(sort_array(items), ',') AS itemset",
        "size(items) AS size",
        "freq AS baskets",
        f"try_divide(freq, {n_baskets}) AS support",
    )
