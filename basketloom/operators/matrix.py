"""The sparse customer-product matrix: product ids, pairs, ratings and their statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.functions import descriptors
from basketloom.operators.ranking import assign_dense_ids
from basketloom.operators.skew import join_dimension
from basketloom.operators.transactions import purchases


def distinct_products(receipts: DataFrame) -> DataFrame:
    """Return each distinct `product` that was purchased."""
    return purchases(receipts).select("product").distinct()


def product_dictionary(receipts: DataFrame) -> DataFrame:
    """Return (product, product_id), with dense zero-based ids that depend only on the set of products."""
    return assign_dense_ids(
        materialize(distinct_products(receipts)), "product", "product_id"
    )


def build_dictionary_with_counts(receipts: DataFrame) -> DataFrame:
    """Build `product_dictionary` with each product's `count` of basket entries, so later joins can detect hot keys."""
    return assign_dense_ids(
        materialize(purchases(receipts).groupBy("product").count()),
        "product",
        "product_id",
    )


def build_catalogue_dictionary(catalogue: DataFrame) -> DataFrame:
    """Return (product, item_id) for a catalogue, keeping the minimum id when items share a descriptor."""
    by_product = catalogue.filter("attributes IS NOT NULL").groupBy(
        descriptors.describe("attributes").alias("product")
    )
    return by_product.agg(F.expr("min(item_id) AS item_id"))


def extend_dictionary(
    dictionary: DataFrame, receipts: DataFrame, next_id: int
) -> DataFrame:
    """Append the receipts' new products to the dictionary, with ids from `next_id` and a null `saved_id`."""
    new_products = materialize(
        distinct_products(receipts).join(dictionary, "product", "left_anti")
    )
    saved = dictionary.selectExpr("product", "product_id AS saved_id", "product_id")
    return saved.unionByName(
        assign_dense_ids(new_products, "product", "product_id", next_id),
        allowMissingColumns=True,
    )


def encode_purchases(
    receipts: DataFrame, item_ids: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return (customer_id, item_id, purchases) for basket entries that match a (product, item_id) lookup table.

    `counts` optionally gives each product's `count` of entries, which avoids a second pass over a large table.
    """
    entries = purchases(receipts.filter("customer_id IS NOT NULL"), "customer_id")
    encoded = join_dimension(entries, item_ids, "product", counts=counts)
    return encoded.groupBy("customer_id", "item_id").agg(
        F.expr("count(*) AS purchases")
    )


def build_interactions(receipts: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Return the distinct (customer_id, item_id) pairs, without purchase counts."""
    return encode_purchases(receipts, item_ids).drop("purchases")


def build_interactions_from_dictionary(
    receipts: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build interactions in one pass over the receipts, using their stored `build_dictionary_with_counts` output."""
    item_ids = dictionary.selectExpr("product", "product_id AS item_id")
    return encode_purchases(receipts, item_ids, counts=dictionary).drop("purchases")


def assign_unit_ratings(pairs: DataFrame) -> DataFrame:
    """Assign each distinct pair a rating of 1 and count its occurrences as `copies`."""
    return pairs.groupBy("customer_id", "item_id").agg(
        F.expr("1D AS rating"), F.expr("count(*) AS copies")
    )


def count_buyers_per_item(pairs: DataFrame) -> DataFrame:
    """Return (item_id, buyers), given distinct pairs."""
    return pairs.groupBy("item_id").agg(F.expr("count(*) AS buyers"))


def sparsity(num_pairs: Column, num_products: Column, num_customers: Column) -> Column:
    """Return the fraction of empty cells in the matrix, or null if it has no cells."""
    return 1 - F.try_divide(num_pairs, num_products.cast("double") * num_customers)


def summarise_dataset(
    receipts: DataFrame, num_customers: int, num_stores: int, sim_length: float
) -> DataFrame:
    """Return one row with the declared sizes, the product and pair counts, and the sparsity.

    `num_customers` is the declared population, so customers who bought nothing make the matrix sparser.
    """
    buyers = (
        purchases(receipts, "customer_id")
        .groupBy("product")
        .agg(F.expr("count(DISTINCT customer_id) AS n"))
    )
    stats = buyers.agg(
        F.lit(num_customers).cast("bigint").alias("num_customers"),
        F.lit(num_stores).cast("bigint").alias("num_stores"),
        F.lit(float(sim_length)).alias("sim_length"),
        F.expr("count(*) AS num_products"),
        F.expr("coalesce(sum(n), 0) AS num_pairs"),
    )
    return stats.withColumn(
        "sparsity", sparsity(stats.num_pairs, stats.num_products, stats.num_customers)
    )


def compute_degrees(pairs: DataFrame) -> DataFrame:
    """Return (side, id, degree), given distinct pairs: items per 'user' and customers per 'item'."""
    endpoints = pairs.selectExpr(
        "stack(2, 'user', customer_id, 'item', item_id) AS (side, id)"
    )
    return endpoints.groupBy("side", "id").agg(F.expr("count(*) AS degree"))


def degree_histogram(pairs: DataFrame) -> DataFrame:
    """Return the node count per side and degree, with the cumulative share of pairs at that degree or above.

    The window partitions are small: n pairs allow fewer than sqrt(2n) distinct degrees.
    """
    histogram = (
        compute_degrees(pairs)
        .groupBy("side", "degree")
        .agg(F.expr("count(*) AS members"))
    )
    return histogram.selectExpr(
        "*",
        """sum(degree * members) OVER (PARTITION BY side ORDER BY degree DESC)
           / sum(degree * members) OVER (PARTITION BY side) AS pair_share""",
    )
