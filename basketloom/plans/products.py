"""Queries for product data and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.folders import save_table, create_scratch_folder
from basketloom.operators import baskets, matrix, reconciliation, transactions
from basketloom.operators.sizing import spread
from basketloom.plans.shared_sql import DESCRIPTOR_EXPR, ENTRIES_CTE, ITEM_IDS_CTE
from basketloom.sources.tables import Tables


def product_descriptors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each basket entry's attribute map into the descriptor that identifies its product."""
    return transactions.build_product_descriptors(
        spread(Tables(spark, sf_dir)["basket_entries"])
    )


PRODUCT_DESCRIPTORS_SQL = f"""
SELECT DISTINCT customer_id, transaction_id, pos, {DESCRIPTOR_EXPR} AS product FROM basket_entries
"""


def parse_product_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the descriptors found in baskets into a product attribute table."""
    return baskets.product_attributes(Tables(spark, sf_dir)["receipts"])


PARSE_PRODUCT_ATTRIBUTES_SQL = f"""
WITH {ENTRIES_CTE},
split AS (
    SELECT DISTINCT product, string_split(product[2:-2], ', ') AS pieces
    FROM entries WHERE starts_with(product, '{{') AND ends_with(product, '}}'))
SELECT product, split_part(piece, '=', 1) AS attribute,
       arg_min(substr(piece, strpos(piece, '=') + 1), n) AS attribute_value
FROM (SELECT product, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS n FROM split)
WHERE contains(piece, '=') GROUP BY ALL
"""


def distinct_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct products purchased at least once."""
    return matrix.distinct_products(Tables(spark, sf_dir)["receipts"])


DISTINCT_PRODUCTS_SQL = f"WITH {ENTRIES_CTE} SELECT DISTINCT product FROM entries"


def product_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a dense, deterministic id to each purchased product, and return the saved table."""
    dictionary = matrix.product_dictionary(Tables(spark, sf_dir)["receipts"])
    return save_table(dictionary, create_scratch_folder(spark, "dictionary"))


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with confidence and lift."""
    return baskets.find_frequent_pairs(Tables(spark, sf_dir)["receipts"])


_BASKET_MEMBERS_CTE = """members AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT basket, unnest(products) AS product FROM (SELECT row_number() OVER () AS basket, products FROM receipts))
    WHERE product IS NOT NULL)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKET_MEMBERS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM members)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets,
       count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
       count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n HAVING count(*) >= 3
"""


def frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine frequent itemsets of two or more catalogue items with a minimum support of 0.1%."""
    tables = Tables(spark, sf_dir)
    return baskets.frequent_itemsets(tables["receipts"], tables["catalogue"])


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_BASKET_MEMBERS_CTE}, {ITEM_IDS_CTE},
held AS MATERIALIZED (SELECT basket, item_id FROM members JOIN item_ids USING (product)),
total AS (SELECT count(DISTINCT basket) AS n, greatest(5, ceil(n / 1000)) AS needed FROM held),
grown AS (
    (SELECT basket, [item_id] AS items FROM held
     QUALIFY count(*) OVER (PARTITION BY item_id) >= (SELECT needed FROM total))
    UNION ALL
    (SELECT basket, list_append(items, item_id) FROM grown JOIN held USING (basket) WHERE item_id > items[-1]
     QUALIFY count(*) OVER (PARTITION BY items, item_id) >= (SELECT needed FROM total)))
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS size, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM grown WHERE len(items) > 1 GROUP BY items
"""


def reconcile_product_descriptors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match each uncatalogued purchased product to the nearest item, allowing one edit per five characters."""
    tables = Tables(spark, sf_dir)
    return reconciliation.fuzzy_match_products(tables["receipts"], tables["catalogue"])
