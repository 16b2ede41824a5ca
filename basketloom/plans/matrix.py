"""Queries on the sparse customer-item matrix: size, structure and co-purchase recommendations."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.folders import materialize, create_scratch_folder
from basketloom.jobs.produce import RunWindow
from basketloom.operators import copurchase, graph, matrix
from basketloom.plans.shared_sql import ENTRIES_CTE, ITEM_IDS_CTE, PAIRS_CTE
from basketloom.sources.pairs import load_pairs
from basketloom.sources.tables import Tables


def encode_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the archive's purchases per customer and catalogue item."""
    tables = Tables(spark, sf_dir)
    return matrix.encode_purchases(
        tables["receipts"], matrix.build_catalogue_dictionary(tables["catalogue"])
    )


ENCODE_PURCHASES_SQL = f"""
WITH {ENTRIES_CTE}, {ITEM_IDS_CTE}
SELECT customer_id, item_id, count(*) AS purchases
FROM entries JOIN item_ids USING (product) WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def archive_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the archive's distinct customer-product pairs, encoded with dense product IDs for training."""
    receipts = Tables(spark, sf_dir)["receipts"]
    product_dictionary = materialize(matrix.build_dictionary_with_counts(receipts))
    return matrix.build_interactions_from_dictionary(
        receipts, product_dictionary
    ).withColumnRenamed("item_id", "product_id")


def dataset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the size and sparsity of the archive's customer-product matrix."""
    tables = Tables(spark, sf_dir)
    return matrix.summarise_dataset(
        tables["receipts"],
        tables["shoppers"].count(),
        tables["stores"].count(),
        RunWindow.horizon,
    )


DATASET_SUMMARY_SQL = f"""
WITH {ENTRIES_CTE}
SELECT *, 1 - num_pairs / nullif(num_products * num_customers, 0) AS sparsity
FROM (SELECT (SELECT count(*) FROM shoppers) AS num_customers, (SELECT count(*) FROM stores) AS num_stores,
             100::DOUBLE AS sim_length, count(DISTINCT product) AS num_products,
             count(DISTINCT (customer_id, product)) FILTER (customer_id IS NOT NULL) AS num_pairs
      FROM entries)
"""


def load_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw pairs CSV as a clean table of unit ratings; malformed lines are quarantined."""
    csv_folder = Tables(spark, sf_dir).as_text_folder("pair_lines")
    return matrix.assign_unit_ratings(
        load_pairs(spark, csv_folder, create_scratch_folder(spark, "quarantine"))
    )


LOAD_RATINGS_SQL = f"""
WITH {PAIRS_CTE} SELECT customer_id, item_id, 1::DOUBLE AS rating, copies FROM pairs
"""


def matrix_degree_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count customers and items by degree (number of pairs) to show skew in the training matrix."""
    return matrix.degree_histogram(Tables(spark, sf_dir).pairs())


MATRIX_DEGREE_HISTOGRAM_SQL = f"""
WITH {PAIRS_CTE},
degrees AS (
    SELECT 'user' AS side, count(*) AS degree FROM pairs GROUP BY customer_id
    UNION ALL SELECT 'item', count(*) FROM pairs GROUP BY item_id)
SELECT side, degree, count(*) AS members,
       sum(sum(degree)) OVER (PARTITION BY side ORDER BY degree DESC) / (SELECT count(*) FROM pairs) AS pair_share
FROM degrees GROUP BY side, degree
"""


def similar_items_by_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's ten most similar items, ranked by the Jaccard similarity of their buyers."""
    return copurchase.similar_items(Tables(spark, sf_dir).pairs())


_ITEM_SIMILARITY_CTES = """counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers FROM pairs),
links AS (
    SELECT a.item_id, b.item_id AS other_id, count(*) AS common, common / (a.buyers + b.buyers - common) AS similarity
    FROM counted a JOIN counted b ON a.customer_id = b.customer_id AND a.item_id != b.item_id
    GROUP BY a.item_id, b.item_id, a.buyers, b.buyers)"""

SIMILAR_ITEMS_BY_BUYERS_SQL = f"""
WITH {PAIRS_CTE}, {_ITEM_SIMILARITY_CTES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_id)::INT AS rank,
       other_id AS similar_item_id, common AS common_buyers, similarity
FROM links QUALIFY rank <= 10
"""


def recommend_by_co_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten new items per customer, ranked by co-purchase counts with items they already bought."""
    return copurchase.recommend(Tables(spark, sf_dir).pairs())


RECOMMEND_BY_CO_PURCHASE_SQL = f"""
WITH {PAIRS_CTE}, {_ITEM_SIMILARITY_CTES},
neighbours AS (
    SELECT * FROM links QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY common DESC, other_id) <= 20),
votes AS (
    SELECT customer_id, other_id AS item_id, sum(common)::BIGINT AS score
    FROM pairs JOIN neighbours USING (item_id) GROUP BY customer_id, other_id)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item_id)::INT AS rank,
       item_id, score
FROM votes ANTI JOIN pairs USING (customer_id, item_id) QUALIFY rank <= 10
"""


def dense_core_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the k-core (k = 3) of the matrix, in which every customer and item has at least three pairs."""
    return graph.compute_k_core(Tables(spark, sf_dir).pairs())


def purchase_graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the customer-item graph; a factor model has no signal across them."""
    return graph.find_connected_components(Tables(spark, sf_dir).pairs())
