"""Approximate queries that trade bounded error for much lower cost. The tests compare them with exact results."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.folders import save_table, create_scratch_folder
from basketloom.operators import recommend, sketches
from basketloom.sources.tables import Tables
from basketloom.streaming.sales import FrequentProducts


def approx_dataset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the size and sparsity of the customer-product matrix, per month and overall."""
    return sketches.estimate_matrix_size(Tables(spark, sf_dir)["receipts"])


def approx_store_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each store's monthly, quarterly and all-time distinct customers from saved monthly sketches."""
    monthly_sketches = sketches.build_reach_sketches(Tables(spark, sf_dir)["receipts"])
    return sketches.reach(
        save_table(monthly_sketches, create_scratch_folder(spark, "reach"))
    )


def approx_basket_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of basket value per store."""
    return sketches.basket_value_quantiles(Tables(spark, sf_dir)["receipts"])


def approx_frequent_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products that make up at least 0.5% of the streamed basket entries, using bounded memory."""
    job = FrequentProducts(spark, create_scratch_folder(spark, "frequent"))
    return job.catch_up(Tables(spark, sf_dir).as_stream("txn_lines"))


def approx_similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours per user by cosine similarity, without comparing all pairs."""
    neighbours = recommend.find_nearest_neighbours(
        Tables(spark, sf_dir).user_vectors(), exact=False
    )
    return neighbours.toDF("user_id", "rank", "similar_user_id", "similarity")


def approx_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's approximate top ten recommendations, without scoring the whole catalogue per user."""
    return recommend.explode_recommendations(
        recommend.recommend_approximate(Tables(spark, sf_dir).model())
    )
