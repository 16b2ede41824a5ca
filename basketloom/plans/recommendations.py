"""Batch recommendation queries that use the saved model, either per request or for all users."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.folders import create_scratch_folder
from basketloom.jobs.serve import run_precompute
from basketloom.operators import recommend
from basketloom.operators.recommend import Recommender, explode_recommendations
from basketloom.plans.shared_sql import (
    CANDIDATE_CTES,
    DESCRIPTOR_EXPR,
    ITEM_FACTOR_CTES,
    PAIRS_CTE,
    REQUESTS_CTE,
    SCORE_CTES,
    USER_FACTOR_CTES,
    dot_product_sql,
)
from basketloom.sources.requests import parse_requests
from basketloom.sources.tables import Tables


def valid_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return requests whose entire line parses as a user id, whether or not that user is in the model."""
    return Tables(spark, sf_dir).requests()


VALID_REQUESTS_SQL = (
    f"WITH {REQUESTS_CTE} SELECT * FROM requests WHERE user_id IS NOT NULL"
)


def attach_user_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each request to its user vector, with a status that flags malformed requests and unknown users."""
    tables = Tables(spark, sf_dir)
    requests = parse_requests(tables["request_lines"]).select("request_id", "user_id")
    enriched_requests = recommend.attach_user_vectors(requests, tables.user_vectors())
    return enriched_requests.select("request_id", "user_id", "status", "features")


ATTACH_USER_VECTORS_SQL = f"""
WITH {REQUESTS_CTE}, {USER_FACTOR_CTES}
SELECT request_id, user_id,
       CASE WHEN user_id IS NULL THEN 'malformed' WHEN id IS NULL THEN 'unknown_user' ELSE 'ok' END AS status, features
FROM requests LEFT JOIN users ON user_id = id
"""


def top_items_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top ten items by score, including items already purchased."""
    return explode_recommendations(Recommender(Tables(spark, sf_dir).model()).lists())


TOP_ITEMS_PER_USER_SQL = f"WITH {SCORE_CTES} SELECT * FROM top_ten"


def recommend_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per servable request, with arrays of the top ten items and their scores."""
    tables = Tables(spark, sf_dir)
    return Recommender(tables.model()).answer(tables.requests())


RECOMMEND_BATCH_SQL = f"""
WITH {REQUESTS_CTE}, {SCORE_CTES},
lists AS (SELECT user_id, list(item_id ORDER BY rank) AS ids, list(score ORDER BY rank) AS dots FROM top_ten GROUP BY 1)
SELECT request_id, sent_at, user_id, coalesce(ids, []) AS item_ids, coalesce(dots, []) AS scores
FROM requests JOIN users ON user_id = id LEFT JOIN lists USING (user_id)
"""


def recommend_with_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten items per valid request, falling back to the most popular items for unknown users."""
    tables = Tables(spark, sf_dir)
    return explode_recommendations(
        recommend.with_fallback(
            tables.requests().drop("sent_at"), tables.model(), tables.pairs()
        )
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {REQUESTS_CTE}, {PAIRS_CTE}, {SCORE_CTES},
popular AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank, item_id, count(*)::DOUBLE AS score
    FROM pairs GROUP BY item_id QUALIFY rank <= 10)
SELECT request_id, user_id, 'model' AS source, rank, item_id, score FROM requests JOIN top_ten USING (user_id)
UNION ALL
SELECT request_id, user_id, 'popular', rank, item_id, score
FROM popular, requests ANTI JOIN users ON user_id = id WHERE user_id IS NOT NULL
"""


def recommend_unbought_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precompute each user's top ten items, excluding past purchases, and return the saved table."""
    tables = Tables(spark, sf_dir)
    return run_precompute(
        tables.model(),
        tables.pairs(),
        output_path=create_scratch_folder(spark, "unbought"),
    )


RECOMMEND_UNBOUGHT_ITEMS_SQL = f"""
WITH {PAIRS_CTE}, {SCORE_CTES}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM scores ANTI JOIN (SELECT customer_id AS user_id, item_id FROM pairs) USING (user_id, item_id) QUALIFY rank <= 10
"""


def recommend_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top item per product category, with its descriptor."""
    tables = Tables(spark, sf_dir)
    return recommend.top_item_per_category(tables.model(), tables["catalogue"])


RECOMMEND_PER_CATEGORY_SQL = f"""
WITH {SCORE_CTES}, described AS (SELECT item_id, attributes['category'] AS category, {DESCRIPTOR_EXPR} AS product FROM catalogue)
SELECT user_id, category, item_id, product, score FROM scores JOIN described USING (item_id) WHERE category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, category ORDER BY score DESC, item_id) = 1
"""


def top_users_per_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a campaign audience for each item from its top 100 users by score."""
    return recommend.audiences(Tables(spark, sf_dir).model())


TOP_USERS_PER_ITEM_SQL = f"""
WITH {SCORE_CTES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank, user_id, score
FROM scores QUALIFY rank <= 100
"""


def similar_items_by_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by cosine similarity, for use as substitutes."""
    neighbours = recommend.find_nearest_neighbours(Tables(spark, sf_dir).item_vectors())
    return neighbours.toDF("item_id", "rank", "similar_item_id", "similarity")


SIMILAR_ITEMS_BY_FACTORS_SQL = f"""
WITH {ITEM_FACTOR_CTES},
measured AS (SELECT *, sqrt({dot_product_sql("features", "features")}) AS norm FROM items WHERE norm > 0),
cosines AS (
    SELECT a.id AS item_id, b.id AS similar_item_id,
           {dot_product_sql("a.features", "b.features")} / (a.norm * b.norm) AS similarity
    FROM measured a JOIN measured b ON a.id != b.id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id)::INT AS rank,
       similar_item_id, similarity
FROM cosines QUALIFY rank <= 10
"""


def merge_candidate_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the candidate lists from the scoring shards into a single top ten per request."""
    return recommend.merge_candidates(Tables(spark, sf_dir)["candidate_lists"])


MERGE_CANDIDATE_LISTS_SQL = f"""
WITH {CANDIDATE_CTES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM candidates QUALIFY rank <= 10
"""
