"""Recommendations from a factor model. A score is the dot product of a user's and an item's vector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import descriptors, ranked_lists, vectors
from basketloom.model import FactorModel
from basketloom.operators import approximate, matrix, scoring
from basketloom.operators.ranking import top_k
from basketloom.operators.sizing import (
    broadcast_limit,
    collect_if_small,
    estimated_bytes,
)
from basketloom.operators.skew import join_dimension

DEFAULT_K = 10

_STORED_BYTES_PER_CACHED_PART = 8 << 20


def _rename_to_user_columns(matches: DataFrame) -> DataFrame:
    return matches.withColumnsRenamed({"id": "user_id", "match_ids": "item_ids"})


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode `item_ids` and `scores` into one (rank, item_id, score) row per recommendation."""
    return scoring.explode_ranked_lists(recommendations, "item_ids", "item_id")


def attach_user_vectors(parsed_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add `features` and a `status`: 'ok', 'unknown_user', or 'malformed' where `user_id` is null."""
    joined = join_dimension(
        parsed_requests,
        users.selectExpr("id AS user_id", "features"),
        "user_id",
        "left",
    )
    status_sql = "CASE WHEN user_id IS NULL THEN 'malformed' WHEN features IS NULL THEN 'unknown_user' ELSE 'ok' END"
    return joined.withColumn("status", F.expr(status_sql))


class Recommender:
    """Serves top-k recommendations, loading the item factors once and reusing them across request batches."""

    def __init__(self, model: FactorModel, k: int = DEFAULT_K):
        self._users = model.users
        self._scorer = scoring.Scorer(model.items)
        self._k = k

    def hold_ready(self) -> "Recommender":
        """Cache the user factors on the executors, partitioned by id, to avoid file reads when serving requests.

        They should come from a stored table, so that cached partitions can be reloaded after executor loss.
        """
        num_partitions = (
            1 + estimated_bytes(self._users) // _STORED_BYTES_PER_CACHED_PART
        )
        self._users = (
            self._users.repartition(num_partitions, "id")
            .sortWithinPartitions("id")
            .persist()
        )
        return self

    def release(self) -> None:
        """Release all model data held on the executors."""
        self._users.unpersist()
        self._scorer.release()

    def lists(
        self, target_users: DataFrame | None = None, bought: DataFrame | None = None
    ) -> DataFrame:
        """Return (user_id, item_ids, scores) for every user with a vector.

        `target_users` restricts the output to its `user_id` values, and the (customer_id, item_id) pairs in
        `bought` are excluded before ranking.
        """
        users = self._users
        if target_users is not None:
            users = users.join(
                target_users.selectExpr("user_id AS id").distinct(), "id", "left_semi"
            )
        excluded = (
            None
            if bought is None
            else bought.selectExpr("customer_id AS id", "item_id AS match_id")
        )
        return _rename_to_user_columns(self._scorer.top(users, self._k, excluded))

    def answer(self, requests: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add `item_ids` and `scores` to every request, scoring each distinct user once.

        Requests for users without a vector are dropped, or get null lists with `keep_unknown`. When the
        recommendations for the distinct users are small enough to broadcast, requests are not shuffled.
        """
        spark = requests.sparkSession
        how = "left" if keep_unknown else "inner"
        max_broadcast_users = max(0, broadcast_limit(spark)) // (64 + 16 * self._k)
        user_ids = collect_if_small(
            requests.selectExpr("user_id AS id").distinct(), max_broadcast_users
        )
        if user_ids is None:
            responses = join_dimension(requests, self.lists(requests), "user_id", how)
        else:
            users = self._users.join(
                F.broadcast(spark.createDataFrame(user_ids)), "id", "left_semi"
            )
            responses = requests.join(
                F.broadcast(_rename_to_user_columns(self._scorer.top(users, self._k))),
                "user_id",
                how,
            )
        return responses.select(*requests.columns, "item_ids", "scores")


def with_fallback(
    requests: DataFrame, model: FactorModel, pairs: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Recommend items for every request, falling back to the most popular. `source` is 'model' or 'popular'."""
    popular_items = (
        matrix.count_buyers_per_item(pairs).orderBy(F.desc("buyers"), "item_id").take(k)
    )
    popular_ids = F.lit([row.item_id for row in popular_items]).cast("array<bigint>")
    popular_scores = F.lit([row.buyers for row in popular_items]).cast("array<double>")
    responses = Recommender(model, k).answer(requests, keep_unknown=True)
    return responses.select(
        *requests.columns,
        F.expr("IF(item_ids IS NULL, 'popular', 'model') AS source"),
        F.coalesce("item_ids", popular_ids).alias("item_ids"),
        F.coalesce("scores", popular_scores).alias("scores"),
    )


def top_item_per_category(model: FactorModel, catalogue: DataFrame) -> DataFrame:
    """Return each user's highest-scoring item in each catalogue category, with its descriptor."""
    categorised = catalogue.select(
        F.expr("item_id AS id"),
        F.expr("try_element_at(attributes, 'category') AS section"),
        descriptors.describe("attributes").alias("product"),
    ).filter("section IS NOT NULL")
    matches = scoring.Scorer(model.items.join(categorised, "id")).top(model.users, 1)
    best = matches.selectExpr(
        "id AS user_id",
        "section AS category",
        "match_ids[0] AS item_id",
        "scores[0] AS score",
    )
    enriched = join_dimension(
        best, categorised.selectExpr("id AS item_id", "product"), "item_id"
    )
    return enriched.select("user_id", "category", "item_id", "product", "score")


def audiences(model: FactorModel, num_users: int = 100) -> DataFrame:
    """Return (item_id, rank, user_id, score) for each item's `num_users` highest-scoring users."""
    matches = scoring.top_k_for_small_query_set(model.items, model.users, num_users)
    return scoring.explode_ranked_lists(matches).toDF(
        "item_id", "rank", "user_id", "score"
    )


def recommend_approximate(model: FactorModel, k: int = DEFAULT_K) -> DataFrame:
    """Return approximate top-k (user_id, item_ids, scores), scoring only a candidate set for each user."""
    return _rename_to_user_columns(
        approximate.CellSearch(model.users, model.items, k).lists()
    )


def find_nearest_neighbours(
    factors: DataFrame, k: int = DEFAULT_K, exact: bool = True
) -> DataFrame:
    """Return (id, rank, neighbour_id, similarity) for the top `k` by cosine, without self-matches or zero vectors."""
    nonzero_factors = factors.filter(vectors.has_nonzero_norm("features"))
    if exact:
        matches = scoring.Scorer(nonzero_factors, scoring.COSINE).top(
            nonzero_factors, k + 1
        )
    else:
        matches = approximate.CellSearch(
            nonzero_factors, nonzero_factors, k + 1, scoring.COSINE
        ).lists()
    neighbours_sql = f"slice(filter(arrays_zip(match_ids, scores), match -> match.match_ids != id), 1, {k})"
    return matches.selectExpr(
        "id", f"posexplode({neighbours_sql}) AS (place, match)"
    ).selectExpr(
        "id",
        "place + 1 AS rank",
        "match.match_ids AS neighbour_id",
        "match.scores AS similarity",
    )


def merge_candidates(candidate_lists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Merge each request's per-shard candidate lists into its top `k` (rank, item_id, score) rows.

    Items are not deduplicated across shards, so an item returned by two shards may appear twice.
    """
    deduplicated = candidate_lists.select(
        "request_id", "shard", "item_ids", "scores"
    ).distinct()
    candidates = deduplicated.select(
        "request_id", F.inline(ranked_lists.zip_scored_items("item_ids", "scores"))
    )
    return top_k(candidates.withColumn("score", -candidates.cost), ["request_id"], k)
