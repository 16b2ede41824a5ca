"""Queries that load, validate, train and evaluate matrix factorization models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.folders import materialize, create_scratch_folder
from basketloom.jobs import release, train
from basketloom.model import DEFAULT_RANK, RANKING_SETTINGS, FactorModel, ModelSettings
from basketloom.operators import evaluation, factorization, matrix, segments
from basketloom.operators.recommend import Recommender, explode_recommendations
from basketloom.plans.shared_sql import (
    FEED_CTES,
    ITEM_IDS_CTE,
    ITEM_FACTOR_CTES,
    PAIRS_CTE,
    SCORE_CTES,
    USER_FACTOR_CTES,
    dot_product_sql,
    top_ten_lists_sql,
    factor_ctes,
)
from basketloom.schemas import FACTORS_SCHEMA
from basketloom.sources import factors, feed
from basketloom.sources.registry import find_latest_release
from basketloom.sources.tables import Tables


def convert_factor_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the saved factors, deduplicate them by id, and return one row per weight from the rewritten files."""
    tables = Tables(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "model")
    model = train.run_factor_cleanup(
        tables["user_factor_lines"], tables["item_factor_lines"], output_path=output_dir
    )
    return factors.explode_weights(model.stacked())


CONVERT_FACTOR_FILES_SQL = f"""
WITH {USER_FACTOR_CTES}, {ITEM_FACTOR_CTES}
SELECT side, id, generate_subscripts(features, 1)::INT AS dim, unnest(features) AS weight
FROM (SELECT 'user' AS side, * FROM users UNION ALL SELECT 'item', * FROM items)
"""


def factor_model_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report malformed lines, duplicate ids, zero vectors and training pair coverage for both factor files."""
    tables = Tables(spark, sf_dir)

    def audit_side(side: str, id_column: str) -> DataFrame:
        parsed = factors.parse_factors(tables[f"{side}_factor_lines"])
        metrics = evaluation.audit_factors(
            parsed, tables.pairs().selectExpr(f"{id_column} AS id")
        )
        return metrics.selectExpr(f"'{side}' AS side", "*")

    return audit_side("user", "customer_id").union(audit_side("item", "item_id"))


def _audit_sql(side: str, id_column: str) -> str:
    return f"""
    SELECT '{side}' AS side, total_lines, total_lines - sound AS malformed, sound - vectors AS superseded, vectors,
           (SELECT count(*) FROM {side}s WHERE list_min(features) = 0 AND list_max(features) = 0) AS zero_vectors,
           (SELECT count(DISTINCT {id_column}) FROM pairs WHERE {id_column} NOT IN (SELECT id FROM {side}s)) AS missing,
           (SELECT count(*) FROM {side}s WHERE id NOT IN (SELECT {id_column} FROM pairs)) AS unused
    FROM (SELECT count(*) AS total_lines FROM {side}_factor_lines),
         (SELECT count(*) AS sound, count(DISTINCT id) AS vectors FROM {side}_lines)"""


FACTOR_MODEL_AUDIT_SQL = f"""
WITH {USER_FACTOR_CTES}, {ITEM_FACTOR_CTES}, {PAIRS_CTE} {_audit_sql("user", "customer_id")} UNION ALL {_audit_sql("item", "item_id")}
"""


def train_factor_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the training job on the pairs CSV with its default settings, and return the saved vectors."""
    output_dir = create_scratch_folder(spark, "training")
    model = train.run_training(
        spark,
        input_path=Tables(spark, sf_dir).as_text_folder("pair_lines"),
        users_path=f"{output_dir}/users",
        items_path=f"{output_dir}/items",
        quarantine_path=f"{output_dir}/quarantine",
    )
    return model.stacked()


def train_implicit_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save an implicit-feedback ranking model that treats unobserved pairs as weak negatives."""
    model = factorization.train(Tables(spark, sf_dir).pairs(), RANKING_SETTINGS)
    return factors.save_model(model, create_scratch_folder(spark, "model")).stacked()


def train_on_ratings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train two models on purchase counts: explicit (counts as targets) and implicit (counts as weights)."""
    tables = Tables(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "models")
    purchases = matrix.encode_purchases(
        tables["receipts"], matrix.build_catalogue_dictionary(tables["catalogue"])
    )
    ratings = materialize(purchases.withColumnRenamed("purchases", "rating"))
    explicit, implicit = (
        train.run_rating_training(
            ratings, output_path=f"{output_dir}/{feedback}", settings=settings
        )
        .stacked()
        .withColumn("feedback", F.lit(feedback))
        for feedback, settings in (
            ("explicit", ModelSettings()),
            ("implicit", RANKING_SETTINGS),
        )
    )
    stacked_ratings = ratings.selectExpr(
        "stack(2, 'user', customer_id, 'item', item_id) AS (side, id)", "rating"
    )
    rating_sums = stacked_ratings.groupBy("side", "id").agg(
        F.expr("sum(rating) AS rating_sum")
    )
    vectors = explicit.union(implicit).join(rating_sums, ["side", "id"])
    return vectors.select("feedback", "side", "id", "rating_sum", "features")


def refine_factor_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warm-start training from the saved item vectors, and return one row per saved weight."""
    tables = Tables(spark, sf_dir)
    model = train.run_warm_start_training(
        tables.pairs(),
        tables.item_vectors(),
        output_path=create_scratch_folder(spark, "model"),
    )
    return factors.explode_weights(model.stacked())


def fold_in_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold in the customers missing from the saved model, and return one row per new weight."""
    tables = Tables(spark, sf_dir)
    new_user_vectors = train.run_fold_in(
        tables.pairs(),
        tables.model(),
        output_path=create_scratch_folder(spark, "new-users"),
    )
    return factors.explode_weights(new_user_vectors).withColumnRenamed("id", "user_id")


def tune_factor_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare rank and regularization settings by recall on held-out purchases."""
    trials = train.run_tuning(
        Tables(spark, sf_dir).pairs(),
        output_path=create_scratch_folder(spark, "tuning"),
    )
    return trials.selectExpr(
        "int(rank) AS num_factors",
        "CAST(penalty AS decimal(2, 1)) AS penalty",
        "test_pairs",
        "baseline_recall",
        "recall",
        "chosen",
    )


def score_known_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved model's score and squared error for each observed pair."""
    tables = Tables(spark, sf_dir)
    return evaluation.score_pairs(tables.pairs(), tables.model(), DEFAULT_RANK)


SCORE_KNOWN_PAIRS_SQL = f"""
WITH {USER_FACTOR_CTES}, {ITEM_FACTOR_CTES}, {PAIRS_CTE}
SELECT customer_id, item_id, {dot_product_sql("u.features", "i.features")} AS score, (1 - score) ** 2 AS squared_error
FROM pairs LEFT JOIN users u ON customer_id = u.id LEFT JOIN items i ON item_id = i.id
"""


def evaluate_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision@10, recall@10 and NDCG@10 for each user against their purchases in the feed."""
    tables = Tables(spark, sf_dir)
    receipts = feed.parse_transactions(tables.feed_lines(), brief=True)
    interactions = matrix.build_interactions(
        receipts, matrix.build_catalogue_dictionary(tables["catalogue"])
    )
    return evaluation.compute_ranking_metrics(interactions, tables.model())


EVALUATE_RECOMMENDATIONS_SQL = f"""
WITH {FEED_CTES}, {ITEM_IDS_CTE}, {SCORE_CTES},
owned AS (SELECT DISTINCT customer_id AS user_id, item_id FROM feed_entries JOIN item_ids USING (product)),
placed AS (
    SELECT user_id, rank, row_number() OVER (PARTITION BY user_id) AS ideal
    FROM owned LEFT JOIN top_ten USING (user_id, item_id) WHERE user_id IN (SELECT id FROM users))
SELECT user_id, count(*) AS bought, count(rank) AS hits, hits / 10 AS precision_at_10, hits / bought AS recall_at_10,
       coalesce(sum(1 / log2(rank + 1)), 0) / sum(1 / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg_at_10
FROM placed GROUP BY user_id
"""


def recommendation_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recommendation and buyer counts per item, including items that are never recommended."""
    tables = Tables(spark, sf_dir)
    return evaluation.compute_item_exposure(tables.pairs(), tables.model())


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {PAIRS_CTE}, {SCORE_CTES}
SELECT id AS item_id, count(rank) AS listed, count(*) FILTER (rank = 1) AS listed_first, avg(rank) AS mean_rank,
       (SELECT count(*) FROM pairs WHERE pairs.item_id = id) AS buyers
FROM items LEFT JOIN top_ten ON id = top_ten.item_id GROUP BY id
"""


def segment_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the saved user vectors into eight segments, and return each user's distance to their centroid."""
    user_vectors = Tables(spark, sf_dir).user_vectors()
    return segments.segment_vectors(user_vectors, DEFAULT_RANK).withColumnRenamed(
        "id", "user_id"
    )


def compare_model_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each user's top ten in the saved model and the latest complete release; empty if none exists."""
    tables = Tables(spark, sf_dir)
    saved_model = tables.model()
    latest_release = find_latest_release(
        tables["model_releases"],
        tables["release_user_lines"],
        tables["release_item_lines"],
    )
    if latest_release is None:
        saved_model = FactorModel(saved_model.users.limit(0), saved_model.items)
    version, model = latest_release or (0, saved_model)
    changes = evaluation.compare_recommendations(saved_model, model)
    return changes.selectExpr(
        "user_id", f"{version}L AS model_version", "* EXCEPT (user_id)"
    )


_LATEST_RELEASE_CTES = f"""{factor_ctes("any_user", "release_user_lines")}, {factor_ctes("any_item", "release_item_lines")},
newest AS (
    SELECT max(model_version) AS model_version FROM model_releases
    SEMI JOIN (FROM release_user_lines SEMI JOIN any_user_lines USING (line_id)) USING (model_version)
    SEMI JOIN (FROM release_item_lines SEMI JOIN any_item_lines USING (line_id)) USING (model_version)),
{factor_ctes("new_user", "release_user_lines SEMI JOIN newest USING (model_version)")},
{factor_ctes("new_item", "release_item_lines SEMI JOIN newest USING (model_version)")},
new_lists AS ({top_ten_lists_sql("new_users", "new_items")})"""

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH {USER_FACTOR_CTES}, {ITEM_FACTOR_CTES}, {_LATEST_RELEASE_CTES},
paired AS (
    SELECT user_id, o.item_ids AS old_item_ids, n.item_ids AS new_item_ids,
           o.item_ids IS NOT NULL AND n.item_ids IS NOT NULL AS in_both
    FROM ({top_ten_lists_sql("users", "items")}) o FULL JOIN new_lists n USING (user_id))
SELECT user_id, model_version, old_item_ids, new_item_ids,
    CASE WHEN in_both THEN len(list_intersect(old_item_ids, new_item_ids))::INT END AS kept,
    CASE WHEN in_both THEN coalesce(list_sum(list_transform(list_distinct(old_item_ids || new_item_ids), lambda item:
        abs(coalesce(list_position(old_item_ids, item), 11) - coalesce(list_position(new_item_ids, item), 11))
    )), 0)::INT END AS rank_shift
FROM paired, newest WHERE model_version IS NOT NULL
"""


def recommend_from_newest_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's exact top ten from the latest complete release, where both user and item counts scale."""
    tables = Tables(spark, sf_dir)
    latest_release = find_latest_release(
        tables["model_releases"],
        tables["release_user_lines"],
        tables["release_item_lines"],
    )
    empty_factors = spark.createDataFrame([], FACTORS_SCHEMA)
    version, model = latest_release or (0, FactorModel(empty_factors, empty_factors))
    return explode_recommendations(Recommender(model).lists()).selectExpr(
        f"{version}L AS model_version", "*"
    )


RECOMMEND_FROM_NEWEST_RELEASE_SQL = f"""
WITH {_LATEST_RELEASE_CTES}
SELECT model_version, user_id, generate_subscripts(scores, 1)::INT AS rank, unnest(item_ids) AS item_id,
       unnest(scores) AS score
FROM new_lists, newest
"""


def retrain_and_publish_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the release job, and return the retrained vectors with the backtest metrics and publish decision."""
    tables = Tables(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "release")
    result = release.run_release(
        tables["receipts"],
        tables.feed_lines(),
        tables["catalogue"],
        tables.model(),
        output_path=f"{output_dir}/runs",
        registry_path=f"{output_dir}/live",
    )
    return result.model.stacked().selectExpr(
        "*",
        f"{result.saved_hits}L AS saved_hits",
        f"{result.new_hits}L AS new_hits",
        f"{result.published} AS published",
    )
