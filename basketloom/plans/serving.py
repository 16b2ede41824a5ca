"""Queries that replay the requests or the candidate lists as a stream, and return the final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.folders import materialize, create_scratch_folder
from basketloom.jobs import chain, serve
from basketloom.model import FactorModel
from basketloom.operators.recommend import Recommender, explode_recommendations
from basketloom.plans.shared_sql import (
    CANDIDATE_CTES,
    FEED_CTES,
    ITEM_IDS_CTE,
    ITEM_FACTOR_CTES,
    REQUESTS_CTE,
    SCORE_CTES,
    USER_FACTOR_CTES,
    dot_product_sql,
    timestamp_sql,
    top_ten_lists_sql,
    factor_ctes,
)
from basketloom.sources.replay import (
    write_replay_files,
    replay_in_order,
    replay_as_stream,
)
from basketloom.sources.requests import RequestSource
from basketloom.sources.sinks import Sink
from basketloom.sources.tables import Tables
from basketloom.streaming.candidates import CandidateMerger, DeadlineMerger
from basketloom.streaming.conversions import ConversionTracker
from basketloom.streaming.expiry import ExpiringMerger
from basketloom.streaming.serving import ReleaseSchedule, ScheduledServer
from basketloom.streaming.traffic import RequestRates, RequestSessions


def _request_folder(tables: Tables) -> RequestSource:
    replay_files = write_replay_files(tables["request_lines"])
    return RequestSource(replay_files.path, "parquet", replay_files.files_per_batch)


def serve_recommendations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the serving job over all requests, and return the ten ranked items of each response."""
    tables = Tables(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "serving")
    serve.start_serving(
        spark,
        requests=_request_folder(tables),
        user_factors=tables["user_factor_lines"],
        item_factors=tables["item_factor_lines"],
        output_path=output_dir,
    ).awaitTermination()
    return explode_recommendations(serve.read_responses(spark, output_dir))


SERVE_RECOMMENDATIONS_JOB_SQL = f"""
WITH {REQUESTS_CTE}, {SCORE_CTES} SELECT request_id, user_id, rank, item_id, score FROM requests JOIN top_ten USING (user_id)
"""


def transactions_to_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ETL, training and serving pipeline, from the raw feed to human-readable recommendations."""
    tables = Tables(spark, sf_dir)
    return chain.run_pipeline(
        spark,
        input_path=tables.as_text_folder("txn_lines"),
        requests=_request_folder(tables),
        output_path=create_scratch_folder(spark, "chain"),
    )


def stream_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve all requests with one streaming query that writes to a file sink, and return the written responses."""
    tables = Tables(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "serving")
    serve.start_serving(
        spark,
        requests=_request_folder(tables),
        user_factors=tables["user_factor_lines"],
        item_factors=tables["item_factor_lines"],
        output_path=output_dir,
        sink=Sink("parquet", f"{output_dir}/answers"),
    ).awaitTermination()
    schema = "request_id bigint, sent_at timestamp_ntz, user_id bigint, item_ids array<bigint>, scores array<double>"
    return spark.read.schema(schema).parquet(f"{output_dir}/answers")


STREAM_ANSWERS_SQL = f"""
WITH {REQUESTS_CTE}, {USER_FACTOR_CTES}, {ITEM_FACTOR_CTES}
SELECT request_id, sent_at, user_id, item_ids, scores FROM requests JOIN ({top_ten_lists_sql("users", "items")}) USING (user_id)
"""


def stream_served_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write responses to a file sink, and aggregate their stream into daily impressions and unique users per item."""
    tables = Tables(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "serving")
    queries = serve.start_counted_serving(
        spark,
        requests=_request_folder(tables),
        user_factors=tables["user_factor_lines"],
        item_factors=tables["item_factor_lines"],
        output_path=output_dir,
        sink=Sink("parquet", f"{output_dir}/answers"),
    )
    for query in queries:
        query.awaitTermination()
    return serve.read_impressions(spark, output_dir)


STREAM_SERVED_IMPRESSIONS_SQL = f"""
WITH {REQUESTS_CTE}, {SCORE_CTES}
SELECT sent_at::DATE AS day, item_id, count(*) AS impressions, count(DISTINCT user_id) AS users, max(score) AS top_score
FROM requests JOIN top_ten USING (user_id) WHERE sent_at IS NOT NULL GROUP BY ALL
"""


def stream_model_swap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve each request once from the complete release live at its event time, falling back to the saved model."""
    tables = Tables(spark, sf_dir)
    schedule = ReleaseSchedule(
        tables.model(),
        lambda: (
            tables["model_releases"],
            tables["release_user_lines"],
            tables["release_item_lines"],
        ),
    )
    server = ScheduledServer(spark, create_scratch_folder(spark, "serving"))
    return server.catch_up(tables.as_stream("request_lines"), schedule)


def _versioned_factor_ctes(side: str) -> str:
    return f"""{factor_ctes(f"any_{side}", f"release_{side}_lines")},
all_{side}s AS (
    SELECT model_version, id, arg_max(features, line_id) AS features
    FROM release_{side}_lines JOIN any_{side}_lines USING (line_id) SEMI JOIN model_releases USING (model_version)
    GROUP BY ALL UNION ALL SELECT NULL, id, features FROM {side}s)"""


STREAM_MODEL_SWAP_SQL = f"""
WITH {REQUESTS_CTE}, {USER_FACTOR_CTES}, {ITEM_FACTOR_CTES}, {_versioned_factor_ctes("user")}, {_versioned_factor_ctes("item")},
complete AS (FROM model_releases SEMI JOIN all_users USING (model_version) SEMI JOIN all_items USING (model_version)),
routed AS (
    SELECT request_id, user_id, first(model_version ORDER BY published_at DESC, model_version DESC) AS serving
    FROM requests LEFT JOIN complete ON published_at <= sent_at GROUP BY ALL),
lists AS (
    SELECT model_version, id, list(item ORDER BY score DESC, item) FILTER (item IS NOT NULL) AS item_ids,
           list(score ORDER BY score DESC) FILTER (item IS NOT NULL) AS scores
    FROM (SELECT u.model_version, u.id, i.id AS item, {dot_product_sql("u.features", "i.features")} AS score
          FROM all_users u LEFT JOIN all_items i ON u.model_version IS NOT DISTINCT FROM i.model_version)
    GROUP BY ALL)
SELECT request_id, user_id, if(id IS NULL, NULL, coalesce(item_ids[:10], [])) AS item_ids,
       if(id IS NULL, NULL, coalesce(scores[:10], [])) AS scores,
       CASE WHEN user_id IS NULL THEN 'malformed' WHEN id IS NULL THEN 'unknown_user' ELSE 'ok' END AS status,
       serving AS model_version
FROM routed LEFT JOIN lists ON id = user_id AND serving IS NOT DISTINCT FROM model_version
"""


def stream_merge_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the merged top ten for each request that has candidate lists from all four shards."""
    # Replay in shard order so that a request's candidate lists span several micro-batches.
    candidate_stream = replay_as_stream(
        Tables(spark, sf_dir)["candidate_lists"].sortWithinPartitions("shard")
    )
    return CandidateMerger(spark, create_scratch_folder(spark, "merged")).catch_up(
        candidate_stream
    )


STREAM_MERGE_CANDIDATES_SQL = f"""
WITH {CANDIDATE_CTES},
complete AS (SELECT request_id FROM sent_lists WHERE shard BETWEEN 0 AND 3 GROUP BY ALL HAVING count(*) = 4)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM candidates JOIN complete USING (request_id) WHERE shard BETWEEN 0 AND 3 QUALIFY rank <= 10
"""


def stream_candidates_with_deadline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the candidate lists emitted within five seconds of each request's first list."""
    job = DeadlineMerger(spark, create_scratch_folder(spark, "deadline"))
    return job.catch_up(Tables(spark, sf_dir).as_stream("candidate_lists"))


STREAM_CANDIDATES_WITH_DEADLINE_SQL = f"""
WITH {CANDIDATE_CTES},
on_time AS (
    SELECT request_id, shard, min(emitted_at) OVER (PARTITION BY request_id) AS opened_at
    FROM sent_lists WHERE shard BETWEEN 0 AND 3 QUALIFY emitted_at <= opened_at + INTERVAL 5 SECOND),
answers AS (
    SELECT request_id, list(item_id ORDER BY score DESC, item_id)[:10] AS item_ids
    FROM candidates JOIN on_time USING (request_id, shard) GROUP BY ALL)
SELECT request_id, opened_at, count(*)::INT AS shards_on_time, count(*) < 4 AS timed_out,
       coalesce(item_ids, []) AS item_ids
FROM on_time LEFT JOIN answers USING (request_id) GROUP BY ALL
"""


def stream_expire_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark each request as 'complete', or as 'expired' with the shards still missing after ten minutes.

    Candidate lists are replayed in event-time order; a null timestamp sorts as the request's earliest one.
    Incomplete requests from the last eleven minutes are still pending when the input ends and are not emitted.
    """
    job = ExpiringMerger(spark, create_scratch_folder(spark, "expiry"))
    event_time_expr = (
        "coalesce(emitted_at, min(emitted_at) OVER (PARTITION BY request_id))"
    )
    sort_key = F.expr(
        f"({event_time_expr} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '1' SECOND"
    )
    for candidate_stream in replay_in_order(
        Tables(spark, sf_dir)["candidate_lists"], sort_key
    ):
        job.catch_up(candidate_stream)
    return job.result()


STREAM_EXPIRE_REQUESTS_SQL = f"""
WITH {CANDIDATE_CTES},
counted AS (
    SELECT request_id, shard, min(emitted_at) OVER (PARTITION BY request_id) AS opened_at,
           max(emitted_at) OVER () AS latest
    FROM sent_lists WHERE shard BETWEEN 0 AND 3 QUALIFY (emitted_at > opened_at + INTERVAL 10 MINUTE) IS NOT TRUE),
outcomes AS (
    SELECT request_id, opened_at, list(shard) AS heard FROM counted GROUP BY request_id, opened_at, latest
    HAVING count(*) = 4 OR epoch_ms(opened_at + INTERVAL 11 MINUTE) < epoch_ms(latest)),
answers AS (
    SELECT request_id, list(item_id ORDER BY score DESC, item_id)[:10] AS item_ids,
           list(score ORDER BY score DESC)[:10] AS scores
    FROM candidates JOIN counted USING (request_id, shard) GROUP BY ALL)
SELECT request_id, if(len(heard) = 4, 'complete', 'expired') AS status, opened_at,
       list_filter([0, 1, 2, 3], lambda shard: NOT list_contains(heard, shard)) AS missing_shards,
       coalesce(item_ids, []) AS item_ids, coalesce(scores, []) AS scores
FROM outcomes LEFT JOIN answers USING (request_id)
"""


def stream_request_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, malformed and unknown-user requests per five-minute tumbling window."""
    tables = Tables(spark, sf_dir)
    job = RequestRates(spark, create_scratch_folder(spark, "rates"))
    return job.catch_up(tables.as_stream("request_lines"), tables.user_vectors())


STREAM_REQUEST_RATES_SQL = f"""
WITH {REQUESTS_CTE}, {USER_FACTOR_CTES}
SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start, count(*) AS requests,
       count(*) - count(user_id) AS malformed, count(user_id) - count(id) AS unknown_user,
       count(id) AS servable, count(DISTINCT id) AS users
FROM requests LEFT JOIN users ON user_id = id WHERE sent_at IS NOT NULL GROUP BY 1
"""


def stream_request_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the request stream by user."""
    job = RequestSessions(spark, create_scratch_folder(spark, "sessions"))
    return job.catch_up(Tables(spark, sf_dir).as_stream("request_lines"))


STREAM_REQUEST_SESSIONS_SQL = f"""
WITH {REQUESTS_CTE},
marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY user_id ORDER BY sent_at) + INTERVAL 30 MINUTE AS paused
    FROM requests WHERE user_id IS NOT NULL AND sent_at IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY sent_at) AS session FROM marked)
SELECT user_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS requests
FROM numbered GROUP BY user_id, session
"""


def stream_recommendation_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each served request as converted if the user purchased a recommended item within 48 hours."""
    tables = Tables(spark, sf_dir)
    recommender = Recommender(
        FactorModel(materialize(tables.user_vectors()), tables.item_vectors())
    ).hold_ready()
    job = ConversionTracker(spark, create_scratch_folder(spark, "conversions"))
    request_stream = tables.as_stream("request_lines")
    feed_stream = tables.as_stream("txn_lines")
    try:
        return job.catch_up(
            request_stream, feed_stream, tables["catalogue"], recommender
        )
    finally:
        recommender.release()


STREAM_RECOMMENDATION_CONVERSIONS_SQL = f"""
WITH {FEED_CTES}, {ITEM_IDS_CTE}, {REQUESTS_CTE}, {SCORE_CTES},
listed_purchases AS (
    SELECT user_id AS buyer, {timestamp_sql()} AS bought_at, top_ten.item_id, rank
    FROM feed_entries JOIN item_ids USING (product)
    JOIN top_ten ON user_id = customer_id AND top_ten.item_id = item_ids.item_id)
SELECT request_id, user_id, buyer IS NOT NULL AS converted, bought_at, item_id, rank
FROM requests JOIN users ON user_id = id
LEFT JOIN listed_purchases ON buyer = user_id AND bought_at BETWEEN sent_at AND sent_at + INTERVAL 48 HOUR
WHERE sent_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY bought_at, rank) = 1
"""
