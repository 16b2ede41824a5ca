"""Serving jobs: streaming recommendations for requested users, and batch precomputation for all users."""

import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketloom.folders import exists, materialize, save_table
from basketloom.jobs.parameters import validate_output_paths, require_non_empty
from basketloom.model import DEFAULT_RANK, FactorModel
from basketloom.operators.recommend import (
    DEFAULT_K,
    Recommender,
    explode_recommendations,
)
from basketloom.sources.factors import load_factors
from basketloom.sources.lines import filter_valid_rows, read_lines
from basketloom.sources.requests import RequestSource, parse_requests
from basketloom.sources.sinks import Sink
from basketloom.streaming.answers import ImpressionCounter, ServingModel
from basketloom.streaming.base import register_cleanup, stop_after_upstream
from basketloom.streaming.lookup import DEFAULT_COPIES, few_pages_at_a_time
from basketloom.streaming.serving import RecommendationServer

_SOCKET_TRIGGER_INTERVAL = "1 second"
_DOWNSTREAM_TRIGGER_INTERVAL = "1 second"
_log = logging.getLogger(__name__)


def _load_model(
    spark: SparkSession,
    user_factors: str | DataFrame,
    item_factors: str | DataFrame,
    output_path: str,
    rank: int,
) -> FactorModel:
    require_non_empty(
        user_factors=user_factors, item_factors=item_factors, output_path=output_path
    )

    def load_vectors(side: str, source: str | DataFrame) -> DataFrame:
        lines = read_lines(spark, source) if isinstance(source, str) else source
        vectors = materialize(
            load_factors(lines, f"{output_path}/quarantine/{side}", rank)
        )
        if vectors.isEmpty():
            _log.warning(
                "the factors of the %s hold no vector of rank %d, so nothing can be recommended",
                side,
                rank,
            )
        return vectors

    return FactorModel(
        load_vectors("users", user_factors), load_vectors("items", item_factors)
    )


def _read_valid_requests(
    spark: SparkSession, requests: RequestSource, strict: bool = False
) -> DataFrame:
    return filter_valid_rows(parse_requests(requests.open(spark)), strict)


def _resolve_trigger_interval(
    requests: RequestSource, interval: str | None
) -> str | None:
    require_non_empty(requests=requests)
    return interval or (_SOCKET_TRIGGER_INTERVAL if requests.is_socket else None)


def start_serving(
    spark: SparkSession,
    *,
    requests: RequestSource,
    user_factors: str | DataFrame,
    item_factors: str | DataFrame,
    output_path: str,
    sink: Sink | None = None,
    k: int = DEFAULT_K,
    rank: int = DEFAULT_RANK,
    interval: str | None = None,
    strict: bool = False,
    echo: bool = False,
    copies: int = DEFAULT_COPIES,
) -> StreamingQuery:
    """Load and validate the factors once, then append the top `k` items for every request.

    Each factor input is a directory of text files or a DataFrame of (line_id, line); malformed lines are
    quarantined under the output path. Malformed requests and unknown users get no response, and in
    strict mode a malformed request fails the job. When restarted with the same output path, the job
    resumes from its checkpoint. With a file source and no `interval`, it stops after processing the available files.

    With a `sink`, responses from a `ServingModel` are written to it, and each micro-batch reads only the requested
    users; a hot user key is spread across `copies` tasks. Without a sink, responses are stored for
    `read_responses`, and also printed if `echo` is set; each micro-batch then scans the cached users, which is
    cheaper when a large fraction of them are requested at once.
    """
    if sink and echo:
        raise ValueError("with a sink there is no echo; choose the console as the sink")
    interval = _resolve_trigger_interval(requests, interval)
    model = _load_model(spark, user_factors, item_factors, output_path, rank)
    if sink:
        serving_model = ServingModel(model, f"{output_path}/model", k, copies)
        responses = serving_model.answers(_read_valid_requests(spark, requests, strict))
        with few_pages_at_a_time(spark):
            return sink.start(responses, f"{output_path}/delivery", interval)
    recommender = Recommender(model, k).hold_ready()
    query = RecommendationServer(spark, output_path, interval).start(
        requests.open(spark), recommender, strict, echo
    )
    return register_cleanup(query, recommender.release)


def start_counted_serving(
    spark: SparkSession,
    *,
    requests: RequestSource,
    user_factors: str | DataFrame,
    item_factors: str | DataFrame,
    output_path: str,
    sink: Sink,
    k: int = DEFAULT_K,
    rank: int = DEFAULT_RANK,
    interval: str | None = None,
    copies: int = DEFAULT_COPIES,
) -> list[StreamingQuery]:
    """Serve to a sink like `start_serving`, and also count the responses' impressions for `read_impressions`.

    Requests must have a `sent_at`. Each of the two queries resumes from its own checkpoint.

    With a Parquet sink, each request is scored once and the impression query streams from the sink's output.
    The job must then keep the same sink, and its files must be retained until they are counted. Other sinks
    cannot be read back, so the impression query looks up and scores the requests independently.
    """
    interval = _resolve_trigger_interval(requests, interval)
    model = _load_model(spark, user_factors, item_factors, output_path, rank)
    serving_model = ServingModel(model, f"{output_path}/model", k, copies)
    responses = serving_model.answers(
        _read_valid_requests(spark, requests), stable_order=True
    )
    impressions_path = f"{output_path}/impressions"
    # An impression query checkpointed with its own lookup can only resume with that lookup.
    read_from_sink = sink.can_be_followed and not exists(
        spark, f"{impressions_path}/checkpoint/state"
    )
    with few_pages_at_a_time(spark), ExitStack() as cleanup_on_failure:
        sink_query = sink.start(responses, f"{output_path}/delivery", interval)
        cleanup_on_failure.callback(sink_query.stop)
        if read_from_sink:
            impression_query = ImpressionCounter(
                spark, impressions_path, interval or _DOWNSTREAM_TRIGGER_INTERVAL
            ).start(sink.follow(responses))
        else:
            impression_query = ImpressionCounter(
                spark, impressions_path, interval
            ).start(responses)
        cleanup_on_failure.pop_all()
    if read_from_sink and not interval:
        stop_after_upstream(sink_query, impression_query)
    return [sink_query, impression_query]


def run_precompute(
    model: FactorModel, pairs: DataFrame, *, output_path: str, k: int = DEFAULT_K
) -> DataFrame:
    """Overwrite the output table with each user's top `k` unpurchased items as (user_id, rank, item_id, score)."""
    require_non_empty(output_path=output_path)
    validate_output_paths(pairs.sparkSession, [pairs, *model], [output_path])
    return save_table(
        explode_recommendations(Recommender(model, k).lists(bought=pairs)), output_path
    )


def read_responses(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all (request_id, user_id, item_ids, scores) rows written by the serving job so far."""
    return RecommendationServer(spark, output_path).result()


def read_impressions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the (day, item_id, impressions, users, top_score) rows written by `start_counted_serving` so far."""
    return ImpressionCounter(spark, f"{output_path}/impressions").result()
