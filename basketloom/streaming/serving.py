"""Streaming jobs that serve recommendation requests."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketloom.folders import RollingCheckpoint, materialize
from basketloom.model import DEFAULT_RANK, FactorModel
from basketloom.operators.ranking import assign_ids_in_scan_order
from basketloom.operators.recommend import (
    DEFAULT_K,
    Recommender,
    explode_recommendations,
)
from basketloom.operators.skew import join_dimension
from basketloom.sources.lines import filter_valid_rows, raise_if_malformed
from basketloom.sources.registry import ModelRegistry, load_release_model
from basketloom.sources.requests import parse_requests
from basketloom.sources.versions import BatchLog
from basketloom.streaming.base import StreamJob, register_cleanup

_IDS_PER_BATCH = 1 << 32
_RECOMMENDATIONS_SCHEMA = (
    "request_id bigint, user_id bigint, item_ids array<bigint>, scores array<double>"
)


def _parse_request_batch(lines_df: DataFrame, batch_id: int) -> DataFrame:
    """Parse a micro-batch of requests, assigning request ids to lines from socket or text file sources."""
    if "request_id" not in lines_df.columns:
        lines_df = assign_ids_in_scan_order(
            lines_df, "request_id", batch_id * _IDS_PER_BATCH
        )
    return parse_requests(lines_df.select("request_id", "line"))


def _recommend_with_status(
    recommender: Recommender, requests_df: DataFrame
) -> DataFrame:
    status = "CASE WHEN user_id IS NULL THEN 'malformed' WHEN item_ids IS NULL THEN 'unknown_user' ELSE 'ok' END"
    return recommender.answer(requests_df, keep_unknown=True).withColumn(
        "status", F.expr(status)
    )


def _print_responses(responses_df: DataFrame) -> None:
    """Print each response as a JSON line, fetching one partition at a time."""
    for (line,) in responses_df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


class RecommendationServer(StreamJob):
    """Appends one (request_id, user_id, item_ids, scores) row for every request that the model can serve."""

    @property
    def _answers(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/answers", _RECOMMENDATIONS_SCHEMA)

    def start(
        self,
        lines_df: DataFrame,
        recommender: Recommender,
        strict: bool = False,
        echo: bool = False,
    ) -> StreamingQuery:
        """Serve the lines, dropping unknown users and, unless `strict` makes them fatal, malformed lines.

        With `echo`, all answers of every stored batch are also printed on the console.
        """

        def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
            requests_df = _parse_request_batch(batch_df, batch_id)
            if strict:
                raise_if_malformed(requests_df)
            self._answers.append(
                recommender.answer(filter_valid_rows(requests_df)), batch_id
            )
            if echo:
                _print_responses(self._answers.read([batch_id]))

        return self._launch(lines_df, "append", serve_batch)

    def result(self) -> DataFrame:
        return self._answers.read()


class DescriptorServer(StreamJob):
    """Appends human-readable responses, one (request_id, user_id, rank, product, score) row per recommended product."""

    @property
    def _answers(self) -> BatchLog:
        schema = (
            "request_id bigint, user_id bigint, rank int, product string, score double"
        )
        return BatchLog(self.spark, f"{self.folder}/answers", schema)

    def start(
        self, lines_df: DataFrame, recommender: Recommender, dictionary_df: DataFrame
    ) -> StreamingQuery:
        """Serve requests, decoding item ids with the (product, product_id) lookup table used in training."""
        products_df = dictionary_df.selectExpr("product_id AS item_id", "product")

        def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
            ranked_df = explode_recommendations(
                recommender.answer(
                    filter_valid_rows(_parse_request_batch(batch_df, batch_id))
                )
            )
            self._answers.append(
                join_dimension(ranked_df, products_df, "item_id").drop("item_id"),
                batch_id,
            )

        return self._launch(lines_df, "append", serve_batch)

    def result(self) -> DataFrame:
        return self._answers.read()


class SwappingServer(StreamJob):
    """Serves each micro-batch from the latest published model, hot-swapping models without a restart.

    Every request produces exactly one row, with the `model_version` and a `status` of 'ok',
    'unknown_user' or 'malformed'. Only 'ok' rows contain recommendations.
    """

    @property
    def _answers(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.folder}/answers",
            f"{_RECOMMENDATIONS_SCHEMA}, status string, model_version int",
        )

    def start(
        self, lines_df: DataFrame, registry: ModelRegistry, k: int = DEFAULT_K
    ) -> StreamingQuery:
        """Serve requests. The first batch to see a new model parses and caches it, releasing the previous one."""
        user_checkpoint, item_checkpoint = RollingCheckpoint(), RollingCheckpoint()
        version = recommender = None

        def release_recommender() -> None:
            if recommender:
                recommender.release()

        def load_latest_model() -> None:
            nonlocal version, recommender
            if (latest_version := registry.latest()) != version:
                release_recommender()
                model = registry.read(latest_version)
                checkpointed_model = FactorModel(
                    user_checkpoint.advance(model.users),
                    item_checkpoint.advance(model.items),
                )
                version, recommender = (
                    latest_version,
                    Recommender(checkpointed_model, k).hold_ready(),
                )

        def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
            requests_df = _parse_request_batch(batch_df, batch_id).select(
                "request_id", "user_id"
            )
            self._answers.append(
                _recommend_with_status(recommender, requests_df).withColumn(
                    "model_version", F.lit(version)
                ),
                batch_id,
            )

        return register_cleanup(
            self._launch(lines_df, "append", serve_batch, prepare=load_latest_model),
            release_recommender,
        )

    def result(self) -> DataFrame:
        return self._answers.read()


class ReleaseSchedule:
    """Routes a request to the latest complete release published as of its `sent_at`, or else to the fallback model.

    `read_releases` must return the current tables of (model_version, published_at), user lines and item lines.
    """

    def __init__(
        self,
        fallback_model: FactorModel,
        read_releases: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
        k: int = DEFAULT_K,
        rank: int = DEFAULT_RANK,
    ):
        self._read_releases = read_releases
        self._k = k
        self._rank = rank
        self._starts: list[tuple[str, int]] = []
        self._incomplete_in: dict[int, set[str]] = {}
        self.recommenders: dict[int | None, Recommender] = {
            None: self._load(fallback_model)
        }

    def _load(self, model: FactorModel) -> Recommender:
        return Recommender(FactorModel(*map(materialize, model)), self._k)

    def refresh(self) -> None:
        """Validate and load newly published releases. An incomplete release is retried if its files change."""
        releases_df, *factor_dfs = self._read_releases()
        sorted_df = releases_df.dropna().orderBy("published_at", "model_version")
        published = sorted_df.selectExpr(
            "string(published_at)", "model_version"
        ).collect()
        files = {file for factor_df in factor_dfs for file in factor_df.inputFiles()}
        for _, version in published:
            if (
                version not in self.recommenders
                and self._incomplete_in.get(version) != files
            ):
                if model := load_release_model(*factor_dfs, version, self._rank):
                    self.recommenders[version] = self._load(model)
                else:
                    self._incomplete_in[version] = files
        self._starts = [
            (published_at, version)
            for published_at, version in published
            if version in self.recommenders
        ]

    def version_at(self, time_col: str) -> Column:
        """Return the model version in effect as of `time_col`, or null for the fallback model."""
        version_cases = [
            F.when(F.expr(f"{time_col} >= TIMESTAMP_NTZ '{published_at}'"), version)
            for published_at, version in self._starts
        ]
        return F.coalesce(*reversed(version_cases), F.lit(None)).cast("bigint")


class ScheduledServer(StreamJob):
    """Serves every request from the model that was live at its event time, however late it arrives.

    The output matches `SwappingServer`, with a null `model_version` for the fallback model. Each row depends only
    on its request, so results are unaffected by arrival order or restarts.
    """

    @property
    def _answers(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.folder}/answers",
            f"{_RECOMMENDATIONS_SCHEMA}, status string, model_version bigint",
        )

    def start(self, lines_df: DataFrame, schedule: ReleaseSchedule) -> StreamingQuery:
        """Serve (request_id, sent_at, line) rows, checking for new releases before each micro-batch."""

        def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
            version_col = schedule.version_at("sent_at").alias("model_version")
            requests_df = materialize(
                parse_requests(batch_df).select("request_id", "user_id", version_col)
            )
            required_versions = [
                row.model_version
                for row in requests_df.select("model_version").distinct().collect()
            ] or [None]
            response_dfs = [
                _recommend_with_status(
                    schedule.recommenders[version],
                    requests_df.filter(requests_df.model_version.eqNullSafe(version)),
                )
                for version in required_versions
            ]
            self._answers.append(reduce(DataFrame.union, response_dfs), batch_id)

        return self._launch(lines_df, "append", serve_batch, prepare=schedule.refresh)

    def result(self) -> DataFrame:
        return self._answers.read()
