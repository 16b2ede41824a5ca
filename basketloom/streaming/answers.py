"""Recommendations as a streaming DataFrame, which callers can write to any sink or transform further.

Requests are served by a single streaming plan: a user lookup in the state store, then scoring against the
broadcast items. Batches are never collected to the driver, and each reads only the requesting users' vectors.
"""

import json
from dataclasses import asdict

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketloom import folders
from basketloom.model import FactorModel
from basketloom.operators.recommend import DEFAULT_K
from basketloom.operators.scoring import Scorer
from basketloom.sources.parted import PartitionedTable, get_period_partition
from basketloom.sources.versions import VersionedOutput
from basketloom.streaming.base import StreamJob
from basketloom.streaming.lookup import DEFAULT_COPIES, StateTable


class ServingModel:
    """A persisted model prepared for streaming, in a directory that must be kept as long as the query checkpoints.

    User vectors become streaming state, so the directory is bound to this model and `k` and rejects any other.
    If the items are too large to broadcast, each user's top k is precomputed and stored instead of the vector.
    """

    def __init__(
        self,
        model: FactorModel,
        folder: str,
        k: int = DEFAULT_K,
        copies: int = DEFAULT_COPIES,
    ):
        spark = model.users.sparkSession
        self._scorer, self._k = Scorer(model.items), k
        versions = VersionedOutput(spark, folder)
        tag = f"{k} {model.stacked().selectExpr('bit_xor(xxhash64(side, id, features))').first()[0]}"
        if not versions.committed():
            users = (
                model.users
                if self._scorer.is_broadcast
                else self._scorer.top(model.users, k)
            )
            with versions.publishing(tag) as path:
                table = StateTable.write(
                    users.withColumnRenamed("id", "user_id"),
                    "user_id",
                    f"{path}/users",
                    copies,
                )
                folders.write_text(spark, f"{path}/_LAYOUT", json.dumps(asdict(table)))
        if versions.tagged(tag) is None:
            raise ValueError(
                f"{folder} belongs to streams that serve another model or k"
            )
        self._users = StateTable(
            **json.loads(folders.read_text(spark, f"{versions.folder(0)}/_LAYOUT"))
        )

    def answers(
        self,
        requests: DataFrame,
        fetch_counter: Accumulator | None = None,
        stable_order: bool = False,
    ) -> DataFrame:
        """Add `item_ids` and `scores` to a stream with a `user_id` column, dropping users without a vector.

        The result can be filtered, joined to tables, deduplicated and aggregated, but Spark does not allow a second
        `applyInPandasWithState` in its plan. `fetch_counter` tracks all users fetched from the state store.
        Start the query within `lookup.few_pages_at_a_time`, or a worker may hold a page per row of a full Arrow batch.
        Set `stable_order` for a cheaper lookup when the requests come from their source without a shuffle.
        """
        matched = self._users.join(requests, fetch_counter, stable_order)
        if self._scorer.is_broadcast:
            vectors = matched.select(
                F.struct(*requests.columns).alias("request"),
                F.expr("user_id AS id"),
                "features",
            )
            matched = self._scorer.annotate(vectors, self._k).select(
                "request.*", "match_ids", "scores"
            )
        return matched.withColumnRenamed("match_ids", "item_ids")


class ImpressionCounter(StreamJob):
    """Maintains (day, item_id, impressions, users, top_score) for recommendations with `sent_at`, including late data.

    A model always recommends the same items to a user, so an exact distinct count of `users` only needs each day's
    visitors, not every user-item pair. Each batch reads the visitors and counts only for the days it contains.
    """

    @property
    def _visitors(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/visitors",
            "day date, user_id bigint",
            get_period_partition("day", 2),
        )

    @property
    def _counts(self) -> PartitionedTable:
        schema = "day date, item_id bigint, impressions bigint, users bigint, top_score double"
        return PartitionedTable(
            self.spark, f"{self.folder}/counts", schema, get_period_partition("day", 7)
        )

    def start(self, recommendations: DataFrame) -> StreamingQuery:
        """Start counting recommendations with a non-null `sent_at`. The job adds no streaming state of its own."""
        with_day = recommendations.where("sent_at IS NOT NULL").withColumn(
            "day", F.expr("date(sent_at)")
        )
        return self._launch(with_day, "append", self._count)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        visit_key = ["day", "user_id"]
        visits = folders.materialize(
            batch_df.groupBy(*visit_key, "item_ids", "scores").count()
        )
        returning_visitors = self._visitors.read(self._visitors.parts_of(visits)).join(
            visits, visit_key, "left_semi"
        )
        flagged_visits = visits.join(
            returning_visitors.withColumn("returning", F.lit(True)), visit_key, "left"
        )
        deltas = flagged_visits.selectExpr(
            "day",
            "inline(arrays_zip(item_ids, scores)) AS (item_id, top_score)",
            "count AS impressions",
            "IF(returning, 0, 1) AS users",
        )
        days = visits.select("day").distinct()
        existing = self._counts.read(self._counts.parts_of(days)).join(
            days, "day", "left_semi"
        )
        sums = (
            F.expr(f"sum({column}) AS {column}") for column in ("impressions", "users")
        )
        counts = (
            existing.unionByName(deltas)
            .groupBy("day", "item_id")
            .agg(*sums, F.expr("max(top_score) AS top_score"))
        )
        # Commit the counts first, so a retry does not count this batch's own visitors as returning.
        self._counts.merge(counts, days, batch_id)
        self._visitors.write(
            flagged_visits.where("returning IS NULL").select(visit_key), batch_id
        )

    def result(self) -> DataFrame:
        return self._counts.read()
