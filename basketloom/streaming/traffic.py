"""Traffic metrics for the (sent_at, line) request stream. Requests with a null timestamp are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketloom.folders import materialize
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.lines import filter_valid_rows
from basketloom.sources.parted import PartitionedTable, get_period_partition
from basketloom.sources.requests import parse_requests
from basketloom.streaming.base import StreamJob

SESSION_GAP = "30 minutes"

_DAYS_PER_PARTITION = 2


class RequestRates(StreamJob):
    """Counts requests, malformed lines, unknown users and distinct servable users per time window."""

    @property
    def table(self) -> KeyedTable:
        """The table of request counts per window and user."""
        schema = (
            "window_start timestamp_ntz, user_id bigint, requests bigint, known boolean"
        )
        return KeyedTable(
            self.spark, f"{self.folder}/callers", schema, ["window_start", "user_id"]
        )

    def start(
        self,
        lines_df: DataFrame,
        users_df: DataFrame,
        window_duration: str = "5 minutes",
    ) -> StreamingQuery:
        """Count requests per window and user, so distinct counts stay exact. `users_df` has one row per known `id`."""
        known_users_df = materialize(
            users_df.selectExpr("id AS user_id", "true AS known")
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = materialize(batch_df)
            matched_users_df = known_users_df.join(updates_df, "user_id", "left_semi")
            self.table.upsert(
                updates_df.join(matched_users_df, "user_id", "left"), batch_id
            )

        counts_df = (
            parse_requests(lines_df)
            .groupBy(F.window("sent_at", window_duration), "user_id")
            .count()
        )
        user_counts_df = counts_df.selectExpr(
            "window.start AS window_start", "user_id", "count AS requests"
        )
        return self._launch(user_counts_df, "update", upsert_batch)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("window_start")
            .agg(
                F.expr("sum(requests) AS requests"),
                F.expr("sum(IF(user_id IS NULL, requests, 0)) AS malformed"),
                F.expr(
                    "sum(IF(user_id IS NOT NULL AND known IS NULL, requests, 0)) AS unknown_user"
                ),
                F.expr("sum(IF(known, requests, 0)) AS servable"),
                F.expr("count(known) AS users"),
            )
        )


def _aggregate_spans(spans_df: DataFrame, *keys: Column | str) -> DataFrame:
    return spans_df.groupBy(*keys).agg(
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        F.expr("sum(requests) AS requests"),
    )


def _merge_session_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's spans that overlap or are at most `SESSION_GAP` apart."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY started_at"
    previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = spans_df.selectExpr(
        "*", f"started_at - {previous_end} > INTERVAL {SESSION_GAP} AS paused"
    )
    return _aggregate_spans(
        flagged_df.selectExpr("*", f"count_if(paused) OVER ({window_spec}) AS run"),
        *keys,
        "run",
    ).drop("run")


class RequestSessions(StreamJob):
    """Sessionizes each user's requests, ending a session after more than 30 minutes of inactivity.

    Sessions are stored per user and day, and a micro-batch updates only the days it has requests for. It first
    pre-aggregates them to one span per 30-minute tumbling window, so even the busiest user yields at most 48 a day.
    Unlike Spark's session window, this needs no watermark. Only sessions near midnight remain to be
    merged at read time.
    """

    @property
    def _days(self) -> PartitionedTable:
        session_type = "struct<started_at: timestamp_ntz, ended_at: timestamp_ntz, requests: bigint>"
        schema = f"user_id bigint, day date, sessions array<{session_type}>"
        partition_expr = get_period_partition("day", _DAYS_PER_PARTITION)
        return PartitionedTable(
            self.spark, f"{self.folder}/sessions", schema, partition_expr
        )

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        """Start sessionizing well-formed requests. The job keeps no state outside its table."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_spans_df = materialize(
                _aggregate_spans(
                    batch_df, "user_id", "day", F.window("started_at", SESSION_GAP)
                ).drop("window")
            )
            keys_df = new_spans_df.select("user_id", "day")
            existing_df = self._days.read(self._days.parts_of(keys_df)).join(
                keys_df, keys_df.columns, "left_semi"
            )
            existing_spans_df = existing_df.selectExpr(
                "user_id", "day", "inline(sessions)"
            )
            by_user_day = _merge_session_spans(
                existing_spans_df.unionByName(new_spans_df), "user_id", "day"
            ).groupBy("user_id", "day")
            sessions_expr = F.expr(
                "collect_list(struct(started_at, ended_at, requests)) AS sessions"
            )
            self._days.merge(by_user_day.agg(sessions_expr), keys_df, batch_id)

        spans_df = filter_valid_rows(
            parse_requests(lines_df.filter("sent_at IS NOT NULL"))
        ).selectExpr(
            "user_id",
            "date(sent_at) AS day",
            "sent_at AS started_at",
            "sent_at AS ended_at",
            "1L AS requests",
        )
        return self._launch(spans_df, "append", upsert_batch)

    def result(self) -> DataFrame:
        sessions_df = self._days.read().selectExpr("user_id", "inline(sessions)")
        near_midnight = F.expr(
            f"date(started_at - INTERVAL {SESSION_GAP}) < date(ended_at + INTERVAL {SESSION_GAP})"
        )
        return sessions_df.filter(~near_midnight).unionByName(
            _merge_session_spans(sessions_df.filter(near_midnight), "user_id")
        )
