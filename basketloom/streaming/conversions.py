"""Conversion attribution: track which recommendations were followed by a purchase.

A stream-stream join would put all events for a high-volume account in one task. To avoid this skew,
both streams are written to one date-partitioned table. Each batch reads only the days it can affect
and recomputes attribution only for its own users' requests on those days.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketloom.folders import materialize
from basketloom.functions import dates
from basketloom.operators import attribution, matrix
from basketloom.operators.recommend import Recommender
from basketloom.operators.skew import join_dimension
from basketloom.operators.transactions import purchases
from basketloom.sources.feed import parse_transactions
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.lines import filter_valid_rows
from basketloom.sources.parted import PartitionedTable, get_period_partition
from basketloom.sources.requests import parse_requests
from basketloom.streaming.base import StreamJob

_DAYS_PER_PARTITION = 7
_EVENT_SCHEMA = (
    "user_id bigint, at timestamp_ntz, request_id bigint, item_id bigint, rank int"
)
_OUTCOME_SCHEMA = "request_id bigint, user_id bigint, converted boolean, bought_at timestamp_ntz, item_id bigint, rank int"


def _union_requests_and_purchases(
    request_lines: DataFrame, feed_lines: DataFrame, catalogue: DataFrame
) -> DataFrame:
    requests = filter_valid_rows(
        parse_requests(request_lines.filter("sent_at IS NOT NULL"))
    )
    receipts = parse_transactions(feed_lines, brief=True)
    line_items = purchases(
        receipts,
        F.expr("customer_id AS user_id"),
        dates.days_to_timestamp_ntz("date_time").alias("at"),
    )
    purchased_items = line_items.join(
        materialize(matrix.build_catalogue_dictionary(catalogue)), "product"
    )
    return requests.selectExpr("user_id", "sent_at AS at", "request_id").unionByName(
        purchased_items.select("user_id", "at", "item_id"), allowMissingColumns=True
    )


def _filter_recommended_events(
    events: DataFrame, recommender: Recommender
) -> DataFrame:
    """Keep requests the model can serve and purchases of items recommended to the buyer."""
    rank_expr = "nullif(int(array_position(item_ids, item_id)), 0) AS rank"
    ranked = recommender.answer(events).selectExpr(*events.columns, rank_expr)
    return ranked.filter("request_id IS NOT NULL OR rank IS NOT NULL")


class ConversionTracker(StreamJob):
    """Tracks the first purchase of a recommended item in the attribution window of each served, timestamped request."""

    @property
    def _events(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/events",
            _EVENT_SCHEMA,
            get_period_partition("at", _DAYS_PER_PARTITION),
        )

    @property
    def table(self) -> KeyedTable:
        """The output table of conversion outcomes."""
        return KeyedTable(
            self.spark, f"{self.folder}/outcomes", _OUTCOME_SCHEMA, ["request_id"]
        )

    def start(
        self,
        request_lines: DataFrame,
        feed_lines: DataFrame,
        catalogue: DataFrame,
        recommender: Recommender,
        window_hours: int = 48,
    ) -> StreamingQuery:
        """Match requests with purchases up to `window_hours` later, regardless of arrival order."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._events.write(
                _filter_recommended_events(materialize(batch_df), recommender), batch_id
            )
            window_events = materialize(
                self._events_around(self._events.added_by(batch_id), window_hours)
            )
            self.table.upsert(
                attribution.conversions(window_events, window_hours), batch_id
            )

        return self._launch(
            _union_requests_and_purchases(request_lines, feed_lines, catalogue),
            "append",
            write_batch,
        )

    def _events_around(self, new_events: DataFrame, window_hours: int) -> DataFrame:
        """Return the requests that `new_events` add or may convert, plus all purchases that could convert them."""
        window_days = math.ceil(window_hours / 24)
        offsets_expr = f"explode(sequence(IF(request_id IS NULL, {-window_days}, 0), {window_days})) AS shift"
        user_days = materialize(
            new_events.selectExpr("user_id", "at", offsets_expr)
            .groupBy("user_id", F.expr("date_add(date(at), shift) AS day"))
            .agg(F.expr("any(shift <= 0) AS undecided"))
        )
        stored_events = self._events.read(
            self._events.parts_of(user_days.selectExpr("day AS at"))
        )
        window_events = join_dimension(
            stored_events.selectExpr("*", "date(at) AS day"),
            user_days,
            ["user_id", "day"],
        )
        return window_events.filter("undecided OR request_id IS NULL").drop(
            "day", "undecided"
        )

    def result(self) -> DataFrame:
        return self.table.read()
