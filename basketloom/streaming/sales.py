"""Streaming sales metrics over the transaction feed. Every well-formed line counts as one transaction."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketloom.folders import materialize
from basketloom.functions import dates
from basketloom.operators.ranking import top_per_group
from basketloom.operators.transactions import purchases
from basketloom.sources.feed import parse_transactions
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.parted import PartitionedTable, get_period_partition
from basketloom.sources.versions import BatchLog
from basketloom.streaming.base import StreamJob

# A frequent-items sketch that tracks m items has an error of at most _SKETCH_ERROR / m of the total entry count.
_SKETCH_ERROR = 3.5
_DAYS_PER_PARTITION = 28


class StoreLeaderboard(StreamJob):
    """Counts transactions per store and calendar month, and flags each month's busiest stores."""

    @property
    def table(self) -> KeyedTable:
        """The table of transaction counts per month and store."""
        schema = "month_start date, store_id bigint, store_name string, transaction_count bigint"
        return KeyedTable(
            self.spark, f"{self.folder}/counts", schema, ["month_start", "store_id"]
        )

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        """Start counting transactions. Each micro-batch upserts only the counts that changed."""
        counts_df = (
            parse_transactions(lines_df, brief=True)
            .groupBy(dates.month_start("date_time").alias("month_start"), "store_id")
            .agg(
                F.expr("min(store_name) AS store_name"),
                F.expr("count(*) AS transaction_count"),
            )
        )
        return self._launch(counts_df, "update", self.table.upsert)

    def result(self) -> DataFrame:
        is_best = "transaction_count = max(transaction_count) OVER (PARTITION BY month_start) AS is_best"
        return self.table.read().selectExpr("*", is_best)


class TrendingProducts(StreamJob):
    """Ranks the best-selling products over sliding windows of whole UTC days.

    Units are aggregated per day, not per window, so an entry updates one count instead of seven. The rankings
    are persisted, and each micro-batch recomputes only the windows that contain a day it updated.
    """

    @property
    def _daily_units(self) -> PartitionedTable:
        schema = "day date, product string, units bigint"
        return PartitionedTable(
            self.spark,
            f"{self.folder}/units",
            schema,
            get_period_partition("day", _DAYS_PER_PARTITION),
        )

    @property
    def _rankings(self) -> PartitionedTable:
        schema = "window_start date, rank int, product string, units bigint"
        return PartitionedTable(
            self.spark,
            f"{self.folder}/rankings",
            schema,
            get_period_partition("window_start", _DAYS_PER_PARTITION),
        )

    def start(self, lines_df: DataFrame, days: int = 7, k: int = 10) -> StreamingQuery:
        """Start counting basket entries and maintain the top `k` products for every window of `days` days."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            updates_df = materialize(updates_df)
            self._daily_units.merge(
                updates_df, updates_df.select("day", "product"), batch_id
            )
            self._rank_again(updates_df.select("day").distinct(), days, k, batch_id)

        purchases_df = purchases(
            parse_transactions(lines_df, brief=True),
            dates.days_to_utc_date("date_time").alias("day"),
        )
        return self._launch(
            purchases_df.groupBy("day", "product").agg(F.expr("count(*) AS units")),
            "update",
            upsert_batch,
        )

    def _rank_again(
        self, changed_days_df: DataFrame, days: int, k: int, batch_id: int
    ) -> None:
        # The range of valid dates bounds the size of these two tables, so they are safe to collect and broadcast.
        starts_df = changed_days_df.selectExpr(
            f"explode(sequence(date_sub(day, {days - 1}), day)) AS window_start"
        )
        windows_df = self.spark.createDataFrame(starts_df.distinct().toArrow())
        window_days_df = windows_df.selectExpr(
            "*",
            f"explode(sequence(window_start, date_add(window_start, {days - 1}))) AS day",
        )

        units_df = self._daily_units.read(
            self._daily_units.parts_of(window_days_df)
        ).join(F.broadcast(window_days_df), "day")
        totals_df = units_df.groupBy("window_start", "product").agg(
            F.expr("sum(units) AS units")
        )
        top_products_df = top_per_group(
            totals_df, ["window_start"], [F.desc("units"), "product"], k
        )
        self._rankings.merge(top_products_df, windows_df, batch_id)

    def result(self, since: date | None = None) -> DataFrame:
        """Return the rankings, optionally limited to windows starting on or after `since`."""
        rankings_df = self._rankings.read()
        return (
            rankings_df.filter(F.col("window_start") >= since) if since else rankings_df
        )


class FrequentProducts(StreamJob):
    """Finds the feed's best sellers with a single sketch whose size is independent of product cardinality."""

    @property
    def _reports(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.folder}/reports",
            "product string, units bigint, total_entries bigint",
        )

    def start(
        self, lines_df: DataFrame, share: float = 0.005, error: float = 0.0005
    ) -> StreamingQuery:
        """Report every product with at least `share` of all entries.

        Counts are accurate to within `error` of all entries, so no product below `share` - 2 * `error` is reported.
        """
        if not 0 < error < share:
            raise ValueError("error must lie between 0 and share")
        sketch_size = math.ceil(_SKETCH_ERROR / error)
        summary_df = purchases(parse_transactions(lines_df, brief=True)).selectExpr(
            f"approx_top_k(product, {sketch_size}, {sketch_size}) AS leaders",
            "count(*) AS total_entries",
        )
        candidates_df = summary_df.selectExpr(
            "inline(leaders) AS (product, units)", "total_entries"
        )
        report_df = candidates_df.filter(f"units >= {share - error}D * total_entries")
        return self._launch(report_df, "complete", self._reports.append)

    def result(self) -> DataFrame:
        return self._reports.read(self._reports.committed()[-1:])
