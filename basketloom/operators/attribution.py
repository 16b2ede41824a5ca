"""Conversion attribution: match each request to the user's next purchase.

An *event* is (user_id, at, request_id, item_id, rank): a request if it has a `request_id`, and a
purchase of a recommended item if it has a `rank`. A range join would pair every request from a high-volume
account with every nearby purchase, so this uses a forward as-of join to match only the next one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.skew import join_dimension


def _find_next_purchases(events: DataFrame) -> DataFrame:
    """For each request's (user_id, at), find the user's earliest purchase at or after that time.

    Events are sorted only within one-minute buckets. Each bucket is backfilled with the first purchase after it.
    """
    minute = F.expr("(at - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MINUTE AS minute")
    events_by_timestamp = (
        events.groupBy("user_id", minute, "at")
        .agg(
            F.expr("count(request_id) > 0 AS asked"),
            F.expr("min(rank) AS rank"),
            F.expr("min_by(item_id, rank) AS item_id"),
        )
        .selectExpr(
            "* EXCEPT (rank, item_id)",
            "IF(rank IS NULL, NULL, struct(at, rank, item_id)) AS purchase",
        )
    )
    later_minutes_window = "PARTITION BY user_id ORDER BY minute DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    backfilled_purchases = (
        events_by_timestamp.groupBy("user_id", "minute")
        .agg(F.expr("any(asked) AS asked"), F.expr("min(purchase) AS first"))
        .selectExpr("*", f"min(first) OVER ({later_minutes_window}) AS purchase")
        .filter("asked AND purchase IS NOT NULL")
        .selectExpr("user_id", "minute", "purchase.at", "false AS asked", "purchase")
    )
    with_next_purchase = events_by_timestamp.unionByName(
        backfilled_purchases
    ).selectExpr(
        "*",
        "min(purchase) OVER (PARTITION BY user_id, minute ORDER BY at DESC) AS next",
    )
    return with_next_purchase.filter("asked").select("user_id", "at", "next")


def conversions(events: DataFrame, hours: int) -> DataFrame:
    """Return whether each request `converted` within `hours`, and the attributed purchase. Break ties by best rank."""
    requests = events.filter("request_id IS NOT NULL").select(
        "request_id", "user_id", "at"
    )
    attributed_purchases = _find_next_purchases(events).filter(
        f"next.at - at <= INTERVAL {hours} HOURS"
    )
    return join_dimension(
        requests, attributed_purchases, ["user_id", "at"], "left"
    ).selectExpr(
        "request_id",
        "user_id",
        "next IS NOT NULL AS converted",
        "next.at AS bought_at",
        "next.item_id",
        "next.rank",
    )
