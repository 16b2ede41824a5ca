"""Edge case tests for column expressions."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from basketloom.functions import dates, descriptors, vectors
from tests.comparing import rows_of
from tests.made_up import make_df


def test_time_conversions_use_utc_and_truncate(spark):
    days_df = make_df(
        spark,
        enumerate([0.0, 30.999999999, 31.0, -0.1, 1e5, 1e300, math.nan, None]),
        "n int, t double",
    )
    conversions = (
        dates.month_index("t"),
        dates.days_to_utc_date("t"),
        dates.days_to_timestamp("t"),
        dates.days_to_timestamp_ntz("t"),
    )
    rows = rows_of(days_df.select("n", *conversions))
    assert [row[1:4] for row in rows[:3]] == [
        (0, date(1970, 1, 1), datetime(1970, 1, 1)),
        (0, date(1970, 1, 31), datetime(1970, 1, 31, 23, 59, 59, 999000)),
        (1, date(1970, 2, 1), datetime(1970, 2, 1)),
    ]
    assert all(row[3] == row[4] for row in rows)
    assert {row[1:] for row in rows[3:]} == {(None,) * 4}


def test_epoch_days_round_trip_through_timestamp(spark):
    timestamps_df = make_df(spark, [(20454.25,)], "t double").select(
        dates.days_to_timestamp("t").alias("at")
    )
    assert rows_of(timestamps_df.select(dates.timestamp_to_days("at"))) == [(20454.25,)]


def test_descriptors_order_keys_by_code_point(spark):
    maps = [{"b": "1", "\U0001f415": "", "\uff21": "x", "B": None}, {}, None]
    descriptors_df = make_df(
        spark, enumerate(maps), "n int, m map<string, string>"
    ).select("n", descriptors.describe("m"))
    assert [text for _, text in rows_of(descriptors_df)] == [
        "{B=null, b=1, \uff21=x, \U0001f415=}",
        "{}",
        None,
    ]


def test_attributes_and_prices_use_first_matching_key(spark):
    expected = {
        "{category=a, price=1.5}": ("a", 150),
        "{price=0.07, category=}": ("", 7),
        "{price=999999999.99, category=a=b,c}d}": ("a=b,c}d", 99_999_999_999),
        "{subcategory=a, x=category=b,price=2, category=c, category=d}": ("c", None),
        "{price=free, price=3}": (None, None),
        "{price=1.234}": (None, None),
        "{price=1234567890}": (None, None),
        "{x={price=1}": (None, None),
        "{category=a, price=1": (None, None),
        " {category=a, price=1}": (None, None),
    }
    product = F.col("product")
    parsed_df = make_df(spark, zip(expected), "product string").select(
        product,
        descriptors.attribute(product, "category"),
        descriptors.price_cents(product),
    )
    assert {
        text: (category, cents) for text, category, cents in parsed_df.collect()
    } == expected


def test_dot_products_are_summed_left_to_right(spark):
    vectors_df = make_df(
        spark,
        [([1e16, 1.0, -1e16, 1.0], [1.0] * 4)],
        "a array<double>, b array<double>",
    )
    assert tuple(
        vectors_df.select(vectors.dot("a", "b"), vectors.dot("a", "b", 4)).first()
    ) == (1.0, 1.0)
