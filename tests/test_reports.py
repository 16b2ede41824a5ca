"""Compare each report with hand-computed results, using seven synthetic receipts and a two-item model."""

import math
from datetime import date

import pytest

from basketloom.plans import named_queries
from tests.comparing import rows_of
from tests.made_up import make_factor_line, make_feed_line, write_tables

QUERIES = named_queries()
FOOD = "{category=food, price=2.5}"
TOY = "{category=toy, price=10}"
ODD = "free text"
JAN, FEB, MAR = (date(1970, month, 1) for month in (1, 2, 3))


def place(zipcode="1", state="A", coordinates=(0.0, 0.0), population=500):
    return zipcode, list(coordinates), "Town", state, 9.5, population


def make_receipt(customer_id, transaction_id, store_id, day, products, zipcode="1"):
    return (
        customer_id,
        transaction_id,
        store_id,
        day,
        None,
        place(zipcode),
        f"Store {store_id}",
        None,
        products,
    )


def vector(vector_id, first_feature):
    return make_factor_line(vector_id, [first_feature] + [0] * 9)


TABLES = {
    "receipts": [
        make_receipt(1, 0, 10, 0.5, [FOOD, FOOD, TOY]),
        make_receipt(1, 1, 10, 2.5, [FOOD, TOY], zipcode="2"),
        make_receipt(1, 2, 20, 59.5, [FOOD, ODD]),
        make_receipt(2, 0, 10, 2.75, [TOY, FOOD]),
        make_receipt(2, 0, 30, 2.75, []),
        make_receipt(3, 0, 40, 31.0, [None]),
        make_receipt(None, 0, None, None, None),
    ],
    "shoppers": [
        (1, None, place()),
        (2, None, place(coordinates=(0.0, 2.0))),
        (4, None, None),
    ],
    "stores": [
        (10, "Store 10", place()),
        (20, "Renamed", place(coordinates=(0.0, 3.0))),
        (30, "Store 30", place(coordinates=(95.0, 0.0))),
    ],
    "catalogue": [
        (7, {"price": "2.5", "category": "food"}),
        (8, {"price": "10", "category": "toy"}),
    ],
    "pair_lines": list(enumerate(["1,7", "1,8", "2,7", "2,7", "3,7", "oops"])),
    "user_factor_lines": list(
        enumerate([vector(1, 5), vector(1, 1), vector(2, -1), vector(9, 0), "oops"])
    ),
    "item_factor_lines": list(enumerate([vector(7, 1), vector(8, 2)])),
    "txn_lines": [(0, make_feed_line(customer=1, products=[FOOD, FOOD, ODD]))],
}

EXPECTED = {
    "customer_summary": [
        (1, 3, JAN, MAR, 3, 4 * 250 + 2 * 1000, 10, 1),
        (2, 2, date(1970, 1, 3), date(1970, 1, 3), 2, 1250, 10, 2),
        (4, 0, None, None, 0, 0, None, 3),
    ],
    "repurchase_intervals": [
        (1, "food", 3, MAR, (2 + 57) / 2, 57, date(1970, 3, 31)),
        (1, "toy", 2, date(1970, 1, 3), 2.0, 2, date(1970, 1, 5)),
    ],
    "cohort_retention": [(JAN, 0, 2, 2, 1.0), (JAN, 2, 1, 2, 0.5), (FEB, 0, 1, 1, 1.0)],
    "customer_address_history": [
        (1, 1, "1", 0.5, 2.5, 1),
        (1, 2, "2", 2.5, 59.5, 1),
        (1, 3, "1", 59.5, None, 1),
        (2, 1, "1", 2.75, None, 2),
        (3, 1, "1", 31.0, None, 1),
    ],
    "nearest_store": [
        (1, 10, 0.0, 3, 2),
        (2, 20, pytest.approx(6371 * math.pi / 180), 2, 0),
    ],
    "zipcode_penetration": [
        ("1", 500, 9.5, 3, 6, 1500 + 250 + 1250, 6.0),
        ("2", 500, 9.5, 1, 1, 1250, 2.0),
    ],
    "revenue_rollup": [
        ("category", 10, JAN, "food", 4, 0, 1000),
        ("category", 10, JAN, "toy", 3, 0, 3000),
        ("category", 20, MAR, "(none)", 1, 1, 0),
        ("category", 20, MAR, "food", 1, 0, 250),
        ("month", 10, JAN, None, 7, 0, 4000),
        ("month", 20, MAR, None, 2, 1, 250),
        ("store", 10, None, None, 7, 0, 4000),
        ("store", 20, None, None, 2, 1, 250),
        ("total", None, None, None, 9, 1, 4250),
    ],
    "store_daily_trend": [
        (10, JAN, 1, 1.0, 1),
        (10, date(1970, 1, 2), 0, 0.5, 1),
        (10, date(1970, 1, 3), 2, 1.0, 3),
        (20, MAR, 1, 1.0, 1),
        (30, date(1970, 1, 3), 1, 1.0, 1),
        (40, FEB, 1, 1.0, 1),
    ],
    "best_stores_by_state_month": [
        ("A", JAN, 10, "Store 10", 3, 0.75),
        ("A", MAR, 20, "Renamed", 1, 1.0),
    ],
    "top_products_per_store": [
        (10, 1, FOOD, 4, 2),
        (10, 2, TOY, 3, 2),
        (20, 1, ODD, 1, 1),
        (20, 2, FOOD, 1, 1),
    ],
    "products_bought_together": [(FOOD, TOY, 3, 0.75, 1.0, 1.0)],
    "receipt_key_conflicts": [(2, 0, 2, 2, True)],
    "receipt_quality_report": [
        (rule, 1, 1 / 7)
        for rule in """empty_basket null_basket null_customer null_entry null_store store_name_differs
            unknown_customer unknown_product unknown_store unusable_time""".split()
    ],
    "matrix_degree_histogram": [
        ("item", 1, 1, 1.0),
        ("item", 3, 1, 0.75),
        ("user", 1, 2, 1.0),
        ("user", 2, 1, 0.5),
    ],
    "evaluate_recommendations": [(1, 1, 1, 0.1, 1.0, pytest.approx(1 / math.log2(3)))],
    "recommendation_exposure": [(7, 3, 2, 4 / 3, 3), (8, 3, 1, 5 / 3, 1)],
    "factor_model_audit": [
        ("item", 2, 0, 0, 2, 0, 0, 0),
        ("user", 5, 1, 1, 3, 1, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, small_dir, name):
    assert rows_of(QUERIES[name](spark, small_dir)) == EXPECTED[name]


def test_compare_model_versions_uses_latest_complete_release(spark, tmp_path):
    releases = {
        "model_releases": [(1, None), (2, None)],
        "release_user_lines": [
            (0, 1, vector(1, 1)),
            (1, 1, vector(5, 1)),
            (2, 2, vector(1, 1)),
        ],
        "release_item_lines": [
            (0, 1, vector(7, 2)),
            (1, 1, vector(6, 1)),
            (2, 2, "(7,1"),
        ],
    }
    # For user 1, item 7 moves up one rank, item 8 drops out from rank 1 and item 6 enters at rank 2.
    assert rows_of(
        QUERIES["compare_model_versions"](
            spark, write_tables(tmp_path, TABLES | releases)
        )
    ) == [
        (1, 1, (8, 7), (7, 6), 1, 1 + 10 + 9),
        (2, 1, (7, 8), None, None, None),
        (5, 1, None, (7, 6), None, None),
        (9, 1, (7, 8), None, None, None),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "stores", [[], [(10, None, None), TABLES["stores"][2]]], ids=["none", "invalid"]
)
def test_nearest_store_is_empty_without_valid_store_locations(
    spark, tmp_path, stores, ansi
):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert (
            rows_of(
                QUERIES["nearest_store"](
                    spark, write_tables(tmp_path, TABLES | {"stores": stores})
                )
            )
            == []
        )
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
