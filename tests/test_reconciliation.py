"""Compare fuzzy catalogue matching with a reference edit distance implementation. The typos are synthetic."""

import random
import unicodedata

from basketloom.operators.reconciliation import fuzzy_match_products
from tests.comparing import rows_of
from tests.made_up import make_df

CATALOGUE_SCHEMA = "item_id bigint, attributes map<string, string>"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_nearest_item(product: str, descriptors: dict[int, str]) -> tuple:
    normalized = unicodedata.normalize("NFC", product).lower().strip(" ")
    distance, item = min(
        (edit_distance(normalized, text), item) for item, text in descriptors.items()
    )
    return (item, distance) if 5 * distance <= len(normalized) else (None, None)


def test_fuzzy_match_agrees_with_brute_force(spark, at_any_size):
    rng = random.Random(2)
    alphabet = "aabé\U0001f415 "
    names = {
        item: "".join(rng.choices(alphabet, k=rng.choice([1, 6, 7, 40])))
        for item in range(40)
    }
    descriptors = {item: f"{{n={name}}}" for item, name in names.items()}

    def add_typos(text: str) -> str:
        for _ in range(rng.choice([1, 1, 2, 3, 9, 12])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return rng.choice(
            [text, text.upper(), f"  {text} ", unicodedata.normalize("NFD", text)]
        )

    products = {
        add_typos(rng.choice(list(descriptors.values()))) for _ in range(150)
    } | {"", "a" * 3000}
    receipts = make_df(spark, [([*products, None],)] * 2, "products array<string>")
    actual = fuzzy_match_products(
        receipts,
        make_df(
            spark,
            [(item, {"n": name}) for item, name in names.items()],
            CATALOGUE_SCHEMA,
        ),
    )
    unknown_products = sorted(products - set(descriptors.values()))
    assert rows_of(actual) == [
        (product, 2, *find_nearest_item(product, descriptors))
        for product in unknown_products
    ]


def test_max_distance_is_one_fifth_of_length_and_ties_break_by_lowest_id(spark):
    catalogue = make_df(
        spark, [(9, {"n": "abcdef"}), (4, {"n": "abcdeg"}), (1, None)], CATALOGUE_SCHEMA
    )
    receipts = make_df(
        spark,
        [(["{n=abcdef}", "{N=ABCDEF} ", "{n=abcdXY}", "{n=abcXYZ}"],)],
        "products array<string>",
    )
    assert rows_of(fuzzy_match_products(receipts, catalogue)) == [
        ("{N=ABCDEF} ", 1, 9, 0),
        ("{n=abcXYZ}", 1, None, None),
        ("{n=abcdXY}", 1, 4, 2),
    ]
