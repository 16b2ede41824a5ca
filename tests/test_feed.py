"""Tests for parsing and writing the JSON feed. The malformed lines are synthetic."""

import copy
import json
import math
import random
import re
from functools import reduce
from operator import getitem

import pytest
from pyspark.errors import SparkRuntimeException

from basketloom import schemas
from basketloom.jobs import produce
from basketloom.plans.feed import export_receipts_json
from basketloom.sources import feed
from tests.comparing import rows_of, run_sql
from tests.made_up import (
    BIG_ID,
    make_feed_line,
    make_df,
    make_lines_df,
    record,
    read_output_lines,
)

EDGE_CASE_VALUES = [
    None,
    True,
    7,
    -(2**63),
    2**63,
    1.0,
    1e300,
    "",
    "7",
    "NaN",
    {},
    [],
    [1, 2],
    ["a", "b"],
    ["a", None],
    [[]],
]


def is_number(value) -> bool:
    return type(value) in (int, float)


def is_integer(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def is_text(value) -> bool:
    return isinstance(value, str)


def make_list_validator(validator, length=None):
    return (
        lambda value: isinstance(value, list)
        and all(map(validator, value))
        and length in (None, len(value))
    )


def make_object_validator(**validators):
    return lambda value: isinstance(value, dict) and all(
        validator(value.get(key)) for key, validator in validators.items()
    )


is_location = make_object_validator(
    zipcode=is_text,
    coordinates=make_list_validator(is_number, 2),
    city=is_text,
    state=is_text,
    medianHouseholdIncome=is_number,
    population=is_integer,
)
FIELD_VALIDATORS = {
    "dateTime": lambda value: is_number(value) and 0 <= value < 100_000,
    "customer": make_object_validator(
        id=is_integer, name=make_list_validator(is_text, 2), location=is_location
    ),
    "id": is_integer,
    "store": make_object_validator(id=is_integer, name=is_text, location=is_location),
    "products": make_list_validator(is_text),
}


def get_expected_reason(line: str) -> str | None:
    if not line.strip(" "):
        return "blank"
    try:
        document = json.loads(line, parse_constant=int)
    except ValueError:
        return "not_json"
    if not isinstance(document, dict):
        return "not_json"
    return next(
        (
            field
            for field, validator in FIELD_VALIDATORS.items()
            if not validator(document.get(field))
        ),
        None,
    )


def parse_receipt(line: str) -> tuple:
    document = json.loads(line)
    customer = document["customer"]
    store = document["store"]

    def parse_location(location: dict) -> tuple:
        values = (location[name] for name in schemas.FEED_LOCATION_SCHEMA.names)
        return tuple(
            tuple(map(float, value)) if isinstance(value, list) else value
            for value in values
        )

    ids = customer["id"], document["id"], store["id"]
    attributes = (
        tuple(customer["name"]),
        parse_location(customer["location"]),
        store["name"],
        parse_location(store["location"]),
    )
    # An unpaired surrogate cannot be encoded as UTF-8, so it is stored as a question mark.
    products = tuple(
        product.encode(errors="replace").decode() for product in document["products"]
    )
    return (*ids, document["dateTime"], *attributes, products)


def iter_json_paths(value, path=()):
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else []
    )
    for key, child in children:
        yield (*path, key)
        yield from iter_json_paths(child, (*path, key))


def with_each_field_changed() -> list[str]:
    lines = []
    for *parent_path, key in iter_json_paths(record()):
        for value in [*EDGE_CASE_VALUES, ...]:
            mutated = json.loads(make_feed_line())
            parent = reduce(getitem, parent_path, mutated)
            if value is ...:
                del parent[key]
            else:
                parent[key] = copy.deepcopy(value)
            lines += [
                json.dumps(mutated),
                json.dumps(mutated, sort_keys=True, indent=1),
            ]
    return lines


def with_damaged_syntax() -> list[str]:
    line = make_feed_line(products=["A", 'q"\\/\té\U0001f415'])
    rng = random.Random(1)
    lines = [line[:length] for length in range(0, len(line), 7)] + [
        "  ",
        "\t",
        "null",
        "7",
        f"[{line}]",
        f"\t{line}\r",
    ]
    lines += [
        line + suffix
        for suffix in ("x", ",", "]", "}", ",1", ",1]", " {}", line, "\x00")
    ]
    replacements = [
        ("0.5", time)
        for time in ("NaN", "+1", "01", "1.", "1e2", "1E+400", "-0", "0." + "3" * 50)
    ]
    replacements += [
        ('"id"', r'"\u0069d"'),
        ('"id"', '"ID"'),
        ('"', "'"),
        ("Ada", r"\x"),
        ("Ada", "\t"),
        ("]}", ",]}"),
    ]
    lines += [line.replace(old, new) for old, new in replacements]
    for duplicate in (
        '"id": 9',
        '"id": "x"',
        '"products": 5',
        '"products": ["B"]',
        '"x": {"y": 1, "y": 2}',
    ):
        lines += ["{" + duplicate + ", " + line[1:], line[:-1] + ", " + duplicate + "}"]
    for offset in rng.choices(range(len(line)), k=600):
        lines.append(
            line[:offset]
            + rng.choice(['"', "{", "}", "[", "]", ",", ":", " ", "1", ""])
            + line[offset + 1 :]
        )
    return lines


def with_repeated_keys() -> list[str]:
    line = make_feed_line(products=["{a=b}", '"id": {', "\\"])
    rng = random.Random(2)
    members = [
        '"id": 9',
        '"\\u0069d"\t: "x"',
        '"city": "}:"',
        '"name": []',
        '"x": [{"id": 1, "id": 2}]',
        '"": 0',
    ]
    members += [f'"store": {json.dumps(record()["store"])}', '"location": {}']
    key_offsets = [match.start() for match in re.finditer(r'(?<=[{ ])"\w+":', line)]
    lines = []
    for _ in range(400):
        mutated = line
        for offset in sorted(rng.choices(key_offsets, k=3), reverse=True):
            mutated = f"{mutated[:offset]}{rng.choice(members)}, {mutated[offset:]}"
        corrupt_offset = rng.randrange(len(mutated))
        lines += [
            mutated,
            mutated[:corrupt_offset]
            + rng.choice('"{}:\\')
            + mutated[corrupt_offset + 1 :],
        ]
    return [*lines, '{"id": 9, ' + make_feed_line(products=["a product"] * 20_000)[1:]]


@pytest.mark.parametrize(
    "make_lines", [with_each_field_changed, with_damaged_syntax, with_repeated_keys]
)
def test_reject_reasons_and_values_match_reference_parser(spark, make_lines):
    lines = make_lines()
    parsed = rows_of(feed.parse_feed(make_lines_df(spark, lines)))
    assert [(line, reason) for _, line, reason, *_ in parsed] == [
        (line, get_expected_reason(line)) for line in lines
    ]
    valid_rows = [
        (line, tuple(values)) for _, line, reason, *values in parsed if reason is None
    ]
    assert len(valid_rows) > 50
    assert valid_rows == [(line, parse_receipt(line)) for line, _ in valid_rows]

    brief_df = feed.parse_feed(make_lines_df(spark, lines), brief=True).select(
        "line_id", "line", "reason"
    )
    assert rows_of(brief_df) == [row[:3] for row in parsed]


def test_parsing_leaves_session_config_unchanged(spark):
    assert (
        feed.parse_transactions(
            make_lines_df(spark, ['{"id": 9, ' + make_feed_line()[1:]])
        ).count()
        == 1
    )
    assert spark.sql("""SELECT try_parse_json('{"a": 1, "a": 2}') IS NULL""").first()[0]


def test_strict_parsing_fails_on_a_malformed_line(spark):
    assert (
        feed.parse_transactions(
            make_lines_df(spark, [make_feed_line()]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match=r"malformed line \(not_json\)"):
        feed.parse_transactions(
            make_lines_df(spark, [make_feed_line(), make_feed_line()[:-1]]), strict=True
        ).count()


def test_export_preserves_values_and_quarantines_incomplete_receipts(spark, tmp_path):
    location = (
        "00501",
        (0.1 + 0.2, -1e-320),
        'a"b\\c\n\r\u2028',
        "\U0001f415",
        1.7e308,
        -(2**63),
    )
    valid_row = (
        BIG_ID,
        0,
        1,
        99999.99999999999,
        ("", "\x00"),
        location,
        " é",
        location,
        ("x", "x", ""),
    )
    invalid_rows = {
        "dateTime": (*valid_row[:3], math.nan, *valid_row[4:]),
        "customer": (*valid_row[:4], ("one name",), *valid_row[5:]),
        "store": (*valid_row[:7], (*location[:4], math.inf, 1), valid_row[8]),
        "products": (*valid_row[:8], ("x", None)),
    }
    receipts_df = make_df(
        spark, [valid_row, valid_row, *invalid_rows.values()], schemas.RECEIPT_SCHEMA
    )
    for _ in range(2):
        produce.run_export(
            receipts_df,
            output_path=f"{tmp_path}/feed",
            set_aside_path=f"{tmp_path}/aside",
        )

    assert [parse_receipt(line) for line in read_output_lines(tmp_path / "feed")] == [
        valid_row,
        valid_row,
    ]
    assert rows_of(feed.read_transactions(spark, f"{tmp_path}/feed")) == [
        valid_row,
        valid_row,
    ]
    assert sorted(
        row.reason for row in spark.read.parquet(f"{tmp_path}/aside").collect()
    ) == sorted(invalid_rows)


def test_archive_export_matches_complete_receipts(spark, sample_dir):
    def is_complete(value) -> bool:
        if isinstance(value, tuple):
            return all(map(is_complete, value))
        return value is not None and (
            not isinstance(value, float) or math.isfinite(value)
        )

    complete = [
        row
        for row in rows_of(run_sql(sample_dir, "FROM receipts"))
        if is_complete(row)
        and 0 <= row[3] < 100_000
        and len(row[4]) == len(row[5][1]) == len(row[7][1]) == 2
    ]
    exported = rows_of(export_receipts_json(spark, sample_dir))
    assert sorted(parse_receipt(row[-1]) for row in exported) == complete
    assert [row[:-1] for row in exported] == sorted(
        (*row[:4], row[8]) for row in complete
    )
