"""Test data builders. All names, locations and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.sources.tables import TABLE_SCHEMAS

BIG_ID = 2**53 + 1
# The date daylight saving time starts in the test session's time zone, and its epoch day.
DST_START = datetime(2025, 3, 9)
DST_START_EPOCH_DAY = 20156


def table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(table(list(rows), schema))


def make_lines_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    """Build a (line_id, line) DataFrame from text lines."""
    return make_df(spark, enumerate(lines), "line_id bigint, line string")


def write_text(directory: Path, lines: list[str], filename: str = "lines.txt") -> str:
    """Write the lines to a text file in `directory` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def read_output_lines(directory: Path | str) -> list[str]:
    """Return the sorted lines of all Spark part files in `directory`."""
    return sorted(
        line
        for part_file in Path(directory).glob("part-*")
        for line in part_file.read_text("utf-8").split("\n")[:-1]
    )


def write_tables(directory: Path, rows_by_table: dict[str, list]) -> str:
    """Write every table as two Parquet files. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        (directory / f"{name}.parquet").mkdir()
        for file_index in range(2):
            pq.write_table(
                table(rows_by_table.get(name, [])[file_index::2], schema),
                directory / f"{name}.parquet" / f"{file_index}.parquet",
            )
    return str(directory)


def record(
    customer=1, transaction=0, store=10, day=0.5, products=("A",), zipcode="01001"
) -> dict:
    """Build a valid transaction feed record."""
    location = {
        "coordinates": [42.5, -72],
        "city": "Town",
        "state": "QQ",
        "medianHouseholdIncome": 5e4,
        "population": 170,
    }
    return {
        "dateTime": day,
        "customer": {
            "id": customer,
            "name": ["Ada", "Lane"],
            "location": {"zipcode": zipcode, **location},
        },
        "id": transaction,
        "store": {
            "id": store,
            "name": f"Store {store}",
            "location": {"zipcode": "06103", **location, "city": "Port"},
        },
        "products": list(products),
    }


def make_feed_line(*args, **kwargs) -> str:
    """Build a valid JSON feed line. Arguments are forwarded to `record`."""
    return json.dumps(record(*args, **kwargs))


def make_factor_line(entity_id, weights) -> str:
    """Format an ID and its weights as a line of a factor file."""
    return f"({entity_id},{','.join(map(str, weights))})"


def _format_descriptor(attributes: dict) -> str:
    entries = (
        f"{key}={'null' if value is None else value}"
        for key, value in sorted(attributes.items())
    )
    return "{" + ", ".join(entries) + "}"


def _make_catalogue() -> list[tuple]:
    regular_items = [
        {"price": f"{n}.{n % 10}", "category": "abc"[n % 3], "Brand": f"b{n}"}
        for n in range(24)
    ]
    edge_cases = [
        regular_items[0],
        None,
        {},
        {"category": None, "price": "1.234"},
        {"category": "", "price": "999999999.99"},
        {"category": "a, price=3", "price": "4"},
        {"subcategory": "x", "unit_price": "5", "\U0001f415": '"\\', "\uff21": "}"},
        {"category": "line\nbreak", "price": "7\n"},
    ]
    return [
        (3 * n + 1, attributes)
        for n, attributes in enumerate(regular_items + edge_cases)
    ]


def _location(rng: random.Random) -> tuple | None:
    coordinates = [[10.0, 20.0], [10.0, 179.9], [9.0, -179.9], [-33.3, 0.0]]
    coordinates += [[91.0, 0.0], [1.0], [None, 2.0], [math.nan, 0.0]]
    zipcode = rng.choice(["001", "001", "002", "01", "", None])
    demographics = rng.choice([1.5, 9.5, math.inf, math.nan, None]), rng.choice(
        [0, -1, 1000, None]
    )
    if rng.random() < 0.1:
        return None
    return (
        zipcode,
        rng.choice(coordinates),
        "Town",
        rng.choice(["A", "a", None]),
        *demographics,
    )


def _factor_lines(rng: random.Random, ids: list[int]) -> list[tuple]:
    lines = [
        make_factor_line(entity_id, rng.choices([-1, 0, 0, 0.1, 0.5, 2], k=10))
        for entity_id in ids + ids[:4]
    ]
    lines += [make_factor_line(ids[4], [0] * 10), make_factor_line(ids[5], [1] * 10)]
    lines += [
        "",
        make_factor_line(2**63, [1] * 10),
        make_factor_line(f" +0{ids[6]} ", [" 1e0 "] * 10),
    ]
    lines += [
        make_factor_line(ids[0], [invalid_weight] + [1] * 9)
        for invalid_weight in ("NaN", "1e100", ".5", "1.", "", "1,1", "1d")
    ]
    lines += [
        " " + make_factor_line(ids[1], [1] * 10),
        make_factor_line(ids[1], [1] * 10) + "\n",
    ]
    return list(enumerate(lines))


def _make_release_lines(rng: random.Random, ids_by_version: dict) -> list[tuple]:
    lines = [
        (version, line)
        for version, ids in ids_by_version.items()
        for _, line in _factor_lines(rng, ids)
    ]
    return [(line_id, *line) for line_id, line in enumerate([*lines, (3, "(5,1,2")])]


def _make_candidate_lists(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in [-1025, -1, 0, 1, 1023, 1024, BIG_ID, *range(5, 25)]:
        for shard in rng.sample([-1, 0, 1, 2, 3, 4], rng.choice([2, 6, 6])):
            emitted_at = DST_START + timedelta(
                hours=2, seconds=rng.choice([-1, 0, 4, 4.000001, 60])
            )
            item_ids = rng.choices([1, 2, 3, BIG_ID, None], k=rng.randrange(8))
            scores = rng.choices(
                [1.0, 1.0, 0.0, -2.5, 7.0, None, math.nan, -math.inf],
                k=rng.randrange(8),
            )
            payload = [
                None if rng.random() < 0.1 else value
                for value in (emitted_at, item_ids, scores)
            ]
            rows.append((request_id, shard, *payload))
    return rows + rows[:30] + rows[-1:] * 50


def make_skewed_tables(seed: int = 5) -> dict[str, list]:
    """Generate skewed rows for every table: customer 0, store 1 and one product each account for about a third."""
    rng = random.Random(seed)
    catalogue = _make_catalogue()
    item_ids = [item_id for item_id, _ in catalogue]
    customer_ids = [0, BIG_ID, -3, *range(1, 28)]
    products = [
        _format_descriptor(attributes)
        for _, attributes in catalogue
        if attributes is not None
    ]
    products += [
        "",
        "{",
        "free text",
        "{category=a",
        "{price=1, price=2, junk, =x, category=k=v}",
        "é",
        "e\u0301",
    ]
    products += products[:1] * 18

    def sample_customer_id() -> int:
        return 0 if rng.random() < 0.33 else rng.choice(customer_ids)

    def sample_day() -> float:
        epoch_day = rng.choice(
            [19448, 19478, 19500, 19548, DST_START_EPOCH_DAY, DST_START_EPOCH_DAY + 2]
        )
        return epoch_day + rng.choice([0, 0, -1e-9, 0.125, 0.5, 3])

    def sample_basket(choices: list) -> list:
        return rng.choices(choices, k=rng.choice([0, 1, 2, 4, 9]))

    def sample_name() -> list | None:
        return rng.choice(
            [
                ["Ada", "Lane"],
                ["Ada", "Lane"],
                [" Bo"],
                [],
                [None, "x"],
                ["a", "b", "c"],
                None,
            ]
        )

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    receipts = [
        (
            maybe_null(sample_customer_id()),
            rng.randrange(12),
            maybe_null(rng.choice([1, 1, 2, 3, 4, 99])),
            rng.choice([sample_day()] * 12 + [None, math.nan, -0.5, 1e5, 1.7e12]),
            sample_name(),
            _location(rng),
            rng.choice(["Store 1", "store 1", " Z", None]),
            _location(rng),
            maybe_null(sample_basket([*products, None])),
        )
        for _ in range(400)
    ]
    zipcodes = ["001", "9"]
    feed_lines = [
        make_feed_line(
            sample_customer_id(),
            rng.randrange(16),
            rng.choice([1, 2, 5]),
            sample_day(),
            sample_basket(products),
            rng.choice(zipcodes),
        )
        for _ in range(240)
    ]
    feed_lines += [
        *feed_lines[:20],
        "",
        "  ",
        "[]",
        feed_lines[0][:50],
        feed_lines[1] + "x",
        feed_lines[2].replace(" ", "\n", 1),
        make_feed_line(day=1e5),
    ]
    feed_lines += [
        make_feed_line(customer="1"),
        make_feed_line(transaction=1.0),
        make_feed_line(store=2**63),
        make_feed_line(products=[None]),
    ]

    pair_lines = [
        f"{rng.choice(customer_ids)},{rng.choice(item_ids)}" for _ in range(150)
    ] + [f"0,{item_id}" for item_id in range(120)]
    pair_lines += [f"1,{item_id}" for item_id in range(60, 150, 2)] + [
        "900,901",
        "902,901",
        "902,903",
        f"904,{BIG_ID}",
    ]
    pair_lines += [
        " +02 , 004 ",
        "customer,product",
        "",
        "1,2,3",
        "1;2",
        '"1",2',
        "1,2.0",
        f"{2**63},1",
        "1,\t2",
        "5,7\n",
    ]

    request_lines = [str(sample_customer_id()) for _ in range(200)]
    request_lines += [
        "+1",
        "002",
        " 1",
        "1\n",
        "1.0",
        "",
        "x",
        str(2**63),
        "777",
        "\u0661",
    ]
    minute_offsets = [0, 30, 60.001, 119, 150, 180, 181, 720, -2880, -2700, 1440]
    headers = [
        (
            customer_id,
            txn_id,
            maybe_null(rng.choice([1, 2, 99])),
            rng.choice([0.5, 1.0, 1.5, 42.25, 99.9, 100.0, None, math.nan]),
        )
        for customer_id in customer_ids
        for txn_id in range(40 if customer_id == 0 else 3)
    ]
    entries = [
        (*header[:2], pos, rng.choice(catalogue)[1])
        for header in headers
        for pos in rng.sample(range(12), rng.randrange(4))
    ]
    return {
        "catalogue": catalogue,
        "shoppers": [
            (customer_id, sample_name(), _location(rng))
            for customer_id in [*customer_ids[:-4], 500, 501]
        ],
        "stores": [
            (store_id, rng.choice(["Store 1", None]), _location(rng))
            for store_id in range(1, 40)
        ],
        "receipts": receipts + receipts[:25] + receipts[-1:] * 4,
        "txn_lines": list(enumerate(feed_lines)),
        "txn_headers": headers[3:] + headers[-5:],
        "basket_entries": entries + entries[:20],
        "pair_lines": list(enumerate(pair_lines)),
        "user_factor_lines": _factor_lines(rng, [*customer_ids[:-6], 600]),
        "item_factor_lines": _factor_lines(rng, [*item_ids[:-3], 700]),
        "request_lines": [
            (
                request_id,
                maybe_null(DST_START + timedelta(minutes=rng.choice(minute_offsets))),
                line,
            )
            for request_id, line in enumerate(request_lines)
        ],
        "candidate_lists": _make_candidate_lists(rng),
        # Release 2 is the latest with both user and item factors: 3 has no valid item line, and 9 is not in model_releases.
        "model_releases": [(1, DST_START), (2, None), (3, DST_START)],
        "release_user_lines": _make_release_lines(
            rng,
            {
                1: customer_ids,
                2: customer_ids[3:],
                3: customer_ids,
                9: customer_ids,
                None: customer_ids,
            },
        ),
        "release_item_lines": _make_release_lines(
            rng, {1: item_ids, 2: [*item_ids[:7], 800], 9: item_ids}
        ),
    }
