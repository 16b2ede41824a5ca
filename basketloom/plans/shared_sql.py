"""DuckDB SQL fragments shared by multiple queries.

Constants ending in `_CTE` or `_CTES` are common table expressions; the other fragments are scalar expressions.
"""

# Parquet min/max statistics ignore NaN, so DuckDB may optimize away the range check; isfinite() guards against this.
VALID_TIME_PREDICATE = "(isfinite(date_time) AND date_time >= 0 AND date_time < 100000)"


def timestamp_sql(epoch_days: str = "date_time") -> str:
    """Build an expression that converts days since the epoch to a UTC timestamp, or null if invalid."""
    is_valid = VALID_TIME_PREDICATE.replace("date_time", epoch_days)
    return f"CASE WHEN {is_valid} THEN epoch_ms(trunc((({epoch_days} * 24) * 3600) * 1000)::BIGINT) END"


DAY_EXPR = f"({timestamp_sql()})::DATE"
MONTH_START_EXPR = f"date_trunc('month', {timestamp_sql()})::DATE"

DESCRIPTOR_EXPR = """'{' || array_to_string(list_transform(
    list_sort(map_entries(attributes)), lambda e: e.key || '=' || coalesce(e.value, 'null')), ', ') || '}'"""


def attribute_sql(descriptor: str, key: str) -> str:
    """Build an expression that extracts an attribute value from a product descriptor."""
    entries = f"string_split({descriptor}[2:-2], ', ')"
    first_match = (
        f"list_filter({entries}, lambda piece: starts_with(piece, '{key}='))[1]"
    )
    has_braces = f"starts_with({descriptor}, '{{') AND ends_with({descriptor}, '}}')"
    return f"CASE WHEN {has_braces} THEN substr({first_match}, {len(key) + 2}) END"


def price_cents_sql(descriptor: str) -> str:
    """Build an expression that extracts the price in cents from a product descriptor."""
    price = attribute_sql(descriptor, "price")
    return rf"""CASE WHEN regexp_full_match({price}, '[0-9]{{1,9}}(\.[0-9]{{1,2}})?')
                THEN (({price})::DECIMAL(11, 2) * 100)::BIGINT END"""


BASKET_CENTS_EXPR = f"coalesce(list_sum(list_transform(products, lambda entry: {price_cents_sql('entry')})), 0)"


def dot_product_sql(left: str, right: str) -> str:
    """Build the dot product expression for two 10-dimensional vectors, summed left to right."""
    return (
        "("
        + " + ".join(f"{left}[{dim}] * {right}[{dim}]" for dim in range(1, 11))
        + ")"
    )


_IS_TEXT = "kind['{0}'] = 'VARCHAR'"
_IS_NUMBER = "kind['{0}'] IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_IS_INTEGER = "kind['{0}'] IN ('BIGINT', 'UBIGINT') AND try_cast(field['{0}'] AS BIGINT) IS NOT NULL"
_IS_MISSING = "kind['{0}'] IS NULL"


def _party_validation_rules(path: str) -> dict[str, str]:
    return {
        f"{path}.id": _IS_INTEGER,
        f"{path}.location.zipcode": _IS_TEXT,
        f"{path}.location.coordinates[0]": _IS_NUMBER,
        f"{path}.location.coordinates[1]": _IS_NUMBER,
        f"{path}.location.coordinates[2]": _IS_MISSING,
        f"{path}.location.city": _IS_TEXT,
        f"{path}.location.state": _IS_TEXT,
        f"{path}.location.medianHouseholdIncome": _IS_NUMBER,
        f"{path}.location.population": _IS_INTEGER,
    }


# Maps each top-level field except `products` to its JSON paths and their validation predicates.
_VALIDATION_RULES = {
    "dateTime": {
        "$.dateTime": _IS_NUMBER
        + " AND floor(try_cast(field['{0}'] AS DOUBLE)) BETWEEN 0 AND 99999"
    },
    "customer": {
        **_party_validation_rules("$.customer"),
        "$.customer.name[0]": _IS_TEXT,
        "$.customer.name[1]": _IS_TEXT,
        "$.customer.name[2]": _IS_MISSING,
    },
    "id": {"$.id": _IS_INTEGER},
    "store": {**_party_validation_rules("$.store"), "$.store.name": _IS_TEXT},
}
_JSON_PATHS = [path for rules in _VALIDATION_RULES.values() for path in rules]
_ERROR_REASON_CASES = " ".join(
    f"WHEN ({' AND '.join(predicate.format(path) for path, predicate in rules.items())}) IS NOT TRUE THEN '{field}'"
    for field, rules in _VALIDATION_RULES.items()
)

FEED_CTES = f"""documents_read AS MATERIALIZED (
    SELECT line_id, line, j, map({_JSON_PATHS}, json_type(j, {_JSON_PATHS})) AS kind,
           map({_JSON_PATHS}, json_extract_string(j, {_JSON_PATHS})) AS field
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM txn_lines)),
checked_lines AS MATERIALIZED (
    SELECT *, CASE
        WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        {_ERROR_REASON_CASES}
        WHEN (json_type(j, '$.products') = 'ARRAY'
              AND list_has_all(['VARCHAR'], json_type(j, '$.products[*]'))) IS NOT TRUE THEN 'products'
        END AS reason
    FROM documents_read),
feed AS MATERIALIZED (
    SELECT line_id, field, field['$.dateTime']::DOUBLE AS date_time, field['$.id']::BIGINT AS transaction_id,
           field['$.customer.id']::BIGINT AS customer_id, field['$.store.id']::BIGINT AS store_id,
           field['$.store.name'] AS store_name, j ->> '$.products[*]' AS products
    FROM checked_lines WHERE reason IS NULL),
feed_entries AS (SELECT customer_id, date_time, unnest(products) AS product FROM feed),
last_versions AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY customer_id, transaction_id ORDER BY line_id DESC) = 1)"""

ENTRIES_CTE = """entries AS (
    SELECT * FROM (SELECT customer_id, store_id, date_time, unnest(products) AS product FROM receipts)
    WHERE product IS NOT NULL)"""

ITEM_IDS_CTE = f"""item_ids AS (
    SELECT {DESCRIPTOR_EXPR} AS product, min(item_id) AS item_id FROM catalogue WHERE attributes IS NOT NULL GROUP BY 1)"""

PAIRS_CTE = """pairs AS (
    SELECT customer_id, item_id, count(*) AS copies
    FROM (SELECT try_cast(split_part(line, ',', 1) AS BIGINT) AS customer_id,
                 try_cast(split_part(line, ',', 2) AS BIGINT) AS item_id
          FROM pair_lines WHERE regexp_full_match(line, ' *[+-]?[0-9]+ *, *[+-]?[0-9]+ *'))
    WHERE customer_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)"""

REQUESTS_CTE = """requests AS (
    SELECT request_id, sent_at,
           CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN try_cast(line AS BIGINT) END AS user_id
    FROM request_lines)"""


def factor_ctes(side: str, table: str) -> str:
    """Build the CTEs `{side}_lines` (valid factor lines in `table`) and `{side}s` (the latest vector per id)."""
    line_pattern = (
        r"\( *[+-]?[0-9]+ *(, *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *){10}\)"
    )
    return f"""{side}_lines AS (
    SELECT * FROM (
        SELECT line_id, try_cast(fields[1] AS BIGINT) AS id,
               list_transform(fields[2:], lambda x: try_cast(x AS DOUBLE)) AS features
        FROM (SELECT line_id, string_split(line[2:-2], ',') AS fields
              FROM {table} WHERE regexp_full_match(line, '{line_pattern}')))
    WHERE id IS NOT NULL AND len(list_filter(features, lambda x: abs(x) < 1e100)) = 10),
{side}s AS (SELECT id, arg_max(features, line_id) AS features FROM {side}_lines GROUP BY id)"""


def top_ten_lists_sql(users_table: str, items_table: str) -> str:
    """Build a query for each user's top ten as (user_id, item_ids, scores), given user and item vector tables."""
    return f"""SELECT user_id,
        coalesce(list(item ORDER BY score DESC, item) FILTER (item IS NOT NULL), [])[:10] AS item_ids,
        coalesce(list(score ORDER BY score DESC) FILTER (item IS NOT NULL), [])[:10] AS scores
    FROM (SELECT u.id AS user_id, i.id AS item, {dot_product_sql("u.features", "i.features")} AS score
          FROM {users_table} u LEFT JOIN {items_table} i ON true) GROUP BY 1"""


USER_FACTOR_CTES = factor_ctes("user", "user_factor_lines")
ITEM_FACTOR_CTES = factor_ctes("item", "item_factor_lines")

SCORE_CTES = f"""{USER_FACTOR_CTES}, {ITEM_FACTOR_CTES},
scores AS (
    SELECT u.id AS user_id, i.id AS item_id, {dot_product_sql("u.features", "i.features")} AS score FROM users u, items i),
top_ten AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
    FROM scores QUALIFY rank <= 10)"""

CANDIDATE_CTES = """sent_lists AS (SELECT DISTINCT * FROM candidate_lists),
candidates AS (
    SELECT * FROM (SELECT request_id, shard, unnest(item_ids) AS item_id, unnest(scores) AS score FROM sent_lists)
    WHERE item_id IS NOT NULL AND isfinite(score))"""
