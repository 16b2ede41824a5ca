"""Strict validation of JSON transaction lines against the feed schema.

`from_json` alone is too lenient: it coerces numbers to strings, accepts missing fields and ignores
trailing text. Two checks are derived from the schema instead. A regex fast path validates lines
with the canonical field order, which covers nearly all input. Only the remaining lines are parsed
into a variant and type-checked field by field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from basketloom.schemas import FEED_RECORD_SCHEMA

# The basket may have any length. All other arrays (names and coordinates) have exactly two elements.
_BASKET_FIELD = "products"

# Patterns for JSON literals that are guaranteed to convert to each Spark type.
_LITERAL_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*+"',
    "long": r"-?(?:0|[1-9][0-9]{0,17}+)",
    "double": r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,30}+)?+(?:[eE][+-]?[0-9]{1,2})?+",
}

# Variant type name prefixes accepted for each Spark type.
_VARIANT_TYPES = {
    "string": "'STRING'",
    "long": "'BIGINT'",
    "double": "'BIGINT', 'DECIMAL', 'DOUBLE'",
}

# Losslessly tokenize any text into braces, keys (including the colon) and the text between them.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?+'
_TOKEN_PATTERN = (
    rf'(?s)[{{}}]|{_STRING_PATTERN}\s*+:|(?:[^"{{}}]++|{_STRING_PATTERN}(?!\s*+:))++'
)


def _build_layout_pattern(dtype: DataType, name: str = "") -> str:
    if isinstance(dtype, StructType):
        members = (
            f'"{field.name}": ?{_build_layout_pattern(field.dataType, field.name)}'
            for field in dtype
        )
        return r"\{" + ", ?".join(members) + r"\}"
    if isinstance(dtype, ArrayType):
        element = _build_layout_pattern(dtype.elementType)
        return (
            rf"\[(?:{element}(?:, ?{element})*+)?\]"
            if name == _BASKET_FIELD
            else rf"\[{element}, ?{element}\]"
        )
    return _LITERAL_PATTERNS[dtype.typeName()]


def has_canonical_layout(line_col: str) -> Column:
    """Return whether the line is valid JSON that exactly matches the schema's fields, order and types."""
    return F.col(line_col).rlike(
        rf"\A *{_build_layout_pattern(FEED_RECORD_SCHEMA)} *\z"
    )


def _rename_duplicate_keys_sql(line_col: str) -> str:
    """Build SQL that gives a unique name to all but the last occurrence of each key in an object.

    Tokens are scanned in reverse, with a stack of the keys seen in each open object. Syntactic validity is unchanged.
    """
    key_sql = "try_variant_get(try_parse_json(rtrim(':', token)), '$', 'string')"
    outer_keys_sql = "slice(seen.keys, 2, size(seen.keys))"
    return f"""aggregate(
        reverse(regexp_extract_all({line_col}, r'{_TOKEN_PATTERN}', 0)),
        named_struct('keys', CAST(array() AS array<array<string>>), 'text', ''),
        (seen, token) -> named_struct(
            'keys', CASE
                WHEN token = '}}' THEN array_prepend(seen.keys, CAST(array() AS array<string>))
                WHEN token = '{{' THEN {outer_keys_sql}
                WHEN token LIKE '"%:' THEN array_prepend({outer_keys_sql}, concat(get(seen.keys, 0), array({key_sql})))
                ELSE seen.keys END,
            'text', concat(
                IF(token LIKE '"%:' AND array_contains(get(seen.keys, 0), {key_sql}),
                    concat('"', xxhash64({line_col}, seen.text), substr(token, 2)), token),
                seen.text)),
        seen -> seen.text)"""


def parse_with_sentinel(line_col: str) -> Column:
    """Parse the line into a variant array, with the line's hash appended as a sentinel.

    The parser stops after one value, so the sentinel detects trailing content: it is the second and
    last element only if the line is exactly one value. The parser also rejects duplicate keys, so a
    rejected line ending in a closing brace is retried with all but the last occurrence renamed.
    """

    def try_parse(json_sql: str) -> Column:
        return F.expr(
            f"try_parse_json(concat('[', {json_sql}, ',', CAST(xxhash64({line_col}) AS string), ']'))"
        )

    fallback = F.when(
        F.col(line_col).rlike(r"\}\s*\z"),
        try_parse(_rename_duplicate_keys_sql(line_col)),
    )
    return F.coalesce(try_parse(line_col), fallback)


def _variant_get_sql(doc_col: str, path: str) -> str:
    return f"try_variant_get({doc_col}, '{path}', 'variant')"


def is_single_json_object(doc_col: str, line_col: str) -> Column:
    """Return whether the line is one complete JSON object. `doc_col` holds its `parse_with_sentinel` result."""
    return F.expr(
        f"try_variant_get({doc_col}, '$[1]', 'bigint') <=> xxhash64({line_col}) "
        f"AND {_variant_get_sql(doc_col, '$[2]')} IS NULL AND {line_col} RLIKE r'\\A\\s*\\{{'"
    )


def _build_type_checks(doc_col: str, path: str, dtype: DataType) -> list[str]:
    if isinstance(dtype, StructType):
        return [
            sql
            for field in dtype
            for sql in _build_type_checks(
                doc_col, f"{path}.{field.name}", field.dataType
            )
        ]
    if path.endswith(_BASKET_FIELD):
        return [
            f"schema_of_variant({_variant_get_sql(doc_col, path)}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')",
            f"forall(try_variant_get({doc_col}, '{path}', 'array<string>'), entry -> entry IS NOT NULL)",
        ]
    if isinstance(dtype, ArrayType):
        return [
            *_build_type_checks(doc_col, f"{path}[0]", dtype.elementType),
            *_build_type_checks(doc_col, f"{path}[1]", dtype.elementType),
            f"{_variant_get_sql(doc_col, path + '[2]')} IS NULL",
        ]
    actual_type_sql = (
        f"substring_index(schema_of_variant({_variant_get_sql(doc_col, path)}), '(', 1)"
    )
    return [f"{actual_type_sql} IN ({_VARIANT_TYPES[dtype.typeName()]})"]


def is_field_invalid(doc_col: str, field: str) -> Column:
    """Return whether a top-level field or any required nested value is missing, null or of the wrong type."""
    conditions = _build_type_checks(
        doc_col, f"$[0].{field}", FEED_RECORD_SCHEMA[field].dataType
    )
    return F.expr(f"({' AND '.join(conditions)}) IS NOT TRUE")
