"""Formatting and parsing of product descriptors: attribute maps serialized as `{k1=v1, k2=v2}`.

Nothing is escaped, so parsing splits on every `, ` and uses the first occurrence of each key.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PRICE_PATTERN = r"[0-9]{1,9}(?:\.[0-9]{1,2})?"
_VALUE_END_PATTERN = r"(?:, |\}\z)"


def describe(attributes_col: str) -> Column:
    """Format a map column as a descriptor, with keys in code point order and null values as `null`."""
    entries = f"sort_array(map_entries({attributes_col}))"
    formatted_entries = (
        f"transform({entries}, e -> concat(e.key, '=', coalesce(e.value, 'null')))"
    )
    return F.expr(f"concat('{{', array_join({formatted_entries}, ', '), '}}')")


def is_descriptor(product: Column) -> Column:
    """Return whether the text is enclosed in braces. Free text and truncated entries have no attributes."""
    return product.startswith("{") & product.endswith("}")


def _value_start_pattern(key: str) -> str:
    # Put the literal before the lookbehind so the regex engine can use a fast prefix search.
    literal = re.escape(key) + "="
    return rf"{literal}(?<=\A\{{{literal}|, {literal})"


def attribute(product: Column, key: str) -> Column:
    """Extract an attribute value, which may be empty. Return null if the attribute is missing."""
    key_value = F.regexp_substr(
        product, F.lit(rf"(?s){_value_start_pattern(key)}.*?(?={_VALUE_END_PATTERN})")
    )
    return F.when(is_descriptor(product), F.substr(key_value, F.lit(len(key) + 2)))


def price_cents(product: Column) -> Column:
    """Return the exact price in cents, or null if it is missing or cannot be parsed."""
    price = F.regexp_extract(
        product,
        rf"{_value_start_pattern('price')}(?:({_PRICE_PATTERN}){_VALUE_END_PATTERN})?",
        1,
    )
    return F.when(
        is_descriptor(product), (price.try_cast("decimal(11,2)") * 100).cast("bigint")
    )


def basket_cents(products_col: str) -> Column:
    """Return the basket total in cents. Unpriced entries and null baskets count as 0."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(
        products_col,
        zero,
        lambda acc, entry: acc + F.coalesce(price_cents(entry), zero),
    )
    return F.coalesce(total, zero)
