"""Expressions for ranking scored items in array columns.

An *entry* is `struct<cost, item_id>`, where the cost is the negated score. Sorting entries in
ascending order therefore ranks them by score descending, then item id ascending.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip_scored_items(item_ids_col: str, scores_col: str) -> Column:
    """Zip item ids and scores into entries, dropping those with a null id or a null or non-finite score."""
    entries = f"zip_with({scores_col}, {item_ids_col}, (s, i) -> named_struct('cost', -s, 'item_id', i))"
    valid_entries = (
        f"filter({entries}, e -> e.item_id IS NOT NULL AND abs(e.cost) < double('inf'))"
    )
    return F.expr(f"coalesce({valid_entries}, array())")


def top_k_entries(entries: Column, k: int) -> Column:
    """Return the top `k` entries in descending score order."""
    return F.slice(F.sort_array(entries), 1, k)
