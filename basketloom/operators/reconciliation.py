"""Fuzzy-matches misspelled product descriptors to the catalogue item with the smallest edit distance.

An edit changes at most three of a string's trigrams, so the number of shared trigrams gives a lower bound on
edit distance. Each task computes these bounds for a tile of products and catalogue items with one matrix product.
Spark then computes exact distances in ascending bound order, skipping candidates that cannot beat the best match.
"""

import math
import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.operators import matrix
from basketloom.operators.arrays import as_lists, positions_in_lists
from basketloom.operators.sizing import repartition_without_coalescing
from basketloom.operators.transactions import purchases

TEXTS_PER_TILE = 1_000

_GRAM = 3
_GRAM_BUCKETS = 4093
_CANDIDATES = """product string, entries bigint, cleaned string, allowed int,
    candidates array<struct<floor: int, item_id: bigint, cleaned: string>>"""
_NEAREST = """aggregate(
    candidates,
    named_struct('distance', allowed + 1, 'item_id', bigint(NULL)),
    (best, item) -> IF(item.floor > best.distance, best, least(best, named_struct(
        'distance', coalesce(nullif(levenshtein(cleaned, item.cleaned, best.distance), -1), allowed + 2),
        'item_id', item.item_id))))"""


def _normalise_texts(texts: pa.ChunkedArray) -> list[str]:
    return [
        unicodedata.normalize("NFC", text).lower().strip(" ")
        for text in texts.to_pylist()
    ]


def _trigram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text lengths and a matrix of hashed trigram counts, treating each repeat as a distinct trigram."""
    lengths = np.array([len(text) for text in texts], np.int64)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    counts = np.maximum(lengths - _GRAM + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = (np.cumsum(lengths) - lengths)[text_indices] + positions_in_lists(counts)
    buckets = (
        sum(code_points[starts + offset] * 1_000_003**offset for offset in range(_GRAM))
        % _GRAM_BUCKETS
    )
    flat_indices, repeats = np.unique_counts(text_indices * _GRAM_BUCKETS + buckets)
    text_indices, buckets = np.divmod(np.repeat(flat_indices, repeats), _GRAM_BUCKETS)
    trigrams = np.zeros((len(texts), _GRAM_BUCKETS), np.float32)
    np.add.at(
        trigrams,
        (text_indices, (buckets + 1021 * positions_in_lists(repeats)) % _GRAM_BUCKETS),
        1,
    )
    return lengths, trigrams


def _candidates(length_per_edit: int, products: pa.Table, items: pa.Table) -> pa.Table:
    texts = _normalise_texts(products["product"])
    item_texts = _normalise_texts(items["product"])
    (lengths, trigrams), (item_lengths, item_trigrams) = _trigram_counts(
        texts
    ), _trigram_counts(item_texts)
    unshared = (
        np.maximum(lengths[:, None], item_lengths)
        - _GRAM
        + 1
        - trigrams @ np.sign(item_trigrams).T
    )
    lower_bounds = np.maximum(
        np.ceil(unshared / _GRAM), np.abs(lengths[:, None] - item_lengths)
    ).astype(np.int32)
    max_edits = (lengths // length_per_edit).astype(np.int32)
    rows, cols = np.nonzero(lower_bounds <= max_edits[:, None])
    cols = cols[np.lexsort([lower_bounds[rows, cols], rows])]
    fields = (
        lower_bounds[rows, cols],
        items["item_id"].to_numpy()[cols],
        pa.array(item_texts, pa.string()).take(cols),
    )
    candidates = pa.StructArray.from_arrays(fields, ["floor", "item_id", "cleaned"])
    return pa.table(
        {
            "product": products["product"],
            "entries": products["entries"],
            "cleaned": pa.array(texts, pa.string()),
            "allowed": max_edits,
            "candidates": as_lists(candidates, np.bincount(rows, minlength=len(texts))),
        }
    )


def fuzzy_match_products(
    receipts: DataFrame, catalogue: DataFrame, length_per_edit: int = 5
) -> DataFrame:
    """Return (product, entries, item_id, distance) for each purchased product with no exact catalogue match.

    Strings are NFC-normalised, lower-cased and trimmed of spaces before comparison. One edit is allowed per
    `length_per_edit` code points of the product; if no item is within that threshold, item_id and distance
    are null. Ties are broken by lowest id.
    """
    items = materialize(matrix.build_catalogue_dictionary(catalogue))
    product_counts = (
        purchases(receipts).groupBy("product").agg(F.expr("count(*) AS entries"))
    )
    unmatched = materialize(product_counts.join(items, "product", "left_anti"))
    num_blocks, num_shards = (
        max(1, math.ceil(df.count() / TEXTS_PER_TILE)) for df in (unmatched, items)
    )

    tile_keys = ["block", "shard"]
    left = unmatched.selectExpr(
        "*",
        f"pmod(hash(product), {num_blocks}) AS block",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
    )
    right = items.selectExpr(
        "*",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
        f"pmod(hash(item_id), {num_shards}) AS shard",
    )
    tiles = (
        repartition_without_coalescing(left, *tile_keys)
        .groupBy(tile_keys)
        .cogroup(repartition_without_coalescing(right, *tile_keys).groupBy(tile_keys))
    )
    nearest = tiles.applyInArrow(
        partial(_candidates, length_per_edit), _CANDIDATES
    ).selectExpr("product", "entries", f"{_NEAREST} AS best")
    return (
        nearest.groupBy("product", "entries")
        .agg(F.min("best").alias("best"))
        .selectExpr(
            "product",
            "entries",
            "best.item_id",
            "nvl2(best.item_id, best.distance, NULL) AS distance",
        )
    )
