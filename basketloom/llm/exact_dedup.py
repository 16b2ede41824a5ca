"""Sort-based exact text deduplication using only Spark built-in functions.

Normalised texts are range-partitioned on sampled boundaries and sorted within each partition, spilling to disk if
needed. A row is a duplicate if it matches the previous row byte for byte, so equality never relies on a hash.

The boundary sample is collected to the driver, so the partition key is kept short: a text prefix, plus a checksum
to separate the many texts that share a prefix. Texts with enough duplicates to skew a partition are salted (the
`lane` column), and only the first row of each salt bucket is compared a second time.

Edge cases: null text is treated as empty. Rows with duplicate or null ids are still counted, and exactly one row
per group is kept; a null id is chosen only if the group has no other id. Empty input produces empty output.
Texts of any length are compared in full. The sort spills, so a task holds only a few in memory at once.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.llm.corpus import ascii_lower, get_shuffle_partitions, text_or_empty

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_KEEP_ORDERING = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}
_PREFIX_BYTES = 32
_SAMPLED_ROWS_PER_RANGE = 100
_SAMPLED_ROWS_PER_SALT = 50
_RANGE_KEY = ("opening", "checksum", "lane")


def _find_skewed_texts(
    docs: DataFrame, content: Column, num_partitions: int
) -> DataFrame:
    """Return the checksum and salt count (`lanes`) of texts that fill more than half a partition.

    The result has at most about two rows per partition.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_RANGE * num_partitions / max(1, docs.count()))
    sample = docs.sample(fraction=fraction, seed=0).select(
        F.xxhash64(content).alias("checksum")
    )
    salt_counts = sample.groupBy("checksum").agg(
        F.ceil(F.count("*") / _SAMPLED_ROWS_PER_SALT).alias("lanes")
    )
    return materialize(salt_counts.filter("lanes > 1"))


def _sorted_runs(docs: DataFrame, normalise: Normaliser, keep: KeepPolicy) -> DataFrame:
    """Sort rows into runs of identical normalised text.

    Returns each input `row` with its `content`, a `first` flag marking the start of a run, and the run's `keep_id`.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    content = normalise(text_or_empty()).cast("binary")
    keyed = docs.select(F.struct("*").alias("row"), content.alias("content")).select(
        "row",
        F.substring("content", 1, _PREFIX_BYTES).alias("opening"),
        F.xxhash64("content").alias("checksum"),
    )
    partitioned = (
        keyed.join(
            F.broadcast(_find_skewed_texts(docs, content, num_partitions)),
            "checksum",
            "left",
        )
        .withColumn(
            "lane", F.pmod(F.xxhash64("row.doc_id"), F.coalesce("lanes", F.lit(1)))
        )
        .repartitionByRange(num_partitions, *_RANGE_KEY)
        # Normalising again is cheaper than shuffling both the raw and the normalised text.
        .select("*", "row.doc_id", "row.text")
        .withColumn("content", content)
    )
    ordered_window = Window.partitionBy(*_RANGE_KEY).orderBy(
        "content", _KEEP_ORDERING[keep]("doc_id")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = partitioned.withColumn(
        "first", ~F.lag("content").over(ordered_window).eqNullSafe(F.col("content"))
    )
    # Wrap the id in a struct so that `ignorenulls` does not skip a first row with a null id.
    run_start = F.last(
        F.when(F.col("first"), F.struct("doc_id")), ignorenulls=True
    ).over(running_window)
    return flagged.withColumn("keep_id", run_start["doc_id"])


def find_duplicates(
    docs: DataFrame, normalise: Normaliser = ascii_lower, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text) for every input row.

    `keep` selects whether the row with the smallest or largest id is kept in each group of duplicates.
    """
    runs = _sorted_runs(docs.select("doc_id", "text"), normalise, keep).select(
        *_RANGE_KEY,
        "doc_id",
        "keep_id",
        "first",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("first") & F.col("lanes").isNotNull(), F.col("content")).alias(
            "lane_content"
        ),
    )
    run_size = F.count("*").over(
        Window.partitionBy(*_RANGE_KEY, "keep_id", "text_sha256")
    )
    runs = materialize(runs.withColumn("run_size", run_size).drop(*_RANGE_KEY))

    # One row per salt bucket of a skewed text, so at most about four rows per partition.
    content_window = Window.partitionBy("lane_content")
    merged_runs = runs.filter("lane_content IS NOT NULL").select(
        F.struct("keep_id", "text_sha256").alias("run"),
        F.first("keep_id")
        .over(content_window.orderBy(_KEEP_ORDERING[keep]("keep_id")))
        .alias("best_id"),
        F.sum("run_size").over(content_window).alias("all_lanes"),
    )
    return (
        runs.withColumn("run", F.struct("keep_id", "text_sha256"))
        .join(F.broadcast(merged_runs), "run", "left")
        .selectExpr(
            "doc_id",
            "coalesce(best_id, keep_id) AS keep_id",
            "coalesce(all_lanes, run_size) AS group_size",
            "first AND doc_id <=> coalesce(best_id, keep_id) AS kept",
            "text_sha256",
        )
    )


def drop_duplicates(
    docs: DataFrame, normalise: Normaliser = ascii_lower, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return one row per distinct normalised text, with all columns unchanged."""
    first_rows = _sorted_runs(docs, normalise, keep).filter("first")
    row_number = F.row_number().over(
        Window.partitionBy("content").orderBy(_KEEP_ORDERING[keep]("doc_id"))
    )
    deduped_salted = (
        first_rows.filter("lanes IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        first_rows.filter("lanes IS NULL")
        .select("row.*")
        .union(deduped_salted.select("row.*"))
    )
