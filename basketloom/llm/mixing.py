"""Mixes sources according to target weights, using only built-in Spark functions.

Each source's documents are permuted by a seeded hash and concatenated, once per pass over the source.
The sequence is truncated at the source's target word count and split into equal-length blocks. A splitting
tree assigns the blocks to shards, and each shard is shuffled. Documents are never split. One that would
exceed the target is skipped in favour of later ones that fit, and the last is the best fit for the remaining
gap, so a source's deviation from its target is small and never exceeds half of its longest document.

Edge cases: null is treated as a regular source. Documents with no words, or whose source has no positive
weight, are never sampled. Ids follow `corpus.deduplicate_by_key`. Empty input gives empty output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.llm.corpus import (
    deduplicate_by_key,
    get_shuffle_partitions,
    text_or_empty,
    word_count,
)
from basketloom.llm.splitting_tree import assign_blocks_to_shards
from basketloom.operators.skew import join_dimension

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_SLOT_COLUMNS = ("source_no", "doc_id", "size", "pass", "start")
_FITS_TARGET_SQL = "(start + size <= target)"


@dataclass(frozen=True)
class MixSettings:
    """`share` is the size of the mix relative to the corpus; a document is sampled at most `max_passes` times.

    A source is filled until it is within the relative `tolerance` of its target, or no document reduces the error.
    """

    share: float = 1.0
    max_passes: int = 3
    block_words: int = 4096
    shard_words: int = 1 << 21
    seed: int = 0
    tolerance: float = 0.01


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(cycle))[source_index % len(cycle)])
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return (source, source_no, source_size, target) for each source in a (source, size) table.

    Uses water-filling: redistributing the excess over each source's ceiling gives uncapped sources the same
    number of words per unit of weight, the *level*. Sources are capped in ascending order of ceiling / weight,
    and the correct cutoff is the one that maximises the level for the remaining sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = totals.join(
        source_weights, F.expr("source <=> weighted"), "left"
    ).selectExpr(
        "source",
        "source_size",
        "greatest(weight, 0D) AS weight",
        f"source_size * {settings.max_passes} AS ceiling",
    )
    ceiling_window = Window.orderBy(
        F.try_divide("ceiling", "weight").asc_nulls_last(), "source"
    )
    full_window = ceiling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: str):
        return F.coalesce(
            F.sum(column).over(ceiling_window.rowsBetween(*_PRECEDING_ROWS)), F.lit(0)
        )

    remaining_words = F.sum("source_size").over(
        full_window
    ) * settings.share - sum_preceding("ceiling")
    level = F.try_divide(
        remaining_words, F.sum("weight").over(full_window) - sum_preceding("weight")
    )
    max_level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return sources.withColumn("level", level).select(
        "source",
        (F.row_number().over(ceiling_window) - 1).alias("source_no"),
        "source_size",
        F.least(F.col("ceiling").cast("double"), max_level * F.col("weight")).alias(
            "target"
        ),
    )


def _add_shuffled_offsets(sized_docs: DataFrame, seed: int) -> DataFrame:
    """Add `offset`, the cumulative word count of the source's preceding documents in hash order.

    The prefix sum is computed over hash-range buckets, so a large source is never sorted by a single task.
    """
    bucket_bits = (4 * get_shuffle_partitions(sized_docs.sparkSession)).bit_length()
    keyed = sized_docs.withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
    keyed = keyed.withColumn("stretch", F.shiftright("order", 64 - bucket_bits))
    preceding_buckets = (
        Window.partitionBy("source_no").orderBy("stretch").rowsBetween(*_PRECEDING_ROWS)
    )
    preceding_docs = (
        Window.partitionBy("source_no", "stretch")
        .orderBy("order", "doc_id")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    bucket_sizes = keyed.groupBy("source_no", "stretch").agg(
        F.sum("size").alias("words")
    )
    starts = bucket_sizes.select(
        "source_no", "stretch", F.sum("words").over(preceding_buckets).alias("start")
    )
    offset = F.coalesce("start", F.lit(0)) + F.coalesce(
        F.sum("size").over(preceding_docs), F.lit(0)
    )
    return (
        keyed.join(starts, ["source_no", "stretch"])
        .withColumn("offset", offset)
        .drop("order", "stretch", "start")
    )


def _select_best_fit_slots(candidates: DataFrame, tolerance: float) -> DataFrame:
    """Select the `slot` ending closest to each source's target; `several` flags sources needing multiple slots."""
    error = F.abs(F.expr("start + size - target"))
    residual_gap = F.expr(f"max(target - start) - sum(IF({_FITS_TARGET_SQL}, size, 0))")
    return (
        candidates.filter("size < 2 * (target - start)")
        .groupBy("source_no")
        .agg(
            F.min_by(F.struct(*_SLOT_COLUMNS), F.struct(error, "offset")).alias("slot"),
            (
                F.min(error) > F.greatest(tolerance * F.max("target"), residual_gap)
            ).alias("several"),
        )
    )


def _fill_to_target(slots: DataFrame, settings: MixSettings) -> DataFrame:
    """Select the slots that end within their source's target, then append others to fill the remaining gap.

    Candidates are the unused slots of the last pass, with `start` set to the start of the gap. If no single one
    closes it, those that fit are packed consecutively, leaving a smaller gap for the next iteration.
    """
    selected = slots.filter(_FITS_TARGET_SQL).select(*_SLOT_COLUMNS)
    overflow = slots.filter(f"NOT {_FITS_TARGET_SQL}")
    gaps = overflow.filter("start < target").select("source_no", "pass", "start")
    while True:
        candidates = join_dimension(
            overflow.drop("start"), materialize(gaps), ["source_no", "pass"]
        )
        best_fits = materialize(_select_best_fit_slots(candidates, settings.tolerance))
        selected = selected.union(best_fits.filter("NOT several").select("slot.*"))
        unfilled_sources = best_fits.filter("several").select("source_no")
        if unfilled_sources.isEmpty():
            return selected
        candidates = materialize(
            join_dimension(candidates, unfilled_sources, "source_no", "left_semi")
        )
        eligible = _add_shuffled_offsets(
            candidates.filter(_FITS_TARGET_SQL).withColumnRenamed("start", "gap"),
            settings.seed,
        )
        repacked = materialize(
            eligible.selectExpr("* EXCEPT (gap)", "gap + offset AS start")
        )
        selected = selected.union(
            repacked.filter(_FITS_TARGET_SQL).select(*_SLOT_COLUMNS)
        )
        overflow = candidates.unionByName(repacked).filter(f"NOT {_FITS_TARGET_SQL}")
        gaps = (
            repacked.filter(_FITS_TARGET_SQL)
            .groupBy("source_no", "pass")
            .agg(F.expr("max(start + size) AS start"))
        )


class CorpusMix:
    """A mix of `docs` (doc_id, text, source) weighted by a (source, weight) table. Sizes are word counts."""

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ):
        self._docs = deduplicate_by_key(docs)
        self._settings = settings
        sizes = materialize(
            self._docs.select(
                "doc_id", "source", word_count(text_or_empty()).alias("size")
            )
        )
        self._sources = materialize(compute_source_targets(sizes, weights, settings))
        # Wrap the join key in a struct to make the join null-safe.
        sized_docs = join_dimension(
            sizes.withColumn("key", F.struct("source")),
            self._sources.withColumn("key", F.struct("source")).drop("source"),
            "key",
        )
        self._lined_up = materialize(
            _add_shuffled_offsets(sized_docs.drop("key"), settings.seed)
        )
        total_words = self._sources.agg(F.sum(F.ceil("target"))).first()[0] or 0
        self.shards = max(1, math.ceil(total_words / settings.shard_words))

    def draws(self) -> DataFrame:
        """Return one row each time a document is sampled: doc_id, size, pass, shard and `order` within the shard."""
        settings = self._settings
        quotas = self._sources.select(
            "source_no", F.ceil(F.col("target") / settings.block_words).alias("quota")
        )
        slots = self._lined_up.filter("size > 0").withColumn(
            "pass", F.explode(F.lit(list(range(settings.max_passes))))
        )
        sampled = _fill_to_target(
            slots.withColumn("start", F.expr("pass * source_size + offset")), settings
        )
        sampled = sampled.withColumn(
            "block", F.expr(f"start DIV {settings.block_words}")
        )
        return sampled.join(
            assign_blocks_to_shards(quotas, self.shards, settings.seed).hint("merge"),
            ["source_no", "block"],
        ).select(
            "doc_id",
            "size",
            "pass",
            "shard",
            F.xxhash64(F.lit(settings.seed), "doc_id", "pass").alias("order"),
        )

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target, `taken` (words sampled), source and `shards` per document."""
        sample_stats = (
            self.draws()
            .groupBy("doc_id")
            .agg(
                F.sum("size").alias("taken"),
                F.sort_array(F.collect_list("shard")).alias("shards"),
            )
        )
        return self._lined_up.join(sample_stats, "doc_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(shards, array()) AS shards",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, including repeats, as one shuffled partition per shard."""
        sampled_docs = self._docs.select("doc_id", F.struct("*").alias("row")).join(
            self.draws(), "doc_id"
        )
        sharded = sampled_docs.repartitionById(self.shards, F.col("shard").cast("int"))
        return sharded.sortWithinPartitions("order", "doc_id").select("row.*")
