"""Removes every substring of `length` bytes that has an earlier occurrence, using a distributed sparse suffix array.

The array is built with an LCP-aware merge sort (Bingmann, Sanders and Schimek, 2020):

1. `sparse_suffixes` samples suffixes so that equal windows select the same relative position. Counting their
   seeds filters out suffixes that cannot share a long prefix with any other.
2. Each block sorts the remaining suffixes, range-partitions them on sampled bounds and emits front-coded runs.
3. Each range merges its runs with an LCP loser tree, producing its part of the suffix and LCP arrays.
4. Two windows that start `lead` bytes before their suffixes are equal if both suffixes lie in the same LCP
   interval of depth `length - lead` and the preceding `lead` bytes match. All but the earliest are removed.

Bytes are compared instead of hashes, so the result is exact. Suffixes with the same seed share a range unless
the seed is skewed, in which case each window is sorted as its own suffix so they can be split across ranges.
With very many blocks, the merge runs in multiple levels. Each level drops the suffixes it has fully resolved,
so even a passage that occurs in every block cannot overload a range.

Edge cases: a null text is treated as empty, and nothing is removed from a text shorter than `length`. Among
identical texts, the one with the smallest id is kept. Spans are removed at byte boundaries, so the output may
not be valid UTF-8. Ids are deduplicated by `corpus.deduplicate_by_key`. Empty input produces empty output.
Texts are never truncated, so a task's memory usage is proportional to its longest text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.llm.blocks import Block, BlockedCorpus
from basketloom.llm.census import Census
from basketloom.llm.corpus import get_shuffle_partitions
from basketloom.llm.parcels import MESSAGE_SCHEMA, unpack_messages, pack_messages
from basketloom.llm.sorted_suffixes import SortedSuffixes
from basketloom.llm.spans import SPANS_TYPE, coverage_mask, mask_to_spans, merge_spans
from basketloom.llm.sparse_suffixes import SuffixRun, SuffixSampler, as_strings, rebatch
from basketloom.llm.texts import Texts, counts_to_offsets, run_offsets

SUFFIXES_PER_RANGE = 100_000
# Skew threshold: a seed with more suffixes than this is too frequent for a single range.
CROWDED_ABOVE = 50_000
# Upper bound on the average number of senders per merge.
FAN_IN = 50_000

# Caps the key sample sorted on the driver, and therefore the size of the broadcast range bounds.
_MAX_SAMPLED_KEYS = 4_000_000
_KEYS_PER_POSSIBLE_RANGE = 16
_KEYS_PER_SAMPLED_RUN = 128
_LEAST_SAMPLED_BLOCKS = 16
_SEEDS_PER_REPORT = 1 << 20

# Each row is a run for one range or, if `range` is negative, a message of resolved spans addressed to a block.
_RUNS = f"range int, {MESSAGE_SCHEMA}, tails binary, behind binary"


def _build_run_rows(
    sender: int, range_ids: np.ndarray, suffixes: SortedSuffixes
) -> pa.Table:
    offsets = run_offsets(range_ids)
    senders = np.full(len(offsets) - 1, sender, np.int32)
    routing_columns = {
        "range": range_ids[offsets[:-1]].astype(np.int32),
        "address": senders,
        "sender": senders,
    }
    return pa.table(routing_columns | suffixes.front_coded(offsets))


def _build_resolved_rows(parcels: pa.Table) -> pa.Table:
    null_column = pa.nulls(len(parcels), pa.binary())
    routed = parcels.add_column(0, "range", [~parcels["address"].to_numpy()])
    return routed.append_column("tails", null_column).append_column(
        "behind", null_column
    )


@dataclass(frozen=True)
class _DistributedSuffixSort:
    """The per-block and per-range stages of the distributed suffix sort."""

    sampling: SuffixSampler
    seeds: Census
    crowded_above: int

    def report_seeds(self, block: Block) -> Iterator[pa.Table]:
        seeds = (suffixes["seed"] for suffixes in self.sampling.suffixes(block.texts))
        return (
            self.seeds.report(block.address, hashes)
            for hashes in rebatch(seeds, _SEEDS_PER_REPORT)
        )

    def _runs(self, block: Block, responses: pa.Table) -> Iterator[SuffixRun]:
        decoded_responses = self.seeds.open(responses)

        def keep_repeated_seeds(suffixes: np.ndarray) -> np.ndarray:
            duplicates = self.seeds.repeats(decoded_responses, suffixes["seed"])
            suffixes = suffixes[duplicates.places]
            suffixes["crowded"] = duplicates.counts > self.crowded_above
            return suffixes

        suffix_batches = rebatch(self.sampling.suffixes(block.texts), _SEEDS_PER_REPORT)
        return self.sampling.sorted_runs(
            block.texts, map(keep_repeated_seeds, suffix_batches)
        )

    def _range_keys(self, run: SuffixRun) -> np.ndarray:
        in_seed = np.arange(self.sampling.length) < self.sampling.seed_bytes
        return as_strings(run.ahead * (in_seed | run.suffixes["crowded"][:, None]))

    def sample_keys(self, block: Block, responses: pa.Table) -> pa.Table:
        """Sample evenly spaced keys from each run, weighting each by the number of suffixes it represents."""
        keys = []
        weights = []
        rng = np.random.default_rng(block.address)
        for run in self._runs(block, responses):
            stride = 1 + len(run.suffixes) // _KEYS_PER_SAMPLED_RUN
            sampled_keys = self._range_keys(run)[
                rng.integers(stride) :: stride
            ].tolist()
            keys += sampled_keys
            weights += [stride] * len(sampled_keys)
        return pa.table(
            {
                "key": pa.array(keys, pa.binary()),
                "weight": pa.array(weights, pa.int64()),
            }
        )

    def send_runs(
        self, range_bounds: Broadcast, block: Block, responses: pa.Table
    ) -> pa.Table:
        tables = []
        for run in self._runs(block, responses):
            duplicate_spans = merge_spans(
                run.copies["first"], run.copies["last"] + self.sampling.length
            )
            tables.append(
                _build_resolved_rows(
                    pack_messages(
                        block.address,
                        np.full(len(duplicate_spans[0]), block.address),
                        *duplicate_spans,
                    )
                )
            )
            range_ids = np.searchsorted(
                range_bounds.value, self._range_keys(run), "right"
            )
            tables.append(
                _build_run_rows(
                    block.address,
                    range_ids,
                    SortedSuffixes.of_run(run, block, self.sampling),
                )
            )
        return pa.concat_tables(tables) if tables else pa.table({})

    def merge_some(self, runs: pa.Table) -> pa.Table:
        """Merge a subset of a range's runs into one, dropping the suffixes that this subset fully resolves."""
        if runs["tails"].null_count:
            return runs
        merged, lcps = SortedSuffixes.merged(runs, self.sampling)
        spans, is_resolved = merged.repeats(lcps)
        unresolved = merged.select(~is_resolved)
        range_ids = np.full(len(unresolved.starts), runs["range"][0].as_py())
        return pa.concat_tables(
            [
                _build_resolved_rows(spans),
                _build_run_rows(runs["sender"].to_numpy().min(), range_ids, unresolved),
            ]
        )

    def merge_all(self, runs: pa.Table) -> pa.Table:
        """Merge all runs of a range and return the duplicate spans as messages addressed to their blocks."""
        if runs["tails"].null_count:
            return runs.select(["address", "sender", "parcel"])
        merged, lcps = SortedSuffixes.merged(runs, self.sampling)
        return merged.repeats(lcps)[0]


def _remove_spans(block: Block, parcels: pa.Table) -> pa.Table:
    is_removed = coverage_mask(len(block.texts.data), *unpack_messages(parcels, 2)[1])
    spans, n_removed = mask_to_spans(is_removed, block.texts.offsets)
    n_bytes = np.diff(block.texts.offsets)
    kept_bytes = Texts(
        block.texts.data[~is_removed], counts_to_offsets(n_bytes - n_removed)
    ).to_arrow()
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed": spans,
            "kept_bytes": kept_bytes,
        }
    )


def _sample_range_bounds(
    blocks: BlockedCorpus,
    responses: DataFrame,
    sorter: _DistributedSuffixSort,
    max_suffixes: int,
) -> np.ndarray:
    """Estimate range partition bounds from a sample of blocks, targeting `SUFFIXES_PER_RANGE` suffixes per range."""
    target_sample_size = min(
        _MAX_SAMPLED_KEYS, _KEYS_PER_POSSIBLE_RANGE * max_suffixes // SUFFIXES_PER_RANGE
    )
    sample_interval = max(
        1,
        blocks.count
        // max(_LEAST_SAMPLED_BLOCKS, target_sample_size // _KEYS_PER_SAMPLED_RUN),
    )
    sample = (
        blocks.deliver(
            responses, sorter.sample_keys, "key binary, weight bigint", sample_interval
        )
        .toArrow()
        .sort_by("key")
    )
    range_ids = (
        np.cumsum(sample["weight"].to_numpy() * sample_interval) // SUFFIXES_PER_RANGE
    )
    boundary_keys = sample["key"].take(run_offsets(range_ids)[1:-1]).to_pylist()
    return np.unique(np.array(boundary_keys, f"S{sorter.sampling.length}"))


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove duplicate substrings and return (doc_id, n_bytes, n_removed, removed, kept_bytes) for each document.

    `removed` holds the removed byte spans, and `kept_bytes` holds the remaining bytes.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    blocks = BlockedCorpus(docs)
    sampler = SuffixSampler(length)
    estimated_suffix_count = 2 * blocks.n_bytes // (sampler.max_lead + 2)
    sorter = _DistributedSuffixSort(
        sampler, Census.filter(estimated_suffix_count), CROWDED_ABOVE
    )
    responses = materialize(
        sorter.seeds.answer(blocks.map(sorter.report_seeds, MESSAGE_SCHEMA))
    )
    range_bounds = _sample_range_bounds(
        blocks, responses, sorter, estimated_suffix_count
    )

    runs = blocks.deliver(
        responses,
        partial(sorter.send_runs, blocks.spark.sparkContext.broadcast(range_bounds)),
        _RUNS,
    )
    n_senders = blocks.count
    while (n_senders := math.ceil(n_senders / FAN_IN)) > 1:
        merge_group = F.pmod(F.xxhash64("sender", F.lit(n_senders)), F.lit(n_senders))
        runs = runs.groupBy("range", merge_group).applyInArrow(
            lambda table: sorter.merge_some(table), _RUNS
        )
    partitioned_runs = runs.repartitionById(
        min(len(range_bounds) + 1, 4 * get_shuffle_partitions(blocks.spark)), "range"
    )
    spans = partitioned_runs.groupBy("range").applyInArrow(
        lambda table: sorter.merge_all(table), MESSAGE_SCHEMA
    )
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, kept_bytes binary"
    return blocks.deliver(spans, _remove_spans, schema)
