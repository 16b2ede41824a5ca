"""Serialization, merging and duplicate detection for one range of the sparse suffix array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketloom.llm.blocks import Block
from basketloom.llm.parcels import (
    pack_messages,
    decode_payloads,
    deserialize_records,
    encode_payloads,
    serialize_records,
)
from basketloom.llm.sparse_suffixes import SuffixRun, SuffixSampler, as_strings
from basketloom.llm.string_merge import (
    front_decode,
    front_encode,
    merge_runs,
    neighbour_lcps,
)
from basketloom.llm.texts import Texts, counts_to_offsets, duplicate_mask


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]


class SortedSuffixes(NamedTuple):
    """Sorted suffixes, each with its start offset within a block and the bytes spanned by its windows.

    `ahead` holds the `n_ahead` bytes from the start offset onward, and `behind` holds the `n_behind` preceding
    bytes in reverse order. Both are zero-padded.
    """

    doc_ids: np.ndarray
    blocks: np.ndarray
    starts: np.ndarray
    n_ahead: np.ndarray
    n_behind: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray

    @classmethod
    def of_run(
        cls, run: SuffixRun, block: Block, sampler: SuffixSampler
    ) -> "SortedSuffixes":
        """Build an instance from one of a block's sorted runs."""
        starts = run.suffixes["start"]
        doc_ids = block.doc_ids[
            np.searchsorted(block.texts.offsets, starts, "right") - 1
        ]
        block_addresses = np.full(len(starts), block.address)
        return cls(
            doc_ids,
            block_addresses,
            starts,
            *sampler.reach(run.suffixes),
            run.ahead,
            run.behind,
        )

    def select(self, rows: np.ndarray) -> "SortedSuffixes":
        """Return the suffixes selected by an index array or boolean mask."""
        return self._make(column[rows] for column in self)

    def front_coded(self, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Front-code into the `parcel`, `tails` and `behind` columns, with one row per run delimited by `offsets`."""
        lcps, tails = front_encode(self.ahead, self.n_ahead, offsets)
        behind = Texts(
            self.behind[_length_mask(self.n_behind, self.behind.shape[1])],
            counts_to_offsets(self.n_behind)[offsets],
        )
        numeric_columns = [
            self.doc_ids,
            self.blocks,
            self.starts,
            self.n_ahead,
            self.n_behind,
            lcps,
        ]
        return {
            "parcel": serialize_records(numeric_columns, offsets),
            "tails": encode_payloads(tails),
            "behind": encode_payloads(behind),
        }

    @classmethod
    def merged(
        cls, runs: pa.Table, sampler: SuffixSampler
    ) -> tuple["SortedSuffixes", np.ndarray]:
        """Merge `front_coded` runs and return the sorted suffixes and their LCP array."""
        (*location_columns, n_ahead, n_behind, run_lcps), offsets = deserialize_records(
            runs["parcel"], 6
        )
        decoded_runs = front_decode(
            run_lcps,
            n_ahead,
            offsets,
            decode_payloads(runs["tails"]).data.tobytes(),
            sampler.length,
        )
        output = np.fromiter(
            merge_runs(decoded_runs),
            [("run", "i4"), ("lcp", "i4"), ("ahead", f"S{sampler.length}")],
        )
        # The merge preserves order within each run, so run indices are enough to recover each suffix's input row.
        order = np.argsort(np.argsort(output["run"], kind="stable"))
        behind = np.zeros((len(order), sampler.max_lead + 1), np.uint8)
        behind[_length_mask(n_behind, behind.shape[1])] = decode_payloads(
            runs["behind"]
        ).data
        ahead = output["ahead"].copy().view(np.uint8).reshape(len(order), -1)
        numeric_columns = (
            column[order] for column in (*location_columns, n_ahead, n_behind)
        )
        return cls(*numeric_columns, ahead, behind[order]), output["lcp"].copy()

    def repeats(self, lcps: np.ndarray) -> tuple[pa.Table, np.ndarray]:
        """Find the windows that duplicate an earlier window.

        Returns messages with the duplicate spans, and a mask of the suffixes whose windows are all duplicates.

        The bytes preceding the suffixes are also sorted, so windows are equal when they share an LCP interval in
        both orders. All windows of a suffix overlap, so its span follows from the smallest and largest lead
        (distance from window start to suffix start) among its duplicate windows.
        """
        length = self.ahead.shape[1]
        backward_order = np.argsort(as_strings(self.behind))
        backward_ranks = np.argsort(backward_order)
        backward_lcps = neighbour_lcps(self.behind[backward_order])
        corpus_order = np.lexsort([self.starts, self.doc_ids])
        min_leads = length - self.n_ahead[corpus_order]
        max_leads = self.n_behind[corpus_order]

        (min_duplicate_leads, max_duplicate_leads), is_resolved = np.full(
            (2, len(lcps)), -1
        ), np.ones(len(lcps), bool)
        for lead in range(min_leads.min(), max_leads.max() + 1):
            candidate_rows = corpus_order[(min_leads <= lead) & (lead <= max_leads)]
            forward_intervals = np.cumsum(lcps < length - lead)[candidate_rows]
            is_duplicate = duplicate_mask(
                forward_intervals << 32
                | np.cumsum(backward_lcps < lead)[backward_ranks[candidate_rows]]
            )
            duplicate_rows = candidate_rows[is_duplicate]
            min_duplicate_leads[
                duplicate_rows[max_duplicate_leads[duplicate_rows] < 0]
            ] = lead
            max_duplicate_leads[duplicate_rows] = lead
            is_resolved[candidate_rows[~is_duplicate]] = False

        matched_rows = corpus_order[max_duplicate_leads[corpus_order] >= 0]
        starts = self.starts[matched_rows]
        return (
            pack_messages(
                0,
                self.blocks[matched_rows],
                starts - max_duplicate_leads[matched_rows],
                starts - min_duplicate_leads[matched_rows] + length,
            ),
            is_resolved,
        )
