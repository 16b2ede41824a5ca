"""Distributed hash counting that finds which of each block's hashes are duplicated in the corpus.

Each block pre-aggregates its hashes and sends each count to the hash's bucket, so even a hash that occurs
in every document shuffles only one record per block. Buckets sum the counts and respond only for duplicate
hashes. The number of buckets scales with the corpus, which keeps bucket size bounded.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketloom.llm.blocks import DOCUMENT_BITS
from basketloom.llm.corpus import get_shuffle_partitions
from basketloom.llm.parcels import MESSAGE_SCHEMA, unpack_messages, pack_messages
from basketloom.llm.texts import mix64, run_offsets

HASHES_PER_BUCKET = 1 << 20
# Extra bits beyond log2 of the hash count, giving a false positive rate of about one in a thousand.
_SPARE_BITS = 10


class HashOccurrences(NamedTuple):
    """Corpus-wide counts and representative documents (`witnesses`) for the hashes at the indices in `places`."""

    places: np.ndarray
    counts: np.ndarray
    witnesses: np.ndarray


@dataclass(frozen=True)
class Census:
    """A distributed hash counter that compares only the leading `bits` bits of each hash.

    If `witnessed` is set, each response also includes an opaque code for a representative document containing
    the hash. Hashes that occur in the same set of documents get the same representative.
    """

    buckets: int
    bits: int
    witnessed: bool = False

    @classmethod
    def exact(cls, expected_hashes: int) -> "Census":
        """Create a counter sized for about `expected_hashes` hashes that compares all 64 bits."""
        return cls(1 + expected_hashes // HASHES_PER_BUCKET, 64)

    @classmethod
    def filter(cls, expected_hashes: int, witnessed: bool = False) -> "Census":
        """Create an approximate counter that shuffles far less, with rare false positives and no false negatives."""
        return cls(
            1 + expected_hashes // HASHES_PER_BUCKET,
            min(64, expected_hashes.bit_length() + _SPARE_BITS),
            witnessed,
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self.bits).view(np.int64)

    def report(
        self,
        block_address: int,
        hashes: np.ndarray,
        doc_indices: np.ndarray | None = None,
        routes: np.ndarray | None = None,
    ) -> pa.Table:
        """Pre-aggregate a block's hashes into `MESSAGE_SCHEMA` rows addressed to their buckets.

        `doc_indices` gives each hash's document index within the block, and is required if `witnessed` is set.
        `routes` optionally gives a second hash of the same values for bucketing, which further reduces collisions.
        """
        keys = self._keys(hashes)
        order = np.argsort(keys)
        keys = keys[order]
        offsets = run_offsets(keys)
        run_starts = offsets[:-1]
        columns = [keys[run_starts], np.diff(offsets)]
        if self.witnessed:
            columns.append(np.minimum.reduceat(doc_indices[order], run_starts))
        routes = (
            columns[0].view(np.uint64) << 64 - self.bits
            if routes is None
            else routes[order[run_starts]]
        )
        return pack_messages(
            block_address, (routes >> 32) * np.uint64(self.buckets) >> 32, *columns
        )

    def _answer_bucket(self, messages: pa.Table) -> pa.Table:
        block_addresses, columns = unpack_messages(messages, 2 + self.witnessed)
        order = np.argsort(columns[0], kind="stable")
        block_addresses = block_addresses[order]
        columns = columns.take(order, axis=1)
        offsets = run_offsets(columns[0])
        columns[1] = np.repeat(
            np.add.reduceat(columns[1], offsets[:-1]), np.diff(offsets)
        )
        if self.witnessed:
            doc_codes = (
                mix64(block_addresses.astype(np.uint64)) >> 32 << DOCUMENT_BITS
            ).view(np.int64) | columns[2]
            columns[2] = np.repeat(
                np.minimum.reduceat(doc_codes, offsets[:-1]), np.diff(offsets)
            )
        duplicate_indices = np.flatnonzero(columns[1] > 1)
        return pack_messages(
            0,
            block_addresses[duplicate_indices],
            *columns.take(duplicate_indices, axis=1)
        )

    def answer(self, partial_counts: DataFrame) -> DataFrame:
        """Aggregate the partial counts from all blocks into response messages addressed to those blocks."""
        n_partitions = min(
            get_shuffle_partitions(partial_counts.sparkSession), self.buckets
        )
        buckets = partial_counts.repartitionById(n_partitions, "address").groupBy(
            "address"
        )
        return buckets.applyInArrow(
            lambda messages: self._answer_bucket(messages), MESSAGE_SCHEMA
        )

    def open(self, responses: pa.Table) -> np.ndarray:
        """Unpack one block's response messages for use with `repeats`."""
        return unpack_messages(responses, 2 + self.witnessed)[1]

    def repeats(self, opened: np.ndarray, hashes: np.ndarray) -> HashOccurrences:
        """Look up a block's hashes in its unpacked responses and return the occurrences of the duplicates."""
        response_indices = (
            pc.index_in(self._keys(hashes), pa.array(opened[0]))
            .fill_null(-1)
            .to_numpy()
        )
        duplicate_indices = np.flatnonzero(response_indices >= 0)
        matches = opened.take(response_indices[duplicate_indices], axis=1)
        return HashOccurrences(
            duplicate_indices,
            matches[1],
            matches[2] if self.witnessed else np.zeros_like(duplicate_indices),
        )
