"""Removes every passage of `window` words that occurs more than once, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue. For any two
occurrences of a passage, some shift smaller than the period therefore aligns both with cover positions. It
is thus enough to hash *anchors* of `window - period + 1` words at those positions (about one in four) and
count them across the corpus. Each duplicate anchor is then extended in both directions to the full windows
that contain its start within their first `period` words, and a second count finds the duplicate windows.
Occurrences are never compared pairwise, so the cost of a passage is linear in its number of occurrences.

Windows are bucketed by one hash and compared within each bucket by an independent 64-bit hash.

Edge cases: a null text has no words, and no words are removed from a text shorter than the window. All
occurrences of a passage are removed, including the first and those within a single document. Ids are
deduplicated by `corpus.deduplicate_by_key`, so a repeated row does not match itself. Empty input produces
empty output. Texts are never truncated, so a task's memory usage is proportional to its longest text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketloom.llm.blocks import Block, BlockedCorpus
from basketloom.llm.census import Census
from basketloom.llm.parcels import MESSAGE_SCHEMA
from basketloom.llm.spans import SPANS_TYPE, coverage_mask, mask_to_spans
from basketloom.llm.texts import Texts, hash_windows, counts_to_offsets, expand_ranges

# Perfect difference sets, keyed by period. These are the smallest possible covers.
_PERFECT_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}


def difference_cover(period: int) -> tuple[int, ...]:
    """Return at most about 2 * sqrt(period) residues whose differences modulo `period` cover all residues."""
    ceil_sqrt = math.isqrt(period - 1) + 1
    fallback_cover = {
        *range(ceil_sqrt),
        *(step * ceil_sqrt % period for step in range(ceil_sqrt + 1)),
    }
    return _PERFECT_COVERS.get(period, tuple(sorted(fallback_cover)))


class _WordWindows:
    """A tokenized block, with each word's position in its document and the word count from there to the end."""

    def __init__(self, texts: Texts):
        self.words = texts.words()
        word_counts = np.diff(self.words.offsets)
        self.places = expand_ranges(np.zeros_like(word_counts), word_counts)
        self.remaining = np.repeat(word_counts, word_counts) - self.places
        self._word_hashes = texts.word_hashes(self.words)

    def hashes(self, starts: np.ndarray, width: int, family: int = 0) -> np.ndarray:
        return hash_windows(self._word_hashes, starts, width, family)


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three passes over each block: report anchors, extend them to windows, and remove duplicate windows."""

    window: int
    period: int
    anchors: Census
    windows: Census

    def _anchors(self, tokenized: _WordWindows) -> tuple[np.ndarray, np.ndarray]:
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))[
            tokenized.places % self.period
        ]
        starts = np.flatnonzero(
            in_cover
            & (tokenized.remaining >= width)
            & (tokenized.places + tokenized.remaining >= self.window)
        )
        return starts, tokenized.hashes(starts, width)

    def report_anchors(self, block: Block) -> list[pa.Table]:
        return [
            self.anchors.report(
                block.address, self._anchors(_WordWindows(block.texts))[1]
            )
        ]

    def extend_anchors(self, block: Block, responses: pa.Table) -> pa.Table:
        tokenized = _WordWindows(block.texts)
        anchor_starts, hashes = self._anchors(tokenized)
        duplicate_starts = anchor_starts[
            self.anchors.repeats(self.anchors.open(responses), hashes).places
        ]
        is_candidate = coverage_mask(
            len(tokenized.places),
            duplicate_starts
            - np.minimum(tokenized.places[duplicate_starts], self.period - 1),
            duplicate_starts + 1,
        )
        starts = np.flatnonzero(is_candidate & (tokenized.remaining >= self.window))
        bucket_hashes = tokenized.hashes(starts, self.window, family=1)
        return self.windows.report(
            block.address, tokenized.hashes(starts, self.window), routes=bucket_hashes
        )

    def cut_windows(self, block: Block, responses: pa.Table) -> pa.Table:
        tokenized = _WordWindows(block.texts)
        starts = np.flatnonzero(tokenized.remaining >= self.window)
        starts = starts[
            self.windows.repeats(
                self.windows.open(responses), tokenized.hashes(starts, self.window)
            ).places
        ]
        is_removed = coverage_mask(len(tokenized.places), starts, starts + self.window)
        spans, n_removed = mask_to_spans(is_removed, tokenized.words.offsets)
        n_words = np.diff(tokenized.words.offsets)

        word_boundaries = np.append(
            np.stack([tokenized.words.starts, tokenized.words.ends], axis=1),
            len(block.texts.data),
        )
        kept_words = (
            Texts(block.texts.data, word_boundaries)
            .to_arrow()
            .take(2 * np.flatnonzero(~is_removed))
        )
        kept_text = pc.binary_join(
            pa.ListArray.from_arrays(
                counts_to_offsets(n_words - n_removed), kept_words
            ),
            b" ",
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_words": n_words,
                "n_removed": n_removed,
                "removed": spans,
                "kept_text": kept_text.cast(pa.string()),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove duplicate passages and return (doc_id, n_words, n_removed, removed, kept_text) for each document.

    `removed` holds the removed word spans, and `kept_text` holds the remaining words joined by spaces.
    `period` only affects performance: a longer period gives fewer but shorter anchors, with more false positives.
    """
    if not 0 < period <= window:
        raise ValueError("the period must lie between 1 and the window")
    blocks = BlockedCorpus(docs)
    anchor_filter = Census.filter(
        blocks.n_words * len(difference_cover(period)) // period
    )
    search = _DuplicateSearch(
        window, period, anchor_filter, Census.exact(blocks.n_words)
    )
    duplicate_anchors = search.anchors.answer(
        blocks.map(search.report_anchors, MESSAGE_SCHEMA)
    )
    duplicate_windows = search.windows.answer(
        blocks.deliver(duplicate_anchors, search.extend_anchors, MESSAGE_SCHEMA)
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS_TYPE}, kept_text string"
    return blocks.deliver(duplicate_windows, search.cut_windows, schema)
