"""Finds documents that appear in at least T of a set of posting lists, using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from basketloom.llm.texts import counts_to_offsets

# Coefficient from the paper that determines how many lists are treated as long.
_MU = 0.0085

NextCandidateFn = Callable[[int], int | None]


class InvertedIndex:
    """Maps each token to a sorted posting list. Ids are zero-based, and (token, document) pairs must be unique."""

    def __init__(self, tokens: np.ndarray, documents: np.ndarray):
        self._postings = np.sort(tokens.astype(np.int64) << 32 | documents)
        self._documents = memoryview(self._postings.astype(np.int32))
        self.lengths = np.bincount(tokens)
        self._starts = counts_to_offsets(self.lengths)

    def search(
        self, tokens: np.ndarray, min_count: int, next_candidate: NextCandidateFn = int
    ) -> Iterator[tuple[int, int]]:
        """Yield (document, list count), in order, for documents in at least `min_count` of the tokens' posting lists.

        Only the short lists are merged; the resulting candidates are looked up in the long lists by binary search.
        `next_candidate` lets the merge skip ahead: it returns the first eligible document at or after the given one,
        or None if there are no more.
        """
        if len(tokens) < min_count:
            return
        longest_first = tokens[np.argsort(-self.lengths[tokens])].astype(np.int64)
        n_long = min(
            min_count - 1,
            int(min_count / (_MU * math.log2(self.lengths[longest_first[0]]) + 1)),
        )
        long_lists = np.sort(longest_first[:n_long]) << 32
        for document, count in self._merge_skip(
            longest_first[n_long:], min_count - n_long, next_candidate
        ):
            probes = long_lists | document
            count += np.count_nonzero(
                self._postings.take(self._postings.searchsorted(probes), mode="clip")
                == probes
            )
            if count >= min_count:
                yield document, count

    def _merge_skip(
        self, tokens: np.ndarray, min_count: int, next_candidate: NextCandidateFn
    ) -> Iterator[tuple[int, int]]:
        documents = self._documents
        bounds = zip(self._starts[tokens].tolist(), self._starts[tokens + 1].tolist())
        heap = [(documents[pos], pos, end) for pos, end in bounds]
        heapify(heap)
        while len(heap) >= min_count:
            min_document, popped = heap[0][0], []
            while heap and heap[0][0] == min_document:
                popped.append(heappop(heap))
            if len(popped) < min_count:
                # No document before the head of the `min_count`-th list can appear in enough lists.
                popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
                target = next_candidate(heap[0][0])
            else:
                if next_candidate(min_document) == min_document:
                    yield min_document, len(popped)
                target = next_candidate(min_document + 1)
            if target is None:
                return
            for _, pos, end in popped:
                if (pos := bisect_left(documents, target, pos, end)) < end:
                    heappush(heap, (documents[pos], pos, end))
