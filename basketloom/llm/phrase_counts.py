"""Tokenize a corpus once, then scan it to count the phrases related to a given batch of phrases.

A *phrase* is one or more consecutive words within a text segment, joined by spaces. Hashes are only used to find
candidate positions. Matches are grouped by their text and pre-aggregated per block before the shuffle, so counts
are exact and a phrase that appears in every document produces only one row per block.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.llm.corpus import sanitized_text
from basketloom.llm.parcels import compress, decompress
from basketloom.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    factorize,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    duplicate_mask,
    split_batches,
)
from basketloom.operators.arrays import list_lengths

BLOCK_BYTES = 3 << 20
PIECE_ENDS = ".,;:!?\n\v\f\r"

_NORMAL_BYTES = bytes.maketrans(
    (string.ascii_uppercase + PIECE_ENDS).encode(),
    (string.ascii_lowercase + "\n" * len(PIECE_ENDS)).encode(),
)
# A block's *entries* are its distinct (language, word) pairs. `codes` holds its text as entry indices, with `_GAP` separators.
_BLOCK = "langs array<string>, totals array<bigint>, entry_langs binary, entry_words binary, codes binary"
_COUNTS = "lang string, phrase string, f bigint, lead bigint"
_COUNT_NAMES = ["lang", "phrase", "f", "lead"]
_GAP = -1


def _encode_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, block_bytes):
        texts = Texts.of(batch["text"])
        normalized = texts.data.tobytes().translate(_NORMAL_BYTES)
        texts = texts._replace(data=np.frombuffer(normalized, np.uint8))
        spans = texts.words()
        word_bytes = np.frombuffer(normalized.translate(None, b" \t\n"), np.uint8)
        words = Texts(
            word_bytes, counts_to_offsets(spans.ends - spans.starts)
        ).to_arrow()
        doc_indices = offsets_to_group_ids(spans.offsets)
        langs = batch["lang"].dictionary_encode()
        word_langs = langs.indices.to_numpy().astype(np.int64)[doc_indices]
        codes = factorize(
            word_langs * len(words) + words.dictionary_encode().indices.to_numpy()
        )
        first_indices = np.flatnonzero(~duplicate_mask(codes))
        segment_starts = np.union1d(
            spans.offsets,
            np.searchsorted(spans.starts, np.flatnonzero(texts.data == ord("\n"))),
        )
        delimited_words = pc.binary_join_element_wise(
            words.take(first_indices), b"", b" "
        )
        block = {
            "langs": langs.dictionary.to_pylist(),
            "totals": np.bincount(word_langs, minlength=len(langs.dictionary)),
            "entry_langs": compress(word_langs[first_indices].astype(np.int32)),
            "entry_words": compress(Texts.of(delimited_words).data),
            "codes": compress(np.insert(codes, segment_starts, _GAP)),
        }
        yield pa.RecordBatch.from_pylist([block])


class _Vocabulary(NamedTuple):
    """Parallel arrays of words and their languages."""

    langs: pa.DictionaryArray
    words: pa.Array

    def keys(self) -> np.ndarray:
        lang_keys = Texts.of(self.langs.dictionary).hashes() * GOLDEN_GAMMA
        return mix64(
            Texts.of(self.words).hashes() + lang_keys[self.langs.indices.to_numpy()]
        )


def _decode_blocks(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_Vocabulary, np.ndarray]]:
    """Yield the vocabulary entries and codes of each block."""
    for batch in blocks:
        for langs, _, *compressed in zip(*batch.columns):
            entry_langs, delimited_words, codes = (
                decompress(field.as_buffer()) for field in compressed
            )
            words = (
                pc.split_pattern(delimited_words.tobytes(), " ")
                .values[:-1]
                .cast(pa.string())
            )
            langs = pa.DictionaryArray.from_arrays(
                entry_langs.view(np.int32), langs.values
            )
            yield _Vocabulary(langs, words), codes.view(np.int32)


class _KeyTable:
    """Lookup table from sorted 64-bit keys to positive integers, with a bitmap prefilter that rejects most misses."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys, self._values = keys, values
        bits = len(self._keys).bit_length() + 5
        self._shift = np.uint64(64 - bits)
        self._sieve = np.zeros(1 << bits, bool)
        self._sieve[self._keys >> self._shift] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        found = np.zeros(len(keys), np.int64)
        if len(self._keys):
            candidates = np.flatnonzero(
                self._sieve[(keys >> self._shift).view(np.int64)]
            )
            slots = np.searchsorted(self._keys[:-1], keys[candidates])
            found[candidates] = self._values[slots] * (
                self._keys[slots] == keys[candidates]
            )
        return found


def _probes(batch: pa.Table, max_words: int) -> tuple[dict, dict]:
    """Return the sorted hash keys and leads of a batch's phrases and of their suffixes, indexed by word count."""
    tokenized = pc.split_pattern(batch["phrase"].combine_chunks(), " ")
    sizes = list_lengths(tokenized)
    leads = batch["lead"].to_numpy()
    offsets = counts_to_offsets(sizes)
    langs = batch["lang"].combine_chunks().dictionary_encode()
    word_keys = _Vocabulary(
        langs.take(offsets_to_group_ids(offsets)), tokenized.flatten()
    ).keys()
    keys = np.zeros(len(sizes), np.uint64)
    phrases = {}
    suffixes = {}
    for size in range(1, max_words + 1):
        keys = word_keys[offsets[1:] - np.minimum(size, sizes)] + keys * GOLDEN_GAMMA
        order = np.argsort(keys)
        same_size = order[sizes[order] == size]
        longer = order[sizes[order] > size]
        phrases[size], suffixes[size] = (keys[same_size], leads[same_size]), (
            keys[longer],
            leads[longer],
        )
    return phrases, suffixes


def _match_related_phrases(
    word_keys: np.ndarray,
    codes: np.ndarray,
    phrases: dict[int, _KeyTable],
    suffixes: dict[int, _KeyTable],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (word count, start positions, leads) for the phrases in a block that are related to the batch.

    Matches are extended backwards from their last word, so each step only checks the remaining candidates.
    """
    matches_by_size = defaultdict(list)
    leads, is_suffix = phrases[1].find(word_keys), suffixes[1].find(word_keys) > 0
    starts = np.flatnonzero(np.append(is_suffix | (leads > 0), False)[codes])
    keys, leads, is_suffix = (
        entry_values[codes[starts]] for entry_values in (word_keys, leads, is_suffix)
    )
    for size in phrases:
        if size > 1:
            leads, is_suffix = phrases[size].find(keys), suffixes[size].find(keys) > 0
        phrase_starts, leads = starts[leads > 0], leads[leads > 0]
        starts, keys = starts[is_suffix], keys[is_suffix]
        matches_by_size[size + 1].append((phrase_starts, leads))
        if size > 1:
            matches_by_size[size + 1].append(
                (phrase_starts - 1, np.zeros_like(phrase_starts))
            )
            matches_by_size[size].append((starts, np.zeros_like(starts)))
        can_extend = codes[starts - 1] != _GAP
        starts = starts[can_extend] - 1
        keys = word_keys[codes[starts]] + keys[can_extend] * GOLDEN_GAMMA
    for size in list(phrases)[1:]:
        starts, leads = map(np.concatenate, zip(*matches_by_size[size]))
        starts, first_indices = np.unique(starts, return_index=True)
        yield size, starts, leads[first_indices]


def _tally(
    entries: _Vocabulary,
    codes: np.ndarray,
    size: int,
    starts: np.ndarray,
    leads: np.ndarray,
) -> pa.RecordBatch:
    """Count each distinct phrase of `size` words at `starts`, skipping those that begin or end with a separator."""
    langs, words = entries
    is_valid = (codes[starts] != _GAP) & (codes[starts + size - 1] != _GAP)
    starts, leads = starts[is_valid], leads[is_valid]
    phrase_ids = codes[starts]
    for offset in range(1, size):
        phrase_ids = factorize(
            phrase_ids.astype(np.int64) * len(words) + codes[starts + offset]
        )
    first_indices = np.flatnonzero(~duplicate_mask(phrase_ids))
    starts, counts = starts[first_indices], np.bincount(phrase_ids)
    phrases = pc.binary_join_element_wise(
        *(words.take(codes[starts + offset]) for offset in range(size)), " "
    )
    return pa.record_batch(
        [
            langs.take(codes[starts]).dictionary_decode(),
            phrases,
            counts,
            leads[first_indices],
        ],
        _COUNT_NAMES,
    )


def _count_related_phrases(
    probes: Broadcast, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tables = [
        {size: _KeyTable(*arrays) for size, arrays in arrays_by_size.items()}
        for arrays_by_size in probes.value
    ]
    for entries, codes in _decode_blocks(blocks):
        for matches in _match_related_phrases(entries.keys(), codes, *tables):
            yield _tally(entries, codes, *matches)


def _count_words(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (langs, words), codes in _decode_blocks(blocks):
        counts = np.bincount(codes[codes != _GAP])
        yield pa.record_batch(
            [langs.dictionary_decode(), words, counts, np.zeros_like(counts)],
            _COUNT_NAMES,
        )


def _aggregate_frequent(counts: DataFrame, min_count: int) -> DataFrame:
    totals = counts.groupBy("lang", "phrase").agg(
        F.expr("sum(f) AS f"), F.expr("max(lead) AS lead")
    )
    return materialize(totals.filter(F.col("f") >= min_count))


class EncodedCorpus:
    """A tokenized, dictionary-encoded (text, lang) table, with A-Z lowercased and null languages set to `und`."""

    def __init__(self, docs: DataFrame):
        lang = F.make_valid_utf8(F.coalesce(F.col("lang").cast("string"), F.lit("und")))
        texts = docs.select(lang.alias("lang"), sanitized_text().alias("text"))
        self._blocks = materialize(
            texts.mapInArrow(partial(_encode_blocks, BLOCK_BYTES), _BLOCK)
        )

    def totals(self) -> DataFrame:
        """Return (lang, n), the total number of word occurrences per language."""
        block_totals = self._blocks.selectExpr(
            "inline(arrays_zip(langs, totals)) AS (lang, f)"
        )
        return materialize(block_totals.groupBy("lang").agg(F.expr("sum(f) AS n")))

    def words(self, min_count: int) -> DataFrame:
        """Return (lang, phrase, f, lead) for single words that occur at least `min_count` times. `lead` is always 0."""
        return _aggregate_frequent(
            self._blocks.mapInArrow(_count_words, _COUNTS), min_count
        )

    def around(self, batch: pa.Table, max_words: int, min_count: int) -> DataFrame:
        """Return (lang, phrase, f, lead) for phrases related to `batch` that occur at least `min_count` times.

        `batch` has columns (lang, phrase, lead). Related phrases are its phrases with one word appended, its
        multi-word phrases with one word prepended, and their multi-word suffixes. The first group inherits `lead`;
        the others have a `lead` of 0. No result is longer than `max_words` words.
        """
        probes = self._blocks.sparkSession.sparkContext.broadcast(
            _probes(batch, max_words)
        )
        counts = _aggregate_frequent(
            self._blocks.mapInArrow(partial(_count_related_phrases, probes), _COUNTS),
            min_count,
        )
        probes.destroy()
        return counts
