"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter 1- to 3-grams, with words lower-cased and padded with `_`.
Each document is assigned the language whose profile has the smallest out-of-place distance to its own.

Edge cases: a text that is null or has no letters gets `und` with score 0, as does every text if there are
no profiles. Training ignores rows with a null language. Frequency ties are broken by code point order, and
distance ties by language name. Rows are classified independently. Empty input gives empty output.
Texts are never truncated, so a task's memory usage is proportional to its longest text.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.llm.corpus import select_id_and_text, sanitized_text
from basketloom.llm.texts import Texts, run_offsets, split_batches, expand_ranges
from basketloom.operators.sizing import collect_if_small

UNDETERMINED = "und"

# Every letter's code point fits in 18 bits, so an n-gram and its text index pack into one 64-bit key.
_LETTER_BITS = 18
_LETTER_MASK = (1 << _LETTER_BITS) - 1
_GRAM_BITS = 3 * _LETTER_BITS
_GRAM_MASK = (1 << _GRAM_BITS) - 1
_SLICE_ROWS = 1 << (63 - _GRAM_BITS)
_SLICE_BYTES = 1 << 19
_PAD = ord("_")

Profiles = Mapping[str, Sequence[str]]
# Parallel (keys, counts) arrays, sorted by ascending key.
_KeyCounts = tuple[np.ndarray, np.ndarray]


def _decode_ngram(key: int) -> str:
    letters = (
        key >> shift & _LETTER_MASK for shift in (2 * _LETTER_BITS, _LETTER_BITS, 0)
    )
    return "".join(chr(letter) for letter in letters if letter)


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(letter) << _LETTER_BITS * (2 - position)
        for position, letter in enumerate(gram)
    )


def _padded_letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased code points and per-text lengths. Padding replaces non-letters and precedes each text."""
    code_points, offsets = texts.code_points()
    lowercase_lookup = np.full(int(code_points.max(initial=0)) + 1, _PAD, np.int32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if chr(code_point).isalpha():
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    return (
        np.insert(lowercase_lookup[code_points], np.append(offsets, offsets[-1]), _PAD),
        np.diff(offsets) + 1,
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> _KeyCounts:
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(counts, starts)


def _merge_counts(parts: Iterable[_KeyCounts]) -> _KeyCounts:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    return keys[order], counts[order]


def _count_windows(texts: Texts, groups: np.ndarray) -> _KeyCounts:
    """Count three-character sliding windows, including padding, per group."""
    letters, lengths = _padded_letters(texts)
    group_ids = np.repeat(groups.astype(np.int16), lengths)
    totals = None
    for start in range(0, len(group_ids), 2 * _SLICE_BYTES):
        windows = group_ids[start : start + 2 * _SLICE_BYTES].astype(np.int64)
        for offset in range(start, start + 3):
            windows <<= _LETTER_BITS
            windows |= letters[offset : offset + len(windows)]
        windows.sort()
        runs = run_offsets(windows)
        chunk_counts = windows[runs[:-1]], np.diff(runs)
        totals = (
            _sum_by_key(*_merge_counts([totals, chunk_counts]))
            if totals
            else chunk_counts
        )
    return totals


def _ngrams_from_windows(keys: np.ndarray, counts: np.ndarray) -> Iterator[_KeyCounts]:
    """Yield 3-, 2- and 1-gram counts by aggregating window prefixes. Windows with the same prefix are adjacent."""

    def is_letter(grams: np.ndarray, position: int) -> np.ndarray:
        return grams >> _LETTER_BITS * (2 - position) & _LETTER_MASK != _PAD

    is_valid = is_letter(keys, 1)
    yield keys[is_valid], counts[is_valid]
    keys, counts = _sum_by_key(keys & ~_LETTER_MASK, counts)
    is_valid = is_letter(keys, 0) | is_letter(keys, 1)
    yield keys[is_valid], counts[is_valid]
    keys, counts = _sum_by_key(keys & ~(_LETTER_MASK << _LETTER_BITS), counts)
    is_valid = is_letter(keys, 0)
    yield keys[is_valid], counts[is_valid]


def _count_ngrams(
    texts: Texts, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group, n-gram, count) arrays sorted by group and n-gram, where text `i` belongs to `groups[i]`.

    Only one window per letter is sorted. N-gram counts are aggregated from the much smaller set of distinct windows.
    """
    keys, counts = _merge_counts(_ngrams_from_windows(*_count_windows(texts, groups)))
    return keys >> _GRAM_BITS, keys & _GRAM_MASK, counts


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES, _SLICE_ROWS):
        languages = batch["lang"].dictionary_encode()
        groups, grams, counts = _count_ngrams(
            Texts.of(batch["text"]), languages.indices.to_numpy()
        )
        yield pa.record_batch(
            {"lang": languages.dictionary.take(groups), "gram": grams, "count": counts}
        )


def learn_profiles(
    labelled_docs: DataFrame, size: int = 1000, max_languages: int = 1000
) -> Profiles:
    """Return the top `size` n-grams per language, ordered by frequency, from all (text, lang) rows.

    Profiles are broadcast, so exceeding `max_languages * size` total entries raises an error rather than truncating.
    """
    texts = labelled_docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = collect_if_small(
        totals.withColumn("rank", rank).filter(F.col("rank") <= size),
        max_languages * size,
    )
    if top_ngrams is None:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    profiles: dict[str, list[str]] = {}
    for row in top_ngrams.sort_by("rank").to_pylist():
        profiles.setdefault(row["lang"], []).append(_decode_ngram(row["gram"]))
    return profiles


def _build_document_profiles(
    texts: Texts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, n-gram, zero-based rank) arrays for the `size` most frequent n-grams of each text."""
    doc_indices, grams, counts = _count_ngrams(texts, np.arange(len(texts.offsets) - 1))
    by_frequency = np.argsort((doc_indices << 40) - counts, kind="stable")
    n_distinct = np.diff(run_offsets(doc_indices))
    ranks = expand_ranges(np.zeros_like(n_distinct), n_distinct)
    in_profile = ranks < size
    return doc_indices[in_profile], grams[by_frequency[in_profile]], ranks[in_profile]


def _identify_batches(
    model: Broadcast, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    languages, vocabulary, profiles = model.value
    penalty = max([size, *map(len, profiles)])
    for batch in split_batches(batches, _SLICE_BYTES, _SLICE_ROWS):
        doc_indices, grams, ranks = _build_document_profiles(
            Texts.of(batch["text"]), size
        )
        gram_ids = pc.index_in(grams, vocabulary).fill_null(len(vocabulary)).to_numpy()
        max_distance = penalty * np.bincount(doc_indices, minlength=len(batch))
        best_language = np.full(len(batch), len(languages))
        best_distance = np.full(len(batch), np.inf)
        for language_index, profile in enumerate(profiles):
            lang_ranks = np.full(len(vocabulary) + 1, 2 * penalty)
            lang_ranks[profile] = np.arange(len(profile))
            distance = np.bincount(
                doc_indices,
                np.minimum(np.abs(lang_ranks[gram_ids] - ranks), penalty),
                len(batch),
            )
            is_closer = (distance < best_distance) & (max_distance > 0)
            best_language[is_closer], best_distance[is_closer] = (
                language_index,
                distance[is_closer],
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_language),
                "score": np.maximum(1 - best_distance / np.maximum(max_distance, 1), 0),
            }
        )


def identify_languages(
    docs: DataFrame, profiles: Profiles, size: int = 400
) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each row, using the `size` most frequent n-grams of its full text.

    The score is 1 if every n-gram has the same rank in the language's profile, and 0 if none appears in it.
    """
    languages = sorted(profiles)
    keys = [
        np.array([_encode_ngram(gram) for gram in profiles[language]], np.int64)
        for language in languages
    ]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.int64), *keys]))
    model = (
        languages,
        pa.array(vocabulary),
        [np.searchsorted(vocabulary, profile) for profile in keys],
    )
    predict = partial(
        _identify_batches, docs.sparkSession.sparkContext.broadcast(model), size
    )
    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )
