"""Text statistics for the quality classifier's labelling functions and hashed features for its scorer."""

import unicodedata
from collections.abc import Iterator

import numpy as np

from basketloom.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    WordSpans,
    factorize,
    hash_spans,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    duplicate_mask,
    expand_ranges,
)

FEATURE_BITS = 16
SIGNALS = (
    "words",
    "characters",
    "letters",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "consonant_share",
    "vowelless_word_share",
    "letterless_word_share",
    "decorated_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

# Longer non-whitespace runs count as one word per `PIECE_CHARACTERS` characters, which weights them by length.
_MAX_WORD_LENGTH = 24
PIECE_CHARACTERS = 8

# Standard prose punctuation, in addition to the Unicode bracket, dash and quote categories.
_PUNCTUATION = ".,;:?'\"¿¡…、。，？"
_CONSONANTS = "bcdfghjklmnpqrstvwxz"


def _character_shape(character: str) -> str:
    """Map a character to its shape symbol, e.g. `Café, 42!` has the shape `Aaaa. 00#`."""
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        return " "
    if category[0] in "LM":
        return "A" if category == "Lu" else "a"
    if category[0] == "N":
        return "0"
    return (
        "."
        if character in _PUNCTUATION or category in ("Ps", "Pe", "Pd", "Pi", "Pf", "Zs")
        else "#"
    )


def _shapes(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return each character's shape and a case-insensitive mask of `_CONSONANTS`."""
    code_points, offsets = texts.code_points()
    shape_lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        shape_lookup[code_point] = ord(_character_shape(chr(code_point)))
    is_consonant = np.isin(
        np.arange(len(shape_lookup)), list((_CONSONANTS + _CONSONANTS.upper()).encode())
    )
    return Texts(shape_lookup[code_points], offsets), is_consonant[code_points]


def _split_long_runs(runs: WordSpans) -> WordSpans:
    """Split runs longer than `_MAX_WORD_LENGTH` into chunks of up to `PIECE_CHARACTERS` characters."""
    lengths = runs.ends - runs.starts
    counts = np.where(lengths > _MAX_WORD_LENGTH, -(-lengths // PIECE_CHARACTERS), 1)
    offsets = counts_to_offsets(counts)
    starts = np.repeat(runs.starts, counts) + PIECE_CHARACTERS * expand_ranges(
        np.zeros_like(counts), counts
    )
    ends = starts + PIECE_CHARACTERS
    ends[offsets[1:] - 1] = runs.ends
    return WordSpans(starts, ends, offsets[runs.offsets])


def _to_byte_spans(words: WordSpans, texts: Texts) -> WordSpans:
    """Convert character spans to UTF-8 byte spans."""
    byte_offsets = np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))
    return WordSpans(
        byte_offsets[words.starts], byte_offsets[words.ends], words.offsets
    )


def _salt_hashes_by_text(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Salt hashes with their text id so that they only match within the same text."""
    return hashes + text_ids.astype(np.uint64) * GOLDEN_GAMMA


def _hash_features(features: np.ndarray) -> np.ndarray:
    return (mix64(features) >> 64 - FEATURE_BITS).view(np.int64)


class TextAnalysis:
    """Word, shape and repetition statistics for a batch of texts."""

    def __init__(self, texts: Texts):
        self._texts, (self._shapes, self._consonants) = texts, _shapes(texts)
        self._words = _split_long_runs(self._shapes.words())
        self._owners = offsets_to_group_ids(self._words.offsets)
        self.n_words = np.diff(self._words.offsets)
        self._hashes = texts.ascii_lower().word_hashes(
            _to_byte_spans(self._words, texts)
        )
        trigrams = self._hashes + mix64(
            self._previous(self._hashes + mix64(self._previous(self._hashes)))
        )
        self._repeats_trigram = duplicate_mask(
            _salt_hashes_by_text(trigrams, self._owners)
        )
        self._count = {
            shape: self._characters(self._shapes.data == ord(shape))
            for shape in " A0.#"
        }

    def _characters(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by `mask` in each text."""
        return np.array(
            [
                np.count_nonzero(text_mask)
                for text_mask in np.split(mask, self._shapes.offsets[1:-1])
            ]
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word, using 0 for the first word of each text."""
        shifted = np.concatenate([np.zeros(1, values.dtype), values])
        shifted[self._words.offsets] = 0
        return shifted[:-1]

    def _word_share(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._owners[mask], minlength=len(self.n_words)
        ) / np.maximum(self.n_words, 1)

    def _repeated_line_share(self) -> np.ndarray:
        data, offsets = self._texts
        bounds = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
        starts = bounds[:-1]
        lengths = np.diff(bounds) - (data[bounds[1:] - 1] == ord("\n"))
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        is_duplicate = duplicate_mask(
            _salt_hashes_by_text(hash_spans(data, starts, lengths), text_ids)
        )
        return np.bincount(
            text_ids, lengths * is_duplicate, len(self.n_words)
        ) / np.maximum(np.diff(offsets), 1)

    def signals(self) -> dict[str, np.ndarray]:
        """Compute the `SIGNALS` for each text. Character shares exclude whitespace."""
        (shapes, offsets), shape_counts = self._shapes, self._count
        has_letter, has_vowel = (
            np.logical_or.reduceat(mask, self._words.starts)
            for mask in (shapes >= ord("A"), (shapes >= ord("A")) & ~self._consonants)
        )
        n_visible = np.diff(offsets) - shape_counts[" "]
        n_letters = (
            n_visible - shape_counts["0"] - shape_counts["."] - shape_counts["#"]
        )
        top_word_counts = np.zeros(len(self.n_words), np.int64)
        codes = factorize(_salt_hashes_by_text(self._hashes, self._owners))
        np.maximum.at(top_word_counts, self._owners, np.bincount(codes)[codes])
        return {
            "words": self.n_words.astype(float),
            "characters": n_visible.astype(float),
            "letters": n_letters.astype(float),
            "letter_share": n_letters / np.maximum(n_visible, 1),
            "capital_share": shape_counts["A"] / np.maximum(n_letters, 1),
            "digit_share": shape_counts["0"] / np.maximum(n_visible, 1),
            "symbol_share": shape_counts["#"] / np.maximum(n_visible, 1),
            "consonant_share": self._characters(self._consonants)
            / np.maximum(n_letters, 1),
            "vowelless_word_share": self._word_share(has_letter & ~has_vowel),
            "letterless_word_share": self._word_share(~has_letter),
            "decorated_word_share": self._word_share(
                shapes[self._words.ends - 1] == ord("#")
            ),
            "repeated_word_share": self._word_share(duplicate_mask(codes)),
            "top_word_share": top_word_counts / np.maximum(self.n_words, 1),
            "repeated_trigram_share": self._word_share(self._repeats_trigram),
            "repeated_line_share": self._repeated_line_share(),
        }

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text ids, hash buckets, weights) for each feature type, with weights measured in words.

        Word features are the word itself, its shape, the boundary shapes (first and last character) of it and the
        previous word, and whether it ends a repeated trigram. Two more features count uppercase letters and
        digits or symbols, so that the model generalises across types of low-quality text.
        """
        shapes = self._shapes.data
        boundary_shapes = (
            shapes[self._words.starts].astype(np.uint64) << 8
            | shapes[self._words.ends - 1]
        )
        word_features = (
            self._hashes,
            self._shapes.word_hashes(self._words),
            boundary_shapes,
            boundary_shapes << 16 | self._previous(boundary_shapes),
            self._repeats_trigram.astype(np.uint64),
        )
        *word_salts, char_salt = mix64(
            np.arange(1, len(word_features) + 2, dtype=np.uint64)
        )
        for feature, salt in zip(word_features, word_salts):
            yield self._owners, _hash_features(feature + salt), np.ones(len(feature))
        for i, counts in enumerate(
            [self._count["0"] + self._count["#"], self._count["A"]]
        ):
            text_ids = np.flatnonzero(counts)
            yield text_ids, _hash_features(
                np.full(len(text_ids), i, np.uint64) + char_salt
            ), counts[text_ids] / PIECE_CHARACTERS
