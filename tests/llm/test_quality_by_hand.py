"""Test the quality classifier against a word-by-word Python reference of its signals, label model and scores."""

import math
import re
import unicodedata
from collections import Counter
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa

from basketloom.llm import queries
from basketloom.llm.corpus import read_documents
from basketloom.llm.quality import LABELLERS, QualityClassifier
from basketloom.llm.texts import Texts, mix64
from tests.comparing import rows_of
from tests.llm.made_up import documents, make_edge_case_corpus


@cache
def shape_of(character: str) -> str:
    category = unicodedata.category(character)
    is_punctuation = character in ".,;:?'\"¿¡…、。，？" or category in (
        "Ps",
        "Pe",
        "Pd",
        "Pi",
        "Pf",
        "Zs",
    )
    return (
        "A"
        if category == "Lu"
        else {"L": "a", "M": "a", "N": "0"}.get(
            category[0], "." if is_punctuation else "#"
        )
    )


def extract_words(text: str) -> list[tuple[bytes, str, bool]]:
    """Return each lowercased word with its shape and whether it ends a previously seen trigram."""
    tokens = re.findall("[^ \t-\r]+", text)
    words = [
        word
        for token in tokens
        for word in (re.findall(".{1,8}", token) if len(token) > 24 else [token])
    ]
    lowercased = [word.encode().lower() for word in words]
    first_positions = {}
    trigrams = enumerate(zip([0, 0, *lowercased], [0, *lowercased], lowercased))
    repeat_flags = [
        first_positions.setdefault(trigram, position) < position
        for position, trigram in trigrams
    ]
    return list(
        zip(lowercased, ("".join(map(shape_of, word)) for word in words), repeat_flags)
    )


def signals_of(text: str) -> dict[str, float]:
    words = extract_words(text)
    shape_counts = Counter("".join(shape for _, shape, _ in words))
    word_counts = Counter(word for word, _, _ in words)
    consonant_counts = [
        len(re.findall(b"[b-df-hj-np-tv-xz]", word)) for word, _, _ in words
    ]
    letter_counts = [shape.lower().count("a") for _, shape, _ in words]
    repeated_line_bytes = sum(
        len(line) * (n - 1) for line, n in Counter(text.encode().split(b"\n")).items()
    )
    ratios = {
        "letter": (sum(letter_counts), shape_counts.total()),
        "capital": (shape_counts["A"], sum(letter_counts)),
        "digit": (shape_counts["0"], shape_counts.total()),
        "symbol": (shape_counts["#"], shape_counts.total()),
        "consonant": (sum(consonant_counts), sum(letter_counts)),
        "vowelless_word": (
            sum(
                0 < n == num_letters
                for n, num_letters in zip(consonant_counts, letter_counts)
            ),
            len(words),
        ),
        "letterless_word": (letter_counts.count(0), len(words)),
        "decorated_word": (
            sum(shape.endswith("#") for _, shape, _ in words),
            len(words),
        ),
        "repeated_word": (len(words) - len(word_counts), len(words)),
        "top_word": (max(word_counts.values(), default=0), len(words)),
        "repeated_trigram": (sum(is_repeat for _, _, is_repeat in words), len(words)),
        "repeated_line": (repeated_line_bytes, len(text.encode())),
    }
    sizes = {
        "words": len(words),
        "characters": shape_counts.total(),
        "letters": sum(letter_counts),
    }
    ratios = {
        f"{name}_share": count / max(total, 1)
        for name, (count, total) in ratios.items()
    }
    return {name: float(size) for name, size in sizes.items()} | ratios


def compute_votes(texts: list[str]) -> list[tuple]:
    votes_sql = ", ".join(
        f"CASE WHEN {rule.junk} THEN 0 WHEN {rule.good} THEN 1 END"
        for rule in LABELLERS
    )
    return (
        duckdb.from_arrow(pa.Table.from_pylist(list(map(signals_of, texts))))
        .select(votes_sql)
        .fetchall()
    )


def fit_reference_label_model(votes: list[tuple]) -> tuple[float, list, list[float]]:
    posteriors = [float(0 not in row) for row in votes]
    for _ in range(200):
        vote_counts = [[[4.0, 2.0], [0.01, 6.0]] for _ in LABELLERS]
        observed_votes = [
            [(rule, vote) for rule, vote in enumerate(row) if vote is not None]
            for row in votes
        ]
        for row, posterior in zip(observed_votes, posteriors):
            for rule, vote in row:
                vote_counts[rule][0][vote] += 1 - posterior
                vote_counts[rule][1][vote] += posterior
        prior = (sum(posteriors) + 1) / (len(posteriors) + 2)
        likelihoods = [
            [[n / sum(counts) for n in counts] for counts in class_counts]
            for class_counts in vote_counts
        ]
        likelihood_ratios = [
            math.prod(
                likelihoods[rule][0][vote] / likelihoods[rule][1][vote]
                for rule, vote in row
            )
            for row in observed_votes
        ]
        posteriors = [
            prior / (prior + (1 - prior) * ratio) for ratio in likelihood_ratios
        ]
    return prior, likelihoods, posteriors


@cache
def bucket_of(kind: int, value: int | bytes) -> int:
    key = (
        Texts.of(pa.array([value])).hashes()
        if isinstance(value, bytes)
        else np.uint64([value])
    )
    return int(mix64(key + mix64(np.uint64([kind])))[0]) >> 48


def extract_features(text: str) -> Counter:
    features, prev_boundary_shape = Counter(), 0
    for word, shape, is_repeat in extract_words(text):
        boundary_shape = 256 * ord(shape[0]) + ord(shape[-1])
        features.update(
            enumerate(
                [
                    word,
                    shape.encode(),
                    boundary_shape,
                    65536 * boundary_shape + prev_boundary_shape,
                    int(is_repeat),
                ],
                1,
            )
        )
        features.update(
            {
                (6, 0): (shape.count("0") + shape.count("#")) / 8,
                (6, 1): shape.count("A") / 8,
            }
        )
        prev_boundary_shape = boundary_shape
    return features


def test_label_model_and_scores_match_python_reference(spark, sample_dir, tmp_path):
    rows = rows_of(read_documents(spark, sample_dir).select("doc_id", "text"))[
        :250
    ] + list(make_edge_case_corpus().items())
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    classifier = QualityClassifier.fit(read_documents(spark, str(tmp_path)))
    texts = [text or "" for _, text in sorted(rows)]
    prior, likelihoods, posteriors = fit_reference_label_model(compute_votes(texts))
    np.testing.assert_allclose(classifier.label_model.chances, likelihoods, rtol=1e-4)

    def compute_score(text: str, posterior: float) -> float:
        weighted_sum = sum(
            n * classifier.weights[bucket_of(*feature)]
            for feature, n in extract_features(text).items()
        )
        odds = max(prior / (1 - prior), math.exp(2)) * math.exp(
            weighted_sum / (len(extract_words(text)) + 20)
        )
        return min(odds / (1 + odds), posterior) if extract_words(text) else 0.0

    actual = [
        score for _, score, _ in rows_of(queries.quality_scores(spark, str(tmp_path)))
    ]
    np.testing.assert_allclose(
        actual, list(map(compute_score, texts, posteriors)), atol=1e-4
    )
