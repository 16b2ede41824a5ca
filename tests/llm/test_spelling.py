"""Test spelling variants against brute-force pairwise comparison. All words and typos are synthetic."""

import itertools
import os
import random
from collections import Counter

from basketloom.llm.spelling import group_variants, extract_words, find_one_edit_pairs
from tests.comparing import rows_of
from tests.llm.made_up import documents, make_edge_case_corpus, with_clashing_columns
from tests.made_up import make_df


def is_near(word: str, other: str) -> bool:
    prefix_length = len(os.path.commonprefix([word, other]))
    word = word[prefix_length:]
    other = other[prefix_length:]
    return word != other and (word[1:] in (other, other[1:]) or word == other[1:])


def compute_expected_variants(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, count in counts.items()
    )


def make_words_df(spark, words):
    return make_df(spark, [(word,) for word in words], "word string").repartition(3)


def test_finds_each_one_edit_pair_exactly_once(spark, at_any_corpus_size):
    rng = random.Random(2)
    words = {
        "".join(rng.choices("abé\U0001f415", [5, 3, 1, 1], k=rng.randint(1, 9)))
        for _ in range(900)
    }
    actual = [
        tuple(sorted(pair))
        for pair in rows_of(find_one_edit_pairs(make_words_df(spark, words)))
    ]
    assert sorted(actual) == [
        pair for pair in itertools.combinations(sorted(words), 2) if is_near(*pair)
    ]


def test_variants_resolve_to_root_by_frequency_with_tie_breaking(
    spark, at_any_corpus_size
):
    chain_counts = {"a" * (5 + step): 3 << step for step in range(7)}
    tie_counts = {
        "tiedx": 3,
        "tieda": 6,
        "tiedé": 6,
        "tiedz": 6,
        "close": 3,
        "clone": 5,
        "alone": 9,
        "solitary": 3,
    }
    excluded_words = [None, None, None, "", *["tied"] * 50, *["tiedb"] * 2]
    words_df = make_words_df(
        spark, [*Counter(chain_counts | tie_counts).elements(), *excluded_words]
    )
    actual = rows_of(
        group_variants(
            with_clashing_columns(words_df).selectExpr("*", "1 AS n", "2 AS form")
        )
    )
    assert actual == compute_expected_variants(chain_counts | tie_counts)
    assert ("aaaaa", "aaaaaa", "a" * 11, 3, 1, 6) in actual and (
        "tiedx",
        "tieda",
        "tieda",
        3,
        3,
        6,
    ) in actual


def test_groups_variants_of_very_long_words(spark):
    long_word = "".join(random.Random(3).choices("abcé", k=200_000))
    typos = [
        long_word[:7] + long_word[8:],
        long_word[:150_000] + "x" + long_word[150_001:],
        long_word + "y",
        long_word[:-3] + "xay",
    ]
    counts = {long_word: 6} | dict.fromkeys(typos, 3)
    docs = documents(spark, list(enumerate(Counter(counts).elements())))
    assert rows_of(group_variants(extract_words(docs))) == compute_expected_variants(
        counts
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = documents(
        spark,
        [
            (1, "ÉTÉ× it's Naïve4ever Āb"),
            (1, "Twice"),
            (1, "Twice"),
            (None, "ok"),
            (2, None),
        ],
    )
    actual = rows_of(extract_words(with_clashing_columns(docs), min_length=2))
    assert actual == [
        (None, "ok"),
        *((1, word) for word in ["ever", "it", "naïve", "twice", "twice", "ÉtÉ×"]),
    ]


def test_returns_no_rows_when_no_word_reaches_min_count(spark):
    for texts in ({}, make_edge_case_corpus()):
        assert not rows_of(
            group_variants(extract_words(documents(spark, texts)), min_count=4)
        )
