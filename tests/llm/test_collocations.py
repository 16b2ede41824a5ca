"""Test the pruned collocation search against brute-force phrase counting. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from basketloom.llm import collocations, queries
from basketloom.llm.collocations import PhraseRules, PhraseSearch, mine_collocations
from tests.comparing import assert_same_rows, rows_of
from tests.llm.made_up import EDGE_CASE_TEXTS, with_clashing_columns
from tests.made_up import make_df


def ranking(rows: list[tuple], rules: PhraseRules) -> list[tuple]:
    counts_by_lang, ranked = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, rules.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= rules.min_count
        }
        subphrase_pairs = [
            (p[i:j], p)
            for p in candidates
            for j in range(len(p) + 1)
            for i in range(j)
            if j - i < len(p)
        ]
        scored = []
        for p in candidates - {
            sub
            for sub, parent in subphrase_pairs
            if 100 * counts[parent] >= rules.absorb_percent * counts[sub]
        }:
            score, k = min(
                (1000 * counts[p] * total_words // (counts[p[:k]] * counts[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (
                    " ".join(p),
                    counts[p],
                    counts[p[:k]],
                    counts[p[k:]],
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0]))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[: rules.top], 1)
        ]
    return sorted(ranked)


def table(spark, rows):
    return make_df(spark, rows, "lang string, text string").repartition(3)


def make_collocation_rows() -> list[tuple]:
    rng = random.Random(4)
    fillers = ["the", "The", "of", "a", "É", "é", ",", ".\n", "\t", "\v"]
    phrases = [
        "new york",
        "new york city",
        "the only way",
        "ad hoc",
        "ad lib",
        "one two three four five six",
        "x x x",
    ]
    texts = [
        " ".join(rng.choices(fillers * 4 + phrases, k=rng.randrange(60)))
        for _ in range(90)
    ]
    rows = [
        (rng.choice(["en", "en", None, "und"]), text)
        for text in texts + EDGE_CASE_TEXTS
    ]
    return (
        rows + rows[:5] + [("", "tie one. tie two. tie é")] * 6 + [("rare", "too few")]
    )


@pytest.mark.parametrize(
    "rules",
    [
        PhraseRules(min_count=5),
        PhraseRules(max_words=3, min_count=4, absorb_percent=50, top=2),
    ],
    ids=str,
)
def test_ranking_matches_brute_force(spark, at_any_corpus_size, rules):
    docs = with_clashing_columns(table(spark, make_collocation_rows())).selectExpr(
        "*", "1 AS phrase", "2 AS f"
    )
    assert rows_of(mine_collocations(docs, rules)) == ranking(
        make_collocation_rows(), rules
    )


def test_score_bounds_prune_frequent_words_and_preserve_ties(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MAX_BATCH_PHRASES", 16)
    monkeypatch.setattr(collocations, "BAND_WIDTH", 2)
    frequent_words = " ".join(
        random.Random(5).choices([f"w{n}" for n in range(200)], k=200_000)
    )
    rows = [
        ("en", frequent_words),
        *[("en", f"first{n} last{n}") for n in range(12)] * 4,
        *[("en", "w1 held fast")] * 4,
    ]
    rules = PhraseRules(max_words=3, min_count=4, top=3)
    search = PhraseSearch(table(spark, rows), rules)
    assert rows_of(search.ranking()) == ranking(rows, rules)
    assert search.grown == 26 + 13


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**12 + 1
    total_words = 10**14 + 7
    left_count = 10**12 + 3
    right_count = 10**13 + 9
    counts = make_df(
        spark,
        [(phrase_count, total_words, left_count, right_count)],
        "a bigint, n bigint, l bigint, r bigint",
    )
    assert counts.selectExpr(collocations._split_score_sql("a", "l", "r")).first()[
        0
    ] == 1000 * phrase_count * total_words // (left_count * right_count)


def test_input_without_words_returns_no_rows(spark):
    for rows in ([], [("en", None), (None, " . ")]):
        assert not rows_of(mine_collocations(table(spark, rows)))


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries.COLLOCATIONS_SQL).arrow())
    assert_same_rows(queries.collocations(spark, sample_dir), expected)
