"""Test suffix-array and substring deduplication against a brute-force sliding-window scan."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm import queries
from basketloom.llm.corpus import read_documents
from basketloom.llm.string_merge import front_decode, front_encode, merge_runs
from basketloom.llm.substring_dedup import difference_cover, remove_repeated_passages
from basketloom.llm.suffix_dedup import remove_repeated_bytes
from basketloom.llm.texts import counts_to_offsets
from tests.comparing import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.made_up import (
    make_corpus_with_duplicates,
    documents,
    prose,
    with_clashing_columns,
)


def collect_by_id(result) -> dict:
    rows = rows_of(result)
    assert all(
        n_removed == sum(end - start for start, end in spans)
        for _, _, n_removed, spans, _ in rows
    )
    return {doc_id: (list(spans), retained) for doc_id, _, _, spans, retained in rows}


def collect_removed_counts(result) -> list[tuple]:
    return rows_of(result.select("doc_id", "n_removed"))


def make_overlapping_texts(vocabulary: list[str], max_length: int) -> dict:
    """Generate texts from a vocabulary small enough that they share substrings of many lengths."""
    rng = random.Random(1)
    return {
        doc_id: "".join(rng.choices(vocabulary, k=rng.randrange(max_length)))
        for doc_id in rng.sample(range(999), 60)
    }


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_front_coded_runs_merge_in_sorted_order_with_correct_lcps(runs):
    runs = [sorted(run, key=lambda string: string.ljust(6, b"\0")) for run in runs]
    padded = [[string.ljust(6, b"\0") for string in run] for run in runs]
    lengths = np.array([len(string) for run in runs for string in run])
    offsets = counts_to_offsets([len(run) for run in runs])
    lcps, suffixes = front_encode(
        np.array([list(row) for run in padded for row in run], np.uint8),
        lengths,
        offsets,
    )
    run_indices, lcps, merged = zip(
        *merge_runs(front_decode(lcps, lengths, offsets, suffixes.data.tobytes(), 6))
    )

    assert (
        list(merged)
        == sorted(itertools.chain(*padded))
        == [padded[run_index].pop(0) for run_index in run_indices]
    )
    assert list(lcps) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(merged)),
    ]


@pytest.mark.parametrize(
    "texts, length",
    [
        (make_corpus_with_duplicates(3), 100),
        (make_overlapping_texts(["a", "\0", "é"], 120), 10),
    ],
    ids=["prose", "tangled"],
)
def test_removed_bytes_match_brute_force(spark, at_any_corpus_size, texts, length):
    result = remove_repeated_bytes(
        with_clashing_columns(documents(spark, texts)), length
    )
    assert collect_by_id(result) == brute_force.repeated_bytes(texts, length)


def test_repeat_must_reach_min_length_within_one_document(spark):
    text = "".join(random.Random(4).choices("abcdefgh", k=100))
    texts = {1: text, 2: f"({text[:99]})", 3: text[:50], 4: text[50:], 5: f"<{text}>"}
    result = remove_repeated_bytes(documents(spark, texts))
    assert rows_of(result.filter("n_removed > 0")) == [
        (5, 102, 100, ((1, 101),), b"<>")
    ]


@pytest.mark.parametrize("period", range(1, 40))
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a, b in itertools.product(difference_cover(period), repeat=2)
    } == set(range(period))


@pytest.mark.parametrize(
    "texts, window, period",
    [
        (make_corpus_with_duplicates(5), 35, 21),
        (make_overlapping_texts(["a ", "A\n", "é\t "], 150), 8, 7),
    ],
    ids=["prose", "tangled"],
)
def test_removed_words_match_brute_force(
    spark, at_any_corpus_size, texts, window, period
):
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, texts)), window, period
    )
    assert collect_by_id(result) == brute_force.repeated_passages(texts, window)


def test_detects_single_window_passage_at_every_alignment(spark):
    texts = {}
    for case, (length, *offsets) in enumerate(
        itertools.product((34, 35), range(21), range(21))
    ):
        for doc_id, offset in enumerate(offsets, 2 * case):
            texts[doc_id] = " ".join(
                [f"own{doc_id}"] * offset
                + [f"{case}.{position}" for position in range(length)]
            )
    result = remove_repeated_passages(documents(spark, texts))
    assert [n_removed for _, n_removed in collect_removed_counts(result)] == [
        0
    ] * 882 + [35] * 882


def test_texts_longer_than_one_block_are_fully_processed(spark):
    long_text = prose(random.Random(6), 700_000)
    suffix = long_text[-5000:].partition(" ")[2]
    docs = documents(spark, {1: long_text, 2: suffix, 3: "a " * 500_000})
    assert collect_removed_counts(remove_repeated_bytes(docs)) == [
        (1, 0),
        (2, len(suffix.encode())),
        (3, 999_998),
    ]
    num_words = len(suffix.split())
    assert collect_removed_counts(remove_repeated_passages(docs)) == [
        (1, num_words),
        (2, num_words),
        (3, 500_000),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_duplicate_rows_do_not_count_as_repeated_text(spark, remove):
    text = prose(random.Random(7), 80)
    assert collect_removed_counts(
        remove(documents(spark, [(1, text), (1, text), (None, text)]))
    ) == [(1, 0)]
    assert collect_removed_counts(remove(documents(spark, {1: None}))) == [(1, 0)]
    assert remove(documents(spark, {})).isEmpty()


def test_queries_match_references_on_sample_data(spark, sample_dir):
    texts = dict(rows_of(read_documents(spark, sample_dir).select("doc_id", "text")))
    assert rows_of(queries.suffix_array_dedup(spark, sample_dir)) == [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (spans, retained) in brute_force.repeated_bytes(texts, 100).items()
    ]
    expected = brute_force.run_sql(sample_dir, queries.SUBSTRING_DEDUP_SQL)
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)
