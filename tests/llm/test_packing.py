"""Test sequence packing against the tokenizers library, naive best-fit decreasing and exhaustive search."""

import itertools
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketloom.llm import queries
from basketloom.llm.bin_plan import BinPlan, find_dominant_set, plan_bins
from basketloom.llm.corpus import read_documents
from basketloom.llm.packing import assemble, chunk_documents, pack_sequences
from basketloom.llm.pretokens import resolve_tokenizer_path
from tests.comparing import rows_of
from tests.llm.made_up import (
    make_corpus_with_duplicates,
    documents,
    prose,
    with_clashing_columns,
)
from tests.made_up import make_df


def get_bin_contents(plan: BinPlan) -> list[list[int]]:
    bins = [[] for _ in range(plan.sequences)]
    for run in sorted(plan.runs, key=lambda run: run.offset):
        for lengths in bins[run.first : run.first + run.sequences]:
            assert sum(lengths) == run.offset
            lengths += [run.length] * run.copies
    return bins


def compute_min_bins(lengths: list[int], capacity: int) -> int:
    @cache
    def search(num_placed: int, loads: tuple[int, ...]) -> int:
        if num_placed == len(lengths):
            return len(loads)
        candidates = [
            (*loads[:i], load + lengths[num_placed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(num_placed + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return search(0, ())


def compute_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def count_chunks(rows, tokenizer_file: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    chunk_counts = Counter()
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, chunk in enumerate(itertools.batched(token_ids, capacity)):
            chunk_counts[
                doc_id,
                chunk_index,
                chunk_index * capacity,
                len(chunk),
                np.array(chunk, "<u4").tobytes(),
            ] += 1
    return chunk_counts


def get_contiguous_bin_loads(packed) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed.select("sequence_id", "offset", "length")
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return list(loads.values())


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 24) | st.integers(5, 11), max_size=10))
def test_reduction_preserves_optimality_and_remainder_matches_best_fit(lengths):
    plan = plan_bins(Counter(lengths), 24)
    bins = get_bin_contents(plan)
    remaining = list(itertools.chain(*bins[plan.fixed :]))
    assert sorted(itertools.chain(*bins)) == sorted(lengths) and all(
        0 < sum(contents) <= 24 for contents in bins
    )
    assert plan.fixed + compute_min_bins(remaining, 24) == compute_min_bins(lengths, 24)
    assert sorted(map(sum, bins[plan.fixed :])) == compute_best_fit_loads(remaining, 24)


@pytest.mark.parametrize(
    "others, room, partners",
    [
        ([11], 10, ()),
        ([1, 1, 1, 10], 10, (10,)),
        ([6, 7], 10, (7,)),
        ([4, 4, 8], 10, (8,)),
        ([3, 4, 5], 10, (5, 4)),
        ([5, 5, 8], 10, None),
        ([3, 3, 3, 8], 10, None),
    ],
)
def test_finds_dominant_sets_of_up_to_three_items(others, room, partners):
    assert find_dominant_set(np.bincount(others, minlength=12), room) == partners


def test_plan_for_trillion_chunks_is_compact_with_minimal_padding():
    counts = {length: 10**12 // (length + 200) for length in range(1, 2049)}
    plan = plan_bins(counts, 2048)
    assert len(plan.runs) < 50_000
    assert plan.sequences * 2048 < 1.001 * sum(
        length * count for length, count in counts.items()
    )


@pytest.mark.parametrize("file", [queries.WORD_TOKENIZER_FILE, queries.TOKENIZER_FILE])
def test_packed_token_ids_match_reference_tokenizer(spark, at_any_corpus_size, file):
    rows = [
        *make_corpus_with_duplicates(5).items(),
        (None, "no id"),
        *[(7, "the same row")] * 40,
        (8, "e ́ ΟΔΟΣ 's\x1ca"),
    ]
    chunks = chunk_documents(
        with_clashing_columns(documents(spark, rows)),
        resolve_tokenizer_path(file),
        capacity=64,
    )
    packed = pack_sequences(with_clashing_columns(chunks, "ids"), capacity=64)
    assert Counter(rows_of(packed.select(chunks.columns))) == count_chunks(
        rows, file, 64
    )
    assert max(get_contiguous_bin_loads(packed)) == 64

    sequences = dict(rows_of(assemble(packed).select("sequence_id", "ids")))
    for sequence_id, offset, token_ids in rows_of(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_very_long_texts_and_words_are_chunked_without_truncation(spark):
    rows = [
        (1, prose(random.Random(1), 100_000)),
        (2, "ab" * 50_000),
        (3, "a " * 2047),
        (4, "a " * 2048),
    ]
    chunks = chunk_documents(
        documents(spark, rows), resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    assert Counter(rows_of(chunks)) == count_chunks(
        rows, queries.WORD_TOKENIZER_FILE, 2048
    )


def test_empty_input_returns_no_sequences_and_invalid_chunk_lengths_raise(spark):
    assert not rows_of(
        assemble(
            pack_sequences(
                chunk_documents(
                    documents(spark, []),
                    resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
                )
            )
        )
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_sequences(
            make_df(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id bigint, piece int, length bigint",
            ),
            8,
        )


def test_query_packs_sample_data_with_minimal_padding(spark, sample_dir):
    packed = queries.best_fit_packing(spark, sample_dir)
    rows = rows_of(read_documents(spark, sample_dir).select("doc_id", "text"))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in count_chunks(rows, queries.WORD_TOKENIZER_FILE, 2048)
    ]
    assert rows_of(
        packed.select("doc_id", "piece", "start", "length", "ids_crc32")
    ) == sorted(expected)
    loads = get_contiguous_bin_loads(packed)
    assert max(loads) == 2048 and len(loads) <= 1.005 * sum(loads) / 2048 + 1
