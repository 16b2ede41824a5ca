"""Fixtures that let a few hundred documents exercise the large-corpus code paths."""

import pytest

from basketloom.llm import (
    blocks,
    census,
    collocations,
    embedding_dedup,
    jaccard,
    packing,
    phrase_counts,
    sparse_suffixes,
    suffix_dedup,
    token_counts,
)
from tests.limits import lowered_size_limits
from tests.plan_watch import only_scalable_plans


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower size limits to force many small blocks, buckets, runs, ranges and partitions, with no broadcast joins."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(census, "HASHES_PER_BUCKET", 500)
    monkeypatch.setattr(sparse_suffixes, "_STRETCH_BITS", 9)
    monkeypatch.setattr(sparse_suffixes, "_SUFFIXES_PER_RUN", 200)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_RANGE", 400)
    monkeypatch.setattr(suffix_dedup, "CROWDED_ABOVE", 20)
    monkeypatch.setattr(suffix_dedup, "FAN_IN", 3)
    monkeypatch.setattr(jaccard, "MAX_SHINGLES_PER_PART", 700)
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_PART", 12)
    monkeypatch.setattr(token_counts, "MAX_COMMON", 5)
    monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(collocations, "MAX_BATCH_PHRASES", 60)
    monkeypatch.setattr(packing, "PIECES_PER_LANE", 7)
    monkeypatch.setattr(packing, "MAX_REMEMBERED_WORDS", 20)
    monkeypatch.setattr(packing, "_SLICE_BYTES", 3000)
    with lowered_size_limits(spark):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_corpus_size(request, spark):
    """Run a test with the default limits and with `as_if_huge`, checking both runs for unscalable query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
    with only_scalable_plans(spark):
        yield
