"""Test encoding, decoding and token counts against tiktoken and Hugging Face tokenizers."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from basketloom.llm import bpe, queries
from basketloom.llm.corpus import read_documents
from basketloom.llm.perfect_hash import find_pilots, lookup_slots
from basketloom.llm.pretokens import (
    SPLIT_PATTERN,
    make_splitter,
    resolve_tokenizer_path,
)
from basketloom.llm.texts import mix64
from basketloom.llm.token_counts import count_tokens
from tests.comparing import rows_of
from tests.llm.made_up import (
    make_corpus_with_duplicates,
    documents,
    prose,
    with_clashing_columns,
)
from tests.made_up import make_df

RANKS = bpe.read_ranks(resolve_tokenizer_path(queries.RANK_FILE))
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
TOKENIZER_PATH = resolve_tokenizer_path(queries.TOKENIZER_FILE)
ASSIGNED_CHARACTERS = regex.findall(
    r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
)


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(1)
    unicode_text = "".join(
        f"{chr(code_point)}{rng.choice(['', ' ', 'a', '1', '  '])}"
        for code_point in range(0x800)
    )
    unicode_text += "".join(
        f" the{character}'s" for character in ASSIGNED_CHARACTERS[::50]
    )
    return make_corpus_with_duplicates(1) | {
        5000: prose(rng, 100_000),
        5001: "ab" * 10_000,
        5002: " " * 3000,
        5003: unicode_text,
    }


@pytest.mark.parametrize("size", [1, 2, 256, 5000])
def test_hash_is_minimal_and_perfect(size):
    hashes = mix64(np.arange(size, dtype=np.uint64))
    assert sorted(lookup_slots(find_pilots(hashes), hashes)) == list(range(size))


@settings(database=None, deadline=None)
@given(st.text("aabthéing日", min_size=1))
def test_bpe_merges_match_tiktoken(word):
    assert word.encode() in RANKS or bpe.merge_bytes(
        word.encode(), RANKS.get
    ) == REFERENCE_ENCODING.encode_ordinary(word)


def test_splitter_matches_reference_for_all_assigned_characters():
    texts = [f"a{character}1{character}'s" for character in ASSIGNED_CHARACTERS]
    reference_split = Tokenizer.from_file(TOKENIZER_PATH).pre_tokenizer.pre_tokenize_str
    unique_pretokens, indices, _ = make_splitter()(pa.array(texts))
    assert unique_pretokens.take(indices).equals(
        pa.array(
            [text[slice(*span)] for text in texts for _, span in reference_split(text)]
        )
    )
    with pytest.raises(ValueError, match="capturing"):
        make_splitter("(a)|b")


def test_token_ids_match_tiktoken_and_round_trip(spark, texts):
    encoded_df = bpe.encode(with_clashing_columns(documents(spark, texts)), RANKS)
    decoded_df = bpe.decode(
        encoded_df.selectExpr("doc_id", "ids AS copy", "1 AS decoded", "ids"), RANKS
    )
    expected = [
        (
            doc_id,
            tuple(REFERENCE_ENCODING.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in texts.items()
    ]
    assert rows_of(decoded_df) == sorted(expected)


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 900}
    assert rows_of(bpe.encode(documents(spark, {1: "abc,abcd"}), ranks)) == [
        (1, (900, *b",abcd"))
    ]
    with pytest.raises(ValueError, match="single bytes"):
        bpe.encode(documents(spark, {}), {b"a": 0})


def test_encodes_rows_with_null_and_duplicate_ids(spark):
    docs = documents(spark, [(None, "a"), (1, "a"), (1, "a")])
    assert rows_of(bpe.encode(docs, RANKS)) == [(None, (64,)), (1, (64,)), (1, (64,))]
    assert rows_of(
        bpe.decode(bpe.encode(documents(spark, {1: None}), RANKS), RANKS)
    ) == [(1, b"")]
    assert bpe.decode(bpe.encode(documents(spark, {}), RANKS), RANKS).isEmpty()


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    assert rows_of(
        bpe.decode(make_df(spark, [(None,), ([64],)], "ids array<int>"), RANKS)
    ) == [(b"",), (b"a",)]
    with pytest.raises(PythonException, match="IndexError"):
        bpe.decode(make_df(spark, [([50256],)], "ids array<int>"), RANKS).collect()


def test_token_counts_match_reference_tokenizer(spark, texts, at_any_corpus_size):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in texts.items()
    ]
    assert rows_of(
        count_tokens(with_clashing_columns(documents(spark, texts)), TOKENIZER_PATH)
    ) == sorted(expected)


def test_count_tokens_deduplicates_by_id(spark):
    docs = documents(spark, [(None, "a"), (1, "a b"), (1, "a b"), (1, None)])
    assert rows_of(count_tokens(docs, TOKENIZER_PATH)) == [(1, 3, 2)]
    assert count_tokens(documents(spark, {}), TOKENIZER_PATH).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, {}), resolve_tokenizer_path("word_bpe_49k.json"))


def test_queries_match_tiktoken_on_sample_data(spark, sample_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    sample = [
        (*row[:2], REFERENCE_ENCODING.encode_ordinary(row[1]))
        for row in rows_of(read_documents(spark, sample_dir))
    ]
    assert rows_of(queries.bpe_round_trip(spark, sample_dir)) == [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in sample
    ]
    assert rows_of(queries.token_counts(spark, sample_dir)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in sample
    ]
