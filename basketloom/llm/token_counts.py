"""Count tokens per document without materializing token ids.

A single pass computes pre-token frequencies per document. Subword counts are computed once per distinct
pre-token in the corpus, joined to those frequencies and summed per document.

The join is split in two because common words would cause partition skew. Up to `MAX_COMMON` short pre-tokens
with the highest document frequency in a sample are broadcast and joined map-side. The rest use a
shuffle join. Sampling only determines a pre-token's join strategy and never affects the counts.

Edge cases: null text is treated as empty. An added token counts as a single token, as in
the `tokenizers` library. Ids are deduplicated by `corpus.deduplicate_by_key`. Empty input gives empty output.
Texts are never truncated, so task memory is proportional to the longest text in the task.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketloom.folders import materialize
from basketloom.llm.corpus import (
    select_id_and_text,
    deduplicate_by_key,
    sample_documents,
)
from basketloom.llm.pretokens import Splitter, make_splitter
from basketloom.llm.texts import offsets_to_group_ids, split_batches

MAX_COMMON = 1 << 18
_MAX_COMMON_BYTES = 64
_SAMPLED_DOCUMENTS = 20_000
_SLICE_BYTES = 8 << 20
_FREQUENCIES = "doc_id bigint, pre_token string, frequency bigint, n_bytes bigint"

# Byte-level vocabularies map these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELLING = {
    byte: 0x100 + n for n, byte in enumerate(sorted(set(range(256)) - _PRINTABLE))
}


def _get_validated_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Validate that the tokenizer splits text as this module does, and return its added tokens, longest first."""
    config = json.loads(tokenizer.to_str())
    splitter = config["pre_tokenizer"] or {}
    is_supported = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    has_match_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if config["normalizer"] or has_match_flags or not is_supported:
        raise ValueError(
            "only byte-level tokenizers that leave the text unchanged are supported"
        )
    return sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )


def _count_pre_tokens(
    split: Splitter, common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per document, emit a row for each pre-token not in `common` and a null-keyed token subtotal for the rest."""
    for batch in split_batches(batches, _SLICE_BYTES):
        unique_pre_tokens, codes, offsets = split(batch["text"])
        doc_indices = offsets_to_group_ids(offsets)
        common_indices = pc.index_in(unique_pre_tokens, common.value["pre_token"])
        subword_counts = (
            common.value["pieces"].take(common_indices).fill_null(-1).to_numpy()[codes]
        )
        is_rare = subword_counts < 0
        packed_keys, frequency = np.unique(
            doc_indices[is_rare] << 32 | codes[is_rare], return_counts=True
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "pre_token": pa.nulls(len(batch), pa.string()),
                "frequency": np.bincount(
                    doc_indices, np.maximum(subword_counts, 0), len(batch)
                ).astype(np.int64),
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            }
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(packed_keys >> 32),
                "pre_token": unique_pre_tokens.take(packed_keys & 0xFFFFFFFF),
                "frequency": frequency,
                "n_bytes": pa.nulls(len(packed_keys), pa.int64()),
            }
        )


def _count_subwords(
    added: Sequence[str], model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenize = model.value.tokenize
        subword_counts = [
            (
                1
                if pre_token in added
                else len(
                    tokenize(pre_token.encode().decode("latin-1").translate(_SPELLING))
                )
            )
            for pre_token in batch["pre_token"].to_pylist()
        ]
        yield batch.append_column("pieces", pa.array(subword_counts, pa.int32()))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) using a byte-level tokenizer saved in the `tokenizers` JSON format."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    added_tokens = _get_validated_added_tokens(tokenizer)
    sc = docs.sparkSession.sparkContext
    split = make_splitter(added=added_tokens)
    count_subwords = partial(
        _count_subwords, added_tokens, sc.broadcast(tokenizer.model)
    )

    def compute_frequencies(texts: DataFrame, common_lookup: pa.Table) -> DataFrame:
        return texts.mapInArrow(
            partial(_count_pre_tokens, split, sc.broadcast(common_lookup)), _FREQUENCIES
        )

    def add_subword_counts(pre_tokens: DataFrame) -> DataFrame:
        return pre_tokens.select("pre_token").mapInArrow(
            count_subwords, "pre_token string, pieces int"
        )

    texts = deduplicate_by_key(select_id_and_text(docs))
    empty_lookup = pa.schema(
        {"pre_token": pa.string(), "pieces": pa.int32()}
    ).empty_table()
    sample_freqs = compute_frequencies(
        sample_documents(texts, _SAMPLED_DOCUMENTS), empty_lookup
    )
    doc_freqs = (
        sample_freqs.filter(F.octet_length("pre_token") <= _MAX_COMMON_BYTES)
        .groupBy("pre_token")
        .count()
    )
    common = add_subword_counts(
        doc_freqs.filter("count > 1")
        .orderBy(F.desc("count"), "pre_token")
        .limit(MAX_COMMON)
    ).toArrow()

    corpus_freqs = materialize(compute_frequencies(texts, common.combine_chunks()))
    rare = corpus_freqs.filter("pre_token IS NOT NULL")
    joined = rare.join(
        add_subword_counts(rare.select("pre_token").distinct()).hint("shuffle_hash"),
        "pre_token",
    )
    subtotals = corpus_freqs.filter("pre_token IS NULL").select(
        "doc_id", "n_bytes", "frequency"
    )
    subtotals = subtotals.union(joined.selectExpr("doc_id", "0L", "frequency * pieces"))
    return subtotals.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("frequency").alias("n_tokens")
    )
