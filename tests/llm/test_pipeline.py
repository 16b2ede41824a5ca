"""Test the corpus pipeline stage by stage and end to end."""

import random
from collections import Counter

import corpus_pipeline
from basketloom.folders import materialize
from basketloom.llm import bpe, queries
from basketloom.llm.pretokens import resolve_tokenizer_path
from tests.comparing import rows_of
from tests.llm.made_up import apply_random_edits, prose, with_clashing_columns
from tests.made_up import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: prose(rng, 100) for doc_id in range(100, 160)}
    # Synthetic junk documents.
    junk = {
        doc_id: prose(rng, 100).upper().replace(" ", "!!! ")
        for doc_id in range(200, 206)
    } | {206: None, 207: ""}
    duplicates = {1: clean[100].lower()}
    near_duplicates = {300: apply_random_edits(rng, clean[101], 1)}
    texts = clean | junk | duplicates | near_duplicates | {None: prose(rng, 100)}
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    docs = input_docs = with_clashing_columns(
        make_df(spark, rows + rows[5:6], DOCUMENT_SCHEMA)
    )

    id_counts_by_stage = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        assert all(row.text == texts[row.doc_id] for row in docs.collect())
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert [
        set(before - after)
        for before, after in zip(id_counts_by_stage, id_counts_by_stage[1:4])
    ] == [set(junk), {1, 105}, {300, None}]
    samples_per_source = Counter(
        doc_id % 3 for doc_id in id_counts_by_stage[4].elements()
    )
    assert all(
        abs(samples_per_source[index] - 60 * weight / 8) <= 0.5
        for index, weight in enumerate((5, 2, 1))
    )

    input_docs.write.parquet(f"{tmp_path}/documents.parquet")
    decoded = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)),
        bpe.read_ranks(resolve_tokenizer_path(queries.RANK_FILE)),
    )
    assert rows_of(decoded.drop("n_tokens")) == sorted(
        (doc_id, texts[doc_id].encode()) for doc_id in id_counts_by_stage[4].elements()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_ten_megabyte_text_passes_all_stages_without_truncation(spark, tmp_path):
    text = prose(
        random.Random(2),
        1_500_000,
        [prefix + vowel for prefix in ("k", "l", "st", "v") for vowel in "aeioué"],
    )
    make_df(spark, [(1, text, None, "a", None)], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    decoded = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)),
        bpe.read_ranks(resolve_tokenizer_path(queries.RANK_FILE)),
    )
    assert len(text) > 10_000_000 and rows_of(decoded.drop("n_tokens")) == [
        (1, text.encode())
    ]
