"""Test the language and quality classifiers against Python reference implementations and on held-out documents."""

import base64
import json
import random
import tracemalloc
import zlib
from collections import Counter
from string import digits

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.llm import language, quality, queries
from basketloom.llm.corpus import read_documents
from basketloom.llm.label_model import LabellingFunction, fit_label_model
from basketloom.llm.quality import QualityClassifier
from basketloom.llm.texts import Texts
from tests.comparing import rows_of
from tests.llm.made_up import (
    documents,
    make_edge_case_corpus,
    prose,
    with_clashing_columns,
)
from tests.made_up import make_df


def profile(texts, size: int) -> list[str]:
    counts = Counter()
    for word in "".join(
        char.lower()[0] if char.isalpha() else " " for char in " ".join(texts)
    ).split():
        counts.update(
            f"_{word}_"[start : start + n]
            for n in (2, 3)
            for start in range(len(word) + 3 - n)
        )
        counts.update(word)
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def find_nearest_profile(text: str, profiles: dict, size: int, penalty: int) -> tuple:
    if not (doc_profile := profile([text], size)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                (
                    abs(lang_profile.index(ngram) - rank)
                    if ngram in lang_profile
                    else penalty
                )
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (penalty * len(doc_profile)))


def make_random_string(rng: random.Random, alphabet, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def test_profiles_and_distances_match_python_reference(spark, monkeypatch):
    monkeypatch.setattr(language, "_SLICE_BYTES", 500)
    rng = random.Random(1)
    corpora = {
        "a": [prose(rng, 900), "Üb ÜB"],
        "b": [prose(rng, 200, ("tri", "ñu", "ka", "日"))],
    }
    corpora["twin"] = corpora["b"]
    rows = [(text, lang) for lang, texts in corpora.items() for text in texts]
    rows += [("qqq", None), (None, "a"), ("1", "c")]
    profiles = language.learn_profiles(
        with_clashing_columns(make_df(spark, rows, "text string, lang string")), size=60
    )
    assert profiles == {lang: profile(texts, 60) for lang, texts in corpora.items()}

    texts = make_edge_case_corpus() | {1: prose(rng, 5000), 2: "triñu 日ka"}
    result = language.identify_languages(
        with_clashing_columns(documents(spark, texts)), profiles, size=25
    )
    assert rows_of(result) == [
        (doc_id, *find_nearest_profile(texts[doc_id] or "", profiles, 25, 60))
        for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize("slice_bytes", [1, 7, 1 << 19])
def test_ngram_ranking_is_independent_of_slice_size(monkeypatch, slice_bytes):
    monkeypatch.setattr(language, "_SLICE_BYTES", slice_bytes)
    texts = [text or "" for text in make_edge_case_corpus().values()] + [
        prose(random.Random(2), 60),
        "a_b __",
        "\U00020000a",
        "a",
    ]
    for batch in (texts, [""], ["1 2", ""]):
        doc_indices, ngrams, _ = language._build_document_profiles(
            Texts.of(pa.array(batch)), 10_000
        )
        actual = [
            [
                language._decode_ngram(ngram)
                for ngram in ngrams[doc_indices == i].tolist()
            ]
            for i in range(len(batch))
        ]
        assert actual == [profile([text], 10_000) for text in batch]


def test_ngram_counting_has_bounded_peak_memory():
    texts = Texts.of(pa.array([prose(random.Random(3), 50_000)]))
    tracemalloc.start()
    try:
        language._count_ngrams(texts, np.zeros(1, int))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30 * len(texts.data)


def test_language_is_undetermined_without_profiles(spark):
    profiles = language.learn_profiles(make_df(spark, [], "text string, lang string"))
    result = language.identify_languages(
        documents(spark, [(None, "a"), (1, "b"), (1, "b")]), profiles
    )
    assert rows_of(result) == [(None, "und", 0.0), (1, "und", 0.0), (1, "und", 0.0)]
    assert language.identify_languages(documents(spark, {}), {"a": ["a"]}).isEmpty()


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = (
        queries.language_id(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.98


def test_label_model_recovers_true_accuracies(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.random((20_000, 1)) < 0.7
    votes = np.where(
        rng.random((20_000, 4)) < 0.2,
        2,
        true_labels == (rng.random((20_000, 4)) < accuracies),
    )
    signals = make_df(spark, votes.tolist(), "a int, b int, c int, d int")
    model = fit_label_model(
        signals,
        [LabellingFunction(name, f"{name} = 0", f"{name} = 1") for name in "abcd"],
    )
    np.testing.assert_allclose(
        [model.good_share, *model.accuracies().values()], [0.7, *accuracies], atol=0.02
    )
    # The most accurate labelling function outweighs the two least accurate ones combined.
    assert (
        make_df(spark, [(0, 2, 1, 1)], "a int, b int, c int, d int")
        .select(model.posterior())
        .first()[0]
        < 0.5
    )


def test_quality_predictions_agree_with_unseen_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled = queries.quality_scores(spark, sample_dir).join(labels, "doc_id")
    keep_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.995 and keep_rates[0] <= 0.1


def test_training_partition_size_is_bounded_for_long_texts_with_same_id(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "VALUES_PER_FIT", 20_000)
    rng = random.Random(4)
    sample = documents(spark, [(None, prose(rng, 1000)) for _ in range(300)])
    partition_sizes = (
        quality._build_training_partitions(sample, F.lit(1.0))
        .groupBy("part")
        .agg(F.count("*"), F.sum(F.size("features")))
    )
    _, row_counts, value_counts = zip(*partition_sizes.collect())
    assert (
        sum(row_counts) == 300
        and len(row_counts) > 5
        and max(value_counts) < 1.5 * quality.VALUES_PER_FIT
    )


def test_classifier_weights_are_independent_of_partitioning(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    np.testing.assert_array_equal(
        *(QualityClassifier.fit(df).weights for df in (docs, docs.repartition(5)))
    )


def test_chunked_fit_matches_single_chunk_fit(monkeypatch):
    rng = np.random.default_rng(5)
    lengths = [0, 0, *rng.integers(0, 9, 40), 0]
    examples = pa.table(
        {
            "key": range(len(lengths)),
            "label": rng.random(len(lengths)),
            "features": [rng.choice(30, length, replace=False) for length in lengths],
            "feature_values": [rng.random(length) / 5 for length in lengths],
        }
    )
    expected = quality._fit_weights(examples, 2.0)["weights"][0].as_py()
    monkeypatch.setattr(quality, "_VALUES_PER_STEP", 3)
    assert np.count_nonzero(expected) == 30
    np.testing.assert_allclose(
        quality._fit_weights(examples, 2.0)["weights"][0].as_py(), expected, atol=1e-9
    )


def test_filters_junk_and_preserves_good_rows(spark):
    rng = random.Random(2)
    good = [
        (doc_id, prose(rng, num_words))
        for doc_id, num_words in enumerate([1, 4, 300_000] + [30, 80, 400] * 30)
    ]
    good += [good[5], (None, prose(rng, 50))]
    corruptions = [
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: [f"{word} ~" for word in words],
        lambda words: words[:2] * 50,
        lambda words: [str(rng.randrange(10**6)) for _ in words],
    ]
    junk = [
        (-1, " ".join(corrupt(prose(rng, 100).split()))) for corrupt in corruptions * 4
    ] + [(-2, None), (-3, " \n")]
    docs = with_clashing_columns(documents(spark, good + junk))
    classifier = QualityClassifier.fit(docs)
    filtered = classifier.keep_good(docs)
    assert filtered.columns == docs.columns and Counter(
        rows_of(filtered.select("doc_id", "text"))
    ) == Counter(good)
    assert classifier.classify(documents(spark, make_edge_case_corpus())).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(make_edge_case_corpus())


def test_long_texts_with_few_spaces_are_scored_on_all_characters(spark):
    rng = random.Random(6)
    # Both the junk and the unspaced CJK text are synthetic.
    ideographs = [chr(code_point) for code_point in range(0x4E00, 0x5000)]
    good = [prose(rng, num_words) for num_words in [1, 4, 19] + [30, 80, 400] * 30]
    good += [
        "。".join(
            make_random_string(rng, ideographs, rng.randint(15, 40)) for _ in range(200)
        ),
        "Room 101",
    ]
    junk = [
        make_random_string(rng, alphabet, size)
        for alphabet in (digits, "#$%&*+=€", "a")
        for size in (1000, 100_000)
    ]
    junk += [
        f"{prose(rng, num_words)} {make_random_string(rng, digits, 100_000)}"
        for num_words in (10, 100)
    ]
    junk += [" ".join(make_random_string(rng, digits, 20) for _ in range(19))]
    docs = documents(spark, dict(enumerate(good + junk)))
    result = QualityClassifier.fit(docs).classify(docs)
    assert rows_of(result.select("doc_id", "kept")) == [
        (doc_id, doc_id < len(good)) for doc_id in range(len(good + junk))
    ]


def test_rejects_obvious_junk_not_seen_in_training(spark, sample_dir):
    rng = random.Random(7)
    # Synthetic junk documents.
    junk = {
        doc_id: make_random_string(rng, alphabet, 100_000)
        for doc_id, alphabet in enumerate([digits, "#$%&*+=€", "QWERTY"])
    }
    extra_junk = [
        "$$$ ### !!! @@@ %%% ^^^",
        "1 22 333 4444 55555 666666",
        base64.b64encode(rng.randbytes(75_000)).decode(),
    ]
    extra_junk += [
        " ".join(
            make_random_string(rng, alphabet, rng.randint(2, 9)) for _ in range(400)
        )
        for alphabet in (".,;:?-", "bdgklmrst")
    ]
    extra_junk += [
        "\n".join(
            json.dumps({"id": n, "name": prose(rng, 1), "ok": True, "at": [n, 7]})
            for n in range(100)
        )
    ]
    junk |= enumerate(extra_junk, len(junk))
    result = QualityClassifier.fit(read_documents(spark, sample_dir)).classify(
        documents(spark, junk)
    )
    assert rows_of(result.select("doc_id", "kept")) == [
        (doc_id, False) for doc_id in junk
    ]


@pytest.mark.parametrize("size", [0, 1, 40])
def test_classifier_trained_on_clean_corpus_rejects_only_blank_texts(spark, size):
    rng = random.Random(3)
    classifier = QualityClassifier.fit(
        documents(spark, {doc_id: prose(rng, 5 + 9 * doc_id) for doc_id in range(size)})
    )
    result = classifier.classify(documents(spark, {1: prose(rng, 60), 2: None}))
    assert rows_of(result.select("doc_id", "kept")) == [(1, True), (2, False)]
