"""Test the Jaccard join and embedding search against brute-force all-pairs comparison."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm import embedding_dedup, jaccard, queries
from basketloom.llm.corpus import read_documents, read_embeddings
from basketloom.llm.cross_polytope import (
    SKETCH_BITS,
    CrossPolytopeTables,
    hadamard,
    max_hamming_distance,
)
from basketloom.llm.divide_skip import InvertedIndex
from basketloom.llm.embedding_dedup import VectorSearch, find_near_duplicate_vectors
from basketloom.llm.jaccard import JaccardJoin, SimilaritySettings, drop_near_copies
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.made_up import (
    make_corpus_with_duplicates,
    documents,
    apply_random_edits,
    prose,
    with_clashing_columns,
)
from tests.made_up import make_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def collect_by_id(df) -> dict:
    return {row[0]: row[1:3] for row in rows_of(df)}


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@settings(database=None, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=30),
    st.integers(1, 12),
)
def test_divide_skip_and_merge_skip_match_brute_force_counts(
    posting_lists, min_overlap
):
    index = InvertedIndex(
        *np.array(
            [(token, doc) for token, docs in enumerate(posting_lists) for doc in docs]
        ).T
    )
    expected = sorted(
        item
        for item in Counter(doc for docs in posting_lists for doc in docs).items()
        if item[1] >= min_overlap
    )
    tokens = np.arange(len(posting_lists))
    assert (
        list(index.search(tokens, min_overlap))
        == list(index._merge_skip(tokens, min_overlap, int))
        == expected
    )
    expected_even = [item for item in expected if item[0] % 2 == 0]
    assert (
        list(index.search(tokens, min_overlap, lambda doc: doc + doc % 2))
        == expected_even
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(shingle_words=2, percent=50)],
    ids=["usual", "loose"],
)
def test_jaccard_clusters_match_brute_force(spark, at_any_corpus_size, similarity):
    rng = random.Random(2)
    original = prose(rng, 90)
    texts = make_corpus_with_duplicates(2) | {
        doc_id: apply_random_edits(rng, original, rng.randrange(6))
        for doc_id in range(3000, 3080)
    }
    texts |= {
        4000 + step: make_numbered_words(5 * step, 5 * step + 60) for step in range(40)
    }
    clusters_df = JaccardJoin(
        with_clashing_columns(documents(spark, texts)), similarity
    ).classes()
    assert collect_by_id(clusters_df) == brute_force.cluster_by_jaccard(
        texts, similarity.shingle_words, similarity.percent
    )


def test_finds_edges_across_partitions_of_oversized_cell(spark, as_if_huge):
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghijklmnop", rng.randint(5, 8)))
        for doc_id in range(200)
    }
    expected = brute_force.cluster_by_jaccard(texts, size=1)
    assert 50 < len({root for _, root in expected.values()}) < 180
    join = JaccardJoin(documents(spark, texts), SimilaritySettings(shingle_words=1))
    assert collect_by_id(join.classes()) == expected

    shingles = brute_force.build_shingle_sets(texts, size=1)
    representatives = {
        doc_id: min(
            other_id for other_id in shingles if shingles[other_id] == shingles[doc_id]
        )
        for doc_id in shingles
    }
    assert collect_by_id(join.members()) == {
        doc_id: (len(shingles[doc_id]), rep_id)
        for doc_id, rep_id in representatives.items()
    }
    edges = brute_force.find_jaccard_edges(
        {doc_id: shingles[doc_id] for doc_id in representatives.values()}
    )
    assert rows_of(join.links()) == [
        (src, dst, len(shingles[src] & shingles[dst])) for src, dst in edges
    ]


def test_long_duplicate_with_higher_typicality_than_pivot_stays_in_cluster(
    spark, as_if_huge
):
    passage = make_numbered_words(0, 20)
    other_passage = make_numbered_words(20, 28)
    texts = {
        doc_id: f"{passage} {other_passage} {make_numbered_words(100 * doc_id, 100 * doc_id + 30)}"
        for doc_id in range(1000, 1100)
    }
    # Each group uses different IDs, so each is partitioned differently.
    for group in range(1, 9):
        start = 1000 * group
        base_text = make_numbered_words(start, start + 100)
        # The long duplicate matches only the bridge document, which in turn matches the pivot.
        long_duplicate = (
            f"{base_text} {passage} {make_numbered_words(start + 100, start + 121)}"
        )
        bridge = f"{base_text} {make_numbered_words(0, 6)}"
        pivot = f"{base_text} {other_passage}"
        near_duplicates = [f"{base_text} w{start + 200 + i}" for i in range(10)]
        texts |= enumerate(
            random.Random(group).sample(
                [long_duplicate, bridge, pivot, *near_duplicates], 13
            ),
            100 * group,
        )
    expected = brute_force.cluster_by_jaccard(texts, size=1)
    assert all(
        root == doc_id - doc_id % 100
        for doc_id, (_, root) in expected.items()
        if doc_id < 1000
    )
    assert (
        collect_by_id(
            JaccardJoin(
                documents(spark, texts), SimilaritySettings(shingle_words=1)
            ).classes()
        )
        == expected
    )


def test_templated_documents_trigger_few_index_searches(monkeypatch):
    rng, search_calls = random.Random(5), []
    phrase_starts = [
        [40 * slot + 10 * rng.randrange(4) for slot in range(20)] for _ in range(500)
    ]
    texts = [
        " ".join(make_numbered_words(start, start + 10) for start in doc_starts)
        for doc_starts in phrase_starts
    ]
    texts += [f"{text} end" for text in texts[:3]]
    shingle_counts = [len(text.split()) - 4 for text in texts]
    ids = list(range(len(texts)))
    constant_columns = {
        name: [value] * len(ids)
        for name, value in dict(typicality=1, max_partner=999, is_query=True).items()
    }
    tile = pa.record_batch(
        {"doc_id": ids, "label": ids, "n_shingles": shingle_counts, "text": texts}
        | constant_columns
    )

    def search_spy(index, *args, original_search=InvertedIndex.search):
        search_calls.append(args)
        return original_search(index, *args)

    monkeypatch.setattr(InvertedIndex, "search", search_spy)
    edges = jaccard._find_tile_links(SimilaritySettings(), tile)
    assert (
        rows_of(pa.table(edges)) == [(doc_id, 500 + doc_id, 196) for doc_id in range(3)]
        and len(search_calls) < 25
    )


def test_link_counts_match_brute_force(spark, at_any_corpus_size):
    texts = make_corpus_with_duplicates(4)
    degrees = Counter(
        doc_id
        for edge in brute_force.find_jaccard_edges(
            brute_force.build_shingle_sets(texts, 5)
        )
        for doc_id in edge
    )
    counts_df = JaccardJoin(
        with_clashing_columns(documents(spark, texts))
    ).link_counts()
    assert rows_of(counts_df) == sorted((doc_id, degrees[doc_id]) for doc_id in texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    texts = {
        1: make_numbered_words(0, 300_004),
        2: make_numbered_words(0, 400_004),
        3: make_numbered_words(100_001, 400_004),
    }
    clusters_df = JaccardJoin(documents(spark, texts)).classes()
    assert rows_of(clusters_df) == [(1, 300_000, 1), (2, 400_000, 1), (3, 299_999, 3)]


def test_dedup_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(None, "a"), (2, "B"), (2, "B"), (3, "b"), (4, None), (5, None)]
        )
    )
    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns and rows_of(
        deduped_df.select("doc_id", "text")
    ) == [(2, "B"), (4, None), (5, None)]
    assert drop_near_copies(documents(spark, {})).isEmpty()
    assert JaccardJoin(documents(spark, {})).link_counts().isEmpty()


def test_transform_of_identity_is_hadamard_matrix():
    matrix = hadamard(np.eye(16))
    assert (
        set(matrix.ravel()) == {-1, 1} and (matrix @ matrix.T == 16 * np.eye(16)).all()
    )


def test_near_duplicate_vectors_match_brute_force(spark, at_any_corpus_size):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 48))[np.minimum(rng.integers(0, 45, 300), 29)]
    points = (
        centres + rng.normal(size=(300, 48)) * rng.choice([0, 0.05, 0.27], (300, 1))
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 48,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
    ] * 2
    edge_cases += [[-math.inf, 1.0], [-1.0, 0.0], [-0.0, 0.0], [None]] * 2
    rows = [
        (i - 5, vector, [0, 0, 0, 1, None][i % 5]) for i, vector in enumerate(points)
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(edge_cases)]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(make_df(spark, rows, VECTOR_SCHEMA), "label"),
        recall=0.999_999,
    )
    assert collect_by_id(result_df) == brute_force.cluster_by_cosine(rows, 0.93)
    assert result_df.filter("kept != (vec_id = component_id)").isEmpty()


@pytest.mark.parametrize("cosine, least, most", [(0.9301, 0.99, 1), (0.9299, 0, 0)])
def test_recall_at_cosine_threshold(spark, cosine, least, most):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(2).normal(size=(1000, 64, 2))
    ).Q.transpose(2, 0, 1)
    points = np.concatenate(
        [base * 1e200, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    )
    rows = [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    result_df = find_near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA))
    assert least <= result_df.selectExpr("avg(n_links)").first()[0] <= most


@pytest.mark.parametrize("width", [32, 64, 256])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs(width):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(4).normal(size=(5000, width, 2))
    ).Q.transpose(2, 0, 1)
    sketch = CrossPolytopeTables(width, (width,), 1, 6, 0).sketch
    max_distance = max_hamming_distance(0.93, 0.01)
    near_distances, far_distances = (
        np.bitwise_count(sketch(base) ^ sketch(other)).sum(axis=1)
        for other in (base + 0.395 * orthogonal, orthogonal)
    )
    assert (
        (near_distances > max_distance).mean() <= 0.01
        and max_distance < far_distances.min()
        and abs(far_distances.mean() - SKETCH_BITS / 2) < 1
    )


@pytest.mark.parametrize("vectors, most_tables", [(400_000, 16), (10**8, 40)])
def test_large_scopes_maintain_recall_with_few_lsh_tables(vectors, most_tables):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(7).normal(size=(2000, 64, 2))
    ).Q.transpose(2, 0, 1)
    lsh = CrossPolytopeTables.design(
        64, vectors, cosine=0.93, recall=0.999, probes=6, seed=0
    )
    (cells, axes), (other_cells, other_axes) = lsh.locate(base), lsh.locate(
        base + 0.395 * orthogonal
    )
    collisions = (cells == other_cells) & (axes == other_axes[:, :, :1]).any(axis=2)
    assert lsh.tables <= most_tables and collisions.any(axis=1).mean() >= 0.995


def test_fetches_paired_vectors_once_and_skips_unpaired_vectors(spark):
    points = np.random.default_rng(5).normal(size=(3000, 64))
    points[:200] = points[200:400] + 0.2 * points[:200]
    rows = [(vec_id, 0, 64, point, 1) for vec_id, point in enumerate(points.tolist())]
    distinct_df = make_df(
        spark,
        rows,
        "vec_id bigint, scope bigint, width int, embedding array<double>, copies bigint",
    )
    fetched_ids = [
        vec_id
        for (vec_id,) in rows_of(
            VectorSearch(distinct_df, 0.93, 0.999, 6, 0).groups().select("vec_id")
        )
    ]
    assert set(fetched_ids) >= set(range(400)) and len(fetched_ids) < 480


def test_edges_are_counted_once_across_fetch_batches(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAST_FETCHES_PER_WAVE", 150)
    rng = np.random.default_rng(6)
    points = np.repeat(rng.normal(size=(8, 64)), 6, axis=0) + 0.25 * rng.normal(
        size=(48, 64)
    )
    rows = [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    assert collect_by_id(
        find_near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA))
    ) == brute_force.cluster_by_cosine(rows, 0.93)


def test_high_dimensional_vectors_cluster_without_affecting_other_vectors(spark):
    rng = np.random.default_rng(3)
    high_dim_vector, noise = rng.normal(size=(2, 100_000))
    points = [
        high_dim_vector,
        high_dim_vector + 0.3 * noise,
        noise,
        rng.normal(size=3000),
        np.ones(64),
        np.ones(64) + 0.1 * noise[:64],
    ]
    rows = [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]
    assert collect_by_id(
        find_near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA))
    ) == brute_force.cluster_by_cosine(rows, 0.93)


def test_vectors_are_deduplicated_by_id(spark):
    rows = [(None, [1.0], 0), (1, [1.0], 0), (1, [1.0], 0), (2, [3.0], 0)]
    assert rows_of(
        find_near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA))
    ) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_queries_match_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(rows_of(read_documents(spark, sample_dir).select("doc_id", "text")))
    assert collect_by_id(
        queries.jaccard_join(spark, sample_dir)
    ) == brute_force.cluster_by_jaccard(texts)
    vectors = rows_of(read_embeddings(spark, sample_dir))
    assert collect_by_id(
        queries.embedding_dedup(spark, sample_dir)
    ) == brute_force.cluster_by_cosine(vectors, 0.93)
