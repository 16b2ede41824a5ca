"""Brute-force reference implementations of the operators. Texts are passed as {doc_id: text}."""

import itertools
import re
import string
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa

from tests.plan_watch import UNSCALABLE_OPERATORS

NON_NATIVE_OPERATORS = (*UNSCALABLE_OPERATORS, "Python", "InPandas", "InArrow")

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the `documents` table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql).arrow())


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _runs(flags):
    boundaries = [
        i
        for i, (a, b) in enumerate(itertools.pairwise([False, *flags, False]))
        if a != b
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def repeated_bytes(texts, window_size):
    """Remove byte windows seen earlier in the corpus and return {doc_id: (removed spans, remaining bytes)}."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removed[start : start + window_size] = [True] * window_size
            seen.add(window)
        result[doc_id] = _runs(removed), bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
    return result


def repeated_passages(texts, window_size):
    """Remove all occurrences of duplicated word n-grams and return {doc_id: (removed spans, remaining text)}."""
    words_by_doc = {doc_id: words(text) for doc_id, text in texts.items()}
    ngram_counts = Counter(
        tuple(w[i : i + window_size])
        for w in words_by_doc.values()
        for i in range(len(w) - window_size + 1)
    )
    result = {}
    for doc_id, doc_words in words_by_doc.items():
        removed = [False] * len(doc_words)
        for start in range(len(doc_words) - window_size + 1):
            if ngram_counts[tuple(doc_words[start : start + window_size])] > 1:
                removed[start : start + window_size] = [True] * window_size
        result[doc_id] = _runs(removed), " ".join(
            word for word, is_removed in zip(doc_words, removed) if not is_removed
        )
    return result


def find_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def build_shingle_sets(texts, size):
    words_by_doc = {doc_id: words(ascii_lower(text)) for doc_id, text in texts.items()}
    return {
        doc_id: {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1)) if w}
        for doc_id, w in words_by_doc.items()
    }


def find_jaccard_edges(shingle_sets, threshold_pct=75):
    return [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if not set_a.isdisjoint(set_b)
        and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
    ]


def cluster_by_jaccard(texts, size=5, threshold_pct=75):
    """Cluster texts by Jaccard similarity and return {doc_id: (shingle count, component id)}."""
    shingle_sets = build_shingle_sets(texts, size)
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in find_connected_components(
            shingle_sets, find_jaccard_edges(shingle_sets, threshold_pct)
        ).items()
    }


def cluster_by_cosine(rows, threshold):
    """Cluster (vec_id, embedding, label) rows by cosine similarity and return {vec_id: (degree, component id)}."""
    normalized_rows = [
        (
            vec_id,
            np.array(vector, float) / np.linalg.norm(np.array(vector, float)),
            label,
        )
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    ]
    edges = [
        (id_a, id_b)
        for (id_a, vec_a, label_a), (id_b, vec_b, label_b) in itertools.combinations(
            normalized_rows, 2
        )
        if label_a == label_b
        and len(vec_a) == len(vec_b)
        and vec_a @ vec_b >= threshold
    ]
    degrees = Counter(itertools.chain.from_iterable(edges))
    return {
        vec_id: (degrees[vec_id], root)
        for vec_id, root in find_connected_components(
            [row[0] for row in rows], edges
        ).items()
    }
