"""Groups the spelling variants of a vocabulary under their most frequent forms.

Words at edit distance 1 are found by traversing tries represented as DataFrames. A *state* is
(word, position, node, edits): the first `position` letters of the word reach the node, which is identified by
its prefix, with 0 or 1 edits. At each level, all states are joined to the outgoing edges of their nodes.
A state that ends at a word after exactly one edit gives a pair of neighbours.

Four optimizations keep the frontier proportional to the vocabulary size:

* A single edit leaves one half of a word unchanged. With forward and backward tries, a traversal can therefore
  start at the node for its first half, skipping the top levels with the highest fan-out (Mihov and Schulz, 2004).
* Each word length has its own tries, keyed by that length; tries of reversed words use the negated length.
* An insertion is handled as a deletion from the other word, and substitutions only try higher letters.
* Edges are path-compressed, so the number of levels depends on branching nodes rather than word length. A node's
  out-degree is bounded by the alphabet size, regardless of how many words share it.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import RollingCheckpoint, materialize_with_cleanup, materialize
from basketloom.llm.corpus import ascii_lower, select_id_and_text

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def extract_words(
    docs: DataFrame, min_length: int = 1, letter: str = LATIN_LETTER
) -> DataFrame:
    """Return (doc_id, word) for every maximal run of at least `min_length` letters, with A-Z lower-cased.

    Null or empty texts produce no words. Duplicate input rows are not deduplicated.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"{letter}{{{min_length},}}+"), 0)
    token = F.col("run")
    word = F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        ascii_lower(token)
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", F.explode(tokens).alias("run"))
        .select("doc_id", word.alias("word"))
    )


def _shared(left: str, right: str) -> str:
    """Build a SQL expression that finds the common prefix length of two strings by binary search."""
    max_length = f"least(length({left}), length({right}))"
    next_length = "n + shiftleft(1, bit)"
    step = f"IF({next_length} <= {max_length} AND left({left}, {next_length}) = left({right}, {next_length}), {next_length}, n)"
    search = (
        f"aggregate(sequence(int(log2({max_length})) + 1, 0), 0, (n, bit) -> {step})"
    )
    return f"IF({left} != '' AND left({left}, 1) = left({right}, 1), {search}, 0)"


def _build_initial_states(words: DataFrame) -> DataFrame:
    """Start each word at the midpoint of four tries: forward and backward, for its own length and one shorter."""
    target_lengths = words.selectExpr(
        "word", "explode(array(length(word), length(word) - 1)) AS size"
    ).filter("size > 0")
    directions = "stack(2, word, size, int(size / 2), reverse(word), -size, size - int(size / 2))"
    start_positions = target_lengths.selectExpr(
        f"{directions} AS (word, trie, position)"
    )
    return start_positions.selectExpr(
        "word", "position", "trie", "left(word, position) AS node", "0 AS edits"
    )


def _build_trie_edges(states: DataFrame) -> DataFrame:
    """Return the next level's edges as (trie, node, head, tail), derived from each trie's own words."""
    edge_groups = states.filter("edits = 0 AND surplus = 0").groupBy(
        "trie", "node", F.col("letter").alias("head")
    )
    suffix_bounds = edge_groups.agg(
        F.min("rest").alias("low"), F.max("rest").alias("high")
    )
    return suffix_bounds.selectExpr(
        "trie",
        "node",
        "head",
        f"IF(low = high, low, left(low, {_shared('low', 'high')})) AS tail",
    )


def _advance(frontier: DataFrame) -> DataFrame:
    """Advance the frontier by one trie level. States that need a second edit are terminal."""
    lookahead_exprs = (
        "substr(word, position + 1, 1) AS letter",
        "substr(word, position + 2) AS rest",
    )
    states = frontier.selectExpr(
        "*", *lookahead_exprs, "length(word) - abs(trie) AS surplus"
    )
    exact_match = "letter = head AND startswith(rest, tail)"
    head_edited = "IF(surplus = 0, letter < head AND startswith(rest, tail), startswith(rest, head || tail))"
    prefix_length = _shared("rest", "tail")
    tail_edited = f"startswith(substr(rest, {prefix_length} + 2), substr(tail, {prefix_length} + 2 - surplus))"
    transitions = states.join(_build_trie_edges(states), ["trie", "node"])
    return transitions.filter(
        f"{exact_match} OR edits = 0 AND (letter = head OR {head_edited})"
    ).selectExpr(
        "word",
        f"position + 1 + length(tail) + IF({exact_match}, 0, surplus) AS position",
        "trie",
        "node || head || tail AS node",
        f"CASE WHEN {exact_match} THEN edits WHEN letter != head OR {tail_edited} THEN 1 ELSE 2 END AS edits",
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return one (word, other) row per pair of non-empty words that differ by one insertion, deletion or substitution.

    `words` must have one row per word and should already be materialized.
    """
    states = _build_initial_states(words)
    leaf_states = []
    while True:
        leaf_states.append(states.filter("length(node) = abs(trie)"))
        if (
            frontier := states.filter("edits < 2 AND length(node) < abs(trie)")
        ).isEmpty():
            break
        states = materialize(_advance(frontier))
    # An unconsumed letter at the end of a traversal counts as a deletion.
    matches = reduce(DataFrame.union, leaf_states).filter(
        "edits + length(word) - position = 1"
    )
    pairs = matches.selectExpr(
        "IF(trie > 0, word, reverse(word)) AS word",
        "IF(trie > 0, node, reverse(node)) AS other",
    )
    return pairs.distinct()


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Add a `root` column by following each `form` chain to its end, using pointer jumping."""
    checkpoint = RollingCheckpoint()
    words = checkpoint.advance(
        words.selectExpr("*", "coalesce(form, word) AS root", "form IS NULL AS arrived")
    )
    while not words.filter("NOT arrived").isEmpty():
        root_lookup = words.selectExpr("word AS via", "root", "arrived")
        updated = (
            words.filter("NOT arrived")
            .withColumnRenamed("root", "via")
            .drop("arrived")
            .join(root_lookup, "via")
        )
        words = checkpoint.advance(
            words.filter("arrived").unionByName(updated.drop("via"))
        )
    return words.drop("arrived")


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) from a DataFrame with one row per occurrence of a `word`.

    A word is included if it has at least `min_length` code points and its frequency `n` is at least `min_count`.
    Its `form` is the most frequent of its `n_near` neighbours, with ties broken by code point order, provided that
    neighbour is at least `dominance` times as frequent; otherwise `form` and `form_n` are null. Its `root` is the
    end of its `form` chain.

    Null words and other columns are ignored, and empty input produces empty output. Words are compared without
    truncation, using time and memory nearly linear in their length.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError("min_length must be positive and dominance above 1")

    def assign_forms() -> DataFrame:
        counts = (
            occurrences.filter(F.length("word") >= min_length)
            .groupBy("word")
            .agg(F.expr("count(*) AS n"))
        )
        words = materialize(counts.filter(F.col("n") >= min_count))
        symmetric_pairs = find_one_edit_pairs(words).selectExpr(
            "stack(2, word, other, other, word) AS (word, other)"
        )
        neighbours = symmetric_pairs.join(
            words.selectExpr("word AS other", "-n AS rarity"), "other"
        ).groupBy("word")
        top_neighbours = neighbours.agg(
            F.expr("count(*) AS n_near"), F.expr("min(struct(rarity, other)) AS best")
        )
        form = F.when(-F.col("best.rarity") >= dominance * F.col("n"), F.col("best"))
        neighbour_count = F.expr("coalesce(n_near, 0) AS n_near")
        joined = words.join(top_neighbours, "word", "left")
        return joined.select(
            "word",
            form.other.alias("form"),
            "n",
            neighbour_count,
            (-form.rarity).alias("form_n"),
        )

    resolved = _resolve_roots(
        materialize_with_cleanup(occurrences.sparkSession, assign_forms)
    )
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")
