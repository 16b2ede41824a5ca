"""Finds the top collocations per language using best-first branch and bound, without counting all n-grams.

A phrase that occurs `a` times among `n` words scores `floor(1000 * a * n / (l * r))` at its lowest-scoring split,
where `l` and `r` are the counts of the left and right parts. Since `a <= r`, each prefix gives an upper bound of
`1000 * n / l` on the score. The count of the first word (`lead`) gives the tightest of these bounds, which also
applies to every extension of the prefix.

The frontier is initialised with the frequent words. Its phrases are extended by one word in order of their upper
bounds, in one size-limited batch per pass over the corpus. Once the best band of words is fully expanded, its
phrases are scored, and words whose bound is below their language's top-k cutoff are pruned. Words whose bound
equals the cutoff are retained so that ties resolve correctly. The fraction counted shrinks as the corpus grows.
"""

from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize_with_cleanup, materialize
from basketloom.llm.phrase_counts import EncodedCorpus
from basketloom.operators.ranking import top_per_group
from basketloom.operators.sizing import collect_if_small
from basketloom.operators.skew import join_dimension

MAX_BATCH_PHRASES = 400_000
# A band contains the words whose upper bounds are within this factor of the best remaining bound.
BAND_WIDTH = 32

_TURN = "lead + pmod(xxhash64(lang, phrase), 1048576) / 1048576"


@dataclass(frozen=True)
class PhraseRules:
    """Criteria for selecting collocations.

    Candidates have 2 to `max_words` words and at least `min_count` occurrences. The `top` highest-scoring ones are
    returned per language. A candidate is *absorbed*, and excluded, if a longer candidate contains it and has at
    least `absorb_percent` percent of its count.
    """

    max_words: int = 5
    min_count: int = 100
    absorb_percent: int = 100
    top: int = 2000

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1 or self.top < 1:
            raise ValueError(
                "max_words must be 2 or more, and min_count and top positive"
            )


def _split_score_sql(a: str, left: str, right: str) -> str:
    """Build the SQL expression that scores a split, using exact 38-digit decimal arithmetic."""
    return f"(CAST({a} AS decimal(19)) * n * 1000) DIV (CAST({left} AS decimal(19)) * {right})"


def _select_frontier_batch(
    frontier: DataFrame, cutoff: float
) -> tuple[pa.Table, float]:
    """Collect phrases with a sort key up to `cutoff`, lowering it until they fit one batch. Return (batch, cutoff)."""
    while (
        batch := collect_if_small(
            eligible := frontier.filter(F.expr(_TURN) <= cutoff), MAX_BATCH_PHRASES
        )
    ) is None:
        cutoff = eligible.select(
            F.percentile_approx(
                F.expr(_TURN), 0.9 * MAX_BATCH_PHRASES / eligible.count()
            )
        ).first()[0]
    return batch, cutoff


def _drop_absorbed_phrases(phrase_counts: DataFrame, absorb_percent: int) -> DataFrame:
    """Return the expanded phrases that are not absorbed by a longer phrase.

    Checking one-word extensions is sufficient: if any longer phrase absorbs a phrase, one of these does too.
    """
    subphrases_sql = (
        "substring_index(phrase, ' ', spaces), substring_index(phrase, ' ', -spaces)"
    )
    subphrases = phrase_counts.filter("spaces > 1").selectExpr(
        "lang", f"explode(array({subphrases_sql})) AS phrase", "f"
    )
    extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.expr("max(f) AS longer")
    )
    expanded = phrase_counts.filter("lead > 0").join(
        extension_counts, ["lang", "phrase"], "left"
    )
    return expanded.filter(f"longer IS NULL OR 100 * longer < {absorb_percent} * f")


def _scored(candidates: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Return (lang, phrase, a, l, r, n, score) for each candidate's lowest-scoring split, the earliest on a tie."""
    splits = candidates.selectExpr(
        "lang", "phrase", "f AS a", "spaces", "explode(sequence(1, spaces)) AS k"
    )
    for side, index_sql in (("l", "k"), ("r", "k - spaces - 1")):
        part_counts = counts.selectExpr("lang", "phrase AS part", f"f AS {side}")
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_sql})")
        ).join(part_counts, ["lang", "part"])
    min_split = F.expr(
        f"min(struct({_split_score_sql('a', 'l', 'r')} AS score, k, l, r)) AS cut"
    )
    scored = (
        join_dimension(splits, totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(min_split)
    )
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


class PhraseSearch:
    """Collocation search over a DataFrame of (text, lang). `grown` counts the frontier phrases expanded so far."""

    def __init__(self, docs: DataFrame, rules: PhraseRules = PhraseRules()):
        self._spark = docs.sparkSession
        self._rules = rules
        self._corpus = EncodedCorpus(docs)
        self._totals, self._words = self._corpus.totals(), self._corpus.words(
            rules.min_count
        )
        self.grown = 0

    def _grow(self, batch: pa.Table) -> DataFrame:
        """Fully expand a band of words and return the deduplicated phrase counts from all passes."""
        pass_counts, pending = [], []
        while batch.num_rows:
            self.grown += batch.num_rows
            pass_counts.append(
                self._corpus.around(batch, self._rules.max_words, self._rules.min_count)
            )
            frontier = reduce(
                DataFrame.union, pending, pass_counts[-1].filter("lead > 0")
            )
            batch, cutoff = _select_frontier_batch(frontier, float("inf"))
            pending = (
                [materialize(frontier.filter(F.expr(_TURN) > cutoff))]
                if cutoff < float("inf")
                else []
            )
        phrase_counts = (
            reduce(DataFrame.union, pass_counts)
            .groupBy("lang", "phrase", "f")
            .agg(F.expr("max(lead) AS lead"))
        )
        return materialize(phrase_counts)

    def _rank(self, band: pa.Table, top_phrases: DataFrame) -> DataFrame:
        """Score the phrases that start with a word in `band` and merge them into the current ranking."""
        phrase_counts = self._grow(band)
        with_spaces = phrase_counts.withColumn(
            "spaces", F.expr("regexp_count(phrase, ' ')")
        )
        scored = _scored(
            _drop_absorbed_phrases(with_spaces, self._rules.absorb_percent),
            phrase_counts.union(self._words),
            self._totals,
        )
        order = [F.desc("score"), F.desc("a"), "phrase"]
        return top_per_group(
            scored.unionByName(top_phrases.drop("rank")),
            ["lang"],
            order,
            self._rules.top,
        )

    def _hopeful(self, words: DataFrame, top_phrases: DataFrame) -> DataFrame:
        """Prune words whose upper bound is below the top-k cutoff, for languages whose ranking is already full."""
        min_scores = top_phrases.filter(F.col("rank") == self._rules.top).select(
            "lang", "n", "score"
        )
        joined = join_dimension(words, min_scores, "lang", "left")
        return joined.filter(
            f"score IS NULL OR {_split_score_sql('1', 'lead', '1')} >= score"
        ).select(words.columns)

    def ranking(self) -> DataFrame:
        """Return (lang, rank, phrase, a, l, r, n, score), ranked by score descending, `a` descending, then phrase."""
        schema = "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"
        top_phrases = empty_df = self._spark.createDataFrame([], schema).limit(0)
        frontier = words = self._words.withColumn("lead", F.col("f"))
        while min_lead := frontier.agg(F.min("lead")).first()[0]:
            band, cutoff = _select_frontier_batch(frontier, BAND_WIDTH * (min_lead + 1))
            top_phrases = materialize_with_cleanup(
                self._spark, partial(self._rank, band, top_phrases)
            )
            frontier = self._hopeful(words.filter(F.expr(_TURN) > cutoff), top_phrases)
        return top_phrases.to(empty_df.schema)


def mine_collocations(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Compute and materialize the top collocations in `text` for each `lang`. See `PhraseSearch.ranking`.

    Texts are ASCII-lowercased, split into segments at `phrase_counts.PIECE_ENDS`, and tokenized on spaces and tabs.
    Null text is treated as empty and a null language as `und`. Duplicate rows are all counted, other columns are not
    read, and languages without candidates produce no rows. A task needs about 20 times its longest text in memory.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: PhraseSearch(docs, rules).ranking()
    )
