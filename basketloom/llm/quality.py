"""A weakly supervised text quality classifier that needs no labelled data.

Overlapping heuristics vote on every document, and a label model estimates their accuracies from all votes.
Its posteriors are the soft labels for a logistic regression scorer over hashed features. The scorer is
trained on a sample bounded by `sample_rows`, then applied to the full text of every document. Each training
task holds only a bounded number of features, so its memory use is independent of text length.
The scorer cannot learn defects too rare to be sampled, so scores are capped at the label model's posterior.

Edge cases: a text that is null or has no words scores 0 and is rejected. Short texts are not penalised:
shorter texts need stronger evidence, and a labeller abstains if there is too little. Rows are scored
independently, regardless of id. Empty input gives empty output, and a scorer trained on it rejects only
blank texts. A long run without whitespace counts as multiple words for both the heuristics and the scorer.
Texts are never truncated; a task needs memory of about 40 times the size of its longest text.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.llm.corpus import select_id_and_text, sample_documents, sanitized_text
from basketloom.llm.label_model import (
    LabellingFunction,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from basketloom.llm.text_signals import FEATURE_BITS, SIGNALS, TextAnalysis
from basketloom.llm.texts import Texts, slice_by_size, counts_to_offsets, split_batches
from basketloom.operators.arrays import list_lengths

# Ratios are noisy on short texts, so a junk vote must still hold after smoothing with this many clean units.
_BENEFIT_OF_DOUBT = {"characters": 24, "letters": 24, "words": 10}


def _make_threshold_labeller(
    name: str, share: str, units: str, good: float, junk: float
) -> LabellingFunction:
    """Build a labelling function that abstains unless the smoothed `share` passes the `good` or `junk` threshold."""
    bad_count = f"({share}) * {units}"
    smoothing = _BENEFIT_OF_DOUBT[units]
    return LabellingFunction(
        name,
        f"{bad_count} > {junk} * ({units} + {smoothing})",
        f"{bad_count} + 1 <= {good} * ({units} + 1)",
    )


LABELLERS = (
    _make_threshold_labeller(
        "few letters", "1 - letter_share", "characters", good=0.08, junk=0.12
    ),
    _make_threshold_labeller(
        "shouting", "capital_share", "letters", good=0.2, junk=0.4
    ),
    _make_threshold_labeller("digits", "digit_share", "characters", good=0.1, junk=0.3),
    _make_threshold_labeller(
        "symbols", "symbol_share", "characters", good=0.03, junk=0.06
    ),
    _make_threshold_labeller(
        "few vowels", "consonant_share", "letters", good=0.75, junk=0.85
    ),
    _make_threshold_labeller(
        "vowelless words", "vowelless_word_share", "words", good=0.25, junk=0.5
    ),
    _make_threshold_labeller(
        "letterless words", "letterless_word_share", "words", good=0.1, junk=0.2
    ),
    _make_threshold_labeller(
        "decorated words", "decorated_word_share", "words", good=0.1, junk=0.2
    ),
    _make_threshold_labeller(
        "small vocabulary",
        "repeated_word_share - log10(words + 1) / 10",
        "words",
        good=0.3,
        junk=0.45,
    ),
    _make_threshold_labeller(
        "one word dominates", "top_word_share", "words", good=0.15, junk=0.25
    ),
    _make_threshold_labeller(
        "repeated phrases", "repeated_trigram_share", "words", good=0.25, junk=0.4
    ),
    _make_threshold_labeller(
        "repeated lines", "repeated_line_share", "characters", good=0.2, junk=0.4
    ),
)

_SLICE_BYTES = 1 << 20
_FEATURES = 1 << FEATURE_BITS
# Raw feature values are divided by the word count plus this smoothing term.
_DAMPING_WORDS = 20
_ROWS_PER_FIT = 2500
# A text has at most `_FEATURES` values, so this limit fits 256 texts of any length.
VALUES_PER_FIT = 1 << 24
_VALUES_PER_STEP = 1 << 18
_STEPS = 150
_STEP_SIZE = 2.0
_MOMENTUM = 0.95
_PENALTY = 1e-5

_SIGNALS = ", ".join(f"{name} double" for name in SIGNALS)
_EXAMPLES = f"key bigint, features array<int>, feature_values array<float>, {_SIGNALS}"


def _compute_signals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        yield pa.record_batch(TextAnalysis(Texts.of(batch["text"])).signals())


def _sum_by_key(cells: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cells, inverse_indices = np.unique_inverse(cells)
    return cells, np.bincount(inverse_indices, values)


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the sparse feature vector and quality signals of each text."""
    for batch in split_batches(batches, _SLICE_BYTES):
        analysis = TextAnalysis(Texts.of(batch["text"]))
        partial_sums = (
            _sum_by_key(rows * _FEATURES + features, raw_values)
            for rows, features, raw_values in analysis.features()
        )
        cells, raw_values = _sum_by_key(*map(np.concatenate, zip(*partial_sums)))
        rows, features = np.divmod(cells, _FEATURES)
        values = raw_values / (analysis.n_words[rows] + _DAMPING_WORDS)
        offsets = counts_to_offsets(np.bincount(rows, minlength=len(batch)))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "features": pa.ListArray.from_arrays(
                    offsets, features.astype(np.int32)
                ),
                "feature_values": pa.ListArray.from_arrays(
                    offsets, values.astype(np.float32)
                ),
                **analysis.signals(),
            }
        )


def _build_training_partitions(sample: DataFrame, label: Column) -> DataFrame:
    """Build training examples from a (doc_id, text) sample, partitioned by `part` with one partition per model."""
    keyed = sample.select(F.xxhash64("text", "doc_id").alias("key"), "text")
    examples = materialize(
        keyed.mapInArrow(_featurize_batches, _EXAMPLES)
        .withColumn("label", label)
        .drop(*SIGNALS)
    )
    n_rows, n_values = examples.selectExpr(
        "count(*)", "coalesce(sum(size(features)), 0)"
    ).first()
    n_partitions = max(
        1, round(n_rows / _ROWS_PER_FIT), math.ceil(n_values / VALUES_PER_FIT)
    )
    return examples.withColumn(
        "part", F.pmod("key", F.lit(n_partitions)).cast("int")
    ).repartitionById(n_partitions, "part")


def _to_sparse_arrays(
    examples: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the labels, feature counts, and flattened feature indices and values of the rows that have features."""
    features, values = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "feature_values")
    )
    lengths = list_lengths(examples["features"])
    return (
        examples["label"].to_numpy()[lengths > 0],
        lengths[lengths > 0],
        features,
        values,
    )


def _fit_weights(examples: pa.Table, bias: float) -> pa.Table:
    """Fit logistic regression on soft labels using Nesterov momentum, with the intercept fixed at `bias`."""
    examples = examples.sort_by("key")
    chunks = [
        _to_sparse_arrays(examples[rows])
        for rows in slice_by_size(list_lengths(examples["features"]), _VALUES_PER_STEP)
    ]
    weights = np.zeros(_FEATURES)
    velocity = np.zeros(_FEATURES)
    for _ in range(_STEPS):
        lookahead = weights + _MOMENTUM * velocity
        gradient = _PENALTY * lookahead
        for labels, lengths, features, values in chunks:
            errors = (
                sigmoid(
                    bias
                    + np.add.reduceat(
                        lookahead.take(features) * values,
                        counts_to_offsets(lengths)[:-1],
                    )
                )
                - labels
            )
            gradient += np.bincount(
                features, np.repeat(errors / len(examples), lengths) * values, _FEATURES
            )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights += velocity
    return pa.table({"rows": [len(examples)], "weights": [weights]})


@dataclass(frozen=True)
class QualityClassifier:
    """A linear quality scorer and the label model that supervised it, which is exposed for inspection."""

    label_model: LabelModel
    bias: float
    weights: np.ndarray
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLERS,
        sample_rows: int = 15_000,
    ):
        """Train on unlabelled documents by fitting sample partitions in parallel and averaging their weights."""
        texts = select_id_and_text(docs)
        label_model = fit_label_model(
            texts.mapInArrow(_compute_signals, _SIGNALS), labellers
        )
        # Floor the intercept so the prior favours good text, even in a corpus that is mostly junk.
        bias = max(label_model.evidence()[0], 2.0)

        partitions = _build_training_partitions(
            sample_documents(texts, sample_rows), label_model.posterior()
        ).groupBy("part")
        models_df = partitions.applyInArrow(
            lambda examples: _fit_weights(examples, bias),
            "rows bigint, weights array<double>",
        )
        models = sorted(models_df.collect())
        row_counts, weights = zip(*models) if models else ([1], [np.zeros(_FEATURES)])
        return cls(label_model, bias, np.average(weights, axis=0, weights=row_counts))

    def _scored(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        """Return (row, score) for each document, where `row` is the `passthrough` column."""
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> pa.RecordBatch:
            analysis = TextAnalysis(Texts.of(texts))
            feature_groups = analysis.features()
            weighted_sum = sum(
                np.bincount(rows, weights.value[features] * values, len(texts))
                for rows, features, values in feature_groups
            )
            return pa.record_batch(
                {
                    "learned": weighted_sum / (analysis.n_words + _DAMPING_WORDS),
                    **analysis.signals(),
                }
            )

        @F.arrow_udf(f"learned double, {_SIGNALS}")
        def score_udf(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
            return pa.concat_batches(
                [score_batch(batch["text"]) for batch in batches]
            ).to_struct_array()

        signals_df = docs.select(
            passthrough.alias("row"), score_udf(sanitized_text()).alias("found")
        ).select("row", "found.*")
        probability = 1 / (1 + F.exp(-self.bias - F.col("learned")))
        score = F.when(
            F.col("words") > 0, F.least(probability, self.label_model.posterior())
        ).otherwise(0.0)
        return signals_df.select("row", score.alias("score"))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score, kept) for each row. The score is the probability that the text is good."""
        scored = self._scored(docs, F.col("doc_id")).toDF("doc_id", "score")
        return scored.withColumn("kept", F.col("score") >= self.threshold)

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score at or above the threshold, with all columns unchanged."""
        return (
            self._scored(docs, F.struct("*"))
            .filter(F.col("score") >= self.threshold)
            .select("row.*")
        )
