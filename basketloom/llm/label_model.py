"""Estimates the accuracy of heuristic labelling functions from their agreement alone (Dawid and Skene, 1979)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JUNK, GOOD, ABSTAIN = 0, 1, 2
# Votes are aggregated by pattern, so at most 3 ** MAX_LABELLERS rows are collected to the driver.
MAX_LABELLERS = 12

# Prior pseudo-counts for each labeller, by true class. They assume it beats chance, which makes the classes
# identifiable, and that it rarely labels good text as junk, which avoids over-filtering a clean corpus.
_PRIOR_VOTES = np.array([[4.0, 2.0], [0.01, 6.0]])
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


class LabellingFunction(NamedTuple):
    """A heuristic defined by two SQL predicates. If neither matches, it abstains, which favours neither class."""

    name: str
    junk: str
    good: str = "true"

    def vote(self) -> Column:
        """Return a column that evaluates to `JUNK`, `GOOD` or `ABSTAIN`."""
        return (
            F.when(F.expr(self.junk), JUNK)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. `chances[labeller, true class, vote]` is P(vote | true class), excluding abstentions."""

    labellers: Sequence[LabellingFunction]
    good_share: float
    chances: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of a good document and the log-likelihood ratio per labeller and vote."""
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return prior, np.insert(
            np.log(self.chances[:, GOOD] / self.chances[:, JUNK]), ABSTAIN, 0, axis=1
        )

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeller, excluding abstentions."""
        joint = self.chances * np.array([[1 - self.good_share], [self.good_share]])
        return {
            labeller.name: float(probs.trace() / probs.sum())
            for labeller, probs in zip(self.labellers, joint)
        }

    def posterior(self) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        prior, log_ratios = self.evidence()
        log_odds = sum(
            F.lit(ratios)[labeller.vote()]
            for labeller, ratios in zip(self.labellers, log_ratios.tolist())
        )
        return 1 / (1 + F.exp(-prior - log_odds))


def fit_label_model(
    signals: DataFrame, labellers: Sequence[LabellingFunction]
) -> LabelModel:
    """Fit a label model by expectation-maximisation, using a single pass over `signals` to count votes."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give 1 to {MAX_LABELLERS} labellers")
    pattern_counts = sorted(
        signals.groupBy(F.array(*(labeller.vote() for labeller in labellers)))
        .count()
        .collect()
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts], np.int64).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    one_hot_votes = np.eye(3)[patterns]

    p_good = 1.0 - (patterns == JUNK).any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        class_counts = np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
        vote_counts = (
            np.einsum("pc,plv->lcv", class_counts, one_hot_votes[:, :, :ABSTAIN])
            + _PRIOR_VOTES
        )
        good_share = (class_counts[:, GOOD].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            labellers, good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        prior, log_ratios = model.evidence()
        prev_p_good = p_good
        p_good = sigmoid(prior + np.einsum("plv,lv->p", one_hot_votes, log_ratios))
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model
