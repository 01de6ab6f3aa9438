"""Estimate the accuracy of noisy labelling rules without ground truth (Ratner et al., 2016)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Smooth each estimate with this many pseudo-votes at this accuracy, to keep small corpora stable.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
# Clip accuracies: better than chance to prevent label switching, and below 1 so no rule is certain.
_LEAST_ACCURACY, _MOST_CERTAIN = 0.55, 0.99
_TOLERANCE, _MAX_STEPS = 1e-9, 500


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a row is good, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[str, float]

    @classmethod
    def fit(cls, votes_df: DataFrame) -> "LabelModel":
        """Fit the model by expectation-maximisation, given one column of votes per rule.

        All rows are used. Spark aggregates them into counts of distinct vote patterns, so at most
        3^n rows are collected to the driver for n rules.
        """
        pattern_counts = sorted(votes_df.groupBy(*votes_df.columns).count().collect())
        table = np.array(pattern_counts, float).reshape(-1, len(votes_df.columns) + 1)
        return cls.from_patterns(votes_df.columns, table[:, :-1], table[:, -1])

    @classmethod
    def from_patterns(
        cls, rules: Sequence[str], patterns: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        prior = 0.5
        accuracies = np.full(len(rules), _PRIOR_ACCURACY)
        total_votes = counts @ (patterns != ABSTAIN) + _PRIOR_VOTES
        for _ in range(_MAX_STEPS):
            expected_good = counts / (
                1 + np.exp(-_log_odds(prior) - patterns @ _log_odds(accuracies))
            )
            correct_votes = expected_good @ (patterns == GOOD) + (
                counts - expected_good
            ) @ (patterns == BAD)
            prev_params = np.append(accuracies, prior)
            accuracies = (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / total_votes
            accuracies = accuracies.clip(_LEAST_ACCURACY, _MOST_CERTAIN)
            prior = np.clip(
                (expected_good.sum() + 1) / (counts.sum() + 2),
                1 - _MOST_CERTAIN,
                _MOST_CERTAIN,
            )
            if np.abs(np.append(accuracies, prior) - prev_params).max() < _TOLERANCE:
                break
        return cls(float(prior), dict(zip(rules, accuracies.tolist(), strict=True)))

    def probability(self, votes: dict[str, Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        logit = lit(float(_log_odds(self.good_share)))
        for rule, accuracy in self.accuracies.items():
            logit += votes[rule] * float(_log_odds(accuracy))
        return 1 / (1 + exp(-logit))


def _log_odds(probability):
    return np.log(probability / (1 - probability))
