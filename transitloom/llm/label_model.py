"""Label model that aggregates noisy labeller votes without ground truth (Dawid and Skene, 1979).

Each labeller votes `GOOD`, `BAD` or abstains. Its accuracy on the rows it votes on is estimated
from its agreement with the other labellers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from transitloom.llm.training import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

# Only distinct vote patterns are collected to the driver: at most 3^n for n labellers.
MAX_LABELLERS = 12

# Accuracy prior, as pseudocounts: three correct votes out of four for each labeller.
_PRIOR_RIGHT, _PRIOR_VOTES = 3, 4


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows and the accuracy of each labeller."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes."""
        return sigmoid(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


def fit_label_model(
    votes_df: DataFrame,
    num_labellers: int,
    tolerance: float = 1e-7,
    max_steps: int = 1000,
) -> LabelModel:
    """Estimate labeller accuracies from the `votes` array column by expectation-maximisation.

    The model only needs the count of each vote pattern, so all iterations reuse one aggregation.
    """
    if num_labellers > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers can be combined.")
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, num_labellers)
    counts = np.array([count for _, count in patterns], float)

    model = LabelModel(0.5, np.full(num_labellers, _PRIOR_RIGHT / _PRIOR_VOTES))
    for _ in range(max_steps):
        good_counts = counts * model.posterior(votes)
        correct_votes = good_counts @ (votes == GOOD) + (counts - good_counts) @ (
            votes == BAD
        )
        accuracies = (correct_votes + _PRIOR_RIGHT) / (
            counts @ (votes != ABSTAIN) + _PRIOR_VOTES
        )
        previous = model
        model = LabelModel((good_counts.sum() + 1) / (counts.sum() + 2), accuracies)
        if np.abs(accuracies - previous.accuracies).max() < tolerance:
            break
    return model
