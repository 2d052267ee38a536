"""Estimate labeler accuracies from their agreement alone (data programming; Ratner et al., 2016).

Each labeler votes 1 or -1, or abstains (0). Labelers are assumed to be conditionally independent
given the true label, each with its own accuracy.
"""

import numpy as np

from chargelens.llm.learning import logit, sigmoid

# Pseudo-count for the prior accuracy, so a labeler that rarely overlaps with others stays near its prior.
_PRIOR_VOTES = 50
_ACCURACY_RANGE = (0.5, 0.98)
_MAX_EM_ITERATIONS = 500


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior_accuracies: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization, starting from ``prior_accuracies``.

    ``votes`` has one row per vote pattern, and ``counts`` gives each pattern's frequency. Patterns with
    fewer than two votes carry no information about accuracy and are ignored.
    """
    is_informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[is_informative]
    counts = counts[is_informative]
    accuracies, class_prior = prior_accuracies, 0.5
    for _ in range(_MAX_EM_ITERATIONS):
        positive_counts = counts * posterior(votes, accuracies, class_prior)
        correct_counts = positive_counts @ (votes == 1) + (counts - positive_counts) @ (
            votes == -1
        )
        new_accuracies = (correct_counts + prior_accuracies * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        prev_accuracies = accuracies
        accuracies = new_accuracies.clip(*_ACCURACY_RANGE)
        class_prior = (positive_counts.sum() + 1) / (counts.sum() + 2)
        if np.allclose(prev_accuracies, accuracies, rtol=0, atol=1e-8):
            break
    return accuracies


def posterior(
    votes: np.ndarray, accuracies: np.ndarray, class_prior: float
) -> np.ndarray:
    """Return the posterior probability that the true label is 1 for each row of votes."""
    return sigmoid(logit(class_prior) + votes @ logit(accuracies))
