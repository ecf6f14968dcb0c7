"""Weak supervision: estimate labeler accuracies and train a classifier on their weighted votes.

Both models are fitted on counts of distinct vote patterns, a table that does not grow with the dataset.
"""

from dataclasses import dataclass

import numpy as np

# Prior estimates and their strength, expressed as an equivalent number of candidates.
PRIOR_ACCURACY = 0.85
PRIOR_PREVALENCE = 0.3
PRIOR_PSEUDOCOUNT = 50

# Labelers are assumed to be better than random. Otherwise the two classes could swap (label switching).
_ACCURACY_RANGE = (0.6, 0.99)
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """A generative model of labeler votes (Dawid and Skene, 1979).

    ``accuracies`` holds each labeler's probability of being correct when it does not abstain.
    ``prevalences`` holds the fraction of positive candidates of each kind.
    """

    prevalences: np.ndarray
    accuracies: np.ndarray

    @property
    def log_odds(self) -> np.ndarray:
        """Log-odds weights for the candidate kinds, followed by those for the labeler votes."""
        probabilities = np.concatenate((self.prevalences, self.accuracies))
        return np.log(probabilities / (1 - probabilities))

    def posterior(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        return _sigmoid(np.hstack((kinds, votes)) @ self.log_odds)


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit by expectation-maximisation on patterns of one-hot ``kinds`` and ``votes`` (1, -1, or 0 to abstain)."""
    model = LabelModel(
        np.full(kinds.shape[1], PRIOR_PREVALENCE),
        np.full(votes.shape[1], PRIOR_ACCURACY),
    )
    while True:
        p_positive = model.posterior(kinds, votes)[:, None]
        p_correct = (votes == 1) * p_positive + (votes == -1) * (1 - p_positive)
        previous_model = model
        model = LabelModel(
            _smoothed_rate(
                counts @ (kinds * p_positive), counts @ kinds, PRIOR_PREVALENCE
            ),
            _smoothed_rate(
                counts @ p_correct, counts @ np.abs(votes), PRIOR_ACCURACY
            ).clip(*_ACCURACY_RANGE),
        )
        if np.abs(model.log_odds - previous_model.log_odds).max() < _TOLERANCE:
            return model


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels by damped Newton steps, with a unit Gaussian centred on ``prior``."""
    weights = prior.copy()
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (soft_labels - predicted)) - (weights - prior)
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).sum())
        if np.abs(step).max() < _TOLERANCE:
            return weights
    raise ArithmeticError("the span classifier did not converge")


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + PRIOR_PSEUDOCOUNT * prior) / (trials + PRIOR_PSEUDOCOUNT)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
