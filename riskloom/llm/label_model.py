"""Weak supervision: train a span classifier from noisy labeler votes, without ground truth.

Spark aggregates the corpus into a count per evidence pattern, of which there are at most a few
thousand per span detector. This module fits the models locally on that small table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior probability that a labeler votes on a span when its vote would be correct, or incorrect.
_RATE_IF_RIGHT, _RATE_IF_WRONG = 0.4, 0.02
_TRUE_SPAN_PRIOR = 0.2
# Prior strength: a fixed pseudo-count plus a fraction of the observed spans. With a constant
# strength, a large corpus without PII could split its false spans into two classes.
_PRIOR_SPANS, _PRIOR_SHARE = 20.0, 0.25
# Every labeler is assumed to be at least this much better than chance. Otherwise, two labelers that
# cover different kinds of true span, and so never vote together, would appear to conflict.
_MIN_LIKELIHOOD_RATIO = 3.0
_UNSUPPORTED_LOG_ODDS = -8.0
_MAX_STEPS, _TOLERANCE = 200, 1e-8


@dataclass(frozen=True)
class LabelModel:
    """The class prior of true spans and each labeler's vote rate on true and on false spans."""

    share: float
    rate_if_true: np.ndarray
    rate_if_false: np.ndarray
    in_favour: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        is_positive: np.ndarray,
        counts: np.ndarray,
        known_true: np.ndarray,
    ) -> LabelModel:
        """Fit the model with Dawid-Skene expectation-maximisation.

        ``votes`` has one row per pattern and one column per labeler, ``is_positive`` gives each
        labeler's polarity, and ``known_true`` marks the patterns known to be true.
        """
        prior_if_true = np.where(is_positive, _RATE_IF_RIGHT, _RATE_IF_WRONG)
        prior_if_false = np.where(is_positive, _RATE_IF_WRONG, _RATE_IF_RIGHT)
        model = cls(_TRUE_SPAN_PRIOR, prior_if_true, prior_if_false, is_positive)
        probs = model.posterior(votes, known_true)
        for _ in range(_MAX_STEPS):
            true_counts = counts * probs
            false_counts = counts * (1 - probs)
            rate_if_true = _shrink_to_prior(
                true_counts @ votes, true_counts.sum(), prior_if_true
            )
            rate_if_false = _shrink_to_prior(
                false_counts @ votes, false_counts.sum(), prior_if_false
            )
            model = cls(
                _shrink_to_prior(true_counts.sum(), counts.sum(), _TRUE_SPAN_PRIOR),
                np.where(
                    is_positive,
                    rate_if_true,
                    np.minimum(rate_if_true, rate_if_false / _MIN_LIKELIHOOD_RATIO),
                ),
                np.where(
                    is_positive,
                    np.minimum(rate_if_false, rate_if_true / _MIN_LIKELIHOOD_RATIO),
                    rate_if_false,
                ),
                is_positive,
            )
            prev_probs = probs
            probs = model.posterior(votes, known_true)
            if np.allclose(probs, prev_probs, rtol=0, atol=_TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray, known_true: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a span is true for each vote pattern."""
        return np.where(known_true, 1.0, _sigmoid(self.design(votes) @ self.log_odds()))

    def design(self, votes: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept, a no-positive-votes indicator and the votes."""
        no_positive_votes = ~votes[:, self.in_favour].any(axis=1)
        return np.column_stack([np.ones(len(votes)), no_positive_votes, votes])

    def log_odds(self) -> np.ndarray:
        """Return the coefficient of each :meth:`design` column in the log-odds of a true span."""
        vote_log_ratio = np.log(self.rate_if_true / self.rate_if_false)
        abstain_log_ratio = np.log((1 - self.rate_if_true) / (1 - self.rate_if_false))
        intercept = np.log(self.share / (1 - self.share)) + abstain_log_ratio.sum()
        return np.array(
            [intercept, _UNSUPPORTED_LOG_ODDS, *(vote_log_ratio - abstain_log_ratio)]
        )


def fit_classifier(
    design: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on soft labels, with a unit L2 penalty towards ``prior_weights``.

    Features that never occur in the corpus therefore keep their weight from the label model.
    """
    weights = prior_weights.copy()
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - soft_labels)) + weights - prior_weights
        hessian = (design.T * (counts * probs * (1 - probs))) @ design + np.eye(
            len(prior_weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _shrink_to_prior(
    successes: np.ndarray | float, total: float, prior: np.ndarray | float
) -> np.ndarray:
    pseudo_count = _PRIOR_SPANS + _PRIOR_SHARE * total
    return (successes + pseudo_count * prior) / (total + pseudo_count)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))
