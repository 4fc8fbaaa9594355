"""Estimate the accuracy of noisy labelling functions without ground truth.

Implements the Dawid-Skene model (1979). Text defects are unrelated, and a labelling function that
targets one does not detect the others. The model therefore has one latent class for good texts and
one per defect type, with a separate accuracy per function and class. Abstentions are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_ITERATIONS = 500
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Parameters of the latent classes, with the good class at index 0.

    Attributes:
        watchers: Boolean mask of the labelling functions that target each defect type.
        shares: The prior probability of each class.
        accuracies: The fraction of correct votes for each class and labelling function.
    """

    watchers: np.ndarray
    shares: np.ndarray
    accuracies: np.ndarray

    def _beliefs(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of ``votes``."""
        p_bad = np.vstack([1 - self.accuracies[0], self.accuracies[1:]]).T
        log_likelihood = (votes == BAD) @ np.log(p_bad) + (votes == GOOD) @ np.log1p(
            -p_bad
        )
        joint = self.shares * np.exp(log_likelihood)
        # A defect requires a BAD vote from a function targeting it, so classes keep their meaning.
        joint[:, 1:] *= (votes == BAD) @ self.watchers.T
        return joint / joint.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of ``votes``."""
        return self._beliefs(votes)[:, 0]

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, defect_types: Sequence[str]
    ) -> LabelModel:
        """Fit the model with expectation-maximisation.

        Args:
            votes: The distinct vote patterns, with one column per labelling function.
            counts: The number of texts with each pattern.
            defect_types: The defect type that each labelling function targets.
        """
        defect_mask = np.unique(defect_types)[:, None] == np.array(defect_types)
        bad_vote_counts = (votes == BAD).astype(float) @ defect_mask.T
        posteriors = np.column_stack([np.ones(len(votes)), bad_vote_counts**2])
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        for _ in range(MAX_ITERATIONS):
            weights = posteriors.T * counts
            correct = np.vstack(
                [weights[0] @ (votes == GOOD), weights[1:] @ (votes == BAD)]
            )
            # Laplace smoothing keeps priors and accuracies strictly between 0 and 1.
            priors = (weights.sum(axis=1) + 1) / (counts.sum() + len(weights))
            model = cls(
                defect_mask, priors, (correct + 1) / (weights @ (votes != ABSTAIN) + 2)
            )
            prev_posteriors = posteriors
            posteriors = model._beliefs(votes)
            if np.abs(posteriors - prev_posteriors).max(initial=0) < TOLERANCE:
                break
        return model
