"""Generative label model for weak supervision with noisy labelling functions (Ratner et al., 2016).

Each labelling function (LF) either fires or abstains, with probabilities conditioned on the latent label
and on at most one other LF. These dependencies form a Chow-Liu forest, so correlated LFs are not
double-counted. The model is fitted to vote pattern counts by expectation maximisation (EM).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tieout.llm.logistic import sigmoid

_ITERATIONS = 50

# EM can mistake two correlated LFs for the label, so restart from several vote thresholds and keep the best fit.
_INITIAL_VOTE_THRESHOLDS = (1, 2, 3)

# Ignore weaker dependencies, which could otherwise explain away the agreement that identifies the label.
_MIN_CORRELATION = 0.3

# Pseudocount that shrinks an LF's conditional rates towards its overall rate in that class.
_SMOOTHING = 2.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``rates[label, lf, parent_vote]`` is an LF's firing probability. Roots have parent -1."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to rows of 0/1 votes weighted by ``counts``. Labels are 0, 1 or NaN if unknown.

        ``accuracies`` holds each LF's precision, and ``correlations`` holds the pairwise correlations
        between LFs, conditioned on the label.
        """
        initial_probs = (
            (votes.sum(axis=1) >= threshold).astype(float)
            for threshold in _INITIAL_VOTE_THRESHOLDS
        )
        return max(
            (cls._refine(votes, counts, labels, probs) for probs in initial_probs),
            key=lambda fit: fit[0],
        )[1]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        negative, positive = self._log_joint(votes)
        return sigmoid(positive - negative)

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        rates = self.rates[
            :, np.arange(votes.shape[1]), _get_parent_votes(votes, self.parents)
        ]
        return np.log(np.where(votes, rates, 1 - rates)).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )

    @classmethod
    def _refine(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        posteriors: np.ndarray,
    ) -> tuple[float, LabelModel]:
        """Run EM from the initial ``posteriors`` and return the log-likelihood and the fitted model."""
        for _ in range(_ITERATIONS):
            posteriors = np.where(np.isnan(labels), posteriors, labels)
            model = cls._maximise(
                votes, np.stack([counts * (1 - posteriors), counts * posteriors])
            )
            posteriors = model.posterior(votes)
        masked_log_joint = np.where(
            [labels != 1, labels != 0], model._log_joint(votes), -np.inf
        )
        return counts @ np.logaddexp(*masked_log_joint), model

    @classmethod
    def _maximise(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Run the M-step: estimate the model from each row's weights for the two classes."""
        class_totals = weights.sum(axis=1)
        vote_counts = weights @ votes
        prior = (class_totals[1] + 0.05) / (class_totals.sum() + 1)
        marginal_rates = (vote_counts.sum(axis=0) + 0.5) / (class_totals.sum() + 1)
        class_rates = (vote_counts + marginal_rates) / (class_totals[:, None] + 1)

        outcomes = np.stack([1 - votes, votes])
        joint = (
            np.einsum("yr,ari,brj->yabij", weights, outcomes, outcomes, optimize=True)
            + 1e-9
        )
        expected = (
            joint.sum(1, keepdims=True)
            * joint.sum(2, keepdims=True)
            / joint.sum((1, 2), keepdims=True)
        )
        covariance = (joint - expected)[:, 1, 1].sum(axis=0)
        std = np.sqrt(np.maximum(covariance.diagonal(), 1e-6))
        correlations = covariance / np.outer(std, std)
        mutual_info = (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))
        parents = _build_max_spanning_forest(
            mutual_info * (np.abs(correlations) >= _MIN_CORRELATION)
        )

        parent_masks = np.stack(
            [_get_parent_votes(votes, parents) == vote for vote in (0, 1)], axis=2
        )
        trials, hits = (
            np.tensordot(weights, mask, 1)
            for mask in (parent_masks, parent_masks * votes[:, :, None])
        )
        rates = (hits + _SMOOTHING * class_rates[:, :, None]) / (trials + _SMOOTHING)
        accuracies = (vote_counts[1] + prior) / (vote_counts.sum(axis=0) + 1)
        return cls(prior, parents, rates.clip(1e-9, 1 - 1e-9), accuracies, correlations)


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _build_max_spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning forest that maximises mutual information, using Prim's algorithm."""
    parents = np.full(len(mutual_info), -1)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        frontier_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, child = np.unravel_index(frontier_weights.argmax(), mutual_info.shape)
        parents[child], visited[child] = (
            parent if mutual_info[parent, child] > 0 else -1
        ), True
    return parents
