"""A generative label model that converts noisy votes to probabilities (data programming; Ratner et al., 2016).

The true class is latent. Given the class, each labelling function (LF) fires at its own rate, which may also depend
on one other LF, so that correlated errors are not double-counted. Expectation maximisation (EM) estimates the rates
and selects the dependencies as the maximum spanning forest over mutual information (Chow and Liu, 1968).
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5
# Weight, in texts, of the prior that an LF is independent of its parent, so a few outliers cannot imply a dependency.
_DEPENDENCY_PENALTY = 20
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. `rates[y, lf, p]` is the probability that an LF fires given class `y` and parent vote `p`.

    `parents` holds each LF's parent index, or -1 if it has none, and `correlations` its within-class correlation
    with that parent. `precisions` is the probability that a text is positive given that the LF fires.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each class and each row of votes."""
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        return np.log(np.where(votes, rates, 1 - rates)).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        log_negative, log_positive = self.log_joint(votes)
        return logistic(log_positive - log_negative)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    label_counts: np.ndarray,
    initial_posteriors: np.ndarray,
) -> LabelModel:
    """Fit the model from distinct rows of votes, their counts, and initial positive-class probabilities.

    `label_counts` holds, per class, how often each row occurs with that known label. Labelled examples, however few,
    are upweighted to match all the others combined, which keeps the latent class aligned with the labels.
    """
    label_weights = label_counts * max(1.0, counts.sum() / max(label_counts.sum(), 1))
    # Dependencies can explain away the class signal, so fit increasingly flexible models and select by BIC.
    bic_penalty = np.log(counts.sum() + 2)
    min_gains = bic_penalty * 4.0 ** np.arange(
        1 + np.log(1 + counts.sum() / bic_penalty) / np.log(4)
    )
    fits = [
        _run_em(votes, counts, label_weights, initial_posteriors, min_gain)
        for min_gain in min_gains
    ]
    return max(
        fits, key=lambda fit: fit[1] - bic_penalty * np.sum(fit[0].parents >= 0)
    )[0]


def _run_em(
    votes: np.ndarray,
    counts: np.ndarray,
    label_weights: np.ndarray,
    posteriors: np.ndarray,
    min_gain: float,
) -> tuple[LabelModel, float]:
    """Return a locally optimal model and its log-likelihood, keeping dependencies that gain more than `min_gain`."""
    prev_log_likelihood = -np.inf
    while True:
        model = _estimate_parameters(
            votes,
            label_weights + counts * np.stack([1 - posteriors, posteriors]),
            min_gain,
        )
        log_joint = model.log_joint(votes)
        log_likelihood = (
            counts @ np.logaddexp(*log_joint) + (label_weights * log_joint).sum()
        )
        if (
            not log_likelihood
            > prev_log_likelihood + _CONVERGENCE_TOLERANCE * counts.sum()
        ):
            return model, log_likelihood
        posteriors = logistic(log_joint[1] - log_joint[0])
        prev_log_likelihood = log_likelihood


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, min_gain: float
) -> LabelModel:
    lf_indices = np.arange(votes.shape[1])
    one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
    # joint_counts[y, i, j, a, b] is the weighted count of class y texts where LF i votes a and LF j votes b.
    joint_counts = np.tensordot(
        weights[:, :, None, None] * one_hot, one_hot, (1, 0)
    ).swapaxes(2, 3)
    marginals = np.einsum("yn,nia->yia", weights, one_hot)
    class_totals = weights.sum(axis=1)
    expected_counts = np.einsum(
        "yia,yjb,y->yijab", marginals, marginals, 1 / np.maximum(class_totals, 1e-9)
    )
    mutual_info = (
        joint_counts * np.log((joint_counts + 1e-9) / (expected_counts + 1e-9))
    ).sum(axis=(0, 3, 4))
    parents = _maximum_spanning_forest(mutual_info, least=min_gain)

    marginal_rates = (marginals[:, :, 1:] + _PSEUDO_COUNT) / (
        class_totals[:, None, None] + 2 * _PSEUDO_COUNT
    )
    parent_joint = joint_counts[:, lf_indices, parents]
    conditional_rates = (
        parent_joint[:, :, 1] + _DEPENDENCY_PENALTY * marginal_rates
    ) / (parent_joint.sum(axis=2) + _DEPENDENCY_PENALTY)
    covariance = (joint_counts - expected_counts)[..., 1, 1].sum(axis=0)
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    return LabelModel(
        prior=float(
            (class_totals[1] + _PSEUDO_COUNT) / (class_totals.sum() + 2 * _PSEUDO_COUNT)
        ),
        parents=parents,
        rates=np.where((parents >= 0)[:, None], conditional_rates, marginal_rates).clip(
            1e-12, 1 - 1e-12
        ),
        precisions=(marginals[1, :, 1] + _PSEUDO_COUNT)
        / (marginals[:, :, 1].sum(axis=0) + 2 * _PSEUDO_COUNT),
        correlations=np.where(
            parents >= 0, covariance[lf_indices, parents] / (std * std[parents]), 0.0
        ),
    )


def _maximum_spanning_forest(gains: np.ndarray, least: float) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over edges whose gain exceeds `least`."""
    parents = np.full(len(gains), -1)
    best_gains = np.full(len(gains), least)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node][improved]
    return parents
