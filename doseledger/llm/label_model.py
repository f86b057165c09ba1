"""A generative label model that combines votes from noisy labelling functions (LFs) into a latent label probability.

Each LF has its own probability of firing, conditioned on the label and on one other LF, its parent. The parents form
the tree of the strongest conditional dependencies (Chow and Liu, 1968), so correlated LFs are not double-counted.
The probabilities and the tree are estimated jointly by expectation maximisation. Known labels are used when
available, but are not required.
"""

from dataclasses import dataclass

import numpy as np

from doseledger.llm.ordinal import sigmoid


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``fires[label, lf, parent_vote]`` is the probability that an LF fires. The root's parent is -1.
    """

    prior: float
    parents: np.ndarray
    fires: np.ndarray
    sensitivities: np.ndarray
    specificities: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            fire_probs = self.fires[:, lf, votes[:, parent]]
            neg_likelihood, pos_likelihood = np.where(
                votes[:, lf], fire_probs, 1 - fire_probs
            )
            log_odds += np.log(pos_likelihood / neg_likelihood)
        return sigmoid(log_odds)


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, iterations: int = 60
) -> LabelModel:
    """Fit the model on distinct rows of ``votes`` and their ``labels`` (NaN if unknown), weighted by ``counts``.

    Initialisation assumes that every vote makes label 1 more likely, which breaks the symmetry between the classes.
    LFs that usually fire together initially share a single vote, so they are not mistaken for the label itself.

    A tree cannot capture every dependency, so later iterations may fit the votes better but the labels worse. The
    result is therefore the iteration that best predicts the known labels, or the last one if no labels are known.
    """
    overlap = (votes.T * counts) @ votes
    jaccard = overlap / np.maximum(
        np.add.outer(overlap.diagonal(), overlap.diagonal()) - overlap, 1
    )
    posterior = 1 - 0.99 * 0.4 ** (
        votes @ (1 / np.maximum((jaccard**4).sum(axis=1), 1))
    )
    is_labelled, history = ~np.isnan(labels), []
    for _ in range(iterations):
        posterior = np.where(is_labelled, labels, posterior)
        model = _fit_weighted_model(
            votes, counts * np.stack([1 - posterior, posterior])
        )
        posterior = model.posterior(votes)
        history.append(
            (counts[is_labelled] @ (posterior - labels)[is_labelled] ** 2, model)
        )
    return min(reversed(history), key=lambda entry: entry[0])[1]


def _fit_weighted_model(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Fit the model with each row weighted by ``weights[label]`` for each label (the M-step).

    For smoothing, each label gets one pseudo-observation in which the LFs fire independently at their overall rates.
    """
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2).reshape(-1, 2 * num_lfs).astype(float)
    )
    base_rates = (weights.sum(axis=0) @ one_hot + 0.5) / (weights.sum() + 1)
    joint = np.stack(
        [
            (one_hot.T * weight) @ one_hot + np.outer(base_rates, base_rates)
            for weight in weights
        ]
    )
    joint = joint.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
    joint /= joint.sum(axis=(3, 4), keepdims=True)
    p_x = joint.sum(axis=4, keepdims=True)
    p_y = joint.sum(axis=3, keepdims=True)
    prior = (weights[1].sum() + 0.1) / (weights.sum() + 1)
    priors = np.array([1 - prior, prior])

    parents = _maximum_spanning_tree(
        np.tensordot(priors, (joint * np.log(joint / (p_x * p_y))).sum(axis=(3, 4)), 1)
    )
    rates = p_y[:, 0, :, 0, 1]
    conditional_rates = (joint / p_x)[..., 1][:, parents, np.arange(num_lfs)]
    covariance = np.tensordot(priors, (joint - p_x * p_y)[..., 1, 1], 1)
    std_dev = np.sqrt(priors @ (rates * (1 - rates)))
    return LabelModel(
        prior=prior,
        parents=parents,
        fires=np.where(parents[:, None] < 0, rates[..., None], conditional_rates),
        sensitivities=rates[1],
        specificities=1 - rates[0],
        correlations=covariance / np.outer(std_dev, std_dev),
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, child = np.unravel_index(
            np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax(),
            weights.shape,
        )
        parents[child], in_tree[child] = parent, True
    return parents
