"""A conditional random field on trees, with exact inference by sum-product message passing.

Each node has a unary log-potential that is linear in its features, and each parent-child edge has
a pairwise potential over their states. Trees are processed in batches, level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from letterweave.llm.fitting import minimise

RIDGE = 0.3
TRAINING_STEPS = 120


class Forest:
    """A batch of trees with nodes indexed contiguously per tree. A root is its own ``parent``."""

    def __init__(self, parents_within_tree: np.ndarray, depths: np.ndarray) -> None:
        self.is_root = depths == 0
        self.root = np.flatnonzero(self.is_root)[np.cumsum(self.is_root) - 1]
        self.parent = self.root + np.maximum(parents_within_tree, 0)
        by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(depths)))[1:-1]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels:
            sums[level] += sums[self.parent[level]]
        return sums

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum value in its tree."""
        maxima = values.copy()
        np.maximum.at(maxima, self.root, values)
        return maxima[self.root]


def _normalise_log_weights(log_weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the column-wise softmax and the sum of the log normalising constants."""
    maxima = log_weights.max(axis=0)
    weights = np.exp(log_weights - maxima)
    totals = weights.sum(axis=0)
    return weights / totals, float((maxima + np.log(totals)).sum())


@dataclass(frozen=True)
class Beliefs:
    """Node marginals by (state, node), summed edge marginals by (parent, child) state, and log Z."""

    nodes: np.ndarray
    pairs: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials: ``weights`` by (state, feature), ``coupling`` by (parent, child) state."""

    weights: np.ndarray
    coupling: np.ndarray

    def infer(self, forest: Forest, features: np.ndarray) -> Beliefs:
        """Compute marginals by passing messages from the leaves to the roots and back."""
        edge_potentials = np.exp(self.coupling)
        log_inside = self.weights @ features.T
        upward, log_partition = [], 0.0
        for level in reversed(forest.levels):
            subtree, log_z = _normalise_log_weights(log_inside.take(level, axis=1))
            message = edge_potentials @ subtree
            for state_scores, log_message in zip(log_inside, np.log(message)):
                np.add.at(state_scores, forest.parent[level], log_message)
            upward.append((level, subtree, message))
            log_partition += log_z

        marginals = np.empty_like(log_inside)
        edge_marginals = np.zeros_like(edge_potentials)
        marginals[:, forest.is_root], log_z = _normalise_log_weights(
            log_inside[:, forest.is_root]
        )
        for level, subtree, message in reversed(upward):
            outside = marginals.take(forest.parent[level], axis=1) / message
            marginals[:, level] = subtree * (edge_potentials.T @ outside)
            edge_marginals += edge_potentials * (outside @ subtree.T)
        return Beliefs(marginals, edge_marginals, log_partition + log_z)

    @classmethod
    def fit(
        cls, forest: Forest, features: np.ndarray, states: np.ndarray, n_states: int
    ) -> TreeModel:
        """Maximise the likelihood of the nodes' true ``states``, with a ridge penalty."""
        one_hot = np.eye(n_states)[:, states]
        is_child = ~forest.is_root
        pair_counts = one_hot[:, forest.parent[is_child]] @ one_hot[:, is_child].T
        observed = np.hstack([one_hot @ features, pair_counts]).ravel()

        def unpack(parameters: np.ndarray) -> TreeModel:
            return cls(
                *np.hsplit(parameters.reshape(n_states, -1), [features.shape[1]])
            )

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            beliefs = unpack(parameters).infer(forest, features)
            expected = np.hstack([beliefs.nodes @ features, beliefs.pairs]).ravel()
            value = beliefs.log_partition + parameters @ (
                RIDGE * parameters / 2 - observed
            )
            return value, expected - observed + RIDGE * parameters

        return unpack(minimise(loss, np.zeros_like(observed), TRAINING_STEPS))
