"""A tree-structured conditional random field with exact sum-product inference.

Each node takes one of a few states. Its log-potential is the sum of its feature weights. An edge's
log-potential depends on the parent state, the child state and the child's kind. Inference is
vectorised across all trees in a batch, one depth level at a time.
"""

from dataclasses import dataclass

import numpy as np

from roomtally.llm.support.fitting import minimize_lbfgs


class Trees:
    """A batch of trees as per-node ``parents`` (negative for roots), ``features`` and ``kinds``."""

    def __init__(
        self,
        parents: np.ndarray,
        depths: np.ndarray,
        features: np.ndarray,
        kinds: np.ndarray,
    ) -> None:
        self.parents = parents
        self.features = features
        self.kinds = kinds
        self.roots, *self.levels = group_by_depth(depths)


@dataclass(frozen=True)
class Beliefs:
    """Inference results: node marginals, edge marginals summed by kind, and the log-partition
    function summed over all trees."""

    nodes: np.ndarray
    edges: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials: ``nodes[feature, state]`` and ``edges[kind, parent state, child state]``."""

    nodes: np.ndarray
    edges: np.ndarray

    def infer(self, trees: Trees) -> Beliefs:
        """Compute marginals with an upward and a downward pass of belief propagation."""
        subtree_scores = sum(
            self.nodes.take(column, axis=0) for column in trees.features.T
        )
        potentials, conditionals = np.exp(self.edges), []
        for level in reversed(trees.levels):
            likelihood, log_scale = _softmax_with_logsumexp(subtree_scores[level])
            joint = potentials[trees.kinds[level]] * likelihood[:, None, :]
            message = np.einsum("npc->np", joint)
            conditionals.append(joint / message[:, :, None])
            np.add.at(
                subtree_scores,
                trees.parents[level],
                np.log(message) + log_scale[:, None],
            )

        node_marginals = np.empty_like(subtree_scores)
        edge_marginals = np.zeros_like(self.edges)
        node_marginals[trees.roots], log_partitions = _softmax_with_logsumexp(
            subtree_scores[trees.roots]
        )
        for level in trees.levels:
            pair_marginals = (
                node_marginals[trees.parents[level], :, None] * conditionals.pop()
            )
            node_marginals[level] = np.einsum("npc->nc", pair_marginals)
            edge_marginals += np.tensordot(
                np.eye(len(edge_marginals))[trees.kinds[level]], pair_marginals, (0, 0)
            )
        return Beliefs(node_marginals, edge_marginals, log_partitions.sum())

    def fitted(
        self, trees: Trees, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> "TreeModel":
        """Return the MAP estimate for ``labels``, using this model's weights as the prior mean."""
        children = np.flatnonzero(trees.parents >= 0)
        edge_counts = np.zeros_like(self.edges)
        parent_labels = labels[trees.parents[children]]
        np.add.at(
            edge_counts, (trees.kinds[children], parent_labels, labels[children]), 1
        )
        observed = self._counts(trees, np.eye(self.nodes.shape[1])[labels], edge_counts)
        prior = np.concatenate([self.nodes.ravel(), self.edges.ravel()])

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            beliefs = self._with(weights).infer(trees)
            delta = weights - prior
            loss = (
                beliefs.log_partition
                - observed @ weights
                + l2_penalty / 2 * delta @ delta
            )
            expected = self._counts(trees, beliefs.nodes, beliefs.edges)
            return loss, expected - observed + l2_penalty * delta

        return self._with(minimize_lbfgs(objective, prior, tolerance=2e-3))

    def _counts(
        self, trees: Trees, node_marginals: np.ndarray, edge_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected feature count for each weight, given the state probabilities."""
        features = trees.features.ravel()
        features_per_node = trees.features.shape[1]
        counts = [
            np.bincount(features, probs.repeat(features_per_node), len(self.nodes))
            for probs in node_marginals.T
        ]
        return np.concatenate([np.transpose(counts).ravel(), edge_counts.ravel()])

    def _with(self, weights: np.ndarray) -> "TreeModel":
        node_weights, edge_weights = np.split(weights, [self.nodes.size])
        return TreeModel(
            node_weights.reshape(self.nodes.shape),
            edge_weights.reshape(self.edges.shape),
        )


def group_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Group node indices by depth, starting with the roots."""
    order = np.argsort(depths, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)


def _softmax_with_logsumexp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise softmax and log-sum-exp of ``logits``."""
    row_max = logits.max(axis=1)
    scaled = np.exp(logits - row_max[:, None])
    row_sums = np.einsum("ns->n", scaled)
    return scaled / row_sums[:, None], row_max + np.log(row_sums)
