"""Exact sum-product inference on a forest of binary nodes, vectorised over a batch of trees."""

from __future__ import annotations

import numpy as np

from stormgrid.llm.batches import iter_runs


class Forest:
    """A forest defined by each node's parent index and depth. A root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        order = np.argsort(depths, kind="stable")
        self.parents = parents
        self._levels = [order[run] for run in iter_runs(depths[order])][1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.float64)
        for nodes in reversed(self._levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.arange(len(mask))
        for nodes in self._levels:
            ancestors[nodes] = np.where(
                mask[nodes], nodes, ancestors[self.parents[nodes]]
            )
        return ancestors

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in ``mask`` and all their descendants."""
        return mask[self.nearest(mask)]

    def marginals(
        self, unary: np.ndarray, pairwise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probabilities of being in state 1 and of matching its parent's state.

        An assignment's unnormalised log probability sums the ``unary`` potentials of nodes in state
        1 and the ``pairwise`` potentials of nodes that match their parent. Messages are log odds.
        """
        subtree_beliefs = unary.astype(np.float64)
        upward_messages = np.zeros(len(unary))
        for nodes in reversed(self._levels):
            upward_messages[nodes] = _compute_message(
                subtree_beliefs[nodes], pairwise[nodes]
            )
            np.add.at(subtree_beliefs, self.parents[nodes], upward_messages[nodes])

        beliefs = subtree_beliefs.copy()
        agreement_probs = np.zeros(len(unary))
        for nodes in self._levels:
            cavity = beliefs[self.parents[nodes]] - upward_messages[nodes]
            subtree = subtree_beliefs[nodes]
            beliefs[nodes] += _compute_message(cavity, pairwise[nodes])
            log_odds = (
                pairwise[nodes]
                + np.logaddexp(0, cavity + subtree)
                - np.logaddexp(cavity, subtree)
            )
            agreement_probs[nodes] = _sigmoid(log_odds)
        return _sigmoid(beliefs), agreement_probs


def _compute_message(belief: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    return np.logaddexp(belief + pairwise, 0) - np.logaddexp(belief, pairwise)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
