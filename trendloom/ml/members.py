"""Fitted ensemble members, backed by NumPy arrays, for batch prediction of class probabilities.

Hundreds of deep trees are too large for SQL codegen, so tasks traverse them on Arrow batches.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

_MAX_CACHED_CELLS = 2**20


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree with one array element per node; node 0 is the root.

    A row moves to ``low_child`` if its ``feature`` is at most ``threshold``, and otherwise to
    ``high_child``. A leaf has feature -1 and stores its output in ``value``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    low_child: np.ndarray
    high_child: np.ndarray
    value: np.ndarray

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf value using a vectorised, level-by-level traversal."""
        row_offsets = np.arange(0, rows.size, rows.shape[1])
        node = np.zeros(len(rows), np.intp)
        for _ in range(self.depth):
            use_low_child = rows.take(
                row_offsets + self.feature.take(node)
            ) <= self.threshold.take(node)
            node = self._next_node.take(2 * node + use_low_child)
        return self.value.take(node, axis=0)

    @cached_property
    def depth(self) -> int:
        depth, nodes = 0, np.zeros(1, np.intp)
        while len(internal_nodes := nodes[self.feature[nodes] >= 0]):
            depth = depth + 1
            nodes = np.unique(self._next_node[internal_nodes])
        return depth

    @cached_property
    def _next_node(self) -> np.ndarray:
        """The (high, low) child indices of each node. For a leaf, both are its own index."""
        children = np.column_stack([self.high_child, self.low_child])
        return np.where(
            self.feature[:, None] < 0, np.arange(len(children))[:, None], children
        )


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """Gradient-boosted trees, each contributing to the margin of one class."""

    trees: tuple[Tree, ...]
    class_codes: tuple[int, ...]
    n_classes: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        margins = np.zeros((self.n_classes, len(rows)))
        for tree, code in zip(self.trees, self.class_codes, strict=True):
            margins[code] += tree.outputs(rows)
        return softmax(margins.T)

    def first(self, n_steps: int) -> "BoostedTrees":
        """Return the model truncated to its first ``n_steps`` boosting iterations."""
        n_trees = n_steps * self.n_classes
        return replace(
            self, trees=self.trees[:n_trees], class_codes=self.class_codes[:n_trees]
        )


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest whose leaves store class proportions."""

    trees: tuple[Tree, ...]

    @property
    def n_classes(self) -> int:
        return self.trees[0].value.shape[1]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sum(tree.outputs(rows) for tree in self.trees) / len(self.trees)

    def first(self, n_trees: int) -> "Forest":
        """Return a forest of the first ``n_trees``. Trees are independent, so no refit is needed."""
        return Forest(self.trees[:n_trees])


@dataclass(frozen=True, eq=False)
class Logistic:
    """Multinomial logistic regression with one intercept and one weight vector per class."""

    intercepts: np.ndarray
    weights: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return softmax(self.intercepts + np.einsum("rf,cf->rc", rows, self.weights))


Member = BoostedTrees | Forest | Logistic


class CachedTreePredictor:
    """Predicts a tree-based member's probabilities and caches them for the rest of the task.

    The split thresholds of all trees form a grid, and rows in the same cell get the same
    prediction. Trees fitted on binned features have few cells, so each is computed once and cached.
    """

    def __init__(self, member: BoostedTrees | Forest, n_features: int) -> None:
        feature = np.concatenate([[], *(tree.feature for tree in member.trees)])
        threshold = np.concatenate([[], *(tree.threshold for tree in member.trees)])
        self._member = member
        self._edges = [
            np.unique(threshold[feature == index]) for index in range(n_features)
        ]
        self._grid = [len(edges) + 1 for edges in self._edges]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        if math.prod(self._grid) > _MAX_CACHED_CELLS:
            return self._member.probabilities(rows)
        is_cached, cache = self._memory
        cell_ids = np.ravel_multi_index(
            tuple(map(np.searchsorted, self._edges, rows.T)), self._grid
        )
        cache_misses = np.flatnonzero(~is_cached[cell_ids])
        new_cells, first_indices = np.unique(cell_ids[cache_misses], return_index=True)
        if len(new_cells):
            cache[new_cells] = self._member.probabilities(
                rows[cache_misses[first_indices]]
            )
            is_cached[new_cells] = True
        return cache[cell_ids]

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        n_cells = math.prod(self._grid)
        return np.zeros(n_cells, bool), np.empty((n_cells, self._member.n_classes))
