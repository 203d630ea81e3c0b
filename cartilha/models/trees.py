"""Scoring and decision path extraction for a fitted ensemble of boosted trees."""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_COMPARISONS_AT_ONCE = 2**19


class Condition(NamedTuple):
    """The predicate ``low < value <= high`` and the fraction of training rows passing its splits."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's ``log_odds`` and one merged condition per design column on its decision path."""

    log_odds: float
    conditions: dict[int, Condition]


class Ensemble(NamedTuple):
    """Equal-depth trees stored in arrays with one row per tree, sized by the hyperparameters.

    ``columns`` and ``thresholds`` are in 1-based heap order: rows at or below the threshold of node
    ``i`` go to ``2 i`` and the others to ``2 i + 1``. A node with column -1 sends all rows left. The
    leaves form the next level and store their log-odds and training row counts.
    """

    intercept: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray
    leaf_rows: np.ndarray

    def leaves(self) -> list[list[Leaf]]:
        """Return the reachable leaves of each tree."""
        return [list(self._descend(tree, 1, {})) for tree in range(len(self.columns))]

    def _leaves_below(self, node: int) -> slice:
        num_leaves = self.columns.shape[1]
        span = num_leaves >> (node.bit_length() - 1)
        return slice(node * span - num_leaves, (node + 1) * span - num_leaves)

    def _descend(
        self, tree: int, node: int, conditions: dict[int, Condition]
    ) -> Iterator[Leaf]:
        if node >= self.columns.shape[1] or self.columns[tree, node] < 0:
            yield Leaf(
                float(self.leaf_values[tree, self._leaves_below(node).start]),
                conditions,
            )
            return
        column = int(self.columns[tree, node])
        threshold = float(self.thresholds[tree, node])
        low, high, share = conditions.get(column, Condition())
        children = (2 * node, 2 * node + 1)
        row_counts = [
            float(self.leaf_rows[tree, self._leaves_below(child)].sum())
            for child in children
        ]
        intervals = [(low, min(high, threshold)), (max(low, threshold), high)]
        for child, interval, row_count in zip(
            children, intervals, row_counts, strict=True
        ):
            child_condition = Condition(*interval, share * row_count / sum(row_counts))
            yield from self._descend(
                tree, child, conditions | {column: child_condition}
            )


def log_odds(designs: np.ndarray, ensemble: Ensemble) -> np.ndarray:
    """Return the ensemble's log-odds for each design vector as a single-column array."""
    ranks, threshold_ranks = rank_encode(designs, ensemble)
    logits = np.full(len(designs), ensemble.intercept)
    batch_size = max(1, _COMPARISONS_AT_ONCE // ensemble.columns.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(designs), batch_size)
    ):
        for columns, node_ranks, leaf_values in zip(
            ensemble.columns, threshold_ranks, ensemble.leaf_values, strict=True
        ):
            logits[batch] += leaf_values.take(
                _leaf_indices(ranks[columns, batch] > node_ranks[:, None])
            )
    return logits[:, None]


def rank_encode(
    designs: np.ndarray, ensemble: Ensemble
) -> tuple[np.ndarray, np.ndarray]:
    """Encode feature values and split thresholds as small, order-preserving integer ranks.

    Value ranks are indexed by column and row, and threshold ranks by tree and node. An extra
    all-zero feature is appended for nodes with column -1.
    """
    split_columns = np.unique(ensemble.columns[ensemble.columns >= 0])
    thresholds_by_column = {
        column: np.unique(ensemble.thresholds[ensemble.columns == column])
        for column in split_columns
    }
    dtype = np.min_scalar_type(max(map(len, thresholds_by_column.values()), default=0))
    ranks = np.zeros((designs.shape[1] + 1, len(designs)), dtype)
    threshold_ranks = np.zeros(ensemble.columns.shape, dtype)
    for column, thresholds in thresholds_by_column.items():
        node_mask = ensemble.columns == column
        ranks[column] = thresholds.searchsorted(np.fmax(designs[:, column], -np.inf))
        threshold_ranks[node_mask] = thresholds.searchsorted(
            ensemble.thresholds[node_mask]
        )
    return ranks, threshold_ranks


def _leaf_indices(goes_right: np.ndarray) -> np.ndarray:
    """Compute each row's leaf index from its split decisions, bottom-up and one level at a time."""
    num_leaves = len(goes_right)
    dtype = np.min_scalar_type(len(goes_right) - 1)
    decisions = goes_right.view(np.uint8).astype(dtype, copy=False)
    offsets = (
        decisions[num_leaves // 2 :] if num_leaves > 1 else np.zeros_like(decisions)
    )
    while num_nodes := len(offsets) // 2:
        left_offsets = offsets[::2]
        offsets = offsets[1::2] + num_leaves // len(offsets)
        offsets -= left_offsets
        offsets &= -decisions[num_nodes : 2 * num_nodes]
        offsets += left_offsets
    return offsets[0]


def split_thresholds(leaves: list[Leaf]) -> dict[int, list[float]]:
    """Return the sorted, distinct split thresholds per design column across the leaves' paths."""
    thresholds_by_column = defaultdict(set)
    for leaf in leaves:
        for column, condition in leaf.conditions.items():
            thresholds_by_column[column].update(
                filter(math.isfinite, (condition.low, condition.high))
            )
    return {
        column: sorted(thresholds)
        for column, thresholds in thresholds_by_column.items()
    }
