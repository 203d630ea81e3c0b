"""Per-task steps of a boosting pass: route rows through trees, build histograms, evaluate splits.

A tree is a 1-based array in heap order: the children of node ``i`` are ``2 i`` and ``2 i + 1``.
Each element is the node's candidate split index, or ``NO_CUT`` to send all rows to the left.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

NO_CUT = -1

# Multiples of this step sum exactly over millions of rows, so ties do not depend on sharding.
_QUANTISATION_STEP = 2.0**-24
_MIN_GAIN = 1e-9
_MIN_HESSIAN = 1e-3


class CandidateSplits(NamedTuple):
    """Candidate splits ``design[column] <= threshold``, sorted by column and threshold."""

    columns: np.ndarray
    thresholds: np.ndarray

    def column_starts(self, columns: np.ndarray) -> np.ndarray:
        return self.columns.searchsorted(columns)

    def ranks(self) -> np.ndarray:
        """Return the zero-based rank of each split within its column."""
        return np.arange(len(self.columns)) - self.column_starts(self.columns)

    def bins(self, design_matrix: np.ndarray) -> np.ndarray:
        """Return bin indices by column and row: the number of splits that send the row right."""
        bins = np.empty(design_matrix.shape[::-1], np.uint8)
        for column, values in enumerate(design_matrix.T):
            bins[column] = self.thresholds[self.columns == column].searchsorted(values)
        return bins


class BoostingParams(NamedTuple):
    trees: int
    depth: int
    learning_rate: float
    min_leaf_rows: int
    row_share: float
    column_share: float
    l2_penalty: float
    seed: int


class FeatureBundle(NamedTuple):
    """Mutually exclusive columns, such as one-hot indicators: at most one non-zero bin per row.

    ``cuts`` holds the split indices of all bundled columns. ``cells`` holds each row's bundle bin:
    the 1-based position of the last split that sends the row right, or 0 if none does.
    """

    cuts: np.ndarray
    cells: np.ndarray

    @property
    def size(self) -> int:
        return len(self.cuts) + 1


class Shard(NamedTuple):
    """A subset of the aggregated training rows, with features discretised into ``bins``.

    Rows that share a context differ in only a few columns. They are stored as a contiguous row
    group, identified in ``families``, and are added to all other columns' histograms as one sum.
    The ``own`` bundles have one bin index per row, and the ``shared`` bundles one per row group.
    ``classes`` holds the class counts in input order, and ``order`` permutes them into group order.
    ``draws`` caches precomputed row samples, keyed by seed, sampling fraction and tree index.
    """

    number: int
    bins: np.ndarray
    families: np.ndarray
    own: list[FeatureBundle]
    shared: list[FeatureBundle]
    classes: np.ndarray
    order: np.ndarray
    draws: dict[tuple[int, float, int], np.ndarray]

    @classmethod
    def of(
        cls,
        number: int,
        splits: CandidateSplits,
        design_matrix: np.ndarray,
        class_counts: np.ndarray,
    ) -> "Shard":
        columns_by_cardinality = sorted(
            design_matrix.T, key=lambda values: len(np.unique(values))
        )
        bins = splits.bins(design_matrix)
        is_varying = _varies_among_neighbours(
            bins[:, np.lexsort([class_counts[0], *columns_by_cardinality])]
        )
        order = np.lexsort(
            [class_counts[0], *bins[is_varying], *bins[~is_varying]]
        ).astype(np.int32)
        bins = bins.take(order, axis=1)
        is_group_start = np.append(True, np.diff(bins[~is_varying]).any(axis=0))
        row_bundles = _build_feature_bundles(splits, bins, np.flatnonzero(is_varying))
        shared_bundles = _build_feature_bundles(
            splits, bins[:, is_group_start], np.flatnonzero(~is_varying)
        )
        group_ids = is_group_start.cumsum(dtype=np.int32) - 1
        compact_counts = class_counts.astype(
            np.min_scalar_type(-class_counts.max() - 1)
        )
        return cls(
            number,
            bins,
            group_ids,
            row_bundles,
            shared_bundles,
            compact_counts,
            order,
            {},
        )

    def drawn_rows(self, seed: int, share: float, tree_idx: int) -> np.ndarray:
        """Subsample the underlying rows for a tree and return their class counts in group order."""
        if (seed, share, tree_idx) in self.draws:
            return self.draws[seed, share, tree_idx]
        class_counts = self.classes
        if share < 1:
            rng = np.random.default_rng([seed, tree_idx, self.number, 1])
            class_counts = rng.binomial(class_counts, share).astype(class_counts.dtype)
        return class_counts.take(self.order, axis=1)


def _varies_among_neighbours(bins: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that often differ between otherwise similar adjacent rows."""
    differs = bins[:, 1:] != bins[:, :-1]
    distances = differs.sum(axis=0)
    max_distance = distances.max(initial=0)
    return (
        differs[:, 4 * distances <= max_distance].sum(axis=1) * max_distance
        > bins.shape[1]
    )


def _build_feature_bundles(
    splits: CandidateSplits, bins: np.ndarray, columns: np.ndarray
) -> list[FeatureBundle]:
    bundles = []
    for column in columns:
        split_ids = np.flatnonzero(splits.columns == column)
        bundle_bins = bins[column].astype(np.intp)
        if bundles and not bundles[-1].cells[bundle_bins > 0].any():
            previous = bundles.pop()
            bundle_bins = np.where(
                bundle_bins > 0, bundle_bins + len(previous.cuts), previous.cells
            )
            split_ids = np.append(previous.cuts, split_ids)
        bundles.append(
            FeatureBundle(
                split_ids, bundle_bins.astype(np.min_scalar_type(len(split_ids)))
            )
        )
    return bundles


class PassRequest(NamedTuple):
    """The inputs to a boosting pass for one fit.

    ``trees`` lists the trees finished since the margins were last checkpointed, each with a row in
    ``leaf_values``, followed by the unfinished trees. For each unfinished tree, ``growing`` holds
    its index in the ensemble, its current level and the nodes that can still be split.
    """

    cuts: CandidateSplits
    settings: BoostingParams
    trees: np.ndarray
    leaf_values: np.ndarray
    growing: list[tuple[int, int, np.ndarray]]


def _node_indices(
    shard: Shard, splits: CandidateSplits, tree: np.ndarray, level: int
) -> np.ndarray:
    """Return the zero-based index, within ``level``, of the node that each row reaches."""
    nodes = np.flatnonzero(tree[: 2**level] != NO_CUT)
    columns = splits.columns[tree[nodes]]
    ranks = tree[nodes] - splits.column_starts(columns)
    conditions = zip(columns.tolist(), ranks.tolist(), strict=True)
    indices = _descendant_indices(
        shard.bins, dict(zip(nodes.tolist(), conditions, strict=True)), 1, level
    )
    return indices if indices.ndim else np.zeros(len(shard.order), np.uint8)


def _descendant_indices(
    bins: np.ndarray, conditions: dict[int, tuple[int, int]], node: int, depth: int
) -> np.ndarray:
    """Return the index of the descendant that each row reaches ``depth`` levels below ``node``.

    Vectorised byte comparisons at every node are faster than traversing the tree row by row.
    """
    if node not in conditions:
        return np.uint8(0)
    column, rank = conditions[node]
    goes_right = (bins[column] > rank).view(np.uint8)
    if depth == 1:
        return goes_right
    left_indices = _descendant_indices(bins, conditions, 2 * node, depth - 1)
    right_offset = np.min_scalar_type(2**depth - 1).type(2 ** (depth - 1))
    indices = (
        _descendant_indices(bins, conditions, 2 * node + 1, depth - 1) + right_offset
    )
    indices -= left_indices
    indices &= -goes_right.astype(right_offset.dtype, copy=False)
    indices += left_indices
    return indices


def current_margins(
    shard: Shard, margins: np.ndarray, request: PassRequest
) -> np.ndarray:
    """Return each row's log-odds after applying all finished trees."""
    margins = margins.copy()
    for tree, leaf_values in zip(request.trees, request.leaf_values, strict=False):
        margins += leaf_values.take(
            _node_indices(shard, request.cuts, tree, request.settings.depth)
        )
    return margins


def _sampled_cut_mask(request: PassRequest, tree_idx: int) -> np.ndarray:
    """Return a mask of the candidate splits whose column is in the tree's column sample."""
    params = request.settings
    is_column_start = np.diff(request.cuts.columns, prepend=-1) > 0
    ranks = np.random.default_rng([params.seed, tree_idx]).permutation(
        np.count_nonzero(is_column_start)
    )
    return ranks[is_column_start.cumsum() - 1] < max(
        1, round(params.column_share * len(ranks))
    )


def gradient_sums(
    shard: Shard, margins: np.ndarray, request: PassRequest
) -> list[np.ndarray]:
    """Sum the residuals, Hessians and row counts for each unfinished tree.

    Returns two arrays per tree: totals by node, then a histogram by splittable node and sampled
    split. In each column, a row is counted under the last split that sends it right.
    """
    params = request.settings
    p = (1 + np.tanh(current_margins(shard, margins, request) / 2)) / 2
    expected, variance = (
        np.rint(x / _QUANTISATION_STEP) * _QUANTISATION_STEP for x in (p, p * (1 - p))
    )
    # Pack the residual and Hessian into one complex number so a single addition sums both.
    unit_gradients = np.stack([-expected, variance], axis=1).view(complex).ravel()
    is_group_end = np.append(shard.families[1:] != shard.families[:-1], True)
    stats, sums = None, []
    growing_trees = request.trees[len(request.leaf_values) :]
    for (tree_idx, level, open_nodes), tree in zip(
        request.growing, growing_trees, strict=True
    ):
        if stats is None or params.row_share < 1:
            class_counts = shard.drawn_rows(params.seed, params.row_share, tree_idx)
            row_counts = np.add(*class_counts, dtype=float)
            gradients = unit_gradients * row_counts
            gradients.real += class_counts[0]
            stats = gradients, row_counts
            prefix_sums = [stat.cumsum() for stat in stats]

        # A run is a sequence of consecutive rows in the same row group and node.
        nodes = _node_indices(shard, request.cuts, tree, level)
        is_run_end = is_group_end.copy()
        is_run_end[:-1] |= nodes[1:] != nodes[:-1]
        run_ends = np.flatnonzero(is_run_end)
        run_stats = [
            np.diff(prefix_sum.take(run_ends), prepend=0) for prefix_sum in prefix_sums
        ]
        run_nodes = nodes.take(run_ends).astype(np.intp)
        run_groups = shard.families.take(run_ends).astype(np.intp)
        sums.append(
            _unpack_gradients(
                *(_sum_by_index(run_nodes, stat, 2**level) for stat in run_stats)
            )
        )

        split_mask = _sampled_cut_mask(request, tree_idx)
        histograms = [
            np.zeros((len(split_mask), 2**level), stat.dtype) for stat in stats
        ]
        for bundles in _group_feature_bundles(
            shard.own, split_mask, len(nodes) >> level
        ):
            _fill(histograms, bundles, _joint_cells(bundles), nodes, stats)
        for bundles in _group_feature_bundles(
            shard.shared, split_mask, len(run_ends) >> level
        ):
            _fill(
                histograms,
                bundles,
                _joint_cells(bundles).take(run_groups),
                run_nodes,
                run_stats,
            )
        sums.append(
            _unpack_gradients(*(hist[split_mask].T[open_nodes] for hist in histograms))
        )
    return sums


def _unpack_gradients(gradients: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.array([gradients.real, gradients.imag, rows])


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, indices, values)
    return sums


def _group_feature_bundles(
    bundles: list[FeatureBundle], split_mask: np.ndarray, max_bins: int
) -> Iterator[list[FeatureBundle]]:
    """Yield the bundles that have a sampled split, in groups of at most ``max_bins`` joint bins.

    Rows are aggregated once per group, and each bundle's histogram is a marginal of that joint
    histogram. A bundle that exceeds the limit by itself forms its own group.
    """
    group, n_bins = [], 1
    for bundle in bundles:
        if split_mask[bundle.cuts].any():
            if group and n_bins * bundle.size > max_bins:
                yield group
                group, n_bins = [], 1
            group.append(bundle)
            n_bins *= bundle.size
    if group:
        yield group


def _joint_cells(bundle: list[FeatureBundle]) -> np.ndarray:
    dtype = np.min_scalar_type(math.prod(member.size for member in bundle))
    joint_bins = bundle[0].cells
    for member in bundle[1:]:
        joint_bins = joint_bins.astype(dtype, copy=False) * member.size + member.cells
    return joint_bins


def _fill(
    tables: list[np.ndarray],
    bundle: list[FeatureBundle],
    cells: np.ndarray,
    nodes: np.ndarray,
    amounts: Sequence,
) -> None:
    n_nodes = tables[0].shape[1]
    n_bins = math.prod(member.size for member in bundle)
    flat_indices = nodes * np.intp(n_bins)
    flat_indices += cells
    for hist, values in zip(tables, amounts, strict=True):
        joint_hist = _sum_by_index(flat_indices, values, n_nodes * n_bins).reshape(
            n_nodes, -1
        )
        for member in bundle[:-1]:
            joint_hist = joint_hist.reshape(n_nodes, member.size, -1)
            hist[member.cuts] = joint_hist[:, 1:].sum(axis=2).T
            joint_hist = joint_hist.sum(axis=1)
        hist[bundle[-1].cuts] = joint_hist[:, 1:].T


def add_sums(one: list[np.ndarray], other: list[np.ndarray]) -> list[np.ndarray]:
    return list(map(np.add, one, other))


def find_best_splits(
    sums: list[np.ndarray], request: PassRequest
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the best split and child sums per node at each unfinished tree's current level."""
    splits, params = request.cuts, request.settings

    def leaf_gain(node_sums: np.ndarray) -> np.ndarray:
        return node_sums[0] * newton_step(node_sums, params)

    results = []
    for (tree_idx, _, open_nodes), totals, hist in zip(
        request.growing, sums[::2], sums[1::2], strict=True
    ):
        best_splits = np.full(totals.shape[1], NO_CUT)
        right_sums = np.zeros_like(totals)
        if len(open_nodes) and len(splits.columns):
            sampled_ids = np.flatnonzero(_sampled_cut_mask(request, tree_idx))
            column_ends = (
                splits.columns[sampled_ids].searchsorted(
                    splits.columns[sampled_ids], "right"
                )
                - 1
            )
            prefix_sums = hist.cumsum(axis=2)
            right = prefix_sums.take(column_ends, axis=2) - prefix_sums + hist
            parent = totals[:, open_nodes, None]
            left = parent - right
            gains = leaf_gain(left) + leaf_gain(right) - leaf_gain(parent)
            gains *= np.minimum(left[2], right[2]) >= params.min_leaf_rows
            nodes_to_split = np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
            best_idx = gains[nodes_to_split].argmax(axis=1)
            best_splits[open_nodes[nodes_to_split]] = sampled_ids[best_idx]
            right_sums[:, open_nodes[nodes_to_split]] = right[
                :, nodes_to_split, best_idx
            ]
        results.append(
            (
                best_splits,
                np.stack([totals - right_sums, right_sums], axis=2).reshape(3, -1),
            )
        )
    return results


def newton_step(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    """Compute the L2-regularised Newton update to the log-odds from residual and Hessian sums."""
    return sums[0] / (sums[1] + max(params.l2_penalty, _MIN_HESSIAN))
