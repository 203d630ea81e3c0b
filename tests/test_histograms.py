"""Tests for the gradient histograms used to select splits in boosted trees."""

import numpy as np

from cartilha.models import histograms
from cartilha.models.learners import BoostedTrees


def test_columns_with_few_bins_are_bundled_and_summed_exactly(monkeypatch):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 4, (5_000, 6))
    class_counts = rng.integers(0, 120, (2, 5_000))
    splits = histograms.CandidateSplits(
        np.arange(6).repeat(3), np.tile(np.arange(3.0), 6)
    )
    shard = histograms.Shard.of(0, splits, features, class_counts)
    settings = BoostedTrees(max_leaves=4, column_share=1).settings
    tree = np.array([[-1, 1, -1, -1]])
    active_nodes = [(0, 1, np.arange(2))]
    request = histograms.PassRequest(
        splits, settings, tree, np.zeros((0, 4)), active_nodes
    )

    original_fill, fill_calls = histograms._fill, []
    monkeypatch.setattr(
        histograms, "_fill", lambda *args: fill_calls.append(original_fill(*args))
    )
    _, sums_by_split = histograms.gradient_sums(shard, np.zeros(5_000), request)
    assert len(fill_calls) <= 3

    row_counts = class_counts.sum(axis=0)
    gradient_stats = np.array(
        [class_counts[0] - row_counts / 2, row_counts / 4, row_counts]
    )
    for node, node_mask in enumerate([features[:, 0] <= 1, features[:, 0] > 1]):
        next_bin_mask = features[node_mask][:, splits.columns] == splits.thresholds + 1
        assert np.array_equal(
            sums_by_split[:, node], gradient_stats[:, node_mask] @ next_bin_mask
        )
