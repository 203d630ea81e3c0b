"""Test vectorized tree ensemble scoring against row-by-row tree traversal."""

import numpy as np
import pytest

from cartilha.models import trees


@pytest.mark.parametrize("depth", [0, 1, 2, 5, 8, 9])
def test_level_wise_scoring_matches_row_by_row_traversal(depth, monkeypatch):
    monkeypatch.setattr(trees, "_COMPARISONS_AT_ONCE", 7 * 2**depth)
    rng = np.random.default_rng(depth)
    shape = (4, 2**depth)
    split_features = rng.choice(4, shape, p=[0.1, 0.3, 0.3, 0.3]) - 1
    thresholds = rng.integers(0, 900, shape).astype(float)
    leaf_values = rng.normal(size=shape)
    design_matrix = rng.choice(
        [*thresholds.ravel()[:40], np.nan, np.inf, -np.inf], (60, 3)
    )

    expected = np.full(len(design_matrix), 0.5)
    for i, row in enumerate(design_matrix):
        for tree in range(len(split_features)):
            node = 1
            for _ in range(depth):
                feature = split_features[tree, node]
                node = 2 * node + int(
                    feature >= 0 and row[feature] > thresholds[tree, node]
                )
            expected[i] += leaf_values[tree, node - 2**depth]
    ensemble = trees.Ensemble(
        0.5, split_features, thresholds, leaf_values, np.ones(shape)
    )
    assert np.array_equal(trees.log_odds(design_matrix, ensemble)[:, 0], expected)
