"""Test loading a partition's rows into a shard of NumPy arrays."""

import tracemalloc

import numpy as np

from cartilha.models.shards import load_shard


def test_load_shard_does_not_hold_two_copies_in_memory():
    expected = np.arange(4_000 * 60, dtype=float).reshape(-1, 60)
    rows = ((i, 1, features.tolist()) for i, features in enumerate(expected))
    tracemalloc.start()
    try:
        [(shard_id, design_matrix, class_counts)] = load_shard(3, rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert shard_id == 3
    assert np.array_equal(design_matrix, expected)
    assert class_counts.tolist() == [list(range(4_000)), [1] * 4_000]
    assert peak_bytes < 1.75 * expected.nbytes


def test_empty_partition_yields_no_shard():
    assert list(load_shard(0, iter([]))) == []
