"""Tests for the matrix blocks that bound a task's Python memory during inference."""

import numpy as np
import pyarrow as pa

from cartilha.functions import matrices


def test_blocks_preserve_rows_in_order_within_size_limit(monkeypatch):
    monkeypatch.setattr(matrices, "_BLOCK_BYTES", 160)
    matrix = np.arange(74.0).reshape(37, 2)
    blocks = list(
        matrices._iter_matrix_blocks(
            pa.array(list(batch)) for batch in np.split(matrix, [3, 10, 34])
        )
    )
    assert [len(block) for block in blocks] == [10, 10, 10, 7]
    assert np.array_equal(np.concatenate(blocks), matrix)
