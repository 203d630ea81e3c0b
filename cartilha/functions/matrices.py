"""Batched NumPy kernels for dense matrix operations that have no Spark built-in."""

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Kernels build tables on each call and hold several copies of their input, so Spark's batches
# are concatenated or split to this size.
_BLOCK_BYTES = 4 * 1024 * 1024


def register_pickle_by_value(kernel: Callable) -> None:
    """Register this module and the kernel's module to be pickled by value with tasks.

    Executors then need NumPy and Arrow, but do not need this package installed.
    """
    for module_name in (__name__, kernel.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module_name])


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _iter_matrix_blocks(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(as_matrix(batch))
        if sum(matrix.nbytes for matrix in buffer) >= _BLOCK_BYTES:
            rows = buffer[0] if len(buffer) == 1 else np.concatenate(buffer)
            block_rows = max(1, _BLOCK_BYTES // rows[0].nbytes)
            *full_blocks, remainder = np.split(
                rows, range(block_rows, len(rows), block_rows)
            )
            buffer = [remainder.copy()]
            yield from full_blocks
    if buffer:
        yield np.concatenate(buffer)


def map_matrix(
    vectors: Column | str, kernel: Callable[[np.ndarray, Any], np.ndarray], model: Any
) -> Column:
    """Apply ``kernel(matrix, model)``, which must return one row of doubles per input row.

    The model is sent to every executor, so its size must not grow with the data.
    """
    register_pickle_by_value(kernel)

    @arrow_udf("array<double>")
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_matrix_blocks(batches):
            result = kernel(block, model)
            offsets = np.arange(len(block) + 1, dtype=np.int32) * result.shape[1]
            yield pa.ListArray.from_arrays(offsets, result.ravel())

    return apply_kernel(vectors)
