"""Run Python kernels over Arrow batches, chunked by data size rather than row count."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Kernel = Callable[..., Mapping[str, Any]]

# Small enough for a kernel's working arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

# Spark's default limit lets a text batch, and each copy of it in a worker, grow to 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024
_RESULT = "_kernel_result"


def sanitize_text(column: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(column, lit("")))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes in the session of ``df``, unless a limit is set."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def chunk_slices(sizes: np.ndarray, target_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows totalling about ``target_size``. Rows are never split."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(
    sizes: Sequence[int] | np.ndarray, values: np.ndarray | Mapping[str, Any]
) -> pa.Array:
    """Build an Arrow list array from per-row sizes and flat values or flat struct fields."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def annotate(
    df: DataFrame,
    inputs: Sequence[Column],
    row_size: Column,
    make_kernel: Callable[[], Kernel],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    Each task calls ``make_kernel`` once. The kernel receives one Arrow array per input, for rows
    whose ``row_size`` totals about ``CHUNK_BYTES``, and returns the new values by column name.
    Only the inputs leave the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            sizes, *columns = batch.flatten()
            for chunk in chunk_slices(sizes.fill_null(0).to_numpy()):
                values = kernel(*(column[chunk] for column in columns))
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    udf_input = struct(
        *(value.alias(f"_{i}") for i, value in enumerate([row_size, *inputs]))
    )
    # Nondeterministic, or the optimiser would inline the UDF into later filters and run it twice.
    kernel_udf = arrow_udf(apply_kernel, result_type).asNondeterministic()
    output_cols = {name: col(_RESULT)[name] for name in result_type.names}
    result_df = limit_arrow_batch_size(df).withColumn(_RESULT, kernel_udf(udf_input))
    return result_df.withColumns(output_cols).drop(_RESULT)


def annotate_text(
    df: DataFrame, text: Column | str, make_kernel: Callable[[], Kernel], schema: str
) -> DataFrame:
    """Run ``annotate`` on a single text column, treating nulls as empty strings."""
    return annotate(df, [sanitize_text(text)], octet_length(text), make_kernel, schema)
