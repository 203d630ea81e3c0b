"""Reshaping: unpivot wide to long, aggregate rows to class counts, and expand counts to rows."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    xxhash64,
)

from cartilha.functions.numbers import nan_to_null
from cartilha.functions.records import records
from cartilha.session import checkpoint, choose_partition_count

POSITIVES = "positives"
NEGATIVES = "negatives"

_COPIES_PER_CHUNK = 100_000
_MIN_ROWS_PER_PARTITION = 4_000
_MAX_ROWS_PER_PARTITION = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value`` pairs, converting NaN to null."""
    long_df = df.unpivot(list(keep), list(columns), "feature", "value")
    return long_df.withColumn("value", nan_to_null(col("value").cast("double")))


def class_counts(label_col: str) -> list[Column]:
    """Return aggregates that count the ``positives`` and ``negatives`` among labelled rows."""
    is_positive = col(label_col).cast("boolean")
    return [
        count_if(is_positive).alias(POSITIVES),
        count_if(~is_positive).alias(NEGATIVES),
    ]


def aggregate_class_counts(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Group by ``columns`` and compute the ``class_counts`` of each group.

    The result retains everything a model or metric needs. ``df`` may already hold class counts
    at a finer grain, in which case they are rolled up.
    """
    grouped = df.groupBy(*columns)
    if POSITIVES in df.columns:
        return grouped.agg(
            F.sum(POSITIVES).alias(POSITIVES), F.sum(NEGATIVES).alias(NEGATIVES)
        )
    return grouped.agg(*class_counts(label_col))


def total_class_count() -> Column:
    """Return the number of source rows that a row of class counts represents."""
    return col(POSITIVES) + col(NEGATIVES)


def unpivot_class_counts(counts_df: DataFrame) -> DataFrame:
    """Unpivot class counts to one row per non-empty class, with a 0/1 ``label`` and ``rows``."""
    class_structs = records(
        [{"label": 1.0, "rows": col(POSITIVES)}, {"label": 0.0, "rows": col(NEGATIVES)}]
    )
    return (
        counts_df.select("*", inline(class_structs))
        .drop(POSITIVES, NEGATIVES)
        .filter(col("rows") > 0)
    )


def repartition_for_compute(
    df: DataFrame, keys: Sequence[Column | str], num_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys`` across all cores ahead of a compute-heavy stage.

    Adaptive query execution sizes partitions by bytes and would run such a stage in too few tasks.
    Pass ``num_rows``, the number of rows the stage will process, to also bound the rows per task.
    """
    spark = df.sparkSession
    num_partitions = max(
        choose_partition_count(spark, num_rows), spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)


def replicate_rows(df: DataFrame, count_col: str, num_rows: int = 0) -> DataFrame:
    """Replicate each row ``count_col`` times, adding a 0-based ``copy`` index.

    ``num_rows`` is the output row count, if known. Large counts are split into chunks and shuffled
    first, so that no single task generates all copies of a row.
    """
    chunks_df = split_into_chunks(df, count_col)
    return explode_chunks(
        repartition_for_compute(chunks_df, chunks_df.columns, num_rows), count_col
    )


def split_into_chunks(df: DataFrame, count_col: str) -> DataFrame:
    """Emit one row per bounded chunk of a row's copies, to be repartitioned before exploding."""
    last_index = col(count_col) - 1
    chunk_starts = sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK))
    return df.filter(last_index >= 0).withColumn("_first", explode(chunk_starts))


def explode_chunks(chunks_df: DataFrame, count_col: str) -> DataFrame:
    copy_indices = sequence(
        "_first", least(col("_first") + _COPIES_PER_CHUNK, count_col) - 1
    )
    return chunks_df.withColumn("copy", explode(copy_indices)).drop("_first", count_col)


def repartition_deterministically(
    df: DataFrame, num_rows: int, keys: Sequence[Column | str]
) -> DataFrame:
    """Repartition, sort and checkpoint about ``num_rows`` rows based only on their content.

    MLlib seeds its random sampling per partition. This layout makes it reproducible regardless of
    input files, cluster size and task retries. Rows with the same ``keys`` are adjacent. Iterative
    training incurs per-partition overhead on every pass, so the partition count grows with the
    square root of the row count until partitions reach their maximum size.
    """
    target_partitions = max(
        1,
        math.sqrt(num_rows / _MIN_ROWS_PER_PARTITION),
        num_rows / _MAX_ROWS_PER_PARTITION,
    )
    key_hash = xxhash64(*keys)
    repartitioned_df = df.repartition(
        2 ** round(math.log2(target_partitions)), key_hash
    )
    return checkpoint(
        repartitioned_df.sortWithinPartitions(key_hash, xxhash64(*df.columns))
    )
