"""Distributed running totals and row numbers over a global sort order.

A plain window sorts each group in one task. Here the rows are range-partitioned, each partition
is summed independently, and the subtotals of the preceding partitions are added as an offset.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from cartilha.functions.records import alias_columns, records
from cartilha.session import checkpoint, create_local_df

SortOrder = Sequence[Column | str]

_RANGE_ID_COL = "_range"
_GLOBAL_GROUP_COL = "_whole"


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each measure's inclusive running total, and its group total as ``<name>_total``.

    ``order_by`` must be unique within a group. Aggregate tied rows first, which also stops a very
    frequent value from skewing one partition. Spark sizes the partitions by compressed bytes, so
    set ``num_partitions`` for wide rows that compress well.
    """
    range_keys = [*by, *order_by]
    repartitioned_df = (
        df.repartitionByRange(num_partitions, *range_keys)
        if num_partitions
        else df.repartitionByRange(*range_keys)
    )
    ranged_df = repartitioned_df.withColumn(_RANGE_ID_COL, spark_partition_id())
    if not by:
        ranged_df = ranged_df.withColumn(_GLOBAL_GROUP_COL, lit(True))
        by = [_GLOBAL_GROUP_COL]
    # Range boundaries are sampled, so checkpoint to give both plan branches the same partitions.
    ranged_df = checkpoint(ranged_df)

    window_keys = [*by, _RANGE_ID_COL]
    join_condition = [
        col(name).eqNullSafe(col(f"_piece_{name}")) for name in window_keys
    ]
    window = Window.partitionBy(*window_keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Partition directly by range id. Hash partitioning would put several ranges in one task.
    local_totals_df = ranged_df.repartitionById(
        max(1, ranged_df.rdd.getNumPartitions()), _RANGE_ID_COL
    ).select(
        "*",
        *(
            F.sum(measure).over(running_window).alias(f"_local_{name}")
            for name, measure in measures.items()
        ),
        *(
            F.sum(measure).over(full_window).alias(f"_own_{name}")
            for name, measure in measures.items()
        ),
    )
    running_totals = {
        name: zeroifnull(f"_carry_{name}") + col(f"_local_{name}") for name in measures
    }
    group_totals = {
        f"{name}_total": coalesce(f"_all_{name}", f"_own_{name}") for name in measures
    }
    joined_df = local_totals_df.join(
        broadcast(_compute_partition_offsets(ranged_df, measures, by)),
        join_condition,
        "left",
    )
    return joined_df.select(*df.columns, *alias_columns(running_totals | group_totals))


def _compute_partition_offsets(
    ranged_df: DataFrame, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two
    rows per partition.
    """
    subtotals_df = ranged_df.groupBy(*by, _RANGE_ID_COL).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_RANGE_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals_df.select(
        *(col(name).alias(f"_piece_{name}") for name in (*by, _RANGE_ID_COL)),
        *(
            F.sum(name).over(preceding_window).alias(f"_carry_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in measures),
        count("*").over(group_window).alias("_pieces"),
    ).filter(col("_pieces") > 1)


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, name: str = "position"
) -> DataFrame:
    """Add global 1-based row numbers to a table of any size with a single shuffle."""
    ranged_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _RANGE_ID_COL: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        ranged_df.groupBy(_RANGE_ID_COL).agg(count("*"), F.max("_serial")).collect()
    )
    end_positions = accumulate(row_count for _, row_count, _ in partition_stats)
    offsets = [
        (range_id, end - max_id)
        for (range_id, _, max_id), end in zip(
            partition_stats, end_positions, strict=True
        )
    ]
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"{_RANGE_ID_COL} int, _shift bigint"
    )
    joined_df = ranged_df.join(broadcast(offsets_df), _RANGE_ID_COL)
    return joined_df.select(*df.columns, (col("_serial") + col("_shift")).alias(name))


def get_top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int, name: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Only these reach the single-partition window."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(name, row_number().over(Window.orderBy(*order_by)))


class GroupSpec(NamedTuple):
    """A grouped table's ``size`` column and a function to fetch selected groups' ``members``."""

    size: Column
    members: Callable[[DataFrame], DataFrame]


def get_extreme_percentile_rows(
    df: DataFrame, value_col: str, id_col: str, group_spec: GroupSpec | None = None
) -> DataFrame:
    """Return the rows at the 1st and 99th percentiles, with ``percentile`` and ``position``.

    These are at the 0-based positions ``n // 100`` and ``n - ceil(n / 100)`` when ordered by
    ``value_col`` and ``id_col``, counting duplicate rows separately. Only the distinct values are
    sorted, followed by the rows tied at the two selected values. With ``group_spec``, ``df`` holds
    groups of rows that share a value, and members are fetched only for groups at those two values.
    """
    row_count = count("*") if group_spec is None else F.sum(group_spec.size)
    value_counts_df = df.groupBy(value_col).agg(row_count.alias("_rows"))
    total_count = col("_through_total")
    target_positions = records(
        [
            {"percentile": 1, "position": floor(total_count / 100)},
            {"percentile": 99, "position": total_count - ceil(total_count / 100)},
        ]
    )
    start_position = col("_through") - col("_rows")
    percentiles_df = (
        add_running_totals(value_counts_df, [value_col], {"_through": col("_rows")})
        .select("*", inline(target_positions))
        .filter(col("position").between(start_position, col("_through") - 1))
        .select(
            value_col,
            "percentile",
            "position",
            (col("position") - start_position).alias("_offset"),
        )
    )
    if group_spec is not None:
        percentiles_df = checkpoint(percentiles_df)
        df = group_spec.members(
            df.join(broadcast(percentiles_df), value_col, "left_semi")
        )
    tied_df = df.join(broadcast(percentiles_df), value_col)
    duplicate_counts_df = tied_df.groupBy(*tied_df.columns).agg(
        count("*").alias("_rows")
    )
    return (
        add_running_totals(
            duplicate_counts_df, [id_col], {"_through": col("_rows")}, by=["percentile"]
        )
        .filter(col("_offset").between(start_position, col("_through") - 1))
        .select("percentile", "position", *df.columns)
    )
