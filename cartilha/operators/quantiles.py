"""Exact quantiles of columns of any size.

Spark's ``percentile`` and ``median`` collect all distinct values in one task's memory. Here
the values are counted and sorted across the cluster, and only those adjacent to each target
position are kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, percentile_approx, sequence

from cartilha.operators.ordering import add_running_totals
from cartilha.operators.reshape import melt


def compute_quantiles(
    df: DataFrame,
    value_col: str,
    num_bins: int,
    by: Sequence[str] = (),
    frequency: Column | None = None,
) -> DataFrame:
    """Compute the ``quantile`` of non-null values per group and ``step`` from 0 to ``num_bins``.

    Interpolates linearly at the 0-based position ``(n - 1) * step / num_bins``. The position uses
    integer arithmetic so that an edge that falls on a value equals that value exactly.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg((count("*") if frequency is None else F.sum(frequency)).alias("_rows"))
    )
    scaled_position = (col("_through_total") - 1) * col("step")
    first_pos = col("_through") - col("_rows")
    last_pos = col("_through") - 1
    is_adjacent = (scaled_position > (first_pos - 1) * num_bins) & (
        scaled_position < (last_pos + 1) * num_bins
    )
    low = F.min(value_col)
    high = F.max(value_col)
    fraction = F.max(scaled_position % num_bins) / num_bins
    return (
        add_running_totals(counts_df, [value_col], {"_through": col("_rows")}, by)
        .withColumn("step", explode(sequence(lit(0), lit(num_bins))))
        .filter(is_adjacent)
        .groupBy(*by, "step")
        .agg((low + (high - low) * fraction).alias("quantile"))
    )


def compute_quantile_edges(
    df: DataFrame, value_col: str, num_bins: int, frequency: Column | None = None
) -> list[float]:
    """Return the ``num_bins + 1`` edges from min to max, or ``[]`` if there are no values."""
    quantile_rows = compute_quantiles(
        df, value_col, num_bins, frequency=frequency
    ).collect()
    return [edge for _, edge in sorted(quantile_rows)]


def median(
    df: DataFrame, value_col: str, frequency: Column | None = None
) -> float | None:
    """Return the exact median, averaging the two middle values when the count is even."""
    edges = compute_quantile_edges(df, value_col, 2, frequency)
    return edges[1] if edges else None


def medians(
    df: DataFrame, columns: Sequence[str], frequency: Column | None = None
) -> dict[str, float]:
    """Compute each column's median with one sort, in column order. All-null columns are omitted."""
    if not columns:
        return {}
    weighted_df = df.withColumn(
        "_frequency", lit(1) if frequency is None else frequency
    )
    long_df = melt(weighted_df, columns, keep=["_frequency"])
    quantiles_df = compute_quantiles(
        long_df, "value", 2, by=["feature"], frequency=col("_frequency")
    )
    median_by_column = dict(
        quantiles_df.filter(col("step") == 1).select("feature", "quantile").collect()
    )
    return {
        name: median_by_column[name] for name in columns if name in median_by_column
    }


def approx_quantile_edges(
    df: DataFrame, value_col: str, num_bins: int, error: float
) -> list[float]:
    """Approximate ``compute_quantile_edges`` with one scan and no sort.

    Each inner edge is an input value with a relative rank error of at most ``error``.
    """
    probabilities = [step / num_bins for step in range(1, num_bins)]
    # Leave a margin: the sketch may reach its full error bound, and ranks are rounded to integers.
    inner_edges_expr = percentile_approx(
        value_col, probabilities, accuracy=round(10 / error)
    )
    min_value, edges, max_value = df.agg(
        F.min(value_col), inner_edges_expr, F.max(value_col)
    ).first()
    return [] if edges is None else [min_value, *edges, max_value]
