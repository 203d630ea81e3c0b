"""Column profiling: completeness, value counts, histograms and crosstabs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from cartilha.functions.numbers import total
from cartilha.functions.records import records
from cartilha.operators.ordering import add_running_totals
from cartilha.operators.reshape import melt
from cartilha.session import checkpoint, create_local_df


def profile_columns(
    df: DataFrame, columns: Sequence[str], frequency: Column | None = None
) -> DataFrame:
    """Return each column's data type, null count and percentage, and exact distinct count.

    Duplicate rows are aggregated first, so it is cheaper to profile correlated columns together.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name in columns}
    # Use one field per data type: casting to a common type would merge some distinct values.
    field_by_dtype = {
        dtype: f"_slot_{index}"
        for index, dtype in enumerate(sorted(set(dtypes.values())))
    }
    value_structs = records(
        {
            "column_name": name,
            "_missing": isnull(name),
            **{
                field: col(name) if dtype == dtypes[name] else lit(None).cast(dtype)
                for dtype, field in field_by_dtype.items()
            },
        }
        for name in columns
    )
    counts_df = (
        df.groupBy(*columns)
        .agg((count("*") if frequency is None else F.sum(frequency)).alias("_rows"))
        .select("_rows", inline(value_structs))
        .groupBy("column_name", "_missing", *field_by_dtype.values())
        .agg(F.sum("_rows").alias("_rows"))
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("_all"),
            total("_rows", where=col("_missing")).alias("null_rows"),
            count_if(~col("_missing")).alias("distinct_values"),
        )
    )
    dtypes_df = create_local_df(
        df.sparkSession, dtypes.items(), "column_name string, data_type string"
    )
    return dtypes_df.join(counts_df, "column_name", "left").select(
        "column_name",
        "data_type",
        zeroifnull("null_rows").alias("null_rows"),
        (100 * col("null_rows") / col("_all")).alias("null_pct"),
        zeroifnull("distinct_values").alias("distinct_values"),
    )


def summarise_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], frequency: Column
) -> DataFrame:
    """Return the non-null count, distinct count, min, median and max per group and ``feature``.

    Each row of ``df`` represents ``frequency`` rows. Only the distinct values are shuffled.
    """
    keys, value = [*by, "feature"], col("value")
    counts_df = (
        melt(df.withColumn("_frequency", frequency), columns, keep=[*by, "_frequency"])
        .groupBy(*keys, "value")
        .agg(total("_frequency", where=value.isNotNull()).alias("_rows"))
    )
    cumulative_count = col("_through")
    total_count = col("_through_total")
    lower_median = F.min(when(2 * cumulative_count >= total_count, value))
    upper_median = F.min(when(2 * cumulative_count > total_count, value))
    return (
        add_running_totals(counts_df, ["value"], {"_through": col("_rows")}, keys)
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("value_rows"),
            count(value).alias("distinct_values"),
            F.min(value).alias("minimum"),
            ((lower_median + upper_median) / 2).alias("median"),
            F.max(value).alias("maximum"),
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], frequency: Column | None = None
) -> DataFrame:
    """Return each column's non-null values as strings, with row count, share and frequency rank."""
    value_structs = records(
        {"column_name": name, "member": col(name).cast("string")} for name in columns
    )
    counts_df = (
        df.groupBy(*columns)
        .agg((count("*") if frequency is None else F.sum(frequency)).alias("_rows"))
        .select("_rows", inline(value_structs))
        .filter(isnotnull("member"))
        .groupBy("column_name", "member")
        .agg(F.sum("_rows").alias("row_count"))
    )
    measures = {"position": lit(1), "_rows": col("row_count")}
    return add_running_totals(
        counts_df, [desc("row_count"), "member"], measures, ["column_name"]
    ).select(
        *counts_df.columns,
        (col("row_count") / col("_rows_total")).alias("share"),
        col("position").cast("int"),
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins are closed on the left, and the last on both sides. A constant column gets a range of 1.
    """
    non_null_df = df.filter(isnotnull(column))
    low, high = non_null_df.agg(F.min(column), F.max(column)).first()
    bins_df = df.sparkSession.range(0, 0 if low is None else bins, 1, 1)
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    bin_index = least(floor(bins * (col(column) - low) / (high - low)), lit(bins - 1))
    counts_df = non_null_df.groupBy(bin_index.alias("id")).count()
    return bins_df.join(counts_df, "id", "left").select(
        col("id").cast("int").alias("bin"),
        (low + col("id") * (high - low) / bins).alias("lower_edge"),
        (low + (col("id") + 1) * (high - low) / bins).alias("upper_edge"),
        zeroifnull("count").alias("row_count"),
    )


def mean_by_bin(df: DataFrame, bin_expr: Column, value_col: str) -> DataFrame:
    """Return each non-empty bin's row count (``units``) and unweighted ``mean`` of non-nulls."""
    return (
        df.groupBy(bin_expr.alias("band"))
        .agg(count("*").alias("units"), avg(value_col).alias("mean"))
        .filter(isnotnull("band"))
    )


def crosstab_shares(df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Return each value pair's ``row_count``, including zeros, and its ``share`` of the row total.

    ``pivot_col`` must have low cardinality. Rows with a null in either column are excluded.
    """
    counts_df = checkpoint(
        df.dropna(subset=[index_col, pivot_col]).groupBy(index_col, pivot_col).count()
    )
    pivot_values = counts_df.select(collect_set(pivot_col)).scalar()
    grid_df = (
        counts_df.select(index_col)
        .distinct()
        .withColumn("_headings", pivot_values)
        .select(index_col, explode("_headings").alias(pivot_col))
    )
    cell_count = zeroifnull("count")
    return grid_df.join(counts_df, [index_col, pivot_col], "left").select(
        index_col,
        pivot_col,
        cell_count.alias("row_count"),
        (cell_count / F.sum("count").over(Window.partitionBy(index_col))).alias(
            "share"
        ),
    )
