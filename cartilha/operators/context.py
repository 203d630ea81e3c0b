"""Point-in-time joins that add context data without row fan-out.

The joins expect ``units_df`` to have one row per key and period, so neither side can be skewed.
Use ``joins.enrich_by_key`` to join the result to a fact table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide

from cartilha.functions.codes import decode
from cartilha.functions.numbers import total
from cartilha.functions.periods import prior_edition


def join_same_period(
    units_df: DataFrame, context_df: DataFrame, key: str, period: str
) -> DataFrame:
    """Deduplicate the context by period and key, then left join it on those columns."""
    return units_df.join(
        context_df.dropDuplicates([period, key]), [period, key], "left"
    )


def join_lagged(
    units_df: DataFrame, context_df: DataFrame, key: str, period: str, lag: int = 1
) -> DataFrame:
    """Join the context from exactly ``lag`` periods earlier, with no fallback if it is missing."""
    return join_same_period(
        units_df, context_df.withColumn(period, col(period) + lag), key, period
    )


def join_static(
    units_df: DataFrame, context_df: DataFrame, key: str, period: str, at: int
) -> DataFrame:
    """Join the context snapshot from period ``at`` to units of every period."""
    snapshot_df = context_df.filter(col(period) == at).drop(period)
    return units_df.join(snapshot_df.dropDuplicates([key]), key, "left")


def join_prior_edition(
    units_df: DataFrame,
    context_df: DataFrame,
    key: str,
    period: str,
    editions: Iterable[int],
) -> DataFrame:
    """Add the latest ``edition`` strictly before each unit's period and join its context.

    All keys in a period use the same edition. Keys missing from it get nulls, because older
    values would not be comparable with those of the other keys.
    """
    editions = list(editions)
    editions_df = context_df.filter(col(period).isin(editions)).withColumnRenamed(
        period, "edition"
    )
    with_edition_df = units_df.withColumn(
        "edition", prior_edition(col(period), editions)
    )
    return join_same_period(with_edition_df, editions_df, key, "edition")


def latest_snapshot(df: DataFrame, period: str) -> DataFrame:
    """Return the rows from the latest period in the whole table, not the latest per key."""
    return df.filter(col(period) == df.select(F.max(period)).scalar())


def pick_by_priority(
    df: DataFrame, key: str, column: str, priority: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row whose ``column`` value comes first in ``priority``.

    Rows with unlisted values are dropped. The selected row is kept even if its other values are null.
    """
    rank = decode(col(column), {value: i for i, value in enumerate(priority)})
    value_columns = [name for name in df.columns if name != key]
    return (
        df.filter(col(column).isin(list(priority)))
        .groupBy(key)
        .agg(F.min(struct(rank.alias("_rank"), *value_columns)).alias("_best"))
        .select(key, *(col("_best")[name].alias(name) for name in value_columns))
    )


def coverage(
    df: DataFrame, context_df: DataFrame, key: str, column: str, min_coverage: float
) -> DataFrame:
    """Return a one-row report on the fraction of rows that would get a non-null ``column``.

    The check passes if that fraction exceeds ``min_coverage``, which guards against a join that
    silently matches very few rows. ``context_df`` must have one row per key.
    """
    key_counts_df = df.groupBy(key).agg(count("*").alias("_rows"))
    totals_df = key_counts_df.join(context_df, key, "left").agg(
        total("_rows").alias("all_rows"),
        total("_rows", where=col(column).isNotNull()).alias("covered_rows"),
    )
    coverage_ratio = try_divide("covered_rows", "all_rows")
    return totals_df.withColumns(
        {
            "coverage": coverage_ratio,
            "passed": coalesce(coverage_ratio > min_coverage, lit(False)),
        }
    )
