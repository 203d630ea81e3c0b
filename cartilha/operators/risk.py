"""Aggregate individual scores into unit-level risk.

The computation is split into sums, which a streaming query can update incrementally, and a final
step that needs the median weight of the whole table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, try_divide

from cartilha.functions.numbers import total
from cartilha.operators.quantiles import median


def risk_sums(label_col: str, score_col: str, weight_col: str) -> list[Column]:
    """Return aggregates for ``compute_risk_from_sums``. Risk is the negative-class probability."""
    risk = 1 - col(score_col)
    is_weight_null = isnull(weight_col)
    return [
        count("*").alias("rows"),
        count_if(col(label_col).cast("boolean")).alias("positive_rows"),
        count_if(is_weight_null).alias("unweighted_rows"),
        total(weight_col).alias("weight_sum"),
        total(risk * col(weight_col)).alias("weighted_risk"),
        total(risk, where=is_weight_null).alias("unweighted_risk"),
    ]


def compute_risk_from_sums(
    sums_df: DataFrame, key: str, median_weight: float | None
) -> DataFrame:
    """Compute each unit's risk, imputing missing weights with the median.

    ``risk`` is the established metric, which imputes only in the numerator: it is biased upward
    where weights are missing, and can exceed 1. ``corrected_risk`` is the true weighted mean.
    """
    imputed_weight = median_weight or 0.0
    risk_sum = col("weighted_risk") + imputed_weight * col("unweighted_risk")
    total_weight = col("weight_sum") + imputed_weight * col("unweighted_rows")
    return sums_df.select(
        key,
        "rows",
        risk_sum.alias("risk_sum"),
        "weight_sum",
        (col("positive_rows") / col("rows")).alias("observed_rate"),
        try_divide(risk_sum, "weight_sum").alias("risk"),
        try_divide(risk_sum, total_weight).alias("corrected_risk"),
    )


def compute_unit_risk(
    scores_df: DataFrame, key: str, label_col: str, score_col: str, weight_col: str
) -> DataFrame:
    """Return one row per unit with its weighted risk and unweighted observed rate."""
    sums_df = scores_df.groupBy(key).agg(*risk_sums(label_col, score_col, weight_col))
    return compute_risk_from_sums(sums_df, key, median(scores_df, weight_col))
