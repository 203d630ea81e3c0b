"""Approximate ranking metrics from a score histogram, with error bounds checked at runtime."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    try_divide,
    when,
    zeroifnull,
)

from cartilha.functions.records import alias_columns
from cartilha.operators.metrics import (
    ClassWeights,
    ranking_metric_exprs,
    compute_ranking_metrics,
    ranking_agg_exprs,
    aggregate_by_weighting,
)
from cartilha.session import checkpoint


def binned_ranking_metrics(
    df: DataFrame,
    score: str,
    weightings: Mapping[str, ClassWeights],
    roc_tolerance: float = 0.001,
    pr_tolerance: float = 0.002,
    num_bins: int = 32_768,
) -> DataFrame:
    """Approximate ``metrics.compute_ranking_metrics`` for probabilities within absolute tolerances.

    Scores in the same bin are treated as tied, which normally needs one scan and no sort. An error
    bound is computed for each bin. If the combined error could exceed a tolerance, a second scan
    uses exact scores for the bins that exceed their share of the error budget.
    """
    binned_df = df.withColumn("_bin", floor(col(score) * num_bins))
    histogram_df = aggregate_by_weighting(
        binned_df,
        weightings,
        ["_bin"],
        lambda name: {
            "positive": F.sum(weightings[name].positive),
            "negative": F.sum(weightings[name].negative),
            "_least": F.min(score),
            "_mixed": F.min(score) < F.max(score),
        },
    )
    # The histogram operations below, including windows and broadcast, are bounded by the bin count.
    window = Window.partitionBy("weighting")
    bin_weights = ClassWeights(col("positive"), col("negative"))
    cumulative = ClassWeights(
        *(F.sum(weight).over(window.orderBy(desc("_bin"))) for weight in bin_weights)
    )
    totals = ClassWeights(*(F.sum(weight).over(window) for weight in bin_weights))
    roc_bound, pr_bound = _bin_error_bounds(bin_weights, cumulative, totals)
    error_ratio = when(
        col("_mixed"), greatest(roc_bound / roc_tolerance, pr_bound / pr_tolerance)
    )
    histogram_df = checkpoint(
        histogram_df.withColumns(
            {
                "_tp": cumulative.positive,
                "_fp": cumulative.negative,
                "_spent": zeroifnull(error_ratio),
            }
        )
    )

    total_error_ratios = [
        row[1] for row in histogram_df.groupBy("weighting").sum("_spent").collect()
    ]
    if total_error_ratios and max(total_error_ratios) <= 1:
        agg_exprs = ranking_agg_exprs(bin_weights, ClassWeights(col("_tp"), col("_fp")))
        return (
            histogram_df.groupBy("weighting")
            .agg(*alias_columns(agg_exprs))
            .select(
                "weighting",
                "positive_weight",
                "negative_weight",
                *alias_columns(ranking_metric_exprs()),
            )
        )

    low_error_bins_df = (
        histogram_df.groupBy("_bin", "_least")
        .agg(F.max("_spent").alias("_spent"))
        .filter(col("_spent") <= 1 / (num_bins + 1))
    )
    quantised_df = binned_df.join(
        broadcast(low_error_bins_df), "_bin", "left"
    ).withColumn(score, coalesce("_least", score))
    return compute_ranking_metrics(quantised_df, score, weightings)


def _bin_error_bounds(
    bin_weights: ClassWeights, cumulative: ClassWeights, totals: ClassWeights
) -> tuple[Column, Column]:
    """Return the maximum ROC AUC and average precision error from ignoring order within a bin."""
    predicted_positive = cumulative.positive + cumulative.negative
    best_precision = try_divide(
        cumulative.positive, predicted_positive - bin_weights.negative
    )
    worst_precision = try_divide(
        cumulative.positive - bin_weights.positive,
        predicted_positive - bin_weights.positive,
    )
    return (
        try_divide(
            bin_weights.positive * bin_weights.negative,
            2 * totals.positive * totals.negative,
        ),
        try_divide(
            bin_weights.positive * (best_precision - zeroifnull(worst_precision)),
            totals.positive,
        ),
    )
