"""Exact classification metrics, for any number of groups and weightings in one pass.

MLlib's evaluators bin the scores, interpolate the precision-recall curve and do not support
grouping. These functions work on the distinct scores instead, so ties are handled exactly.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    lit,
    try_divide,
    zeroifnull,
)

from cartilha.functions.numbers import clip, to_flag, total
from cartilha.functions.records import alias_columns, records
from cartilha.operators.ordering import add_running_totals
from cartilha.operators.reshape import NEGATIVES, POSITIVES

CUTOFF = 0.5
RANKING_METRICS = ("roc_auc", "pr_auc")
CUTOFF_METRICS = ("accuracy", "balanced_accuracy", "f1", "precision", "recall", "brier")
METRICS = RANKING_METRICS + CUTOFF_METRICS


class ClassWeights(NamedTuple):
    """The weight a row contributes to the positive and negative classes."""

    positive: Column
    negative: Column


def row_class_weights(
    label_col: str, weight: Column | str | None = None
) -> ClassWeights:
    """Return a labelled row's class weights. ``weight`` defaults to 1, and nulls count as 0."""
    row_weight = lit(1.0) if weight is None else coalesce(weight, lit(0.0))
    is_positive = col(label_col).cast("boolean")
    return ClassWeights(
        row_weight * to_flag(is_positive), row_weight * to_flag(~is_positive)
    )


def tally_class_weights() -> ClassWeights:
    """Return the class weights for a row of aggregated class counts."""
    return ClassWeights(col(POSITIVES).cast("double"), col(NEGATIVES).cast("double"))


def build_weightings(
    label_col: str, weight_col: str, frequency: Column | None = None
) -> dict[str, ClassWeights]:
    """Build the ``plain`` and ``weighted`` class weights.

    If a row aggregates ``frequency`` rows, ``weight_col`` must hold the sum of their weights.
    """
    return {
        "plain": row_class_weights(label_col, frequency),
        "weighted": row_class_weights(label_col, weight_col),
    }


def class_weight_sums(weightings: Mapping[str, ClassWeights]) -> list[Column]:
    """Return aggregates that sum each weighting's class weights, read by ``class_weights_at``."""
    return [
        F.sum(weight).alias(f"{name}_{class_name}")
        for name, weights in weightings.items()
        for class_name, weight in weights._asdict().items()
    ]


def class_weights_at(weighting: str) -> ClassWeights:
    """Return a score table's class weights at exactly the row's score."""
    return ClassWeights(col(f"{weighting}_positive"), col(f"{weighting}_negative"))


def cumulative_class_weights(weighting: str) -> ClassWeights:
    """Return a score table's cumulative class weights at or above the row's score."""
    return ClassWeights(
        col(f"{weighting}_positive_from"), col(f"{weighting}_negative_from")
    )


def total_class_weights(weighting: str) -> ClassWeights:
    """Return a score table's total class weights for the row's group."""
    return ClassWeights(
        *(
            col(f"{weighting}_{class_name}_from_total")
            for class_name in ClassWeights._fields
        )
    )


def build_score_table(
    df: DataFrame,
    score_col: str,
    weightings: Mapping[str, ClassWeights],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and score, with its descending ``rank`` and cumulative weights."""
    scores_df = df.groupBy(*by, score_col).agg(*class_weight_sums(weightings))
    measures = {
        f"{name}_{class_name}_from": weight
        for name in weightings
        for class_name, weight in class_weights_at(name)._asdict().items()
    }
    return add_running_totals(
        scores_df, [desc(score_col)], {"rank": lit(1), **measures}, by
    )


def metric_panel(
    df: DataFrame,
    score_col: str,
    weightings: Mapping[str, ClassWeights],
    by: Sequence[str] = (),
    threshold: float = CUTOFF,
) -> DataFrame:
    """Compute all ``METRICS`` per group and ``weighting``."""

    def build_agg_exprs(name: str) -> dict[str, Column]:
        weights = class_weights_at(name)
        return ranking_agg_exprs(
            weights, cumulative_class_weights(name)
        ) | _confusion_matrix_exprs(col(score_col), weights, threshold)

    agg_df = aggregate_by_weighting(
        build_score_table(df, score_col, weightings, by),
        weightings,
        by,
        build_agg_exprs,
    )
    return agg_df.select(
        *by,
        "weighting",
        *alias_columns(ranking_metric_exprs() | _threshold_metric_exprs()),
    )


def compute_ranking_metrics(
    df: DataFrame,
    score_col: str,
    weightings: Mapping[str, ClassWeights],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute total class weights, ``roc_auc`` and ``pr_auc`` per group and ``weighting``."""
    agg_df = aggregate_by_weighting(
        build_score_table(df, score_col, weightings, by),
        weightings,
        by,
        lambda name: ranking_agg_exprs(
            class_weights_at(name), cumulative_class_weights(name)
        ),
    )
    return agg_df.select(
        *by,
        "weighting",
        "positive_weight",
        "negative_weight",
        *alias_columns(ranking_metric_exprs()),
    )


def compute_threshold_metrics(
    df: DataFrame,
    score_col: str,
    weightings: Mapping[str, ClassWeights],
    by: Sequence[str] = (),
    threshold: float = CUTOFF,
) -> DataFrame:
    """Compute the confusion matrix and ``CUTOFF_METRICS`` per group and ``weighting`` (no sort)."""
    agg_df = aggregate_by_weighting(
        df,
        weightings,
        by,
        lambda name: _confusion_matrix_exprs(
            col(score_col), weightings[name], threshold
        ),
    )
    return agg_df.select(
        *by,
        "weighting",
        "tp",
        "fp",
        "fn",
        "tn",
        *alias_columns(_threshold_metric_exprs()),
    )


def aggregate_by_weighting(
    df: DataFrame,
    weightings: Iterable[str],
    by: Sequence[str],
    build_agg_exprs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate all weightings in one pass, then explode to one row per group and weighting."""
    weighting_structs = records(
        {"weighting": name, **build_agg_exprs(name)} for name in weightings
    )
    return (
        df.groupBy(*by)
        .agg(weighting_structs.alias("_sums"))
        .select(*by, inline("_sums"))
    )


def ranking_agg_exprs(
    weights: ClassWeights, cumulative: ClassWeights
) -> dict[str, Column]:
    """Return the aggregates over distinct scores that ``ranking_metric_exprs`` requires."""
    precision = try_divide(
        cumulative.positive, cumulative.positive + cumulative.negative
    )
    return {
        "positive_weight": total(weights.positive),
        "negative_weight": total(weights.negative),
        "_ordered_pairs": total(
            weights.negative * (cumulative.positive - weights.positive / 2)
        ),
        "_precision_mass": total(weights.positive * precision),
    }


def ranking_metric_exprs() -> dict[str, Column]:
    """Return expressions for ``roc_auc`` and ``pr_auc`` (average precision).

    ``roc_auc`` gives tied pairs half credit and is null unless both classes are present.
    """
    pair_weight = col("positive_weight") * col("negative_weight")
    return {
        "roc_auc": clip(try_divide("_ordered_pairs", pair_weight), 0.0, 1.0),
        "pr_auc": clip(
            zeroifnull(try_divide("_precision_mass", "positive_weight")), 0.0, 1.0
        ),
    }


def _confusion_matrix_exprs(
    score: Column, weights: ClassWeights, threshold: float
) -> dict[str, Column]:
    predicted_positive = score >= threshold
    return {
        "tp": total(weights.positive, where=predicted_positive),
        "fp": total(weights.negative, where=predicted_positive),
        "fn": total(weights.positive, where=~predicted_positive),
        "tn": total(weights.negative, where=~predicted_positive),
        "_squared_error": total(
            weights.positive * (1 - score) * (1 - score)
            + weights.negative * score * score
        ),
    }


def _threshold_metric_exprs() -> dict[str, Column]:
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    total_weight = tp + fp + fn + tn
    recall = try_divide(tp, tp + fn)
    specificity = try_divide(tn, tn + fp)
    return {
        "accuracy": try_divide(tp + tn, total_weight),
        "balanced_accuracy": coalesce((recall + specificity) / 2, recall, specificity),
        "f1": zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn)),
        "precision": zeroifnull(try_divide(tp, tp + fp)),
        "recall": zeroifnull(recall),
        "brier": try_divide("_squared_error", total_weight),
    }
