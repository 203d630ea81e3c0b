"""Data for evaluation charts: ROC and PR curves, confusion matrix, thresholds and calibration.

The optional ``frequency`` weight is the number of identical observations each row represents.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    try_divide,
    zeroifnull,
)

from cartilha.functions.numbers import bin_index, count_where, to_flag
from cartilha.functions.records import records
from cartilha.operators.metrics import (
    CUTOFF,
    class_weights_at,
    cumulative_class_weights,
    total_class_weights,
    row_class_weights,
    build_score_table,
)
from cartilha.operators.ordering import add_row_numbers
from cartilha.session import create_local_df

_ROWS = "rows"


def threshold_table(
    df: DataFrame, label: str, score: str, frequency: Column | None = None
) -> DataFrame:
    """Return each distinct score as a ``threshold`` with row counts, for the ROC and PR curves."""
    scores_df = df.withColumn("threshold", col(score))
    return build_score_table(
        scores_df, "threshold", {_ROWS: row_class_weights(label, frequency)}
    )


def roc_curve(thresholds_df: DataFrame) -> DataFrame:
    """Compute the ROC curve from the origin, dropping intermediate points between equal steps."""
    step = array(*class_weights_at(_ROWS))
    next_steps_df = thresholds_df.select(
        (col("rank") - 1).alias("rank"), step.alias("_next_step")
    )
    cumulative = cumulative_class_weights(_ROWS)
    totals = total_class_weights(_ROWS)
    points_df = (
        thresholds_df.join(next_steps_df, "rank", "left")
        .filter((col("rank") == 1) | ~step.eqNullSafe(col("_next_step")))
        .select(
            "threshold",
            try_divide(cumulative.negative, totals.negative).alias("fpr"),
            try_divide(cumulative.positive, totals.positive).alias("tpr"),
        )
    )
    origin_df = create_local_df(
        thresholds_df.sparkSession,
        [(0, None, 0.0, 0.0)],
        "point bigint, threshold double, fpr double, tpr double",
    )
    return origin_df.unionByName(
        add_row_numbers(points_df, [desc("threshold")], name="point")
    )


def precision_recall_curve(thresholds_df: DataFrame) -> DataFrame:
    """Compute precision and recall by ascending threshold, ending at precision 1 and recall 0."""
    cumulative = cumulative_class_weights(_ROWS)
    totals = total_class_weights(_ROWS)
    points_df = thresholds_df.select(
        (col("rank_total") - col("rank")).alias("point"),
        "threshold",
        (cumulative.positive / (cumulative.positive + cumulative.negative)).alias(
            "precision"
        ),
        coalesce(try_divide(cumulative.positive, totals.positive), lit(1.0)).alias(
            "recall"
        ),
    )
    endpoint_df = thresholds_df.agg(count("*").alias("point")).withColumns(
        {"precision": lit(1.0), "recall": lit(0.0)}
    )
    return points_df.unionByName(endpoint_df, allowMissingColumns=True)


def confusion_matrix(
    df: DataFrame,
    label: str,
    score: str,
    cutoff: float = CUTOFF,
    frequency: Column | None = None,
) -> DataFrame:
    """Return all four cells, each with its ``row_count`` and its ``share`` of the actual class."""

    def build_cell(actual: bool, predicted: bool) -> dict[str, object]:
        in_class = col(label).cast("boolean") == actual
        row_count = count_where(
            in_class & ((col(score) >= cutoff) == predicted), frequency
        )
        share = zeroifnull(try_divide(row_count, count_where(in_class, frequency)))
        return {
            "actual": actual,
            "predicted": predicted,
            "row_count": row_count,
            "share": share,
        }

    cells = records(build_cell(*pair) for pair in product((False, True), repeat=2))
    return df.agg(cells.alias("_cells")).select(inline("_cells"))


def screening_table(
    df: DataFrame,
    label: str,
    score: str,
    thresholds: Sequence[float],
    frequency: Column | None = None,
) -> DataFrame:
    """Compute negative-class recall and precision, flagging scores strictly below each threshold."""
    at_risk = ~col(label).cast("boolean")

    def build_metrics(threshold: float) -> dict[str, object]:
        flagged_count = count_where(col(score) < threshold, frequency)
        flagged_at_risk_count = count_where(
            at_risk & (col(score) < threshold), frequency
        )
        return {
            "threshold": threshold,
            "flagged_rows": flagged_count,
            "recall_at_risk": try_divide(
                flagged_at_risk_count, count_where(at_risk, frequency)
            ),
            "precision_at_risk": zeroifnull(
                try_divide(flagged_at_risk_count, flagged_count)
            ),
            "flagged_share": try_divide(
                flagged_count, count_where(lit(True), frequency)
            ),
        }

    return df.agg(records(map(build_metrics, thresholds)).alias("_rows")).select(
        inline("_rows")
    )


def calibration_curve(
    df: DataFrame,
    label: str,
    score: str,
    bin_edges: Sequence[float],
    frequency: Column | None = None,
) -> DataFrame:
    """Compute the mean score and observed rate for each non-empty, right-closed ``bin``."""

    def weighted_mean(value: Column) -> Column:
        if frequency is None:
            return avg(value)
        return try_divide(
            F.sum(value * frequency), count_where(value.isNotNull(), frequency)
        )

    return df.groupBy(bin_index(col(score), bin_edges[1:-1]).alias("bin")).agg(
        get(lit(list(bin_edges)).cast("array<double>"), col("bin") + 1).alias(
            "upper_edge"
        ),
        count_where(lit(True), frequency).alias("row_count"),
        weighted_mean(col(score)).alias("mean_prob"),
        weighted_mean(to_flag(col(label))).alias("observed_rate"),
    )
