"""Build the full evaluation report for a score file in a single job."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from cartilha.domain import LABEL, SCORE
from cartilha.operators import curves
from cartilha.operators.metrics import METRICS
from cartilha.operators.reshape import union_all
from cartilha.plans.evaluate.curves import calibration, screening
from cartilha.plans.evaluate.metrics import read_source_scores, panel
from cartilha.registry import job
from cartilha.session import run_concurrently
from cartilha.sources.workspace import Workspace


def _build_calibration_section(
    scores: DataFrame, frequency: Column | None
) -> DataFrame:
    deciles = calibration(scores, frequency)
    return section("calibration", deciles, "bin", ["mean_prob", "observed_rate"])


def evaluate_scores(
    scores: DataFrame,
    workspace: Workspace,
    build_extra_sections: Callable[
        [DataFrame, Column | None], DataFrame
    ] = _build_calibration_section,
    frequency: Column | None = None,
) -> DataFrame:
    """Write the ROC curve, precision-recall curve and report for labelled, weighted scores.

    If ``frequency`` is set, the input is pre-aggregated: each row represents that many records
    and holds the sum of their weights.
    """

    def write_report() -> DataFrame:
        report_df = union_all(
            [
                *_build_common_sections(scores, frequency),
                build_extra_sections(scores, frequency),
            ]
        )
        return workspace.write_table("evaluation_report", report_df.hint("rebalance"))

    def write_curves() -> None:
        thresholds = curves.threshold_table(scores, LABEL, SCORE, frequency)
        workspace.write_table("roc_curve", curves.roc_curve(thresholds))
        workspace.write_table(
            "precision_recall_curve", curves.precision_recall_curve(thresholds)
        )

    report, _ = run_concurrently(workspace.spark, [write_report, write_curves])
    return report


def _build_common_sections(
    scores: DataFrame, frequency: Column | None
) -> list[DataFrame]:
    confusion = curves.confusion_matrix(
        scores, LABEL, SCORE, frequency=frequency
    ).select(
        lit("confusion").alias("section"),
        format_string("actual_%s", "actual").alias("item"),
        format_string("predicted_%s", "predicted").alias("metric"),
        col("share").alias("value"),
    )
    screening_metrics = ["recall_at_risk", "precision_at_risk", "flagged_share"]
    return [
        section("panel", panel(scores, frequency), "weighting", METRICS),
        confusion,
        section(
            "screening", screening(scores, frequency), "threshold", screening_metrics
        ),
    ]


def section(
    name: str, df: DataFrame, item_col: str, metric_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``df`` into a report section with one row per item and metric."""
    section_df = df.withColumns(
        {"section": lit(name), "item": col(item_col).cast("string")}
    )
    return section_df.unpivot(["section", "item"], list(metric_cols), "metric", "value")


@job
def score_evaluation_report(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the source scores: metrics, curves, confusion matrix, screening and calibration."""
    return evaluate_scores(
        read_source_scores(spark, source), Workspace(spark, output_dir)
    )
