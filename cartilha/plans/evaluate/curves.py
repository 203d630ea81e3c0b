"""Evaluation curves, thresholds, calibration and representative pupils for precomputed scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cartilha.domain import LABEL, MUNICIPALITY, SCHOOL, SCORE
from cartilha.functions.codes import decode
from cartilha.operators import curves
from cartilha.operators.ordering import GroupSpec, get_extreme_percentile_rows
from cartilha.operators.quantiles import approx_quantile_edges, compute_quantile_edges
from cartilha.plans.evaluate.metrics import read_source_scores
from cartilha.registry import job

SCREENING_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
DECILES = 10


def screening(scores: DataFrame, frequency: Column | None = None) -> DataFrame:
    return curves.screening_table(scores, LABEL, SCORE, SCREENING_THRESHOLDS, frequency)


def calibration(scores: DataFrame, frequency: Column | None = None) -> DataFrame:
    edges = compute_quantile_edges(scores, SCORE, DECILES, frequency)
    return curves.calibration_curve(scores, LABEL, SCORE, edges, frequency).drop(
        "upper_edge"
    )


def select_representative_pupils(
    scores: DataFrame, id_col: str, groups: GroupSpec | None = None
) -> DataFrame:
    """Select ``high_risk`` and ``low_risk`` pupils at percentiles 1 and 99 to avoid outliers."""
    exemplar = decode(col("percentile"), {1: "high_risk", 99: "low_risk"})
    percentile_rows = get_extreme_percentile_rows(scores, SCORE, id_col, groups)
    return percentile_rows.select(exemplar.alias("exemplar"), "*").drop("percentile")


@job
def roc_curve_points(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact ROC curve, without redundant points."""
    return curves.roc_curve(
        curves.threshold_table(read_source_scores(spark, source), LABEL, SCORE)
    )


@job
def precision_recall_points(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact precision-recall curve."""
    thresholds = curves.threshold_table(read_source_scores(spark, source), LABEL, SCORE)
    return curves.precision_recall_curve(thresholds)


@job
def confusion_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute the confusion matrix at a threshold of 0.5, normalised within each true class."""
    return curves.confusion_matrix(read_source_scores(spark, source), LABEL, SCORE)


@job
def screening_threshold_table(spark: SparkSession, source: str) -> DataFrame:
    """Report how many at-risk pupils each threshold detects and how many pupils it flags."""
    return screening(read_source_scores(spark, source))


@job
def calibration_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Compare predicted probability with the observed rate in exact deciles of the score."""
    return calibration(read_source_scores(spark, source))


@job
def approx_calibration_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the calibration curve on approximate deciles with a rank error of at most 0.1%."""
    scores = read_source_scores(spark, source)
    edges = approx_quantile_edges(scores, SCORE, DECILES, error=0.001)
    return curves.calibration_curve(scores, LABEL, SCORE, edges)


@job
def percentile_exemplars(spark: SparkSession, source: str) -> DataFrame:
    """Find the pupils at the 1st and the 99th percentile of the score."""
    scores = read_source_scores(spark, source)
    return select_representative_pupils(
        scores.select("id_escore", MUNICIPALITY, SCHOOL, LABEL, SCORE), "id_escore"
    )
