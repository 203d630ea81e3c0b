"""Ranking and classification metrics for precomputed scores: overall, by state and municipality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from cartilha.domain import LABEL, MUNICIPALITY, SCORE, STATES, WEIGHT
from cartilha.functions.codes import decode_prefix
from cartilha.operators import metrics
from cartilha.operators.binned_metrics import binned_ranking_metrics
from cartilha.registry import job
from cartilha.sources.tables import Sources


def read_source_scores(spark: SparkSession, source: str) -> DataFrame:
    return Sources(spark, source)["scored_pupils"]


def _build_weightings(
    frequency: Column | None = None,
) -> dict[str, metrics.ClassWeights]:
    return metrics.build_weightings(LABEL, WEIGHT, frequency)


def panel(scores: DataFrame, frequency: Column | None = None) -> DataFrame:
    return metrics.metric_panel(scores, SCORE, _build_weightings(frequency))


@job
def metric_panel(spark: SparkSession, source: str) -> DataFrame:
    """Compute eight exact classification metrics, with and without sampling weights."""
    return panel(read_source_scores(spark, source))


@job
def approx_ranking_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Estimate ROC AUC within 0.001 and average precision within 0.002, without a full sort."""
    return binned_ranking_metrics(
        read_source_scores(spark, source), SCORE, _build_weightings()
    )


@job
def cutoff_metrics_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Compute classification metrics per state at a threshold of 0.5."""
    state = decode_prefix(col(MUNICIPALITY), 2, STATES)
    scores = read_source_scores(spark, source).withColumn("sigla_uf", state)
    with_known_state = scores.filter(isnotnull("sigla_uf"))
    return metrics.compute_threshold_metrics(
        with_known_state, SCORE, _build_weightings(), by=["sigla_uf"]
    )


@job
def ranking_metrics_by_municipality(spark: SparkSession, source: str) -> DataFrame:
    """Compute ranking metrics within each municipality, regardless of its size."""
    scores = read_source_scores(spark, source)
    is_unweighted = col("weighting") == "plain"
    pupil_count = (col("positive_weight") + col("negative_weight")).cast("bigint")
    return (
        metrics.compute_ranking_metrics(
            scores, SCORE, _build_weightings(), by=[MUNICIPALITY]
        )
        .groupBy(MUNICIPALITY)
        .agg(
            F.max(when(is_unweighted, pupil_count)).alias("alunos"),
            *(
                F.max(when(condition, col(name))).alias(prefix + name)
                for prefix, condition in (
                    ("", is_unweighted),
                    ("weighted_", ~is_unweighted),
                )
                for name in metrics.RANKING_METRICS
            ),
        )
    )
