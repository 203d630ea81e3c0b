"""Evaluate the library's own models and compare observed with expected literacy rates by state."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    inline,
    isnotnull,
    try_divide,
)

from cartilha.domain import (
    LABEL,
    LITERACY_SPEC,
    SCORE,
    STATES,
    TEST_YEAR,
    TRAIN_YEAR,
    WEIGHT,
)
from cartilha.functions.numbers import count_where, weighted_rate
from cartilha.functions.records import records
from cartilha.models.classifier import Classifier
from cartilha.models.learners import Learner, Logistic
from cartilha.operators.ordering import get_top_n_rows
from cartilha.plans.assemble.features import Features
from cartilha.plans.evaluate.curves import DECILES, calibration
from cartilha.plans.evaluate.report import evaluate_scores, section
from cartilha.plans.train.release import ModelRelease
from cartilha.plans.train.scores import CHOSEN_MODEL, score_pupil_records
from cartilha.registry import job
from cartilha.session import checkpoint
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace

EVALUATION_ARTIFACT = "model_evaluation"
# With state as a feature, the model would just reproduce each state's observed rate.
SPEC_WITHOUT_GEOGRAPHY = replace(LITERACY_SPEC, categorical=("rede",))


def _build_decile_and_class_sections(
    scores: DataFrame, frequency: Column | None
) -> DataFrame:
    bins = scores.sparkSession.range(0, DECILES, 1, 1).toDF("bin")
    deciles = bins.join(calibration(scores, frequency), "bin", "left").fillna(
        {"row_count": 0}
    )
    count_structs = records(
        {
            "class": f"actual_{str(label).lower()}",
            "row_count": count_where(col(LABEL) == label, frequency),
        }
        for label in (False, True)
    )
    class_counts = scores.agg(count_structs.alias("counts")).select(inline("counts"))
    calibration_section = section(
        "calibration", deciles, "bin", ["row_count", "mean_prob", "observed_rate"]
    )
    return calibration_section.unionByName(
        section("classes", class_counts, "class", ["row_count"])
    )


def evaluate_predictions(predictions: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the evaluation curves and report from a single pass over the predictions.

    Pupils in a peer group share a score, so rows are pre-aggregated by score and label.
    """
    aggregates = count("*").alias("_pupils"), F.sum(WEIGHT).alias(WEIGHT)
    aggregated_scores = checkpoint(predictions.groupBy(SCORE, LABEL).agg(*aggregates))
    return evaluate_scores(
        aggregated_scores, workspace, _build_decile_and_class_sections, col("_pupils")
    )


@job
def published_model_evaluation(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    learner: Learner = CHOSEN_MODEL,
) -> DataFrame:
    """Evaluate the published model's predictions: metrics, curves, thresholds and calibration."""
    sources = Sources(spark, source)
    workspace = Workspace(spark, output_dir)
    predictions = ModelRelease.current_or_trained(
        sources, workspace, learner
    ).predictions()
    return evaluate_predictions(
        predictions, Workspace(spark, workspace.path(EVALUATION_ARTIFACT))
    )


@job
def state_performance_vs_expected(spark: SparkSession, source: str) -> DataFrame:
    """Rank states by the ratio of observed literacy rate to the rate predicted from context."""
    features = Features.from_sources(Sources(spark, source))
    classifier = Classifier.fit(
        features.in_year(TRAIN_YEAR).tallies, SPEC_WITHOUT_GEOGRAPHY, Logistic()
    )
    state_rates = (
        score_pupil_records(classifier, features.in_year(TEST_YEAR))
        .filter(isnotnull("sigla_uf"))
        .groupBy("sigla_uf")
        .agg(
            count("*").alias("alunos"),
            weighted_rate(col(LABEL), col(WEIGHT)).alias("observed_rate"),
            try_divide(F.sum(col(SCORE) * col(WEIGHT)), F.sum(WEIGHT)).alias(
                "expected_rate"
            ),
        )
        .withColumn("ratio", try_divide("observed_rate", "expected_rate"))
    )
    return get_top_n_rows(
        state_rates, [desc_nulls_last("ratio"), "sigla_uf"], len(STATES)
    )
