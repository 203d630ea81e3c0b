"""Out-of-time scoring: fit models on the training year and score the next, as in production."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, try_divide, when

from cartilha.domain import (
    LABEL,
    LITERACY_SPEC,
    STUDENT,
    RECORD_COLUMNS,
    SCORE,
    TEST_YEAR,
    TRAIN_YEAR,
    WEIGHT,
    YEAR,
)
from cartilha.functions.numbers import to_flag
from cartilha.models.classifier import Classifier
from cartilha.models.learners import BoostedTrees, Learner, Logistic, RandomForest
from cartilha.operators.metrics import (
    METRICS,
    ClassWeights,
    class_weights_at,
    class_weight_sums,
    metric_panel,
    build_weightings,
)
from cartilha.operators.reshape import melt
from cartilha.plans.assemble.features import Features, read_assessed_pupils
from cartilha.plans.prepare.splits import SPLITS
from cartilha.registry import job
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace

# Separate artifacts, so these jobs do not overwrite the published model or its predictions.
SCORES_ARTIFACT = "boosted_tree_scores"
RESCORING_MODEL_ARTIFACT = "rescoring_model"

CHOSEN_MODEL = BoostedTrees()
FOREST = RandomForest()


def fit(features: Features, learner: Learner) -> Classifier:
    """Fit the preprocessing steps and the model on the training year."""
    return Classifier.fit(features.in_year(TRAIN_YEAR).tallies, LITERACY_SPEC, learner)


def score_pupil_records(classifier: Classifier, features: Features) -> DataFrame:
    """Return each pupil's full record with the predicted literacy probability."""
    return features.hand_down(
        features.per_group(lambda groups: classifier.score(groups, SCORE))
    )


def predict(classifier: Classifier, features: Features) -> DataFrame:
    """Return the prediction table: keys, weight, label and probability."""
    return score_pupil_records(classifier, features).select(*RECORD_COLUMNS, SCORE)


def score_test_year(sources: Sources, learner: Learner) -> DataFrame:
    features = Features.from_sources(sources)
    return predict(fit(features, learner), features.in_year(TEST_YEAR))


def train_test_weightings() -> dict[str, ClassWeights]:
    """Return class weights per split and weighting. Rows outside the split have zero weight."""
    return {
        f"{split}_{name}": ClassWeights(
            *(weight * to_flag(col(YEAR) == year) for weight in class_weights)
        )
        for year, split in SPLITS.items()
        for name, class_weights in build_weightings(LABEL, WEIGHT).items()
    }


def evaluate_splits(classifier: Classifier, features: Features) -> DataFrame:
    """Return one row per metric, with a column for each split and weighting.

    Pupils in a peer group share a score, so class weights are summed before joining the scores.
    Pre-aggregated features must include the ``class_weight_sums`` of ``train_test_weightings``.
    """
    weightings = train_test_weightings()
    aggregated = (
        features
        if features.is_summed
        else features.summed(*class_weight_sums(weightings))
    )
    scored_df = score_pupil_records(classifier, aggregated.in_year(*SPLITS))
    class_weights = {name: class_weights_at(name) for name in weightings}
    metrics_df = melt(
        metric_panel(scored_df, SCORE, class_weights), METRICS, keep=["weighting"]
    )
    by_metric = metrics_df.groupBy(col("feature").alias("metric"))
    return by_metric.pivot("weighting", list(weightings)).max("value")


@job
def majority_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate a baseline that always predicts the training year's majority class."""
    is_train = col(YEAR) == TRAIN_YEAR
    is_test = col(YEAR) == TEST_YEAR
    counts = read_assessed_pupils(spark, source).agg(
        count_if(is_train).alias("train_rows"),
        count_if(is_train & col(LABEL)).alias("train_literate"),
        count_if(is_test).alias("test_rows"),
        count_if(is_test & col(LABEL)).alias("test_literate"),
    )
    majority_label = 2 * col("train_literate") > col("train_rows")

    def compute_majority_share(split: str) -> Column:
        n_rows = col(f"{split}_rows")
        n_literate = col(f"{split}_literate")
        return try_divide(
            when(majority_label, n_literate).otherwise(n_rows - n_literate), n_rows
        )

    has_both_classes = col("test_literate").between(1, col("test_rows") - 1)
    return counts.filter(col("train_rows") > 0).select(
        majority_label.alias("majority_label"),
        compute_majority_share("train").alias("train_share"),
        "test_rows",
        compute_majority_share("test").alias("accuracy"),
        (1 - compute_majority_share("test")).alias("brier"),
        when(has_both_classes, 0.5).alias("roc_auc"),
    )


@job
def logistic_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score test-year pupils with regularised logistic regression."""
    return score_test_year(Sources(spark, source), Logistic())


@job
def random_forest_scores(
    spark: SparkSession, source: str, learner: RandomForest = FOREST
) -> DataFrame:
    """Score test-year pupils with a random forest."""
    return score_test_year(Sources(spark, source), learner)


@job
def boosted_tree_scores(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    learner: BoostedTrees = CHOSEN_MODEL,
) -> DataFrame:
    """Fit the selected gradient-boosted model and write the test-year prediction table."""
    features = Features.from_sources(Sources(spark, source))
    predictions = predict(fit(features, learner), features.in_year(TEST_YEAR))
    return Workspace(spark, output_dir).write_table(SCORES_ARTIFACT, predictions)


@job
def saved_model_rescoring(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    learner: BoostedTrees = CHOSEN_MODEL,
) -> DataFrame:
    """Save and reload a fitted model, then score all pupils with both copies."""
    features = Features.from_sources(Sources(spark, source))
    path = Workspace(spark, output_dir).path(RESCORING_MODEL_ARTIFACT)
    fitted_model = fit(features, learner)
    fitted_model.save(path)
    loaded_model = Classifier.load(path)
    scored_df = features.per_group(
        lambda groups: loaded_model.score(
            fitted_model.score(groups, "prob_fitted"), "prob_loaded"
        )
    )
    return features.hand_down(scored_df).select(
        STUDENT, YEAR, LABEL, "prob_fitted", "prob_loaded"
    )


@job
def out_of_time_evaluation(
    spark: SparkSession, source: str, learner: Learner = CHOSEN_MODEL
) -> DataFrame:
    """Compare training-year and test-year metrics to detect overfitting."""
    features = Features.from_sources(
        Sources(spark, source), *class_weight_sums(train_test_weightings())
    )
    return evaluate_splits(fit(features, learner), features)
