"""Streaming jobs for pupil assessment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cartilha.domain import LABEL, SCORE, TEST_YEAR, WEIGHT
from cartilha.functions.numbers import weighted_rate
from cartilha.models.classifier import Classifier
from cartilha.models.learners import Logistic
from cartilha.operators.joins import enrich_by_key
from cartilha.plans.assemble.context import MUNICIPALITY_YEAR_KEYS, MunicipalContext
from cartilha.plans.assemble.features import (
    FeatureBuilder,
    in_year,
    measured,
    was_present,
)
from cartilha.plans.train.scores import fit, score_pupil_records
from cartilha.registry import job
from cartilha.sources.schemas import ENRICHED_PUPILS, PUPIL_RISKS
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace
from cartilha.streaming.sinks import append_stream, upsert_stream

SCORING_MODEL_ARTIFACT = "scoring_model"


@job
def stream_municipal_rates(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update turnout and weighted literacy rate per municipality and year."""
    present_count = count_if(was_present())
    literacy_rate = weighted_rate(col(LABEL), when(was_present(), col(WEIGHT)))
    rates_df = (
        Sources(spark, source)
        .stream("pupils")
        .groupBy(*MUNICIPALITY_YEAR_KEYS)
        .agg(
            count("*").alias("received_rows"),
            present_count.alias("n_alunos"),
            (present_count / count("*")).alias("turnout"),
            literacy_rate.alias("taxa_alfabetizacao"),
            F.max("recebido_em").alias("last_received"),
        )
    )
    return upsert_stream(
        rates_df,
        Workspace(spark, output_dir),
        "municipal_rates",
        MUNICIPALITY_YEAR_KEYS,
    )


@job
def stream_context_enrichment(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming records of assessed pupils with geographic and municipal context.

    School size is excluded because it depends on records that have not arrived yet.
    """
    sources = Sources(spark, source)
    context = MunicipalContext.read(sources).at_rest()
    return append_stream(
        measured(sources.stream("pupils")),
        Workspace(spark, output_dir),
        "enriched_pupils",
        lambda pupils: enrich_by_key(pupils, MUNICIPALITY_YEAR_KEYS, context.describe),
        ENRICHED_PUPILS,
    )


@job
def stream_pupil_scoring(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming test-year pupils with a saved model and write their risk.

    The first run fits a logistic model on a batch read of the training year. Later runs load the
    saved model, so all scores in the output come from the same model.
    """
    sources = Sources(spark, source)
    workspace = Workspace(spark, output_dir)
    builder = FeatureBuilder(sources)
    model_path = workspace.path(SCORING_MODEL_ARTIFACT)
    if not Classifier.is_saved(spark, model_path):
        fit(builder.features(), Logistic()).save(model_path)
    classifier = Classifier.load(model_path)

    def score_batch(pupils: DataFrame) -> DataFrame:
        scored_df = score_pupil_records(classifier, builder.features_of(pupils))
        return scored_df.withColumn("risco", 1 - col(SCORE))

    stream_df = in_year(measured(sources.stream("pupils")), TEST_YEAR)
    return append_stream(stream_df, workspace, "pupil_risks", score_batch, PUPIL_RISKS)
