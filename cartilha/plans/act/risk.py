"""Rank municipalities by the predicted risk of their pupils not reaching literacy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, isnotnull

from cartilha.domain import LABEL, MIN_STUDENTS, MUNICIPALITY, SCORE, WEIGHT
from cartilha.functions.codes import code_to_string, format_place_label
from cartilha.models.learners import Logistic
from cartilha.operators.correlation import spearman
from cartilha.operators.ordering import add_row_numbers, get_top_n_rows
from cartilha.operators.risk import compute_unit_risk
from cartilha.plans.train.scores import score_test_year
from cartilha.registry import job
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace

RISK = "risco_previsto"
OBSERVED_RATE = "taxa_real_2024"
RANKING_ARTIFACT = "risk_ranking"
MAP_ARTIFACT = "map_layer"

# Maps the risk operator's output columns to their published names.
OUTPUT_COLUMN_NAMES = {
    "rows": "alunos",
    "risk_sum": "soma_rw",
    "weight_sum": "soma_w",
    "observed_rate": OBSERVED_RATE,
    "risk": RISK,
    "corrected_risk": "risco_corrigido",
}


def compute_municipal_risk(scores: DataFrame) -> DataFrame:
    """Aggregate pupil scores into risk metrics per municipality."""
    return compute_unit_risk(
        scores, MUNICIPALITY, LABEL, SCORE, WEIGHT
    ).withColumnsRenamed(OUTPUT_COLUMN_NAMES)


def has_minimum_pupils() -> Column:
    return col("alunos") >= MIN_STUDENTS


def join_municipality_names(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Left join the municipality name and state. Unmatched rows are kept with nulls."""
    return df.join(municipalities, MUNICIPALITY, "left")


def risk_sort_order() -> list[Column]:
    # Round so that floating-point summation order cannot affect tie-breaking.
    return [F.round(RISK, 9).desc_nulls_last(), col(MUNICIPALITY)]


def rank_municipalities(risk: DataFrame, municipalities: DataFrame) -> DataFrame:
    with_names = join_municipality_names(
        risk.filter(has_minimum_pupils()).drop("risco_corrigido"), municipalities
    )
    return add_row_numbers(with_names, risk_sort_order()).select(
        "position", *with_names.columns
    )


def publish_ranking(
    risk: DataFrame, municipalities: DataFrame, workspace: Workspace
) -> DataFrame:
    ranked = rank_municipalities(risk, municipalities)
    workspace.write_csv(RANKING_ARTIFACT, ranked, order=["position"])
    return ranked


def compute_risk_correlation(risk: DataFrame) -> DataFrame:
    correlation = spearman(risk.filter(has_minimum_pupils()), OBSERVED_RATE, [RISK])
    return correlation.select(col("pairs").alias("municipalities"), "spearman")


def map_layer(risk: DataFrame, boundaries: DataFrame) -> DataFrame:
    geometries = boundaries.select(
        code_to_string(col("code_muni")).alias(MUNICIPALITY), "geometry"
    )
    risk_values = risk.select(MUNICIPALITY, col(RISK).alias("risco"))
    return geometries.join(risk_values, MUNICIPALITY, "left").withColumn(
        "has_data", isnotnull("risco")
    )


@job
def municipal_risk(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate pupil scores into each municipality's weighted risk and observed literacy rate."""
    return compute_municipal_risk(Sources(spark, source)["scored_pupils"])


@job
def municipal_risk_ranking(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a CSV risk ranking of all municipalities that meet the minimum pupil count."""
    sources = Sources(spark, source)
    risk = compute_municipal_risk(sources["scored_pupils"])
    return publish_ranking(
        risk, sources["municipalities"], Workspace(spark, output_dir)
    )


@job
def top_risk_municipalities(
    spark: SparkSession, source: str, count: int = 20
) -> DataFrame:
    """List the highest-risk municipalities, labelled and rounded for reporting."""
    sources = Sources(spark, source)
    eligible = compute_municipal_risk(sources["scored_pupils"]).filter(
        has_minimum_pupils()
    )
    with_names = join_municipality_names(eligible, sources["municipalities"])
    return get_top_n_rows(with_names, risk_sort_order(), count).select(
        "position",
        MUNICIPALITY,
        format_place_label(col("nome"), col("sigla_uf")).alias("label"),
        "alunos",
        *(bround(name, 3).alias(name) for name in (RISK, OBSERVED_RATE)),
    )


@job
def ranking_validation(spark: SparkSession, source: str) -> DataFrame:
    """Use Spearman correlation to check that the observed rate falls as predicted risk rises."""
    return compute_risk_correlation(municipal_risk(spark, source))


@job
def risk_map_layer(spark: SparkSession, source: str) -> DataFrame:
    """Build the risk map layer: every boundary geometry with its risk and a ``has_data`` flag."""
    sources = Sources(spark, source)
    return map_layer(
        compute_municipal_risk(sources["scored_pupils"]), sources["boundaries"]
    )


@job
def raw_to_risk_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Compute next year's risk ranking from raw records: build features, fit, score and rank."""
    sources = Sources(spark, source)
    risk = compute_municipal_risk(score_test_year(sources, Logistic()))
    return rank_municipalities(risk, sources["municipalities"]).select(
        MUNICIPALITY, "nome", "sigla_uf", "alunos", RISK, OBSERVED_RATE, "position"
    )
