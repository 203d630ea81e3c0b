"""Cluster municipalities by context and outcome to find groups with similar policy needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from cartilha.domain import LABEL, MUNICIPALITY, SEED, TEST_YEAR
from cartilha.functions.numbers import to_flag
from cartilha.models.segmentation import (
    POINT,
    SEGMENT,
    Segmentation,
    select_best_segmentation,
    fit_segmentations,
    standardise,
)
from cartilha.operators.profiling import crosstab_shares
from cartilha.operators.silhouette import required_sample_size, add_silhouette_scores
from cartilha.plans.act.risk import join_municipality_names
from cartilha.plans.assemble.context import MUNICIPALITY_YEAR_KEYS, MunicipalContext
from cartilha.plans.assemble.features import in_year, measured
from cartilha.registry import job
from cartilha.session import checkpoint, create_local_df
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace

# Context features used to compare municipalities.
ATTRIBUTES = (
    "idhm",
    "renda_pc",
    "prop_pobreza_criancas",
    "taxa_analfabetismo_15_mais",
    "ideb_ai_publica_anterior",
    "pct_internet",
    "pct_escolas_urbanas",
    "pib_per_capita_ano_anterior",
)
OUTCOME = "taxa_2024"
CLUSTERING_FEATURES = (*ATTRIBUTES, OUTCOME)
CLUSTER = "cluster_ord"
CANDIDATE_CLUSTER_COUNTS = range(3, 7)
NUM_RESTARTS = 10
# Error tolerance for the sampled silhouette score of a region too large to compute exactly.
REGION_ERROR = 0.03
SEGMENTS_ARTIFACT = "segments"


def build_profiles_from_features(features: DataFrame) -> DataFrame:
    """Build municipal profiles from an existing feature table."""
    return (
        in_year(features, TEST_YEAR)
        .groupBy(MUNICIPALITY, "regiao", *ATTRIBUTES)
        .agg(avg(to_flag(col(LABEL))).alias(OUTCOME))
        .select(MUNICIPALITY, *CLUSTERING_FEATURES, "regiao")
    )


def _fit_candidate_segmentations(profiles: DataFrame) -> list[Segmentation]:
    points = standardise(profiles, CLUSTERING_FEATURES)
    return fit_segmentations(
        points, MUNICIPALITY, OUTCOME, CANDIDATE_CLUSTER_COUNTS, NUM_RESTARTS, SEED
    )


def families(profiles: DataFrame) -> DataFrame:
    """Add each profile's cluster and centroid distance. Return no rows if too few to cluster."""
    best = select_best_segmentation(_fit_candidate_segmentations(profiles))
    if best is None:
        return profiles.limit(0).withColumns({CLUSTER: lit(0), "distance": lit(0.0)})
    return best.members.withColumnRenamed(SEGMENT, CLUSTER)


def publish_clusters(
    assignments: DataFrame, municipalities: DataFrame, workspace: Workspace
) -> None:
    with_names = municipalities.join(
        assignments.select(MUNICIPALITY, CLUSTER), MUNICIPALITY
    )
    workspace.write_csv(SEGMENTS_ARTIFACT, with_names)


def summarise_clusters(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy(CLUSTER).agg(
        count("*").alias("n_municipios"),
        *(avg(name).alias(name) for name in CLUSTERING_FEATURES)
    )


def compute_region_shares(assignments: DataFrame) -> DataFrame:
    return crosstab_shares(assignments, CLUSTER, "regiao").withColumnRenamed(
        "row_count", "n_municipios"
    )


@job
def municipal_profile(spark: SparkSession, source: str) -> DataFrame:
    """Build each municipality's 2024 profile: eight context features, literacy rate and region."""
    sources = Sources(spark, source)
    literacy_rates = (
        in_year(measured(sources["pupils"]), TEST_YEAR)
        .groupBy(*MUNICIPALITY_YEAR_KEYS, "regiao")
        .agg(avg(to_flag(col(LABEL))).alias(OUTCOME))
    )
    enriched = MunicipalContext.read(sources).describe(literacy_rates)
    return enriched.select(MUNICIPALITY, *CLUSTERING_FEATURES, "regiao")


@job
def municipal_segments(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster municipalities, number the clusters from worst outcome to best, and publish them."""
    municipalities = Sources(spark, source)["municipalities"]
    assignments = families(municipal_profile(spark, source))
    publish_clusters(assignments, municipalities, Workspace(spark, output_dir))
    with_names = join_municipality_names(assignments, municipalities)
    return with_names.select(
        MUNICIPALITY, "nome", "sigla_uf", OUTCOME, CLUSTER, "distance"
    )


@job
def segment_count_selection(spark: SparkSession, source: str) -> DataFrame:
    """Compare silhouette scores for three to six clusters and flag the selected count."""
    candidates = _fit_candidate_segmentations(municipal_profile(spark, source))
    best = select_best_segmentation(candidates)
    return create_local_df(
        spark,
        [
            (seg.k, seg.units, seg.inertia, seg.silhouette, seg is best)
            for seg in candidates
        ],
        "k int, municipalities bigint, inertia double, silhouette double, chosen boolean",
    )


@job
def segment_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cluster's size and unscaled feature means."""
    return summarise_clusters(families(municipal_profile(spark, source)))


@job
def segment_region_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of regions within each cluster."""
    return compute_region_shares(families(municipal_profile(spark, source)))


@job
def region_silhouette(spark: SparkSession, source: str) -> DataFrame:
    """Compute silhouette scores with regions as cluster labels, as a clustering baseline."""
    points = standardise(municipal_profile(spark, source), CLUSTERING_FEATURES).filter(
        isnotnull("regiao")
    )
    scored = add_silhouette_scores(
        points, MUNICIPALITY, POINT, "regiao", SEED, required_sample_size(REGION_ERROR)
    )
    scored = checkpoint(scored.select("regiao", "silhouette"))
    aggregates = [
        count("*").alias("municipalities"),
        avg("silhouette").alias("silhouette"),
    ]
    overall = scored.agg(lit("all").alias("regiao"), *aggregates)
    return scored.groupBy("regiao").agg(*aggregates).unionByName(overall)
