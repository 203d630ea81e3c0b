"""Sample-weighted literacy rates by geography and municipal context."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    try_divide,
    when,
)

from cartilha.domain import (
    CONTEXT_FEATURES,
    LABEL,
    MUNICIPALITY,
    STATES,
    TEST_YEAR,
    TRAIN_YEAR,
    WEIGHT,
    YEAR,
)
from cartilha.functions.numbers import bin_index, bin_label, total, weighted_rate
from cartilha.functions.records import alias_columns, records
from cartilha.operators.context import join_same_period
from cartilha.operators.correlation import spearman
from cartilha.operators.ordering import get_top_n_rows
from cartilha.operators.profiling import mean_by_bin
from cartilha.operators.quantiles import compute_quantile_edges
from cartilha.plans.assemble.context import (
    MUNICIPALITY_YEAR_KEYS,
    MunicipalContext,
    compute_census_shares,
    join_atlas,
)
from cartilha.plans.assemble.features import in_year, measured, read_assessed_pupils
from cartilha.registry import job
from cartilha.session import checkpoint
from cartilha.sources.tables import Sources

RATE = "taxa_alfabetizacao"
PUBLIC_NETWORKS = ("Municipal", "Estadual")

# Right-closed bins for the share of urban schools. The first edge is negative so 0 is included.
URBAN_BIN_EDGES = (-0.01, 0.25, 0.75, 1.0)
URBAN_BIN_LABELS = ("rural", "mixed", "urban")


def compute_literacy_rates(pupils: DataFrame) -> DataFrame:
    dimensions = {
        "ano": col(YEAR),
        "rede": when(col("rede").isin(*PUBLIC_NETWORKS), col("rede")),
        "regiao": col("regiao"),
        "sigla_uf": col("sigla_uf"),
    }
    group_totals = pupils.groupBy(*alias_columns(dimensions)).agg(
        count("*").alias("pupils"),
        total(WEIGHT).alias("weight"),
        total(WEIGHT, where=col(LABEL)).alias("literate_weight"),
    )
    breakdowns = [
        {"dimension": name, "member": col(name).cast("string")} for name in dimensions
    ]
    return (
        group_totals.select(
            "*", inline(records([{"dimension": "all", "member": "all"}, *breakdowns]))
        )
        .filter(isnotnull("member"))
        .groupBy("dimension", "member")
        .agg(
            F.sum("pupils").alias("alunos"),
            F.sum("weight").alias("weight_sum"),
            try_divide(F.sum("literate_weight"), F.sum("weight")).alias(
                "weighted_rate"
            ),
        )
    )


def aggregate_by_municipality_year(pupils: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the weighted rate, pupil count and any ``extra_aggs`` per municipality and year."""
    return pupils.groupBy(*MUNICIPALITY_YEAR_KEYS).agg(
        weighted_rate(col(LABEL), col(WEIGHT)).alias(RATE),
        count("*").alias("n_alunos"),
        *extra_aggs,
    )


def compute_rank_correlations(municipal_rates: DataFrame) -> DataFrame:
    return spearman(municipal_rates, RATE, CONTEXT_FEATURES)


def mean_rate_by_hdi_quintile(municipal_rates: DataFrame) -> DataFrame:
    edges = compute_quantile_edges(municipal_rates, "idhm", 5)
    edges_array = lit(edges).cast("array<double>")
    bin_idx = col("band")
    return mean_by_bin(
        municipal_rates, bin_index(col("idhm"), edges[1:-1]), RATE
    ).select(
        (bin_idx + 1).alias("quintile"),
        get(edges_array, bin_idx).alias("lower_edge"),
        get(edges_array, bin_idx + 1).alias("upper_edge"),
        "units",
        col("mean").alias("mean_rate"),
    )


def mean_rate_by_urbanization(municipal_rates: DataFrame) -> DataFrame:
    urban_bin = bin_label(col("pct_escolas_urbanas"), URBAN_BIN_EDGES, URBAN_BIN_LABELS)
    return mean_by_bin(municipal_rates, urban_bin, RATE).withColumnRenamed(
        "mean", "mean_rate"
    )


@job
def weighted_literacy_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the weighted literacy rate overall and by year, public network, region and state."""
    return compute_literacy_rates(read_assessed_pupils(spark, source))


@job
def state_literacy_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank states by ascending weighted literacy rate and compare each with the national rate."""
    rates = checkpoint(weighted_literacy_rates(spark, source))
    rate = col("weighted_rate")
    national_rate = rates.filter(col("dimension") == "all").select(F.max(rate)).scalar()
    state_rates = rates.filter(col("dimension") == "sigla_uf").select(
        col("member").alias("sigla_uf"),
        "alunos",
        rate,
        (100 * (rate - national_rate)).alias("points_above_national"),
    )
    return get_top_n_rows(
        state_rates, [F.round(rate, 9).asc_nulls_last(), "sigla_uf"], len(STATES)
    )


@job
def municipal_year_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the weighted literacy rate and context features per municipality and year."""
    sources = Sources(spark, source)
    return MunicipalContext.read(sources).describe(
        aggregate_by_municipality_year(measured(sources["pupils"]))
    )


@job
def municipal_rate_change(spark: SparkSession, source: str) -> DataFrame:
    """Compute the change in each municipality's weighted literacy rate from 2023 to 2024."""
    years = (TRAIN_YEAR, TEST_YEAR)
    weights = {year: when(col(YEAR) == year, col(WEIGHT)) for year in years}
    previous_rate, current_rate = (col(f"taxa_{year}") for year in years)
    return (
        in_year(read_assessed_pupils(spark, source), *years)
        .groupBy(MUNICIPALITY)
        .agg(
            *(count_if(col(YEAR) == year).alias(f"alunos_{year}") for year in years),
            *(
                weighted_rate(col(LABEL), weights[year]).alias(f"taxa_{year}")
                for year in years
            ),
        )
        .withColumn("change_points", F.round(100 * (current_rate - previous_rate), 6))
    )


@job
def context_rank_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Spearman correlation of each context feature with the municipal literacy rate."""
    return compute_rank_correlations(municipal_year_summary(spark, source))


@job
def rate_by_development_quintile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean municipal literacy rate per Human Development Index (HDI) quintile."""
    sources = Sources(spark, source)
    municipal_rates = join_atlas(
        aggregate_by_municipality_year(measured(sources["pupils"])),
        sources["development_atlas"],
    )
    return mean_rate_by_hdi_quintile(checkpoint(municipal_rates.select("idhm", RATE)))


@job
def rate_by_urbanization_band(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean literacy rate of rural, mixed and urban municipalities."""
    sources = Sources(spark, source)
    municipal_rates = aggregate_by_municipality_year(measured(sources["pupils"]))
    census = compute_census_shares(sources["school_census"])
    return mean_rate_by_urbanization(
        join_same_period(municipal_rates, census, MUNICIPALITY, YEAR)
    )
