"""Point-in-time municipal context features, as known before each test.

Infrastructure and population come from the test year. Features that could leak the test outcome
are lagged: GDP comes from the previous year, the education index from the previous edition, and
the development atlas from the last full census.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, try_divide

from cartilha.domain import CONTEXT_FEATURES, MUNICIPALITY, YEAR
from cartilha.functions.numbers import any_flag, to_flag, nan_to_null
from cartilha.operators.context import (
    join_lagged,
    join_prior_edition,
    join_same_period,
    join_static,
)
from cartilha.registry import job
from cartilha.session import checkpoint
from cartilha.sources.tables import Sources

MUNICIPALITY_YEAR_KEYS = (YEAR, MUNICIPALITY)

# The releases of each source that the study is based on.
CENSUS_YEARS = (2023, 2024)
POPULATION_YEARS = (2022, 2023, 2024)
GDP_YEARS = (2022, 2023)
ATLAS_YEAR = 2010
INDEX_EDITIONS = (2021, 2023)


def compute_census_shares(census: DataFrame) -> DataFrame:
    """Aggregate the infrastructure of active primary schools by year and municipality."""
    indicators = {
        "pct_escolas_urbanas": to_flag(col("tipo_localizacao") == "1"),
        "pct_biblioteca_ou_sala_leitura": any_flag(
            col("biblioteca"), col("sala_leitura")
        ),
        "pct_internet": "internet",
        "pct_internet_alunos": "internet_alunos",
        "pct_lab_informatica": "laboratorio_informatica",
        "pct_agua_potavel": "agua_potavel",
        "pct_esgoto_rede_publica": "esgoto_rede_publica",
        "pct_energia_rede_publica": "energia_rede_publica",
        "pct_quadra_esportes": "quadra_esportes",
        "pct_alimentacao": "alimentacao",
        "media_matriculas_ai_por_escola": "quantidade_matricula_fundamental_anos_iniciais",
        "pct_equipamento_computador": "equipamento_computador",
    }
    return (
        census.filter(col(YEAR).isin(*CENSUS_YEARS))
        .filter(col("tipo_situacao_funcionamento") == "1")
        .filter(col("etapa_ensino_fundamental_anos_iniciais") == 1)
        .groupBy(*MUNICIPALITY_YEAR_KEYS)
        .agg(
            count("*").alias("n_escolas_anos_iniciais"),
            *(avg(column).alias(name) for name, column in indicators.items()),
        )
    )


def get_public_primary_index(index: DataFrame) -> DataFrame:
    """Return the education index for public primary schools, with suppressed values as null."""
    return index.filter(
        (col("ensino") == "fundamental")
        & (col("anos_escolares") == "iniciais (1-5)")
        & (col("rede") == "publica")
    ).select(
        *MUNICIPALITY_YEAR_KEYS,
        nan_to_null(col("ideb")).alias("ideb_ai_publica_anterior"),
        nan_to_null(col("taxa_aprovacao")).alias("taxa_aprovacao_ai_anterior"),
        nan_to_null(col("nota_saeb_lingua_portuguesa")).alias(
            "nota_saeb_lp_ai_anterior"
        ),
    )


def join_economic_indicators(
    df: DataFrame, population: DataFrame, gdp: DataFrame
) -> DataFrame:
    """Add same-year population and previous-year GDP per capita."""
    population = population.filter(col(YEAR).isin(*POPULATION_YEARS))
    deduplicated_gdp = gdp.filter(col(YEAR).isin(*GDP_YEARS)).dropDuplicates(
        MUNICIPALITY_YEAR_KEYS
    )
    gdp_per_capita = join_same_period(
        deduplicated_gdp, population, MUNICIPALITY, YEAR
    ).select(
        *MUNICIPALITY_YEAR_KEYS,
        try_divide("pib", "populacao").alias("pib_per_capita_ano_anterior"),
    )
    df = join_same_period(df, population, MUNICIPALITY, YEAR)
    return join_lagged(df, gdp_per_capita, MUNICIPALITY, YEAR)


def join_atlas(df: DataFrame, atlas: DataFrame) -> DataFrame:
    return join_static(df, atlas, MUNICIPALITY, YEAR, at=ATLAS_YEAR)


def join_prior_index(df: DataFrame, index: DataFrame) -> DataFrame:
    return join_prior_edition(df, index, MUNICIPALITY, YEAR, INDEX_EDITIONS)


@dataclass(frozen=True)
class MunicipalContext:
    """The five context sources, each at municipal grain."""

    census: DataFrame
    population: DataFrame
    gdp: DataFrame
    atlas: DataFrame
    index: DataFrame

    @classmethod
    def read(cls, sources: Sources) -> "MunicipalContext":
        census, population, gdp, atlas, index = sources.several(
            "school_census", "population", "gdp", "development_atlas", "education_index"
        )
        return cls(
            compute_census_shares(census),
            population,
            gdp,
            atlas,
            get_public_primary_index(index),
        )

    def at_rest(self) -> "MunicipalContext":
        """Return a copy with the census aggregate checkpointed for reuse across batches."""
        return replace(self, census=checkpoint(self.census))

    def describe(self, df: DataFrame) -> DataFrame:
        """Add all context features to a table with one row per year and municipality."""
        enriched = join_same_period(df, self.census, MUNICIPALITY, YEAR)
        enriched = join_economic_indicators(enriched, self.population, self.gdp)
        enriched = join_prior_index(join_atlas(enriched, self.atlas), self.index)
        return enriched.select(*df.columns, *CONTEXT_FEATURES)


@job
def census_infrastructure_shares(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the school census into 13 infrastructure indicators per municipality and year."""
    return compute_census_shares(Sources(spark, source)["school_census"])
