"""Data quality checks for the assumptions behind the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
)

from cartilha.domain import (
    LABEL,
    LITERACY_THRESHOLD,
    MUNICIPALITY,
    SCHOOL,
    TEST_YEAR,
    TRAIN_YEAR,
    WEIGHT,
    YEAR,
)
from cartilha.functions.codes import decode
from cartilha.functions.numbers import total
from cartilha.functions.records import records
from cartilha.operators.context import join_lagged, join_same_period
from cartilha.plans.assemble.context import (
    MUNICIPALITY_YEAR_KEYS,
    MunicipalContext,
    get_public_primary_index,
    join_atlas,
    join_prior_index,
)
from cartilha.plans.assemble.features import SCHOOL_YEAR_KEYS, in_year, measured
from cartilha.registry import job
from cartilha.sources.tables import Sources

# For each source, the column where a null means the source has no data for a pupil.
SOURCE_COVERAGE_COLUMNS = {
    "school_census": "n_escolas_anos_iniciais",
    "population": "populacao",
    "gdp": "pib_per_capita_ano_anterior",
    "development_atlas": "idhm",
    "education_index": "ideb_ai_publica_anterior",
}


def _count_rows_per_municipality_year(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*MUNICIPALITY_YEAR_KEYS).agg(count("*").alias(count_col))


@job
def context_join_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the pupils and municipalities with missing data, per year and context source."""
    sources = Sources(spark, source)
    pupil_counts = _count_rows_per_municipality_year(
        measured(sources["pupils"]), "pupils"
    )

    def build_coverage_metrics(
        source_name: str, coverage_col: str
    ) -> dict[str, object]:
        missing_rows = total("pupils", where=isnull(coverage_col))
        return {
            "source": source_name,
            "pupil_rows": F.sum("pupils"),
            "missing_rows": missing_rows,
            "missing_share": missing_rows / F.sum("pupils"),
            "missing_municipalities": count_if(isnull(coverage_col)),
        }

    return (
        MunicipalContext.read(sources)
        .describe(pupil_counts)
        .groupBy(YEAR)
        .agg(
            records(
                build_coverage_metrics(*entry)
                for entry in SOURCE_COVERAGE_COLUMNS.items()
            ).alias("sources")
        )
        .select(YEAR, inline("sources"))
    )


@job
def context_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the pupil rows affected by missing or duplicate join keys in each context source.

    Both sides are aggregated to counts per key first, so the joins never fan out.
    """
    sources = Sources(spark, source)
    pupil_counts = _count_rows_per_municipality_year(
        in_year(measured(sources["pupils"]), TRAIN_YEAR, TEST_YEAR), "pupils"
    )
    population = sources["population"]
    index = get_public_primary_index(sources["education_index"])

    counts = join_same_period(
        pupil_counts,
        _count_rows_per_municipality_year(population, "population"),
        MUNICIPALITY,
        YEAR,
    )
    counts = join_lagged(
        counts,
        _count_rows_per_municipality_year(population, "prior_population"),
        MUNICIPALITY,
        YEAR,
    )
    counts = join_lagged(
        counts,
        _count_rows_per_municipality_year(sources["gdp"], "gdp"),
        MUNICIPALITY,
        YEAR,
    )
    counts = join_atlas(
        counts,
        _count_rows_per_municipality_year(
            sources["development_atlas"], "development_atlas"
        ),
    )
    counts = join_prior_index(
        counts, _count_rows_per_municipality_year(index, "education_index")
    )

    def build_match_metrics(lookup: str) -> dict[str, object]:
        match_count = col(lookup)
        return {
            "lookup": lookup,
            "unmatched_rows": total("pupils", where=match_count.isNull()),
            "single_rows": total("pupils", where=match_count == 1),
            "repeated_rows": total("pupils", where=match_count > 1),
            "extra_rows": total(col("pupils") * (match_count - 1)),
        }

    lookups = (
        "population",
        "prior_population",
        "gdp",
        "development_atlas",
        "education_index",
    )
    return counts.agg(
        records(map(build_match_metrics, lookups)).alias("lookups")
    ).select(inline("lookups"))


@job
def label_rule_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check that the test score determines the label and that absent pupils have no valid label."""
    attendance_status = decode(
        col("presenca"), {"Presente": "present", "Ausente": "absent"}
    )
    label_mismatch = col(LABEL) != (col("proficiencia") >= LITERACY_THRESHOLD)
    return (
        Sources(spark, source)["pupils"]
        .groupBy(YEAR, coalesce(attendance_status, lit("other")).alias("status"))
        .agg(
            count("*").alias("row_count"),
            count_if(LABEL).alias("literate_rows"),
            count_if(isnull("proficiencia")).alias("unscored_rows"),
            count_if(label_mismatch).alias("contradicting_rows"),
            count_if(isnull(WEIGHT)).alias("unweighted_rows"),
        )
    )


@job
def school_id_match_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure the match rate of masked school IDs against the school census.

    Very few match, which is why infrastructure features are joined by municipality.
    """
    sources = Sources(spark, source)
    schools = (
        measured(sources["pupils"])
        .filter(isnotnull(SCHOOL))
        .groupBy(*SCHOOL_YEAR_KEYS)
        .count()
    )
    census = (
        sources["school_census"]
        .select(*SCHOOL_YEAR_KEYS, lit(True).alias("found"))
        .distinct()
    )
    return (
        schools.join(census, list(SCHOOL_YEAR_KEYS), "left")
        .groupBy(YEAR)
        .agg(
            count("*").alias("schools"),
            count("found").alias("matched_schools"),
            (count("found") / count("*")).alias("match_share"),
            total("count", where=col("found")).alias("matched_rows"),
        )
    )
