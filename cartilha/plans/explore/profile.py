"""Profile feature table completeness and assessment coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    collect_set,
    count_distinct,
    lit,
)

from cartilha.domain import (
    CONTEXT_FEATURES,
    LABEL,
    LITERACY_SPEC,
    MUNICIPALITY,
    SCHOOL,
    SCHOOL_SIZE,
    STATES,
    WEIGHT,
    YEAR,
)
from cartilha.operators.profiling import (
    profile_columns,
    summarise_numeric_columns,
    value_counts,
)
from cartilha.operators.reshape import total_class_count, union_all
from cartilha.plans.assemble.features import Features, read_assessed_pupils
from cartilha.registry import job
from cartilha.session import checkpoint
from cartilha.sources.tables import Sources

SCHOOL_COLUMNS = (*LITERACY_SPEC.keys, *LITERACY_SPEC.categorical, SCHOOL_SIZE)


def profile_feature_columns(features: Features) -> DataFrame:
    """Profile each column at its coarsest available grain: pupil, school or municipality."""
    return union_all(
        [
            profile_columns(features.pupils, [WEIGHT, LABEL]),
            profile_columns(features.tallies, SCHOOL_COLUMNS, total_class_count()),
            profile_columns(features.tallies, CONTEXT_FEATURES, total_class_count()),
        ]
    )


def compute_state_coverage(pupils: DataFrame) -> DataFrame:
    schools = checkpoint(
        pupils.select(YEAR, "sigla_uf", MUNICIPALITY, SCHOOL).distinct()
    )
    covered_states = collect_set("sigla_uf")
    missing_states = array_except(lit(sorted(STATES.values())), covered_states)
    return schools.groupBy(YEAR).agg(
        array_size(covered_states).cast("bigint").alias("states"),
        count_distinct(MUNICIPALITY).alias("municipalities"),
        count_distinct(SCHOOL).alias("schools"),
        array_join(missing_states, ",").alias("missing_states"),
    )


def count_class_and_network_values(
    pupils: DataFrame, frequency: Column | None = None
) -> DataFrame:
    return value_counts(pupils, [LABEL, "rede"], frequency)


@job
def feature_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each column of the feature table: data type, nulls and exact distinct count."""
    return profile_feature_columns(Features.from_sources(Sources(spark, source)))


@job
def approx_feature_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the range, median and distinct count of each numeric feature by year.

    Approximations would suffice, but Spark's sketches would have to scan every pupil row.
    Computing exact statistics from the pre-aggregated class counts is much cheaper.
    """
    class_counts = Features.from_sources(Sources(spark, source)).tallies
    return summarise_numeric_columns(
        class_counts, LITERACY_SPEC.numeric, [YEAR], total_class_count()
    ).withColumnsRenamed(
        {"distinct_values": "approx_distinct", "median": "approx_median"}
    )


@job
def state_coverage_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Count the states, municipalities and schools assessed each year, and list missing states."""
    return compute_state_coverage(read_assessed_pupils(spark, source))


@job
def class_and_network_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count assessed pupils by label and by school network to check class balance and coverage."""
    return count_class_and_network_values(read_assessed_pupils(spark, source))
