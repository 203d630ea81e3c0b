"""Gaps between published municipal results and the 2030 target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide

from cartilha.domain import TEST_YEAR
from cartilha.operators.profiling import histogram
from cartilha.plans.assemble.features import in_year
from cartilha.registry import job
from cartilha.sources.tables import Sources

# Shortfall in percentage points. Zero or less means the target is met.
GAP = "gap_para_meta_2030"
HISTOGRAM_BINS = 60


def get_municipal_gaps(sources: Sources) -> DataFrame:
    results = in_year(sources["target_results"], TEST_YEAR)
    return results.filter((col("nivel") == "municipio") & isnotnull(GAP))


def compute_gap_histogram(gaps: DataFrame) -> DataFrame:
    return histogram(gaps, GAP, HISTOGRAM_BINS)


def compute_target_attainment(gaps: DataFrame) -> DataFrame:
    attained_count = count_if(col(GAP) <= 0)
    return gaps.agg(
        count("*").alias("rated_rows"),
        attained_count.alias("attained_rows"),
        try_divide(attained_count, count("*")).alias("attained_share"),
    )


@job
def target_gap_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count municipalities by their gap to the 2030 target, in 60 equal-width bins."""
    return compute_gap_histogram(get_municipal_gaps(Sources(spark, source)))


@job
def target_attainment_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of municipalities whose 2024 result already meets the 2030 target."""
    return compute_target_attainment(get_municipal_gaps(Sources(spark, source)))
