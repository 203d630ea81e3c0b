"""Combine the exploratory analysis results into a single report table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from cartilha.domain import CONTEXT_FEATURES, LABEL, LITERACY_SPEC, SCHOOL, WEIGHT
from cartilha.functions.numbers import total
from cartilha.functions.records import alias_columns, records
from cartilha.operators.reshape import union_all
from cartilha.plans.assemble.features import PEER_GROUP_KEYS, get_or_build_features
from cartilha.plans.explore import profile, rates, target_gaps
from cartilha.registry import job
from cartilha.session import checkpoint, run_concurrently
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace

# Maps each section to its item key columns and its value column.
SECTION_COLUMNS = {
    "feature_column_profile": (["column_name"], "null_pct"),
    "class_and_network_counts": (["column_name", "member"], "share"),
    "weighted_literacy_rates": (["dimension", "member"], "weighted_rate"),
    "state_coverage_by_year": (["ano"], "states"),
    "context_rank_correlations": (["feature"], "spearman"),
    "rate_by_development_quintile": (["quintile"], "mean_rate"),
    "rate_by_urbanization_band": (["band"], "mean_rate"),
    "target_gap_histogram": (["bin"], "row_count"),
    "target_attainment_share": ([], "attained_share"),
}


@job
def exploratory_report(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Run the exploratory analyses on the stored feature table and write a combined report.

    Each ``section`` is named after the job that returns its full results.
    """
    sources = Sources(spark, source)
    workspace = Workspace(spark, output_dir)
    groups = checkpoint(
        _condensed(_collapse_school_ids(get_or_build_features(sources, workspace)))
    )
    # Context features are constant per municipality and year, so min() just picks that value.
    context_aggs = (F.min(name).alias(name) for name in CONTEXT_FEATURES)
    municipal_rates = checkpoint(
        rates.aggregate_by_municipality_year(groups, *context_aggs)
    )
    gaps = target_gaps.get_municipal_gaps(sources)

    analyses = {
        "feature_column_profile": lambda: _compute_null_rates(groups),
        "class_and_network_counts": lambda: profile.count_class_and_network_values(
            groups, col("pupils")
        ),
        "weighted_literacy_rates": lambda: rates.compute_literacy_rates(groups),
        "state_coverage_by_year": lambda: profile.compute_state_coverage(groups),
        "context_rank_correlations": lambda: rates.compute_rank_correlations(
            municipal_rates
        ),
        "rate_by_development_quintile": lambda: rates.mean_rate_by_hdi_quintile(
            municipal_rates
        ),
        "rate_by_urbanization_band": lambda: rates.mean_rate_by_urbanization(
            municipal_rates
        ),
        "target_gap_histogram": lambda: target_gaps.compute_gap_histogram(gaps),
        "target_attainment_share": lambda: target_gaps.compute_target_attainment(gaps),
    }
    sections = run_concurrently(
        spark, (partial(_build_section, *analysis) for analysis in analyses.items())
    )
    return workspace.write_table(
        "exploratory_report", union_all(sections).hint("rebalance")
    )


def _collapse_school_ids(pupils: DataFrame) -> DataFrame:
    """Replace non-null school IDs with a constant to avoid shuffling municipal context per school.

    The report never distinguishes schools. It only needs the null rates of school ID and school
    size, and within a year the size is null either for all known schools or for none.
    """
    return pupils.withColumn(SCHOOL, when(isnotnull(SCHOOL), "known"))


def _condensed(pupils: DataFrame) -> DataFrame:
    """Aggregate pupil counts and weights to one row per peer group and label.

    This is the only scan of the pupil rows. Labels use conditional aggregation instead of a
    grouping key, so a task holds each group's features only once.
    """

    def build_label_aggs(label: bool | None) -> dict[str, object]:
        matches_label = col(LABEL).eqNullSafe(label)
        weight = when(matches_label, col(WEIGHT))
        return {
            LABEL: label,
            "pupils": count_if(matches_label),
            "weighted_pupils": F.count(weight),
            WEIGHT: F.sum(weight),
        }

    groups = pupils.groupBy(*PEER_GROUP_KEYS).agg(
        records(map(build_label_aggs, (False, True, None))).alias("_labels"),
        *(F.min(name).alias(name) for name in LITERACY_SPEC.numeric),
    )
    by_label = groups.select(
        *PEER_GROUP_KEYS, inline("_labels"), *LITERACY_SPEC.numeric
    )
    return by_label.filter(col("pupils") > 0)


def _compute_null_rates(groups: DataFrame) -> DataFrame:
    group_level_cols = (*PEER_GROUP_KEYS, LABEL, *LITERACY_SPEC.numeric)
    null_counts = {
        name: total("pupils", where=isnull(name)) for name in group_level_cols
    }
    null_counts[WEIGHT] = total(col("pupils") - col("weighted_pupils"))
    null_pcts = {
        name: 100 * count / F.sum("pupils") for name, count in null_counts.items()
    }
    return groups.agg(*alias_columns(null_pcts)).unpivot(
        [], None, "column_name", "null_pct"
    )


def _build_section(name: str, study: Callable[[], DataFrame]) -> DataFrame:
    key_cols, value_col = SECTION_COLUMNS[name]
    item = concat_ws(":", *key_cols) if key_cols else lit("all")
    section_df = study().select(
        lit(name).alias("section"),
        item.alias("item"),
        col(value_col).cast("double").alias("value"),
    )
    return checkpoint(section_df)
