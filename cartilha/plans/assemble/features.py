"""Build the pupil feature table without target leakage."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cartilha.domain import (
    LABEL,
    LITERACY_SPEC,
    MUNICIPALITY,
    STUDENT,
    RECORD_COLUMNS,
    REGIONS,
    SCHOOL,
    SCHOOL_SIZE,
    STATES,
    YEAR,
)
from cartilha.functions.codes import decode, decode_prefix
from cartilha.operators.joins import Lookup, enrich_by_key, group_sizes
from cartilha.operators.reshape import (
    NEGATIVES,
    POSITIVES,
    class_counts,
    repartition_for_compute,
    aggregate_class_counts,
    total_class_count,
)
from cartilha.plans.assemble.context import (
    MUNICIPALITY_YEAR_KEYS,
    MunicipalContext,
    get_public_primary_index,
    join_economic_indicators,
    join_prior_index,
)
from cartilha.registry import job
from cartilha.session import checkpoint, run_concurrently
from cartilha.sources.schemas import FEATURE_TABLE
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace

log = logging.getLogger(__name__)

FEATURES_ARTIFACT = "feature_table"
SCHOOL_YEAR_KEYS = (YEAR, SCHOOL)
# Pupils with the same values in these columns have identical features.
PEER_GROUP_KEYS = LITERACY_SPEC.keys + LITERACY_SPEC.categorical


def was_present() -> Column:
    return col("presenca") == "Presente"


def in_year(df: DataFrame, *years: int) -> DataFrame:
    return df.filter(col(YEAR).isin(*years))


def measured(pupils: DataFrame) -> DataFrame:
    """Filter to pupils who took the test and add their region and state.

    Absent pupils are excluded because they are labelled false without being assessed. The test
    score is dropped to prevent leakage, since the label is derived from it.
    """
    return pupils.filter(was_present()).select(
        *RECORD_COLUMNS,
        "rede",
        decode_prefix(col(MUNICIPALITY), 1, REGIONS).alias("regiao"),
        decode(col("codigo_uf"), STATES).alias("sigla_uf"),
        "recebido_em",
    )


def read_assessed_pupils(spark: SparkSession, source: str) -> DataFrame:
    return measured(Sources(spark, source)["pupils"])


@dataclass(frozen=True)
class Features:
    """A normalised feature table that stores features once per peer group.

    ``tallies`` has one row per peer group, with all features and class counts. ``pupils`` holds
    only the narrow pupil records and has about 30 times as many rows. Models are fitted and
    scored on ``tallies``, and only their results are joined to ``pupils``. When ``is_summed`` is
    true, ``pupils`` has one aggregated row per peer group.
    """

    pupils: DataFrame
    tallies: DataFrame
    is_summed: bool = False

    @classmethod
    def from_sources(cls, sources: Sources, *aggregates: Column) -> "Features":
        """Build features, applying any ``aggregates`` per peer group in the class count scan."""
        return FeatureBuilder(sources, aggregates).features()

    @classmethod
    def from_table(cls, table: DataFrame) -> "Features":
        peer_groups = checkpoint(
            aggregate_class_counts(
                table, PEER_GROUP_KEYS + LITERACY_SPEC.numeric, LABEL
            )
        )
        return cls(table.drop(*LITERACY_SPEC.numeric), peer_groups)

    def in_year(self, *years: int) -> "Features":
        return Features(
            in_year(self.pupils, *years), in_year(self.tallies, *years), self.is_summed
        )

    def summed(self, *aggregates: Column) -> "Features":
        """Pre-aggregate by peer group to avoid shuffling pupil rows when only totals are needed."""
        return Features(
            self.pupils.groupBy(*PEER_GROUP_KEYS).agg(*aggregates), self.tallies, True
        )

    def per_group(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Repartition ``tallies`` across all cores and add columns with a costly ``transform``."""
        return transform(repartition_for_compute(self.tallies, PEER_GROUP_KEYS))

    def hand_down(self, group_results: DataFrame, how: str = "left") -> DataFrame:
        """Join the columns of ``group_results`` that are not in ``tallies`` to the pupil records.

        An inner join returns only the pupils whose peer group is in ``group_results``.
        """
        new_columns = [
            name for name in group_results.columns if name not in self.tallies.columns
        ]
        rows_per_group = lit(1) if self.is_summed else total_class_count()
        return _join_group_columns(
            group_results, new_columns, self.pupils, rows_per_group, how
        )


def _join_group_columns(
    peer_groups: DataFrame,
    columns: Sequence[str],
    pupils: DataFrame,
    rows_per_group: Column,
    how: str = "left",
) -> DataFrame:
    lookup_df = peer_groups.select(
        *PEER_GROUP_KEYS, *columns, rows_per_group.alias("_pupils")
    )
    return (
        Lookup(lookup_df, PEER_GROUP_KEYS, col("_pupils"))
        .attach(pupils, how)
        .drop("_pupils")
    )


class FeatureBuilder:
    """Build school size and municipal context features from the source tables.

    A single scan aggregates pupils to counts per peer group, and both lookups are built from those
    counts. The same scan computes any extra ``aggregates``, which then replace the individual
    pupil rows in ``features``.
    """

    def __init__(self, sources: Sources, aggregates: Sequence[Column] = ()):
        self._pupils = measured(sources["pupils"])
        totals = self._pupils.groupBy(*PEER_GROUP_KEYS).agg(
            *class_counts(LABEL), *aggregates
        )
        peer_groups, context = run_concurrently(
            sources.spark,
            [lambda: checkpoint(totals), lambda: MunicipalContext.read(sources)],
        )
        self._counts = peer_groups.select(*PEER_GROUP_KEYS, POSITIVES, NEGATIVES)
        self._sums = peer_groups.drop(POSITIVES, NEGATIVES) if aggregates else None
        # Count the groups here so the lookup does not run the school size join just to count them.
        group_counts = self._counts.groupBy(*MUNICIPALITY_YEAR_KEYS).agg(
            count("*").alias("_groups")
        )
        self._school_sizes, self._context = run_concurrently(
            sources.spark,
            [
                lambda: group_sizes(
                    self._counts, SCHOOL_YEAR_KEYS, SCHOOL_SIZE, total_class_count()
                ),
                lambda: Lookup(
                    context.describe(group_counts),
                    MUNICIPALITY_YEAR_KEYS,
                    col("_groups"),
                ),
            ],
        )

    def table(self) -> DataFrame:
        """Return one wide row per assessed pupil.

        Pupil rows are shuffled at most once, before the feature columns are added.
        """
        if self._context.broadcastable:
            enriched = self._attach(self._pupils)
        else:
            peer_groups = self._attach(self._counts)
            enriched = _join_group_columns(
                peer_groups, LITERACY_SPEC.numeric, self._pupils, total_class_count()
            )
        return enriched.select(*FEATURE_TABLE.names)

    def features(self) -> Features:
        """Build the features per peer group.

        They are checkpointed if a join needs a shuffle, since fitting and scoring both reuse them.
        """
        peer_groups = self._attach(self._counts)
        if not (self._school_sizes.broadcastable and self._context.broadcastable):
            peer_groups = checkpoint(peer_groups)
        if self._sums is not None:
            return Features(self._sums, peer_groups, is_summed=True)
        return Features(self._pupils, peer_groups)

    def features_of(self, pupils: DataFrame) -> Features:
        """Build features for a subset of the assessed pupils, such as a single batch."""
        return Features(
            pupils, self._attach(aggregate_class_counts(pupils, PEER_GROUP_KEYS, LABEL))
        )

    def _attach(self, df: DataFrame) -> DataFrame:
        return self._context.attach(self._school_sizes.attach(df)).drop("_groups")


def write_feature_table(sources: Sources, workspace: Workspace) -> DataFrame:
    """Publish a new table version after validating its row count against the assessed pupils."""
    table = FeatureBuilder(sources).table()
    with workspace.release(FEATURES_ARTIFACT, sources.location) as staging:
        stored = staging.write_table(FEATURES_ARTIFACT, table, partition_by=[YEAR])
        written_count = stored.count()
        expected_count = measured(sources["pupils"]).count()
        if written_count != expected_count:
            raise RuntimeError(
                f"The table has {written_count} rows for {expected_count} measured pupils"
            )
    log.info(
        "Wrote %d feature rows to %s", written_count, staging.path(FEATURES_ARTIFACT)
    )
    return stored


def get_or_build_features(sources: Sources, workspace: Workspace) -> DataFrame:
    """Read the workspace's feature table for these sources, building it first if it is missing."""
    if not workspace.released(FEATURES_ARTIFACT, sources.location):
        write_feature_table(sources, workspace)
    release = workspace.released(FEATURES_ARTIFACT, sources.location)
    return release.read_table(FEATURES_ARTIFACT, FEATURE_TABLE)


@job
def build_feature_table(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the pupil feature table from test records and municipal context."""
    return write_feature_table(Sources(spark, source), Workspace(spark, output_dir))


@job
def eligible_pupils(spark: SparkSession, source: str) -> DataFrame:
    """List assessed pupils with region, state and school size, using only the pupil records."""
    pupils = read_assessed_pupils(spark, source)
    with_school_size = group_sizes(pupils, SCHOOL_YEAR_KEYS, SCHOOL_SIZE).attach(pupils)
    return with_school_size.select(
        *RECORD_COLUMNS, "rede", SCHOOL_SIZE, "regiao", "sigla_uf"
    )


@job
def lagged_gdp_per_capita(spark: SparkSession, source: str) -> DataFrame:
    """Enrich assessed pupils with same-year population and previous-year GDP per capita."""
    sources = Sources(spark, source)
    return enrich_by_key(
        measured(sources["pupils"]).select(STUDENT, *MUNICIPALITY_YEAR_KEYS),
        MUNICIPALITY_YEAR_KEYS,
        lambda df: join_economic_indicators(df, sources["population"], sources["gdp"]),
    )


@job
def prior_edition_attach(spark: SparkSession, source: str) -> DataFrame:
    """Enrich assessed pupils with the latest education index edition before the test."""
    sources = Sources(spark, source)
    return enrich_by_key(
        measured(sources["pupils"]).select(STUDENT, *MUNICIPALITY_YEAR_KEYS),
        MUNICIPALITY_YEAR_KEYS,
        lambda df: join_prior_index(
            df, get_public_primary_index(sources["education_index"])
        ),
    )
