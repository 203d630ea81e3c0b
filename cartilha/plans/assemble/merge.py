"""Incrementally merge late-arriving pupil records into a stored feature table."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartilha.domain import MUNICIPALITY, STUDENT, SCHOOL, SCHOOL_SIZE
from cartilha.functions.numbers import total
from cartilha.operators.joins import Lookup, enrich_by_key, group_sizes
from cartilha.operators.reshape import union_all
from cartilha.plans.assemble.context import MUNICIPALITY_YEAR_KEYS, MunicipalContext
from cartilha.plans.assemble.features import SCHOOL_YEAR_KEYS, measured
from cartilha.registry import job
from cartilha.session import checkpoint, checkpoint_with_metric, run_concurrently
from cartilha.sources.mergeable import MergeableTable
from cartilha.sources.schemas import FEATURE_TABLE
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace

LOAD_CUTOFFS = (datetime(2024, 12, 1, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC))

_LOAD_COL = "_load"


class IncrementalFeatureTable:
    """An incrementally loaded feature table that matches a full rebuild regardless of load order.

    It is bucketed by year and school. Each load reads and rewrites only its schools' buckets.
    """

    def __init__(self, workspace: Workspace, context: MunicipalContext):
        self._context = context
        path = workspace.path("incremental_feature_table")
        self.table = MergeableTable(
            workspace.spark, path, FEATURE_TABLE, SCHOOL_YEAR_KEYS
        )

    def merge(self, *loads: DataFrame) -> None:
        """Merge the assessed pupils from one or more raw loads, committing each load in order.

        The merge is idempotent: records whose ID is already stored are skipped. Duplicates of a
        record share a received timestamp, so they always arrive in the same load.
        Loads passed in the same call share a single read of the context sources.
        """
        pupils = [measured(load) for load in loads]
        counts = run_concurrently(
            self.table.spark, (partial(_count_pupils_per_school, df) for df in pupils)
        )
        tagged_counts = union_all(
            df.withColumn(_LOAD_COL, lit(i)) for i, df in enumerate(counts)
        )
        enriched_counts = enrich_by_key(
            tagged_counts, MUNICIPALITY_YEAR_KEYS, self._context.describe
        )
        for i in range(len(loads)):
            self._add(
                pupils[i],
                counts[i],
                enriched_counts.filter(col(_LOAD_COL) == i).drop(_LOAD_COL),
            )

    def _add(
        self, pupils: DataFrame, counts: DataFrame, enriched_counts: DataFrame
    ) -> None:
        """Merge one load, given its pupil counts per school with and without context features."""
        buckets = self.table.buckets_of(counts, col("count"))
        stored = self.table.read(buckets)
        matched_ids = (
            pupils.select(STUDENT)
            .distinct()
            .join(stored.select(STUDENT).distinct(), STUDENT, "semi")
        )
        matched_lookup = Lookup(matched_ids, [STUDENT])
        if not matched_lookup.is_empty:
            pupils = matched_lookup.attach(pupils, "left_anti")
            counts = _count_pupils_per_school(pupils)
            buckets = self.table.buckets_of(counts, col("count"))
            stored = self.table.read(buckets)
        if not buckets:
            return

        stored_schools, stored_count = checkpoint_with_metric(
            stored.groupBy(*SCHOOL_YEAR_KEYS, SCHOOL_SIZE).count(), total("count")
        )
        affected_schools = counts.select(*SCHOOL_YEAR_KEYS).distinct()
        stored_sizes = stored_schools.select(
            *SCHOOL_YEAR_KEYS, col(SCHOOL_SIZE).alias("count")
        )
        partial_counts = stored_sizes.join(
            affected_schools, list(SCHOOL_YEAR_KEYS)
        ).unionByName(counts.drop(MUNICIPALITY))
        updated_sizes = group_sizes(
            partial_counts, SCHOOL_YEAR_KEYS, SCHOOL_SIZE, col("count")
        )
        inserts = Lookup(
            updated_sizes.attach(enriched_counts),
            [*MUNICIPALITY_YEAR_KEYS, SCHOOL],
            col("count"),
        ).attach(pupils)
        self.table.amend(
            buckets,
            updated_sizes.table,
            inserts.select(*FEATURE_TABLE.names),
            sum(buckets.values()),
            added_per_bucket=buckets,
            stored_count=stored_count,
        )


def _count_pupils_per_school(pupils: DataFrame) -> DataFrame:
    return checkpoint(pupils.groupBy(*MUNICIPALITY_YEAR_KEYS, SCHOOL).count())


def split_into_loads(pupils: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split records by received timestamp, starting a new load at each cut-off (inclusive)."""
    received_at = col("recebido_em")
    between_cutoffs = [
        (received_at >= start) & (received_at < end) for start, end in pairwise(cutoffs)
    ]
    conditions = [
        received_at < cutoffs[0],
        *between_cutoffs,
        received_at >= cutoffs[-1],
    ]
    return [pupils.filter(condition) for condition in conditions]


@job
def late_record_feature_merge(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally merge pupil records into the stored feature table and update school sizes."""
    sources = Sources(spark, source)
    context = MunicipalContext.read(sources).at_rest()
    features = IncrementalFeatureTable(Workspace(spark, output_dir), context)
    features.merge(*split_into_loads(sources["pupils"], cutoffs))
    return features.table.read()
