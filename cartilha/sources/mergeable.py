"""A bucketed Parquet table that supports merges by rewriting only the affected buckets."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartilha.functions.hashing import uniform
from cartilha.operators.joins import Lookup
from cartilha.session import (
    checkpoint,
    choose_partition_count,
    run_concurrently,
    get_shuffle_partitions,
)
from cartilha.sources.files import CommitLog, list_dir

BUCKETS_SETTING = "spark.cartilha.mergeBuckets"

_ROWS_WORTH_A_JOB = 100_000
# Multiples of this value modulo 1 form a low-discrepancy sequence, evenly spread over [0, 1).
_GOLDEN_RATIO_CONJUGATE = (5**0.5 - 1) / 2


class MergeableTable:
    """A table hash-bucketed on ``keys``, with a commit log mapping each bucket to a directory.

    The first merge fixes the bucket count, which bounds the metadata held by the commit log and
    the caller. A merge writes new directories first and commits last, so an interrupted merge is
    never visible and concurrent readers see a consistent snapshot. Superseded directories remain
    until the table owner's retention policy removes them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._journal = CommitLog(spark, f"{path}/journal")
        default_buckets = int(
            spark.conf.get(BUCKETS_SETTING, str(get_shuffle_partitions(spark)))
        )
        self._bucket_count = (self._journal.latest() or {}).get(
            "buckets", default_buckets
        )

    def buckets_of(
        self, rows: DataFrame, frequency: Column | None = None
    ) -> dict[int, int]:
        """Count ``rows`` by target bucket, weighted by ``frequency`` if given."""
        row_count = count("*") if frequency is None else F.sum(frequency)
        return dict(rows.groupBy(self._bucket()).agg(row_count).collect())

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        versions = self._folders()
        selected = (
            versions.keys() if buckets is None else versions.keys() & set(buckets)
        )
        paths = [
            f"{self.path}/data/{versions[bucket]}/_bucket={bucket}"
            for bucket in selected
        ]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def replace(self, buckets: Collection[int], rows: DataFrame) -> None:
        """Overwrite ``buckets`` with ``rows``, all of which must hash to those buckets."""
        # Rebalancing splits buckets that are skewed by a hot key.
        bucketed_df = self._with_bucket(rows).hint("rebalance", "_bucket")
        self._commit(buckets, self._write_version(bucketed_df))

    def amend(
        self,
        buckets: Collection[int],
        updates: DataFrame,
        inserts: DataFrame,
        insert_count: int,
        added_per_bucket: Mapping[int, int] | None = None,
        stored_count: int | None = None,
    ) -> None:
        """Apply ``updates`` to existing rows by key and append ``inserts`` (``insert_count`` rows).

        ``updates`` has one row per key, and nulls leave existing values unchanged. All keys must
        hash to ``buckets``. Existing rows are already bucketed, so when there are enough rows to
        justify one job per bucket, they are copied without a shuffle or sort.

        Pass ``added_per_bucket`` (inserted rows per bucket) or ``stored_count`` (total existing
        rows in ``buckets``), if known, to avoid an extra scan of those rows.
        """
        existing_df = self.read(buckets)
        if stored_count is None:
            stored_count = existing_df.count()
        if stored_count + insert_count <= _ROWS_WORTH_A_JOB * len(buckets):
            self.replace(
                buckets, self._updated(existing_df, updates).unionByName(inserts)
            )
            return

        bucketed_df = self._in_even_ranges(
            inserts, added_per_bucket or self.buckets_of(inserts)
        )
        version = self._write_version(bucketed_df)

        def rewrite_bucket(bucket: int) -> None:
            rows = self._updated(
                self.read([bucket]), updates.filter(self._bucket() == bucket)
            )
            rows.write.mode("append").parquet(
                f"{self.path}/data/{version}/_bucket={bucket}"
            )

        stored_buckets = self._folders().keys() & set(buckets)
        run_concurrently(
            self.spark, (partial(rewrite_bucket, bucket) for bucket in stored_buckets)
        )
        self._commit(buckets, version)

    def upsert(self, changes: DataFrame) -> None:
        """Idempotently insert or replace rows by key. Expects one row per key."""
        changes = checkpoint(changes)
        if buckets := self.buckets_of(changes):
            unchanged_df = self.read(buckets).join(changes, self.keys, "left_anti")
            self.replace(buckets, unchanged_df.unionByName(changes))

    def _updated(self, rows: DataFrame, updates: DataFrame) -> DataFrame:
        aliases = {
            name: f"_new_{name}" for name in updates.columns if name not in self.keys
        }
        joined_df = Lookup(updates.withColumnsRenamed(aliases), self.keys).attach(rows)
        merged_columns = {
            name: coalesce(alias, name) for name, alias in aliases.items()
        }
        return joined_df.withColumns(merged_columns).drop(*aliases.values())

    def _in_even_ranges(self, rows: DataFrame, sizes: Mapping[int, int]) -> DataFrame:
        """Range-partition rows by bucket into partitions with roughly equal row counts.

        Repetitive rows compress well in a shuffle but are sorted uncompressed, so tasks are sized
        by row count. Boundaries come from the bucket ``sizes``, since ``repartitionByRange`` would
        recompute all rows to sample them. Hot keys are salted by input partition ID.
        """
        offsets = [
            0,
            *accumulate(sizes.get(bucket, 0) for bucket in range(self._bucket_count)),
        ]
        total_rows = max(1, offsets[-1])
        num_partitions = choose_partition_count(self.spark, total_rows)
        bounds = lit(offsets)
        bucket = col("_bucket").cast("int")
        start = get(bounds, bucket)
        end = get(bounds, bucket + 1)
        fraction = (
            uniform(0, *self.keys) + spark_partition_id() * _GOLDEN_RATIO_CONJUGATE
        ) % 1
        position = start + floor(fraction * (end - start))
        partition_id = (position * num_partitions / total_rows).cast("int")
        assigned_df = self._with_bucket(rows).withColumn("_task", partition_id)
        return assigned_df.repartitionById(num_partitions, "_task").drop("_task")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self._bucket().alias("_bucket"))

    def _write_version(self, bucketed_df: DataFrame) -> str:
        version = uuid.uuid4().hex
        bucketed_df.write.partitionBy("_bucket").parquet(f"{self.path}/data/{version}")
        return version

    def _commit(self, buckets: Collection[int], version: str) -> None:
        version_dir = f"{self.path}/data/{version}"
        bucket_ids = (
            name.partition("=")[2] for name in list_dir(self.spark, version_dir)
        )
        versions, replaced = self._folders(), set(buckets)
        unchanged = {bucket: versions[bucket] for bucket in versions.keys() - replaced}
        written = {int(bucket_id): version for bucket_id in bucket_ids if bucket_id}
        self._journal.append(
            {"buckets": self._bucket_count, "folders": unchanged | written}
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self._bucket_count))

    def _folders(self) -> dict[int, str]:
        entry = self._journal.latest() or {"folders": {}}
        return {int(bucket): version for bucket, version in entry["folders"].items()}
