"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from cartilha.functions.numbers import total
from cartilha.session import (
    checkpoint,
    min_partition_count,
    checkpoint_with_metric,
    choose_partition_count,
)

BROADCAST_SETTING = "spark.cartilha.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is salted once it would fill more than a quarter of an average shuffle partition.
_SLICES_PER_PARTITION = 4
_STREAMED_PARTITIONS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_STREAMED_PARTITIONS = 200
# Factor by which partitions may exceed their target row count to keep the bypass-merge shuffle.
_MAX_STRETCH_FACTOR = 8
_WORD_BYTES = 8
_DEMAND = "_demand"


class Lookup:
    """A lookup table with one or a few rows per key, checkpointed and sized once for joins.

    Lookup tables grow with the data. Those up to ``spark.cartilha.broadcastBytes`` are broadcast.
    Larger ones use a shuffle join that salts skewed keys and scales its partition count with the
    row count. Null keys match each other, as in ``groupBy``.

    Detecting skewed keys takes an extra scan of the left side. If the table already has the
    left-side row count for each key, pass it as ``frequency`` to skip that scan.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], frequency: Column | None = None
    ):
        lookup_df = table if frequency is None else table.withColumn(_DEMAND, frequency)
        checkpointed_df, size_bytes = checkpoint_with_metric(
            lookup_df, total(estimate_row_bytes(table.schema))
        )
        self.keys = list(keys)
        self.table = checkpointed_df.drop(_DEMAND)
        self._demand = None if frequency is None else checkpointed_df
        self.is_empty = size_bytes == 0
        self.broadcastable = size_bytes <= broadcast_limit(table.sparkSession)

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the table's non-key columns onto ``rows``. ``how`` must be an inner or left join."""
        if self.broadcastable:
            coalesced_df = self.table.coalesce(
                rows.sparkSession.sparkContext.defaultParallelism
            )
            return null_safe_join(rows, coalesced_df, self.keys, how, "broadcast")

        key_counts_df = (
            checkpoint(_demand(rows, self.keys))
            if self._demand is None
            else self._demand
        )
        left_count = key_counts_df.agg(total(_DEMAND)).first()[0]
        num_partitions = _join_partition_count(
            rows.sparkSession, left_count + self.table.count()
        )
        skewed_keys_df = _find_skewed_keys(
            key_counts_df,
            self.keys,
            left_count / (num_partitions * _SLICES_PER_PARTITION),
        )
        num_salts = coalesce("_slices", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = null_safe_join(
                df, skewed_keys_df, self.keys, "left", "broadcast"
            )
            return joined_df.withColumn("_salt", salt).drop("_slices")

        # Hashing the partition id keeps exact duplicates as spread out as in the input. Unlike a
        # random salt, it ignores row order, so a retried task assigns every row the same salt.
        atomic_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        hash_salt = pmod(xxhash64(spark_partition_id(), *atomic_cols), num_salts)
        left_salt = when(num_salts > 1, hash_salt).otherwise(0)
        right_salt = explode(sequence(lit(0), num_salts - 1))
        left = add_salt(rows, left_salt)
        right = add_salt(self.table, right_salt)
        return _merge_join(
            left, right, [*self.keys, "_salt"], how, num_partitions
        ).drop("_salt")


def _join_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose a shuffle partition count that limits memory use in both map and reduce tasks.

    Up to the bypass-merge threshold, Spark streams shuffle output to disk. Above it, each map
    task buffers its whole input split uncompressed, which takes far more memory than larger
    partitions do. The threshold is therefore exceeded only when the row count or core count
    requires it, regardless of the session's partition setting.
    """
    bypass_threshold = int(
        spark.conf.get(_STREAMED_PARTITIONS_SETTING, str(_DEFAULT_STREAMED_PARTITIONS))
    )
    preferred = min(choose_partition_count(spark, rows), bypass_threshold)
    required = max(
        min_partition_count(rows // _MAX_STRETCH_FACTOR),
        spark.sparkContext.defaultParallelism,
    )
    return (
        preferred
        if required <= bypass_threshold
        else max(preferred, choose_partition_count(spark, rows // _MAX_STRETCH_FACTOR))
    )


def _merge_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Run a null-safe sort-merge join with a single shuffle into ``num_partitions`` partitions.

    Rows are partitioned and sorted only by a hash of the join keys, so the sort compares integers.
    The hash is computed once and shuffled with the row. The keys are then compared in one
    condition that is opaque to the optimizer, as Spark would add plain equalities to the sort keys.
    """
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    hashed_left, hashed_right = (
        side.withColumn("_hash", key_hash).repartition(num_partitions, "_hash")
        for side in (left, right)
    )
    aliases = {key: f"_right_{key}" for key in (*keys, "_hash")}
    keys_match = least(
        lit(True), *(col(key).eqNullSafe(col(aliases[key])) for key in keys)
    )
    join_condition = [col("_hash") == col(aliases["_hash"]), keys_match]
    joined_df = hashed_left.join(
        hashed_right.withColumnsRenamed(aliases).hint("merge"), join_condition, how
    )
    return joined_df.drop("_hash", *aliases.values())


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, using ``strategy`` as the Spark join hint."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(aliases).hint(strategy), join_condition, how
    )
    return joined_df.drop(*aliases.values())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(schema: StructType) -> Column:
    """Return an expression that estimates a row's broadcast size in bytes."""
    size_bytes = lit(_WORD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        dtype = field.dataType
        if isinstance(dtype, StringType | BinaryType):
            size_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            size_bytes += zeroifnull(array_size(field.name)) * _WORD_BYTES
        elif not isinstance(dtype, AtomicType):
            size_bytes += zeroifnull(octet_length(to_json(field.name))) * _WORD_BYTES
    return size_bytes


def _demand(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias(_DEMAND))


def _find_skewed_keys(
    key_counts_df: DataFrame, keys: Sequence[str], rows_per_salt: float
) -> DataFrame:
    """Return the keys with over ``rows_per_salt`` rows and the number of salt buckets each needs.

    The total bucket count bounds the number of such keys, so the result can always be broadcast.
    """
    num_salts = ceil(col(_DEMAND) / max(1, rows_per_salt))
    return key_counts_df.filter(num_salts > 1).select(*keys, num_salts.alias("_slices"))


def enrich_by_key(
    rows: DataFrame, keys: Sequence[str], enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``enrich`` to the distinct keys, then join the added columns back onto ``rows``.

    The full dataset is joined only once, however many joins ``enrich`` performs. ``enrich`` must
    preserve all of its input columns.
    """
    return Lookup(enrich(_demand(rows, keys)), keys, col(_DEMAND)).attach(rows)


def group_sizes(
    rows: DataFrame, keys: Sequence[str], name: str, frequency: Column | None = None
) -> Lookup:
    """Return a lookup of the row count per key, excluding rows with a null key."""
    row_count = count("*") if frequency is None else F.sum(frequency)
    return Lookup(
        rows.dropna(subset=list(keys)).groupBy(*keys).agg(row_count.alias(name)), keys
    )


def filter_groups(rows: DataFrame, groups_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` appears in ``groups_df``."""
    return Lookup(groups_df.select(key), [key]).attach(rows, "left_semi")
