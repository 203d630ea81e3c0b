"""Prepare a training set for tree learners: candidate splits and rows sharded into NumPy blocks."""

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, posexplode, when, xxhash64

from cartilha.functions.matrices import register_pickle_by_value
from cartilha.models.histograms import CandidateSplits
from cartilha.models.stages import DESIGN
from cartilha.models.training_set import TrainingSet
from cartilha.operators.quantiles import compute_quantiles
from cartilha.operators.reshape import NEGATIVES, POSITIVES, total_class_count
from cartilha.session import checkpoint

SHARD_ROWS_SETTING = "spark.cartilha.boostingShardRows"
DEFAULT_SHARD_ROWS = 50_000

_BINS = 32
# A group of rows is co-located only if it fits within this fraction of a shard.
_GROUP_SHARE = 1 / 16


class ShardedDataset(NamedTuple):
    """``rows`` holds each shard's index, design vectors, and positive and negative counts."""

    cuts: CandidateSplits
    rows: RDD


def get_rows_per_shard(training: TrainingSet) -> int:
    return int(
        training.designs.sparkSession.conf.get(
            SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS)
        )
    )


def shard_count(training: TrainingSet) -> int:
    return math.ceil(training.distinct_designs / get_rows_per_shard(training))


def into_shards(training: TrainingSet, shards: int) -> ShardedDataset:
    """Shard the training set. Shard assignment and row order depend only on the row contents."""
    exploded_df = training.designs.select(
        total_class_count().alias("rows"), posexplode(DESIGN).alias("column", "value")
    )
    count_exprs = F.sum("rows").alias("rows"), count("*").alias("designs")
    value_counts_df = checkpoint(
        exploded_df.groupBy("column", "value").agg(*count_exprs)
    )
    max_group_size = _GROUP_SHARE * training.distinct_designs / shards
    partition_key = (
        _locality_key(value_counts_df, max_group_size) if shards > 1 else col(DESIGN)
    )

    register_pickle_by_value(load_shard)
    partitioned_df = training.designs.select(POSITIVES, NEGATIVES, DESIGN).repartition(
        shards, partition_key
    )
    shards_rdd = partitioned_df.sortWithinPartitions(DESIGN).rdd.mapPartitionsWithIndex(
        load_shard
    )
    return ShardedDataset(_candidate_cuts(value_counts_df), shards_rdd)


def load_shard(
    number: int, rows: Iterator
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Stream a partition into one NumPy block so the task never holds two copies of the rows."""
    records = ((*class_counts, *design) for *class_counts, design in rows)
    if first := next(records, None):
        block = np.fromiter(chain([first], records), (float, len(first)))
        yield number, block[:, 2:], block[:, :2].T.astype(np.int64, order="C")


def _candidate_cuts(value_counts_df: DataFrame) -> CandidateSplits:
    """Return each design column's exact quantiles over all training rows, excluding its maximum."""
    edges = compute_quantiles(
        value_counts_df, "value", _BINS, ["column"], col("rows")
    ).collect()
    max_by_column = {edge.column: edge.quantile for edge in edges if edge.step == _BINS}
    splits = sorted(
        {(column, value) for column, _, value in edges if value < max_by_column[column]}
    )
    return CandidateSplits(
        np.array([column for column, _ in splits], np.intp),
        np.array([value for _, value in splits]),
    )


def _locality_key(value_counts_df: DataFrame, max_group_size: float) -> Column:
    """Build a partition key that tends to co-locate rows with the same context.

    The key hashes the column that forms the most small groups. To avoid skew, rows in groups
    larger than ``max_group_size`` are hashed on the full design vector instead.
    """
    group_counts_df = (
        value_counts_df.filter(col("designs").between(2, max_group_size))
        .groupBy("column")
        .count()
    )
    best_feature = group_counts_df.orderBy(desc("count"), "column").first()
    if best_feature is None:
        return col(DESIGN)
    hot_keys_df = value_counts_df.filter(
        (col("column") == best_feature.column) & (col("designs") > max_group_size)
    )
    value = col(DESIGN)[best_feature.column]
    is_hot_key = value.isin([row.value for row in hot_keys_df.collect()])
    return when(is_hot_key, xxhash64(DESIGN)).otherwise(xxhash64(value))
