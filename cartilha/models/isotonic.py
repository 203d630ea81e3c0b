"""Exact isotonic regression of a label on a score, as a step function for calibrating new scores."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from cartilha.functions.matrices import register_pickle_by_value
from cartilha.operators.joins import Lookup
from cartilha.operators.ordering import add_row_numbers
from cartilha.operators.reshape import (
    POSITIVES,
    aggregate_class_counts,
    total_class_count,
)
from cartilha.session import checkpoint, get_shuffle_partitions

_STEP_SCHEMA = f"lowest double, highest double, {POSITIVES} long, rows long"
_RANGES_PER_MERGE = 32


def fit_isotonic(df: DataFrame, label: str, score: str) -> DataFrame:
    """Fit the non-decreasing step function that minimises squared error.

    Returns one row per ``step``, numbered from 1. Each covers the scores from ``lowest`` to
    ``highest``, and its ``value`` is the positive rate among its ``rows``. The pool adjacent
    violators algorithm (PAVA) runs within sorted range partitions of the distinct scores, then on
    the resulting steps with progressively fewer partitions. Comparisons use integer arithmetic.
    The values are distinct fractions, so ``n`` rows produce fewer than ``2 n^(2/3)`` steps, and
    typically about ``n^(1/3)``.
    """
    register_pickle_by_value(_pool_adjacent_violators)
    bounds = (col(score).alias(name) for name in ("lowest", "highest"))
    steps_df = aggregate_class_counts(df, [score], label).select(
        *bounds, POSITIVES, total_class_count().alias("rows")
    )
    num_partitions = get_shuffle_partitions(df.sparkSession) * _RANGES_PER_MERGE
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _RANGES_PER_MERGE)
        sorted_df = steps_df.repartitionByRange(
            num_partitions, "lowest"
        ).sortWithinPartitions("lowest")
        steps_df = checkpoint(
            sorted_df.mapInArrow(_pool_adjacent_violators, _STEP_SCHEMA)
        )
    numbered_df = add_row_numbers(steps_df, ["lowest"], name="step")
    return numbered_df.withColumn("value", col(POSITIVES) / col("rows"))


def apply_isotonic(
    df: DataFrame, steps_df: DataFrame, score: str, output: str
) -> DataFrame:
    """Add the calibrated score: the value of the last step starting at or below each score.

    Scores below the first step take the value of the first step.
    """
    lower_bounds = np.sort(
        steps_df.select("lowest").toArrow()["lowest"].to_numpy()
    ).tolist() or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *lower_bounds, math.inf], inputCol=score, outputCol="_step"
    )
    bucketed_df = bucketizer.transform(df).withColumn(
        "_step", greatest("_step", lit(1)).cast("long")
    )
    step_lookup = Lookup(
        steps_df.select("step", "value").toDF("_step", output), ["_step"]
    )
    return step_lookup.attach(bucketed_df).drop("_step")


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pooled = []
    for batch in batches:
        columns = (column.to_numpy().tolist() for column in batch)
        for min_score, max_score, positives, row_count in zip(*columns, strict=True):
            while pooled and pooled[-1][2] * row_count >= positives * pooled[-1][3]:
                min_score, _, prev_positives, prev_row_count = pooled.pop()
                positives = positives + prev_positives
                row_count = row_count + prev_row_count
            pooled.append((min_score, max_score, positives, row_count))
    if pooled:
        yield pa.record_batch(
            list(map(list, zip(*pooled, strict=True))), batch.schema.names
        )
