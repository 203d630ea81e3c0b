"""Unit segmentation: k-means on standardised profiles, with k selected by silhouette score."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    get,
    lit,
    struct,
    transform,
)

from cartilha.functions.codes import decode
from cartilha.models.encoding import Encoding
from cartilha.models.kmeans import best_centres
from cartilha.operators.reshape import repartition_deterministically
from cartilha.operators.silhouette import distance, add_silhouette_scores
from cartilha.session import checkpoint, run_concurrently

POINT = "_point"
SEGMENT = "segment"


@dataclass(frozen=True)
class Segmentation:
    """``members`` holds every unit with its ``segment`` and ``distance`` to the segment centroid."""

    k: int
    members: DataFrame
    units: int
    inertia: float
    silhouette: float


def standardise(profiles_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each unit's feature vector, with missing values median-imputed and columns scaled."""
    checkpointed_df = checkpoint(profiles_df)
    return Encoding.learn(checkpointed_df, columns, scaled=True).encode(
        checkpointed_df, POINT
    )


def fit_segmentations(
    points: DataFrame,
    key: str,
    outcome: str,
    k_values: Iterable[int],
    num_starts: int,
    seed: int,
) -> list[Segmentation]:
    """Return the best of ``num_starts`` k-means runs for each k below the distinct point count.

    Segments are numbered from 0 by ascending mean ``outcome``, with ties broken by minimum key.
    """
    spark = points.sparkSession
    num_units, num_distinct = points.agg(count("*"), count_distinct(POINT)).first()
    k_values = [k for k in k_values if k < num_distinct]
    if not k_values:
        return []
    partitioned_df = repartition_deterministically(points, num_units, [key])
    centres_per_k = best_centres(
        partitioned_df.select(POINT), k_values, num_starts, seed
    )
    return run_concurrently(
        spark,
        (
            partial(_build_segmentation, centres, partitioned_df, key, outcome, seed)
            for centres in centres_per_k
        ),
    )


def select_best_segmentation(candidates: Sequence[Segmentation]) -> Segmentation | None:
    """Return the segmentation with the highest silhouette score, breaking ties by smallest k."""
    return max(
        candidates,
        key=lambda candidate: (candidate.silhouette, -candidate.k),
        default=None,
    )


def _build_segmentation(
    centres: np.ndarray, points: DataFrame, key: str, outcome: str, seed: int
) -> Segmentation:
    point = col(POINT)
    centre_distances = transform(
        lit(centres.tolist()),
        lambda centre, i: struct(distance(point, centre), i.alias("at")),
    )
    assigned_df = checkpoint(
        points.withColumn("_nearest", array_min(centre_distances)["at"])
    )
    clusters_df = assigned_df.groupBy("_nearest").agg(
        avg(outcome).alias("outcome"),
        F.min(key).alias("least_key"),
        array(*(avg(point[axis]) for axis in range(centres.shape[1]))).alias("mean"),
    )
    sorted_clusters = sorted(
        clusters_df.collect(), key=lambda row: (row.outcome, row.least_key)
    )
    segment = decode(
        col("_nearest"), {row[0]: i for i, row in enumerate(sorted_clusters)}
    )
    centroid = get(lit([row.mean for row in sorted_clusters]), segment)
    members_df = assigned_df.withColumns(
        {SEGMENT: segment, "distance": distance(point, centroid)}
    )

    metrics_df = add_silhouette_scores(members_df, key, POINT, SEGMENT, seed).agg(
        count("*"), F.sum(col("distance") ** 2), avg("silhouette")
    )
    return Segmentation(
        len(centres), members_df.drop("_nearest", POINT), *metrics_df.first()
    )
