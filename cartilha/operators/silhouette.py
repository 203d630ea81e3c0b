"""Euclidean silhouette scores. MLlib uses squared distances and ranks clusterings differently."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_size,
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
    zip_with,
)

from cartilha.functions.codes import decode
from cartilha.functions.hashing import uniform
from cartilha.functions.matrices import as_matrix, map_matrix
from cartilha.operators.reshape import repartition_for_compute

_POINTS_PER_BLOCK = 16
_RELATIVE_TOLERANCE = 1e-14


def required_sample_size(error: float) -> int:
    """Return the sample size at which ``error`` is two worst-case standard errors of a silhouette.

    Each of its two mean distances has a relative standard error of at most ``1 / sqrt(n)`` for a
    sample of size ``n``, however the points are distributed; see ``add_silhouette_scores``.
    """
    return math.ceil(2 * (2 / error) ** 2)


def distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def add_silhouette_scores(
    df: DataFrame,
    key: str,
    features_col: str,
    cluster_col: str,
    seed: int,
    panel_points: int = required_sample_size(0.02),
    max_groups: int = 64,
) -> DataFrame:
    """Add each point's ``silhouette``: 0 in a singleton cluster, null if there is only one cluster.

    Avoids a pairwise self-join. For a cluster with centroid ``c``, the distance from ``x`` to a
    member ``y`` is ``|y - c|`` plus a residual. The mean of the first term is exact, so even
    extreme outliers are counted. The residual is averaged over the whole cluster if it has at most
    ``panel_points`` members, and otherwise over a uniform sample of about that size. It never
    exceeds ``|x - c|``, which in turn never exceeds the mean distance. ``max_groups`` limits the
    number of clusters, which bounds the combined size of the samples.
    """
    num_dims = df.select(F.max(array_size(features_col))).first()[0] or 0
    centroid_expr = array(*(avg(col(features_col)[dim]) for dim in range(num_dims)))
    clusters = sorted(
        df.groupBy(cluster_col)
        .agg(count("*"), centroid_expr)
        .limit(max_groups + 1)
        .collect()
    )
    if len(clusters) > max_groups:
        raise ValueError(f"{cluster_col} has more than max_groups={max_groups} groups")
    if len(clusters) < 2:
        return df.withColumn("silhouette", lit(None).cast("double"))

    labels, sizes, centroids = map(list, zip(*clusters, strict=True))
    cluster_index = decode(
        col(cluster_col), {label: index for index, label in enumerate(labels)}
    )
    cluster_size = decode(cluster_index, dict(enumerate(sizes)))
    mean_radius = avg(distance(col(features_col), get(lit(centroids), cluster_index)))
    radii = dict(df.groupBy(cluster_col).agg(mean_radius).collect())
    sample_table = (
        df.filter(uniform(seed, key) * cluster_size < panel_points)
        .select(cluster_index, key, features_col)
        .toArrow()
    )
    sample_clusters, _, sample_points = (
        column.combine_chunks() for column in sample_table.sort_by(key).columns
    )
    samples = [
        as_matrix(sample_points)[sample_clusters.to_numpy() == index]
        for index in range(len(labels))
    ]
    corrections = [
        (
            radii[label] - np.linalg.norm(sample - centroid, axis=1).mean()
            if len(sample) < num_points
            else 0.0
        )
        for (label, num_points, centroid), sample in zip(clusters, samples, strict=True)
    ]
    distances = map_matrix(features_col, _mean_distances, (samples, corrections))

    intra_distance = try_divide(
        get("_distances", cluster_index) * cluster_size, cluster_size - 1
    )
    nearest_distance = array_min(
        F.filter("_distances", lambda _, index: index != cluster_index)
    )
    score = zeroifnull(
        try_divide(
            nearest_distance - intra_distance,
            greatest(intra_distance, nearest_distance),
        )
    )
    distances_df = repartition_for_compute(df, [key]).withColumn(
        "_distances", distances
    )
    return distances_df.select(*df.columns, score.alias("silhouette"))


def _mean_distances(
    points: np.ndarray, model: tuple[list[np.ndarray], list[float]]
) -> np.ndarray:
    samples, corrections = model
    means = np.empty((len(points), len(samples)))
    for index, sample in enumerate(samples):
        sample_sq_norms = np.square(sample).sum(axis=1)
        for start in range(0, len(points), _POINTS_PER_BLOCK):
            block = points[start : start + _POINTS_PER_BLOCK]
            block_sq_norms = np.square(block).sum(axis=1, keepdims=True)
            sq_distances = (-2 * block) @ sample.T
            sq_distances += sample_sq_norms
            sq_distances += block_sq_norms
            # For identical points, this expansion yields floating-point error instead of 0.
            sq_distances[sq_distances < _RELATIVE_TOLERANCE * block_sq_norms] = 0
            means[start : start + _POINTS_PER_BLOCK, index] = np.sqrt(
                sq_distances
            ).mean(axis=1)
    return means + corrections
