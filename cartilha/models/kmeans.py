"""Batched k-means: each pass over the points updates multiple runs.

Points are cached as NumPy blocks, and only per-cluster aggregates leave the executors.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from cartilha.functions.matrices import register_pickle_by_value

_INIT_CANDIDATES = 3


def best_centres(
    points: DataFrame,
    counts: Sequence[int],
    starts: int,
    seed: int,
    tolerance: float = 0.002,
    max_passes: int = 300,
) -> list[np.ndarray]:
    """Return the centres of the best of ``starts`` runs for each k in ``counts``.

    Runs are ranked by fewest empty clusters, then lowest squared error. ``points`` must have a
    single vector column with more distinct vectors than the largest k. Sampling is seeded per
    partition, so results are reproducible if the partitioning is deterministic. A run converges
    once no centre moves further than ``tolerance``.
    """
    register_pickle_by_value(best_centres)
    blocks = points.rdd.mapPartitionsWithIndex(_as_block).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    initial_centres = _init_centres(blocks, len(counts) * starts, max(counts), seed)
    runs = [centres[: counts[i // starts]] for i, centres in enumerate(initial_centres)]

    run_costs, active_runs = {}, list(range(len(runs)))
    for _ in range(max_passes):
        run_stats = _cluster_sums(blocks, [runs[i] for i in active_runs])
        unconverged_runs = []
        for i, stats in zip(active_runs, run_stats, strict=True):
            sizes = stats[:, :1]
            errors = stats[:, 1]
            point_sums = stats[:, 2:]
            means = np.where(sizes > 0, point_sums / sizes.clip(min=1), runs[i])
            run_costs[i] = (sizes == 0).sum(), errors.sum()
            if np.linalg.norm(means - runs[i], axis=1).max() > tolerance:
                runs[i] = means
                unconverged_runs.append(i)
        if not (active_runs := unconverged_runs):
            break
    blocks.unpersist()
    offsets = range(0, len(runs), starts)
    return [
        runs[min(range(offset, offset + starts), key=run_costs.get)]
        for offset in offsets
    ]


def _as_block(number: int, rows: Iterator) -> Iterator[tuple[int, np.ndarray]]:
    if vectors := [vector for (vector,) in rows]:
        yield number, np.array(vectors)


def _squared_distances(points: np.ndarray, centres: Sequence[np.ndarray]) -> np.ndarray:
    """Return squared Euclidean distances, indexed by centre and point."""
    diffs = (points - centre for centre in centres)
    return np.array([np.einsum("ij,ij->i", diff, diff) for diff in diffs])


def _init_centres(
    blocks: RDD, num_runs: int, num_centres: int, seed: int
) -> list[np.ndarray]:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), using two passes per centre."""
    run_centres = [[] for _ in range(num_runs)]
    for step in range(num_centres):
        candidates = _sample_candidates(blocks, run_centres, [seed, step])
        trials = [
            [*centres, point]
            for centres, sample in zip(run_centres, candidates, strict=True)
            for point in sample
        ]
        errors = [stats[:, 1].sum() for stats in _cluster_sums(blocks, trials)]
        best_indices = np.reshape(errors, (num_runs, _INIT_CANDIDATES)).argmin(axis=1)
        run_centres = [
            trials[run * _INIT_CANDIDATES + index]
            for run, index in enumerate(best_indices)
        ]
    return list(map(np.array, run_centres))


def _sample_candidates(
    blocks: RDD, run_centres: list[list[np.ndarray]], seed: list[int]
) -> np.ndarray:
    """Sample points for each run, weighted by squared distance to the run's nearest centre.

    Each draw selects the point with the largest sampling key: its weight divided by an
    exponential random variate.
    """

    def sample_block(block: tuple[int, np.ndarray]) -> np.ndarray:
        partition_id, points = block
        rng = np.random.default_rng([*seed, partition_id])
        samples = []
        for centres in run_centres:
            weights = _squared_distances(points, centres).min(axis=0) if centres else 1
            keys = weights / rng.exponential(size=(_INIT_CANDIDATES, len(points)))
            samples.append(
                np.column_stack([keys.max(axis=1), points[keys.argmax(axis=1)]])
            )
        return np.array(samples)

    def merge_samples(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(left[..., :1] >= right[..., :1], left, right)

    return blocks.map(sample_block).treeReduce(merge_samples)[..., 1:]


def _cluster_sums(
    blocks: RDD, runs: Sequence[Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Return the point count, squared error and coordinate sums for each run and cluster."""

    def aggregate_block(
        points: np.ndarray, centres: Sequence[np.ndarray]
    ) -> np.ndarray:
        sq_distances = _squared_distances(points, centres)
        weights = [None, sq_distances.min(axis=0), *points.T]
        nearest = sq_distances.argmin(axis=0)
        return np.transpose(
            [np.bincount(nearest, weight, len(centres)) for weight in weights]
        )

    partial_sums = blocks.map(
        lambda block: [aggregate_block(block[1], centres) for centres in runs]
    )
    return partial_sums.treeReduce(lambda left, right: list(map(np.add, left, right)))
