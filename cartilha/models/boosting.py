"""Train many gradient-boosted models on log-loss at once, in about one data pass per tree.

Each split is chosen from a histogram of all training rows, aggregated across the cluster. Only
chosen splits or size-bounded histograms are collected. Two optimisations reduce the pass count:

- All fits in a hyperparameter search share each pass.
- Tree growth is pipelined. A pass adds one level to each of several consecutive trees and finishes
  the oldest. A tree's upper splits therefore use stale residuals that exclude the last few trees,
  but its deepest splits and leaf values always account for all preceding trees.

Rows are cached as NumPy blocks in an RDD, as DataFrame query planning would cost more than a pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark import RDD, StorageLevel

from cartilha.functions.matrices import register_pickle_by_value
from cartilha.models.histograms import (
    NO_CUT,
    CandidateSplits,
    PassRequest,
    BoostingParams,
    Shard,
    add_sums,
    find_best_splits,
    current_margins,
    gradient_sums,
    newton_step,
)
from cartilha.models.shards import SHARD_ROWS_SETTING, into_shards, shard_count
from cartilha.models.stages import BoostedScore
from cartilha.models.training_set import TrainingSet
from cartilha.session import run_concurrently

__all__ = ["SHARD_ROWS_SETTING", "boost"]

# Each pass recomputes the margins by applying the trees finished since the last checkpoint.
_PASSES_PER_CHECKPOINT = 16
# Other storage levels compress the blocks, which would require decompressing them on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_SHARDS_PER_MERGE = 128
_SHARDS_PER_LANE_TASK = 4
# Up to this size, merging a pass's histograms on the driver is cheaper than a reduce stage.
_COLLECTED_BYTES = 16 * 1024 * 1024


class _FitState:
    """Mutable training state for one ensemble."""

    def __init__(
        self, training_set: TrainingSet, splits: CandidateSplits, params: BoostingParams
    ):
        self.cuts, self.settings = splits, params
        self.intercept = math.log(training_set.positives / training_set.negatives)
        self.trees = np.full((params.trees, 2**params.depth), NO_CUT, np.int32)
        self.leaf_values, self.leaf_rows = np.zeros((2, *self.trees.shape))
        self.stored = self.finished = 0
        self.growing: list[tuple[int, int, np.ndarray]] = []
        self._plant()

    def _plant(self) -> None:
        if (tree_idx := self.finished + len(self.growing)) < self.settings.trees:
            self.growing.append((tree_idx, 0, np.arange(min(1, self.settings.depth))))

    def request(self) -> PassRequest:
        trees = self.trees[self.stored : self.finished + len(self.growing)]
        leaf_values = self.leaf_values[self.stored : self.finished]
        return PassRequest(self.cuts, self.settings, trees, leaf_values, self.growing)

    def coming_draws(self) -> set[tuple[int, float, int]]:
        """Return (seed, fraction, tree index) for each row sample needed before the next checkpoint."""
        params = self.settings
        n_started = self.finished + len(self.growing)
        tree_indices = range(
            self.finished, min(params.trees, n_started + _PASSES_PER_CHECKPOINT - 2)
        )
        return {
            (params.seed, params.row_share, i)
            for i in tree_indices
            if params.row_share < 1
        }

    def advance(self, best_splits: list[tuple[np.ndarray, np.ndarray]]) -> None:
        params, still_growing = self.settings, []
        for (tree_idx, level, _), (splits, child_sums) in zip(
            self.growing, best_splits, strict=True
        ):
            self.trees[tree_idx, 2**level : 2 ** (level + 1)] = splits
            if level + 1 < params.depth:
                can_split = (splits != NO_CUT).repeat(2) & (
                    child_sums[2] >= 2 * params.min_leaf_rows
                )
                still_growing.append((tree_idx, level + 1, np.flatnonzero(can_split)))
            else:
                leaf_sums = child_sums[:, : 2**params.depth]
                self.leaf_values[tree_idx] = params.learning_rate * newton_step(
                    leaf_sums, params
                )
                self.leaf_rows[tree_idx] = leaf_sums[2]
                self.finished += 1
        self.growing = still_growing
        self._plant()

    def model(self) -> BoostedScore:
        return BoostedScore(
            intercept=self.intercept,
            columns=np.append(self.cuts.columns, -1)[self.trees].tolist(),
            thresholds=np.append(self.cuts.thresholds, 0.0)[self.trees].tolist(),
            leaf_values=self.leaf_values.tolist(),
            leaf_rows=self.leaf_rows.tolist(),
        )


def boost(
    fit_specs: Sequence[tuple[TrainingSet, BoostingParams]],
) -> list[BoostedScore]:
    """Fit one ensemble per (training set, parameters) pair. Pairs may share a training set."""
    register_pickle_by_value(gradient_sums)
    datasets = list({id(dataset): dataset for dataset, _ in fit_specs}.values())
    spark = datasets[0].designs.sparkSession
    n_shards = max(map(shard_count, datasets))
    results = run_concurrently(
        spark, [partial(into_shards, dataset, n_shards) for dataset in datasets]
    )
    sharded = dict(zip(map(id, datasets), results, strict=True))
    fits = [
        _FitState(dataset, sharded[id(dataset)].cuts, params)
        for dataset, params in fit_specs
    ]

    n_cores = spark.sparkContext.defaultParallelism
    n_shard_groups, n_fit_groups = _plan_task_layout(
        n_cores, len(datasets), len(fits), n_shards
    )
    block_rdds = []
    for dataset in datasets:
        dataset_fits = {
            i: fits[i]
            for i, (fit_dataset, _) in enumerate(fit_specs)
            if fit_dataset is dataset
        }
        block_rdds.append(
            _build_blocks(
                sharded[id(dataset)].rows,
                dataset_fits,
                n_shards,
                n_shard_groups,
                n_fit_groups,
            )
        )
    blocks = _checkpoint_blocks(spark.sparkContext.union(block_rdds), fits)

    for iteration in count(1):
        requests = {
            fit_id: fit.request() for fit_id, fit in enumerate(fits) if fit.growing
        }
        if not requests:
            break
        if iteration % _PASSES_PER_CHECKPOINT:
            for fit_id, best_splits in _compute_splits(
                blocks, requests, n_shards, n_shard_groups
            ):
                fits[fit_id].advance(best_splits)
        else:
            old_blocks = blocks
            blocks = _checkpoint_blocks(_with_current_margins(blocks, requests), fits)
            old_blocks.unpersist()
            for fit in fits:
                fit.stored = fit.finished
    blocks.unpersist()
    return [fit.model() for fit in fits]


def _plan_task_layout(
    n_cores: int, n_datasets: int, n_fits: int, n_shards: int
) -> tuple[int, int]:
    """Return the number of shard groups and fit groups (lanes) per training set.

    Each task handles one shard group and one fit group, and the tasks fill the cores in full waves.
    Each shard group adds a histogram per fit to the shuffle, so parallelising across fits is
    preferred as long as the shard groups stay small.
    """
    n_tasks = n_cores // math.gcd(n_cores, n_datasets)
    n_shard_groups = min(
        n_shards,
        n_tasks,
        max(math.ceil(n_shards / _SHARDS_PER_LANE_TASK), n_cores // n_fits),
    )
    return n_shard_groups, (
        n_tasks // n_shard_groups if n_shards > 1 else max(1, n_cores // n_datasets)
    )


def _build_blocks(
    rdd: RDD,
    fits: dict[int, _FitState],
    n_shards: int,
    n_shard_groups: int,
    n_fit_groups: int,
) -> RDD:
    """Build one block per shard and fit group, holding the shard and each fit's initial margins."""
    splits, intercept = next((fit.cuts, fit.intercept) for fit in fits.values())
    sorted_fit_ids = sorted(fits, key=lambda fit_id: -fits[fit_id].settings.trees)
    fit_groups = [
        sorted_fit_ids[i::n_fit_groups] for i in range(min(n_fit_groups, len(fits)))
    ]

    def to_keyed_blocks(entry: tuple[int, np.ndarray, np.ndarray]) -> Iterator:
        shard_id, design_matrix, class_counts = entry
        shard = Shard.of(shard_id, splits, design_matrix, class_counts)
        for fit_group_id, fit_ids in enumerate(fit_groups):
            margins = dict.fromkeys(fit_ids, np.full(len(design_matrix), intercept))
            yield fit_group_id * n_shard_groups + shard_id * n_shard_groups // n_shards, (
                shard,
                margins,
            )

    # Put adjacent shards in one partition so their histograms are combined before the shuffle.
    return (
        rdd.flatMap(to_keyed_blocks)
        .partitionBy(n_shard_groups * len(fit_groups), lambda key: key)
        .values()
    )


def _checkpoint_blocks(blocks: RDD, fits: list[_FitState]) -> RDD:
    """Checkpoint the blocks, then cache them with precomputed row samples for upcoming trees.

    A sample is reused for every level of its tree and by all fits with the same seed and sampling
    fraction. Samples can be recomputed, so they are excluded from the checkpoint.
    """
    blocks.persist(_STORAGE_LEVEL).checkpoint()
    blocks.count()
    sample_keys_by_fit = [fit.coming_draws() for fit in fits]
    if not any(sample_keys_by_fit):
        return blocks

    def add_samples(block: tuple[Shard, dict]) -> tuple[Shard, dict]:
        shard, margins = block
        sample_keys = set().union(*(sample_keys_by_fit[fit_id] for fit_id in margins))
        return (
            shard._replace(draws={key: shard.drawn_rows(*key) for key in sample_keys}),
            margins,
        )

    blocks_with_samples = blocks.map(add_samples).persist(_STORAGE_LEVEL)
    blocks_with_samples.count()
    blocks.unpersist()
    return blocks_with_samples


def _compute_splits(
    blocks: RDD, requests: dict[int, PassRequest], n_shards: int, n_shard_groups: int
) -> list[tuple]:
    """Run one pass and return each fit's id with the best splits for its unfinished trees."""

    def sum_gradients(partition: Iterator[tuple[Shard, dict]]) -> Iterator:
        shard_ids, sums = {}, {}
        for shard, margins in partition:
            for fit_id in margins.keys() & requests.keys():
                shard_sums = gradient_sums(shard, margins[fit_id], requests[fit_id])
                shard_ids[fit_id] = shard.number
                sums[fit_id] = (
                    add_sums(sums[fit_id], shard_sums) if fit_id in sums else shard_sums
                )
        return (((fit_id, shard_ids[fit_id]), sums[fit_id]) for fit_id in sums)

    def rekey_for_merge(entry: tuple) -> tuple:
        (fit_id, shard_id), sums = entry
        return (fit_id, shard_id // _SHARDS_PER_MERGE), sums

    def select_splits(entry: tuple) -> tuple:
        (fit_id, _), sums = entry
        return fit_id, find_best_splits(sums, requests[fit_id])

    histograms = blocks.mapPartitions(sum_gradients)
    if n_shard_groups == 1:
        return histograms.map(select_splits).collect()
    if (
        n_shard_groups * sum(map(_histogram_bytes, requests.values()))
        <= _COLLECTED_BYTES
    ):
        sums_by_fit = defaultdict(list)
        for (fit_id, _), sums in histograms.collect():
            sums_by_fit[fit_id].append(sums)
        return [
            (i, find_best_splits(reduce(add_sums, sums_by_fit[i]), requests[i]))
            for i in sums_by_fit
        ]
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _SHARDS_PER_MERGE)
        n_partitions = min(len(requests) * n_shards, blocks.getNumPartitions())
        histograms = histograms.map(rekey_for_merge).reduceByKey(add_sums, n_partitions)
    return histograms.map(select_splits).collect()


def _histogram_bytes(request: PassRequest) -> int:
    """Return the maximum histogram size: three doubles per split and node, for any row count."""
    return 3 * 8 * (len(request.cuts.columns) + 1) * 2**request.settings.depth


def _with_current_margins(blocks: RDD, requests: dict[int, PassRequest]) -> RDD:
    def update_margins(block: tuple[Shard, dict]) -> Iterator[tuple[Shard, dict]]:
        shard, margins = block
        if active_fit_ids := margins.keys() & requests.keys():
            updated = {
                i: current_margins(shard, margins[i], requests[i])
                for i in active_fit_ids
            }
            yield shard._replace(draws={}), updated

    # The union drops Python references to earlier RDDs so their checkpoints can be cleaned up.
    return blocks.context.union([blocks]).flatMap(update_margins)
