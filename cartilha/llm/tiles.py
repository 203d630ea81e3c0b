"""Tiled similarity self-join within groups, with bounded task size even for skewed groups.

A group too large for one task is split into slices, and each tile compares a pair of slices. A
tile emits a spanning forest of its similar members rather than all pairs, so it has fewer edges
than rows. Only members flagged ``loose`` initiate comparisons. The rest are never compared with
each other, so a large group with few loose members takes linear time.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from cartilha.functions.numbers import clip, total
from cartilha.operators.joins import Lookup
from cartilha.session import checkpoint

# Takes a tile's payloads and returns a predicate over (query index, sorted candidate indices).
Comparison = Callable[[Sequence], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = ("group", "low", "high")
_TILE_ROW_COLUMNS = (*_TILE_KEYS, "slice", "loose", "node", "label", "payload")
_LINKS_PER_BATCH = 10_000
_BYTES_PER_COPIED_BYTE = 4
# The threshold for splitting a group and the minimum slice size, as fractions of slice_bytes.
_CROWDED, _FINEST_SLICE = 1 / 8, 1 / 64


def link_similar(
    members: DataFrame, payloads: DataFrame, comparison: Comparison, slice_bytes: int
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting each loose member to all similar group members.

    ``members`` has ``group``, ``node``, ``loose``, ``bytes`` (the size of the node's payload) and
    ``label``; members with equal labels are not compared. ``payloads`` has ``node`` and
    ``payload``, and only the required rows are shuffled by tile.
    """
    with_payloads = Lookup(_assign_slices(members, slice_bytes), ["node"]).attach(
        payloads, "inner"
    )
    replicated = with_payloads.select(
        "*", explode(sequence(lit(0), col("reach") - 1)).alias("partner")
    )
    tile_rows = (
        replicated.withColumns(
            {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
        )
        .select(*_TILE_ROW_COLUMNS)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "slice", desc("loose"), "node")
    )
    return checkpoint(
        tile_rows.mapInArrow(partial(_link_tiles, comparison), "node long, other long")
    )


def _assign_slices(members: DataFrame, slice_bytes: int) -> DataFrame:
    """Assign each member a ``slice`` and a ``reach``, which pairs it with slices ``[0, reach)``.

    In an oversized group, loose members are hashed to the first slices and other members to the
    rest. Loose members are replicated to each remaining slice, so the less loose data there is,
    the smaller those slices can be.
    """
    is_loose = col("loose")
    loose_bytes = col("loose_bytes")
    other_bytes = col("other_bytes")
    group_sizes = members.groupBy("group").agg(
        total("bytes", where=is_loose).alias("loose_bytes"),
        total("bytes", where=~is_loose).alias("other_bytes"),
    )
    other_slice_bytes = clip(
        _BYTES_PER_COPIED_BYTE * loose_bytes, slice_bytes * _FINEST_SLICE, slice_bytes
    )
    slice_counts = group_sizes.filter(
        loose_bytes + other_bytes > slice_bytes * _CROWDED
    ).select(
        "group",
        ceil(loose_bytes / slice_bytes).alias("loose_slices"),
        ceil(other_bytes / other_slice_bytes).alias("other_slices"),
    )
    oversized_groups = Lookup(slice_counts, ["group"])
    loose_slices = col("loose_slices")
    other_slices = col("other_slices")
    node_hash = xxhash64("node")
    slice_id = when(is_loose, pmod(node_hash, loose_slices)).otherwise(
        loose_slices + pmod(node_hash, other_slices)
    )
    n_partner_slices = when(is_loose, loose_slices + other_slices).otherwise(
        loose_slices
    )
    return oversized_groups.attach(members).select(
        "group",
        "node",
        "label",
        "loose",
        zeroifnull(slice_id).alias("slice"),
        greatest(n_partner_slices, lit(1)).alias("reach"),
    )


def _link_tiles(
    comparison: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch), strict=True
        )

    tiles = groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(0, 1, 2)
    )
    edges = (
        edge for _, tile in tiles for edge in _spanning_forest(comparison, list(tile))
    )
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        nodes, neighbours = np.array(edge_batch, np.int64).T
        yield pa.record_batch({"node": nodes, "other": neighbours})


def _spanning_forest(
    comparison: Comparison, tile: list[tuple]
) -> Iterator[tuple[int, int]]:
    _, (low, *_), (high, *_), slices, is_loose, nodes, labels, payloads = zip(
        *tile, strict=True
    )
    slices = np.array(slices)
    labels = np.array(labels)
    is_similar = comparison(payloads)
    components = np.arange(len(tile))
    is_pending = slices == high
    for query in np.flatnonzero((slices == low) & is_loose):
        is_pending[query] = False
        candidates = np.flatnonzero(
            is_pending & (components != components[query]) & (labels != labels[query])
        )
        if len(candidates) and len(
            matches := candidates[is_similar(query, candidates)]
        ):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[query]
            yield from (
                (nodes[match], nodes[query]) for match in matches[first_indices]
            )
