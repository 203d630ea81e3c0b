"""Select the highest-scoring conversations from reply trees using only Spark SQL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_or,
    col,
    desc,
    desc_nulls_last,
    inline,
    lit,
    nullifzero,
    struct,
    when,
)

from cartilha.functions.numbers import nan_to_null
from cartilha.operators.joins import Lookup
from cartilha.session import checkpoint

_NODE_KEYS = ("tree_id", "message_id")
_BRANCH_KEYS = ("tree_id", "leaf_id")


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (conv_id, turn, role, text) to reply trees.

    Each row's parent is the previous row, ordered by turn, role and text with nulls last.
    Duplicate rows are preserved.
    """
    sort_keys = (asc_nulls_last("turn"), asc_nulls_last("role"), asc_nulls_last("text"))
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    # Rename conv_id after the window so that Spark still recognises the existing partitioning.
    return turns.withColumn("message_id", row_number).select(
        col("conv_id").alias("tree_id"),
        "message_id",
        nullifzero(col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the top-ranked root-to-leaf paths of each tree, one row per path and message.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by mean score, then length (both descending), then smallest leaf id, and the
    top ``branches`` per tree are kept. The result has ``tree_id``, ``leaf_id``, ``branch_rank``,
    ``branch_score``, ``position`` (zero-based), ``message_id``, ``role`` and ``text``.

    A message with a null or missing parent is a root. Messages with a null id are dropped, as are
    those in or descending from a cycle, which have no root. Rows that share an id are deduplicated,
    keeping the maximum by score, text, role and parent. Null and NaN scores are excluded from the
    mean, and unscored paths rank last. A null tree id is treated as a regular key. Empty input
    gives empty output, and other columns are ignored.
    """
    score = nan_to_null(col("score").cast("double")).alias("score")
    nodes = checkpoint(
        messages.filter(col("message_id").isNotNull())
        .groupBy(*_NODE_KEYS)
        .agg(F.max(struct(score, "text", "role", "parent_id")).alias("message"))
        .select(*_NODE_KEYS, "message.*")
    )
    path_nodes = checkpoint(_leaf_to_root_paths(nodes.drop("role", "text")))

    # Decimal sums are order-independent, so branches with equal scores tie exactly.
    mean_score = avg(col("score").try_cast("decimal(28, 9)")).cast("double")
    paths = path_nodes.groupBy(*_BRANCH_KEYS).agg(
        mean_score.alias("branch_score"),
        F.max("height").alias("depth"),
        bool_or("is_root").alias("has_root"),
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc_nulls_last("branch_score"), desc("depth"), "leaf_id"
    )
    ranked = paths.filter("has_root").withColumn(
        "branch_rank", F.row_number().over(rank_window)
    )
    selected = Lookup(
        ranked.filter(col("branch_rank") <= branches), _BRANCH_KEYS
    ).attach(path_nodes, "inner")
    position = (col("depth") - col("height")).alias("position")
    positions = selected.select(
        *_BRANCH_KEYS, "branch_rank", "branch_score", position, "message_id"
    )
    return (
        Lookup(positions, _NODE_KEYS)
        .attach(nodes, "inner")
        .select(*positions.columns, "role", "text")
    )


def _leaf_to_root_paths(nodes: DataFrame) -> DataFrame:
    """Return the messages on each leaf-to-root path, with their ``height`` above the leaf.

    Uses binary lifting: repeated self-joins of the parent table give the 2nd, 4th, ... ancestors.
    Each jump table doubles the known part of every path, so the join count is logarithmic in depth.
    """
    edges = nodes.select(*_NODE_KEYS, col("parent_id").alias("above"))
    existing_ids = Lookup(
        nodes.select("tree_id", col("message_id").alias("above")), ["tree_id", "above"]
    )
    jump_tables = [Lookup(existing_ids.attach(edges, "left_semi"), _NODE_KEYS)]
    # Path length is bounded by tree size, so any longer jump must be following a cycle.
    max_tree_size = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** len(jump_tables) < max_tree_size and not jump_tables[-1].is_empty:
        first_hop = jump_tables[-1].table.toDF("tree_id", "origin", "message_id")
        second_hop = jump_tables[-1].attach(first_hop, "inner").drop("message_id")
        jump_tables.append(
            Lookup(second_hop.withColumnRenamed("origin", "message_id"), _NODE_KEYS)
        )

    parents = Lookup(
        jump_tables[0].table.select("tree_id", "above").distinct().toDF(*_NODE_KEYS),
        _NODE_KEYS,
    )
    leaves = parents.attach(nodes.select(*_NODE_KEYS), "left_anti")
    path_nodes = leaves.withColumns(
        {"leaf_id": col("message_id"), "height": lit(0).cast("long")}
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node = struct("message_id", "height")
        ancestor = struct(
            col("above").alias("message_id"), (col("height") + 2**level).alias("height")
        )
        expanded = when(col("above").isNull(), array(node)).otherwise(
            array(node, ancestor)
        )
        path_nodes = jump_table.attach(path_nodes).select(
            *_BRANCH_KEYS, inline(expanded)
        )

    node_attrs = (
        jump_tables[0]
        .attach(nodes)
        .select(*_NODE_KEYS, "score", col("above").isNull().alias("is_root"))
    )
    return Lookup(node_attrs, _NODE_KEYS).attach(path_nodes)
