"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cartilha.operators.joins import Lookup
from cartilha.session import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``label``, its component's minimum id, from (``node``, ``other``) edges.

    The minimum node of each component is omitted. Large-star and small-star steps alternate until
    the graph is a star forest, which takes a logarithmic number of iterations even on a long chain
    (Kiveris et al., 2014, "Connected components in MapReduce and beyond"). No step collects all
    neighbours of a node in one task.
    """
    oriented_df = pairs_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("label")
    )
    edges_df = checkpoint(oriented_df.filter(col("node") != col("label")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def _min_neighbours(edges_df: DataFrame, join_key: str) -> Lookup:
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("label").alias("lowest"))
    return Lookup(min_neighbours_df.withColumnRenamed("node", join_key), [join_key])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = _min_neighbours(edges_df, "label").attach(edges_df)
    return joined_df.select("node", coalesce("lowest", "label").alias("label"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source = when(col("label") == col("lowest"), col("node")).otherwise(col("label"))
    joined_df = _min_neighbours(edges_df, "node").attach(edges_df)
    return joined_df.select(source.alias("node"), col("lowest").alias("label"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("label", "node")).alias("is_upper", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_upper") == 1) & (col("n") > 1)).count() == 0
