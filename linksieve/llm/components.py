"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.llm.corpus import join_aggregate
from linksieve.sources.files import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's smallest node.

    ``edges`` has two long columns. The number of iterations is logarithmic in the component size.
    Each iteration is materialized, so losing an executor only recomputes its part of one iteration.
    No step collects a node's neighbours: minima use partial aggregation, and the joins let adaptive
    query execution (AQE) split skewed partitions when one root has most of the edges.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current_edges = stage(
        oriented_edges.where(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = stage(_small_star(_large_star(current_edges)), "links")
    return current_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_aggregate(edges, min_neighbours_df, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = join_aggregate(edges, _min_neighbours(edges), "node")
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees_df.where((F.col("side") == 0) & (F.col("degree") > 1)).count() == 0
