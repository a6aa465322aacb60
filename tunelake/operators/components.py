"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step halves
long paths and never increases the edge count, so the number of steps is logarithmic in the
component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.joins import lookup_join
from tunelake.workspace import materialize, scratch


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Nodes with no edge to another node are omitted.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    with scratch(edge_list.sparkSession) as workspace:
        edges = workspace.keep(edges.filter("high > low").distinct())
        while not _is_star_forest(edges):
            edges = workspace.keep(_small_star(workspace.keep(_large_star(edges))))
        roots = edges.select(F.col("low").alias("high"), "low").distinct()
        return materialize(edges.unionByName(roots).toDF("node", "root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = lookup_join(edges, min_neighbors, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = lookup_join(edges, min_neighbors, ["high"])
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbor has no other neighbor."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.count("*").alias("all"), F.sum("is_high").alias("down")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("all") > 1)).isEmpty()
