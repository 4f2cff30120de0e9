"""Connected components for graphs of any size and depth.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and a long chain
converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import stage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has columns ``high`` and ``low``, the larger and smaller endpoint of each edge, and
    may contain duplicates.
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1").alias("busy")
    )
    return node_flags_df.filter("busy").isEmpty()
