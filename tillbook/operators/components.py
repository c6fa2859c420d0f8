"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in the length of the longest path, and the edge list never grows. Neighbours
are only ever aggregated to their minimum, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import make_iterative_materializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node in its component.

    Root nodes themselves get no row.
    """
    endpoint_columns = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    ).where("high > low")
    materialize_step = make_iterative_materializer()
    oriented_edges = materialize_step(oriented_edges.distinct())
    while not _has_converged(oriented_edges):
        oriented_edges = materialize_step(
            _small_star(materialize_step(_large_star(oriented_edges)))
        )
    return oriented_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_high) AND count(*) > 1 AS loose"))
        .where("loose")
        .isEmpty()
    )
