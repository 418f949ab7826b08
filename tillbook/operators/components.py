"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of iterations grows with the logarithm of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillbook.operators.joins import lookup_join
from tillbook.sinks.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes and nodes with only self-loops are omitted.
    """
    edges = _canonicalise_edges(edge_list)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _canonicalise_edges(edge_list: DataFrame) -> DataFrame:
    """Orient edges from ``high`` to ``low``, drop self-loops and duplicates, and stage them to truncate lineage."""
    edges = edge_list.toDF("a", "b").filter("a != b")
    return stage(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return _canonicalise_edges(
        lookup_join(edges, min_neighbours, "low").selectExpr(
            "high", "coalesce(lowest, low)"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges, _min_neighbours(edges), "high")
    return _canonicalise_edges(
        joined_df.selectExpr("IF(low = lowest, high, low)", "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``high`` endpoint has degree 1, which makes each component a star."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(end = 'high') AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
