"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and the number of iterations is logarithmic rather than linear in path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.skew import with_group_aggregates
from barmill.session import materialize_as_table


def with_connected_component(
    nodes: DataFrame, key: str, links: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the smallest key in each node's connected component.

    ``links`` is an undirected edge list with two key columns. Isolated nodes get their own key.
    """
    src, dst = (links[column] for column in links.columns)
    edges = links.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    edges = materialize_as_table(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_table(_small_star(_large_star(edges)))
    roots = edges.toDF(key, output_column)
    return nodes.join(roots, key, "left").withColumn(
        output_column, F.coalesce(output_column, key)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, to a smaller node."""
    is_smaller_neighbour = F.col("neighbour") < F.col("node")
    not_converged = F.bool_or(is_smaller_neighbour) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_smallest_neighbour(_symmetrize_edges(edges))
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("node", "smallest").alias("neighbour"),
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    is_smallest = F.col("neighbour") == F.col("smallest")
    source_node = F.when(is_smallest, F.col("node")).otherwise(F.col("neighbour"))
    return (
        _with_smallest_neighbour(edges)
        .select(source_node.alias("node"), F.col("smallest").alias("neighbour"))
        .distinct()
    )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "neighbour", smallest=(F.min, F.col("neighbour"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))
