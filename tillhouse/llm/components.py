"""Connected components of a large graph, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `id` in a two-column edge list to its `root`, the smallest id in its component.

    Self-loops and edges with a null endpoint are ignored. Each iteration is materialized to shared storage and shortens
    long paths by a constant factor. No step collects a node's adjacency list.
    """
    valid_edges = edge_list.toDF("one", "other").where("one <> other")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(one, other) AS id", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("id")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("id", "root")
    )
    return salted_join(edges, min_neighbours, "root").selectExpr(
        "id", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = lookup_join(
        edges, edges.groupBy("id").agg(F.min("root").alias("smallest")), "id"
    )
    return edges_with_min.selectExpr(
        "if(root = smallest, id, root) AS id", "smallest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr("stack(2, id, true, root, false) AS (id, is_larger)")
    return (
        nodes.groupBy("id")
        .agg(expr("any(is_larger) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
