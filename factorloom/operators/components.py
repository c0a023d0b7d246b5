"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.salting import salted_join, with_group_aggregates
from factorloom.sources.scratch import write_scratch_table


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to the smallest node in its component, as (`node`, `root`).

    Root nodes have no row of their own. The iteration count is logarithmic in the longest path, and the edge count
    never grows. High-degree nodes are handled by aggregation and salted joins, so no task receives all their edges.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = write_scratch_table(edges.distinct())
    while not _has_converged(edges):
        edges = write_scratch_table(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = salted_join(edges, min_neighbours, ["root"], salt_by=["node"], how="left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = with_group_aggregates(
        edges, ["node"], F.min("root").alias("smallest"), salt_by=["root"]
    )
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, has_root)"
    )
    return (
        endpoints.groupBy("member")
        .agg(F.expr("any(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
