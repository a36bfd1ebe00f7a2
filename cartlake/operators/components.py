"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, the edge count never increases, and a node's
adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from cartlake.operators.joins import lookup
from cartlake.storage.scratch import Scratch, materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves, and nodes connected only to themselves or to null, are omitted.
    """
    valid_edges = edges.toDF("a", "b").where("a != b")
    with Scratch(edges.sparkSession, "links") as scratch:
        parent_edges = scratch.keep(
            valid_edges.selectExpr(
                "greatest(a, b) AS node", "least(a, b) AS root"
            ).distinct()
        )
        while not _is_star_forest(parent_edges):
            parent_edges = scratch.keep(_small_star(_large_star(parent_edges)))
        return materialize(parent_edges, "roots")


def _smallest_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect the larger neighbours of each node to its smallest neighbour."""
    joined = lookup(
        edges, _smallest_roots(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _smallest_roots(edges), "node", "inner")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, has_root)"
    )
    return (
        endpoints.groupBy("member")
        .agg(expr("any(has_root) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
