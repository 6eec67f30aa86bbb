"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size rather than with its diameter, and no step collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize


def find_connected_components(
    edges: DataFrame, folder: str, estimated_rows: int | None = None
) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` has columns ``node`` and ``parent``, with ``parent < node``. The smallest node has no output row of its
    own. Every iteration, including the last, is materialized under ``folder`` in files sized for ``estimated_rows``
    edges.
    """
    edges = materialize(edges.distinct(), folder, about_rows=estimated_rows)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges)), folder, about_rows=estimated_rows
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its parent, if there is one."""
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    return lookup_join(edges, grandparents, "parent").selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined_df = lookup_join(edges, min_parents, "node", "inner")
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, children)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.max("children").alias("children")
    )
    return node_stats.filter("parents + children > 1").isEmpty()
