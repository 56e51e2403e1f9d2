"""Connected components by hooking and shortcutting (Liu and Tarjan, SOSA 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from cardsentry.operators.joins import join_on_keys
from cardsentry.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its connected component.

    ``edges`` must be materialized, with each edge pointing from a ``node`` to a smaller ``parent``.

    Each iteration hooks every node to its smallest neighbour, halves the depth of the resulting trees, and moves
    the remaining edges up those trees, so a chain converges in a logarithmic number of iterations. The edge count
    never grows, adjacency lists are never collected, and every iteration is materialized.
    """
    node, parent = col("node"), col("parent")
    while True:
        hooks = materialize(edges.groupBy("node").agg(F.min("parent").alias("parent")))
        joined = join_on_keys(
            edges.select("node", "parent"),
            hooks.toDF("parent", "grandparent"),
            ["parent"],
            "left",
        )
        joined = join_on_keys(joined, hooks.toDF("node", "hook"), ["node"], "inner")
        endpoints = expr("IF(parent = hook, node, hook)"), coalesce(
            "grandparent", "parent"
        )
        new_node = greatest(*endpoints)
        new_parent = least(*endpoints)
        changed = (new_node != node) | (new_parent != parent)
        updated_edges = joined.select(
            new_node.alias("node"), new_parent.alias("parent"), changed.alias("moved")
        )
        edges = materialize(updated_edges.where(node != parent))
        if edges.where("moved").isEmpty():
            return hooks
