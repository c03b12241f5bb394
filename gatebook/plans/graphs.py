"""Graph algorithms on edge tables that never collect a node's neighbours into a single row or task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from gatebook.plans.frames import union_all
from gatebook.plans.joins import lookup_join
from gatebook.plans.scratch import ScratchTable, materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` for every non-isolated node. A component's id is its minimum node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014) until every component is a star. The edge count never grows, and a path graph
    converges in a logarithmic number of iterations.
    """
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edge_table = ScratchTable(oriented_edges.distinct().withColumn("moved", lit(True)))
    while edge_table.rows.filter("moved").count():
        edge_table.replace(_small_star(_large_star(edge_table.rows)))
    leaves = edge_table.rows.select(
        col("high").alias("node"), col("low").alias("component")
    )
    return leaves.union(leaves.select("component", "component").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, parents, "low").select(
        "high",
        coalesce("parent", "low").alias("low"),
        col("parent").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    is_reparented = col("low") != col("parent")
    child = when(is_reparented, col("low")).otherwise(col("high"))
    return (
        lookup_join(edges, parents, "high")
        .groupBy(child.alias("high"), col("parent").alias("low"))
        .agg(bool_or(is_reparented | col("moved")).alias("moved"))
    )


def components_by_shared_key(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute :func:`connected_components` over nodes that share a value of ``keys``.

    Each node is linked to the minimum node with the same value, which connects a group without generating all pairs.
    """
    anchors = df.groupBy(*keys).agg(
        F.min(node_col).alias("_anchor"), F.max(node_col).alias("_last")
    )
    shared_keys_df = anchors.filter(col("_anchor") < col("_last"))
    return connected_components(
        lookup_join(df, shared_keys_df, keys, "inner"), node_col, "_anchor"
    )


def bipartite_core(
    edges: DataFrame, left_col: str, right_col: str, min_degree: int
) -> DataFrame:
    """Return the k-core: the largest subset of the distinct ``edges`` where every node has degree >= ``min_degree``.

    Adds ``left_degree`` and ``right_degree``. Nodes below ``min_degree`` are pruned until none remain. The edges are
    materialized once. Each iteration looks up only the edges of newly pruned nodes and decrements a degree table.
    """
    stored_edges = materialize(edges.select(left_col, right_col))
    is_low_degree = col("count") < min_degree
    degrees = ScratchTable(
        stored_edges.groupingSets(
            [[left_col], [right_col]], left_col, right_col
        ).count()
    )
    while not degrees.rows.filter(is_low_degree).isEmpty():
        # Materialize the pruned nodes so that Spark knows their size and can broadcast a small set to avoid a shuffle.
        pruned = ScratchTable(degrees.rows.filter(is_low_degree))
        decrements = (
            lookup_join(
                stored_edges, pruned.rows.select(side), side, "left_semi"
            ).select(other_side, lit(-1).alias("count"))
            for side, other_side in ((left_col, right_col), (right_col, left_col))
        )
        by_node = union_all([degrees.rows.filter(~is_low_degree), *decrements]).groupBy(
            left_col, right_col
        )
        degrees.replace(
            by_node.agg(F.sum("count").alias("count")).filter(col("count") > 0)
        )
        pruned.drop()
    with_left_degree = lookup_join(
        stored_edges,
        degrees.rows.select(left_col, col("count").alias("left_degree")),
        left_col,
        "inner",
    )
    return lookup_join(
        with_left_degree,
        degrees.rows.select(right_col, col("count").alias("right_degree")),
        right_col,
        "inner",
    )
