"""Connected components of graphs of any size and shape.

Edges are rewritten in alternating passes that tie every node to the smallest node it can
see (large stars over all neighbours, then small stars over smaller ones), until each
component is one star around its smallest node. The number of passes grows with the
logarithm of a chain's length, not with the length, and there is no limit on it. Each pass
groups with map-side minima and is checkpointed to the shared folder, so the lineage stays
one pass deep and lost executors cost one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` of every node on an edge; a component is named by its smallest node.

    Both columns have the same type. Edges with a null end are ignored; a node whose only
    edges lead to itself has no row. Direction and repetition of edges do not matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    u, v = F.col(left), F.col(right)
    edges = edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def id_components(edges: DataFrame, left_nodes: DataFrame, left: str, right: str,
                  left_kind: str, right_kind: str) -> DataFrame:
    """``kind, id, component, component_size`` for every node of a two-sided id graph.

    ``edges`` has columns ``left`` and ``right`` (both non-null), whose ids are separate
    namespaces; ``left_nodes`` has column ``left`` and lists every left id, with or without
    an edge. The component label is the smallest right id in the component, or the left id
    of an isolated left node.
    """
    # Right ids sort before left ones, so each component is named by its smallest right id.
    node = lambda side, column: F.struct(F.lit(side).alias("side"), F.col(column).cast("string").alias("id"))
    linked = connected_components(edges.select(node(1, left).alias("l"), node(0, right).alias("r")), "l", "r")
    alone = left_nodes.where(F.col(left).isNotNull()).select(node(1, left).alias("node")).distinct() \
        .join(linked, "node", "left_anti").select("node", F.col("node").alias("component"))
    nodes = linked.unionByName(alone)
    sizes = nodes.groupBy("component").agg(F.count("*").alias("component_size"))
    return nodes.join(sizes, "component").select(
        F.when(F.col("node.side") == 0, right_kind).otherwise(left_kind).alias("kind"),
        F.col("node.id").alias("id"), F.col("component.id").alias("component"), "component_size")
