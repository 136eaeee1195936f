"""Connected components of a link table, by alternating star contraction.

Every step is a grouped minimum (combined map-side) and a join back on the node, so a node that
holds a third of all links is split by adaptive execution like any other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.ordering import materialize


def _stars(arcs: DataFrame) -> DataFrame:
    """Per source node, the smallest node among itself and its targets, on every arc of the node."""
    least = arcs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return arcs.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``: its smallest reachable node.

    ``links`` has two columns ``a`` and ``b`` of one comparable type.  Direction, repeated links
    and links of a node to itself make no difference; rows with a null end are ignored.  Nodes
    that only link to themselves are left out, as are nodes without links.
    """
    edges = materialize(links.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        down = large.distinct()
        starred = _stars(down)
        small = starred.select(F.col("b").alias("a"), F.col("m").alias("b")).union(starred.select("a", "m"))
        edges = materialize(small.where("a <> b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
