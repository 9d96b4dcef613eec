"""Connected components of a graph held as an edge table.

Alternates two steps until the edges no longer change. The *large star* step
links every neighbour larger than a node to the smallest node it can see; the
*small star* step links a node's smaller neighbours, and the node itself, to
the smallest of them. Both keep the components intact and only ever lower the
far end of an edge, so the loop always ends, at one star per component around
its smallest node. The number of rounds grows with the logarithm of the
longest path, and the edge table never grows, whatever the shape of the graph.

Each step is a minimum per node (combined before the shuffle) joined back to
the edges, so a node with very many neighbours is split like any skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlens.runtime import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Edges are (child, parent) with parent < child, as for the small star."""
    seen = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    lowest = (seen.groupBy("child").agg(F.min("parent").alias("low"))
              .select("child", F.least("child", "low").alias("low")))
    # A node's larger neighbours are exactly the children of its (child, parent) edges.
    hubs = lowest.select(F.col("child").alias("parent"), "low")
    return edges.join(hubs, "parent").select("child", F.col("low").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("child").agg(F.min("parent").alias("low"))
    moved = (edges.join(lowest, "child").where(F.col("parent") != F.col("low"))
             .select(F.col("parent").alias("child"), F.col("low").alias("parent")))
    return moved.unionByName(lowest.select("child", F.col("low").alias("parent"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest of the edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent")),
                           F.sum(F.xxhash64("parent", "child").cast("decimal(38,0)"))).first())


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, label) for every node that has an edge to another: the smallest node of its component.

    ``edges`` may list an edge in one direction or both, repeat it, or link a
    node to itself; rows with a null end are ignored. Nodes without an edge do
    not appear, as each is a component of its own. No edges give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (edges.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
               .distinct().checkpoint(eager=True))
    state = _state(current)
    while state[0]:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _state(current)
        if after == state:
            break
        state = after
    roots = current.select(F.col("parent").alias("node"), F.col("parent").alias("label")).distinct()
    return current.select(F.col("child").alias("node"), F.col("parent").alias("label")).unionByName(roots)
