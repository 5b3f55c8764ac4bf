"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (a, b): columns node, component.

    The component is named by its smallest node.  Each round points nodes at the
    smallest neighbour seen, first across larger and then across smaller
    neighbours, until every component is a star; rounds grow with the logarithm
    of the graph, and each one is checkpointed.  Self-loops, repeated edges and
    an empty table are allowed.
    """
    # Every edge leads from its larger to its smaller end.
    down = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        both = down.union(down.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("k"), F.least("a", "m").alias("m")
        )
        # Larger neighbours move to the smallest node around.
        down = (
            down.join(low, F.col("b") == F.col("k")).select("a", F.col("m").alias("b")).distinct()
        )
        # Smaller neighbours and the node itself move to the smallest of them.
        low = down.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        moved = down.join(low, F.col("a") == F.col("k"))
        down = (
            moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .union(low)
            .distinct()
            .checkpoint()
        )
        state = down.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen = state
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
