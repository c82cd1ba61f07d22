"""Connected components of large graphs given as edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.tables import stored


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of each node that pass ``keep`` to the smallest of the node and its neighbours."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return edges.join(least, "a").where(keep)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a long, b long); a component is its smallest node.

    Alternates two steps until nothing changes: larger neighbours of a node move
    to its smallest neighbour, then the smaller ones and the node itself do. The
    number of passes grows with the logarithm of the graph's diameter, and the
    edges never become more. Loops and repeated edges do no harm; edges with a
    null end are ignored.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        now = stored(now, "components")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", F.col("b").alias("component")).distinct()
            )
        before = mark
        both = now.union(now.select("b", "a"))
        large = _to_smallest(both, "b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large, "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        roots = large.groupBy("a").agg(F.min("b").alias("b"))
        now = small.union(roots).where("a <> b").distinct()
