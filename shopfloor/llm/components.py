"""Connected components of an edge table, with no vertex's edges held in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import cut_lineage


def _pull(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex, and the vertex, to its least neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex of ``edges(a, b)``; the root is its component's least vertex.

    Alternates between linking larger neighbours and smaller neighbours to the least one until every vertex hangs on
    its root; the number of rounds grows with the logarithm of the vertices.  Minima are aggregated before the shuffle
    and a vertex with many edges meets its minimum in a join that adaptive execution can split.  Each round is written
    to the shared checkpoint folder.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        return pairs.where("a <> b").select(high, low).distinct()

    edges = cut_lineage(tidy(edges.select("a", "b")), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(
                edges.select("b", F.col("b").alias("root")).distinct())
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(tidy(_pull(tidy(larger))), "edges")
