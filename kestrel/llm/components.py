"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import staged


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """For each ``u``, the least of itself and its neighbours, joined back to its edges."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    joined = _least_neighbour(down)
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(joined.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is its least reachable node.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until the edges are
    one star per component, which takes a number of rounds logarithmic in the longest chain.
    Every step is a grouped minimum, aggregated before its shuffle, and an equi-join, so a
    node with very many edges is split like any other skewed join key. Loops and edges with
    a null end are ignored; an empty edge table gives an empty result.
    """
    edges = staged(edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u <> v"), "edges")
    before = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "components")
        # an unchanged edge set has the same size and the same sum of row hashes
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
