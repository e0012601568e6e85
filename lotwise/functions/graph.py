"""Connected components of an undirected edge list, by alternating star contraction.

Edges are kept with their larger end first. A large star hands every larger
neighbour of a node to the smallest node known nearby; a small star does the
same for the smaller neighbours. Both shorten paths by a factor each time, so
the number of rounds grows with the logarithm of the longest chain. The edges
never become more than they were, and a component never gathers in one task:
minima are partial aggregations, and joins move single edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.steps import settle


def _large_star(edges: DataFrame) -> DataFrame:
    ends = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearby = ends.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("_m")).where(F.col("_m") < F.col("low"))
    return edges.join(nearby, "low", "left").select("high", F.coalesce("_m", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nearby = edges.groupBy("high").agg(F.min("low").alias("_m"))
    moved = edges.join(nearby, "high").where(F.col("low") > F.col("_m")).select(F.col("low").alias("high"), F.col("_m").alias("low"))
    return moved.unionByName(nearby.select("high", F.col("_m").alias("low"))).distinct()


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal edge lists."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, label)`` with ``label`` the smallest node of the node's component.

    Edges with a missing end are left out; an edge from a node to itself only names the node.
    """
    given = (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    given = settle(given)
    stars = given.where("high > low")
    before = _mark(stars)
    while before[0]:
        stars = settle(_small_star(_large_star(stars)))
        now = _mark(stars)
        if now == before:
            break
        before = now
    nodes = given.select(F.explode(F.array("high", "low")).alias("node")).select("node", F.col("node").alias("label"))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(nodes).groupBy("node").agg(F.min("label").alias("label"))
