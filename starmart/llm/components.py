"""Connected components of a large graph by alternating star contractions.

Each round links every node to the smallest node near it, first over the larger
neighbours and then over the smaller ones, until all edges point at the smallest
node of their component. The number of rounds grows with the logarithm of the
component size. Rounds are cut by reliable checkpoints, so a lost executor costs
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import work_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", "low"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to) for every node with a link to another.

    ``edges`` has two columns of one orderable type; direction, repeats and loops do not matter.
    """
    work_root(edges.sparkSession)
    links = edges.toDF("a", "b").where("a != b").distinct().checkpoint()
    before, now = None, _state(links)
    while now != before:
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()
        before, now = now, _state(links)
    return links.toDF("node", "root")
