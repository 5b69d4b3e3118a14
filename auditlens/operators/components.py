"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; root is the smallest node.

    Alternating star contraction: every node hands its larger neighbours to
    the smallest node it knows, then does the same with its smaller ones, until
    each component is one star round its smallest node. This takes a number of
    passes that grows with the logarithm of the longest path. Each pass is
    checkpointed, so lineage stays short and a lost executor costs one pass.
    """
    stars = _stars(links.select("a", "b"))
    before = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _stars(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, without loops."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return _stars(both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _stars(moved.unionByName(low.select("a", F.col("low").alias("b"))))
