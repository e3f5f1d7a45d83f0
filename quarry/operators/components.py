"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    Takes links ``a``, ``b`` in any direction, repeated or not, and returns
    ``node``, ``component``, one row for each node that has a link to another.
    Alternates two steps until nothing changes: hang each node's larger
    neighbours on its smallest neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest chain; each round is written
    to the shared work folder.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    tree = stored(links.where("a != b").select(larger, smaller).distinct(), "links")
    before = None
    while (now := _digest(tree)) != before:
        before = now
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = hung.groupBy("a").agg(F.min("b").alias("root"))
        rest = hung.join(root, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        tree = stored(rest.unionByName(root.withColumnRenamed("root", "b")).distinct(), "links")
    roots = tree.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _digest(tree: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
