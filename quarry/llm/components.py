"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_PER_FILE = 100_000


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("m"))
    others = links.join(least, "b").where("a != m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return others.unionAll(least.select(F.col("m").alias("a"), "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for each node of the links ``a``, ``b``.

    Components' smallest members are listed with themselves. Nodes may be of any type that
    can be ordered. Links of a node with itself are ignored, as are their directions. Each
    pass is checkpointed, in few files if few links are left, and the number of passes grows with the logarithm of the longest
    chain.
    """
    state = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        found = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark:
            break
        mark = tuple(found)
        state = _small_star(_large_star(state)).coalesce(1 + found[0] // LINKS_PER_FILE).checkpoint()
    members = state.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.unionAll(state.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
