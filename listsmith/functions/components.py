"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one type, a link per row; direction, repeats and loops don't matter.
    Returns ``node, root`` for every node that has a link to another one. Null ends are ignored.

    Every round links each node's larger neighbours to its smallest one, then does the same for the smaller
    ones. This keeps components connected and turns them into stars in a number of rounds that grows with
    the logarithm of their diameter. Rounds are checkpointed, so a lost executor costs one round at most.
    """
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("u > v").distinct().checkpoint())
    state = _state(links)
    while True:
        links = _smaller(_larger(links)).checkpoint()
        if (after := _state(links)) == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = after


def _larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(least.select("u", F.col("m").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
