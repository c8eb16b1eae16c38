"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node except the smallest of its component.

    ``links`` has two columns of one type, numbers or texts.  Each round first hangs the larger
    neighbours of every node on its smallest neighbour, then the smaller ones;
    the links end as one star per component.  Every step is a grouped minimum
    and a join, so a node with very many links is never gathered in one task.
    Rounds end when the links stop changing, which takes a number of rounds
    that grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u != v").distinct().checkpoint())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("low"))
        large = (both.where("v > u").join(smallest, F.col("u") == F.col("hub"))
                 .select(F.col("v").alias("u"), F.least("hub", "low").alias("v")).distinct())
        smallest = large.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("low"))
        small = (large.join(smallest, F.col("u") == F.col("hub"))
                 .select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")))
        edges = small.where("u != v").distinct().checkpoint()
        previous, state = state, _state(edges)
        if state == previous:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
