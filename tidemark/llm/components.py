"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-loops do not matter, and rows with a null are ignored.
    Returns ``node`` and ``root``, one row per node; empty edges give an empty
    table.

    Each pass points every neighbour of a node at the smallest neighbour
    (first the larger ones, then the smaller ones), which shortens all paths
    at once, so the number of passes grows with the logarithm of the graph.
    Each pass ends in a checkpoint: lineage stays short and a lost executor
    costs one pass at most.
    """
    shared_root(edges.sparkSession)
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = _fingerprint(links)
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upper = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        parent = upper.groupBy("a").agg(F.min("b").alias("low"))
        links = (upper.join(parent, "a")
                 .select(F.explode(F.expr("if(b = low, array(struct(a, low as b)),"
                                          " array(struct(a, low as b), struct(b as a, low as b)))"))
                         .alias("link"))
                 .select("link.*").distinct().checkpoint())
        before, seen = seen, _fingerprint(links)
        if seen == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(links.select("b", "b").distinct()))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.select(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31),
                              F.bit_xor(F.xxhash64("a", "b"))).first())
