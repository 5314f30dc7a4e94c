"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.attach import attach
from feedgate.sources.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (columns ``a``, ``b``).

    ``root`` is the smallest node that can be reached. Each round links the
    larger neighbours of every node to its smallest one, then the smaller
    ones likewise, which at least halves long chains, until every node is
    linked to its root alone. Nodes with very many neighbours are treated apart
    (:mod:`feedgate.operators.attach`), so their links stay spread over all tasks.
    A round is written to shared storage, so a lost executor repeats one round at
    most. Links of a node to itself and nulls are ignored; an empty table gives an
    empty result.
    """
    edges = stage(_downward(links.select("a", "b")), "links")
    seen = _mark(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = attach(both, "a", least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = attach(large, "a", lowest).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(_downward(small.union(lowest.select("a", "m"))), "links")
        now = _mark(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
