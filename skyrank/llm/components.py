"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.sources.workspace import stage


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("mark")).first()
    return row["n"], row["mark"]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node that is not itself the smallest of its component.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. ``component`` is the smallest node that can be
    reached. Each pass hangs every node's larger neighbours, then its smaller
    ones, below the smallest node next to it, until only stars are left; the
    number of passes grows with the logarithm of the longest chain. A pass
    joins links with one minimum per node, so a node with very many links is
    never gathered in one place, and its result is written to the shared
    folder, from where lost tasks start again.
    """
    edges = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        rest = hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(rest.union(lowest).distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
