"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfare.llm.shared import Workspace


def connected_components(space: Workspace, links: DataFrame, name: str) -> DataFrame:
    """Columns ``node`` and ``component`` (smallest node reachable) for every node of ``links(a, b)``.

    Each round hangs the larger neighbours of every node on its smallest one, then
    the smaller ones too, until the table is a set of stars. Rounds grow with the
    logarithm of the longest path. Minima are aggregated before they are shuffled,
    and each round is written, so a node with very many links is no task of its own.
    Links of a node with itself and repeated links count once; no links, no rows.
    """
    links = space.store(_ordered(links).distinct(), f"{name}-0")
    before, rounds = None, 0
    while True:
        # Larger neighbours move to the smallest neighbour (or the node itself).
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("root").alias("a"), "b")
        # Then each node and its smaller neighbours move to the smallest of these.
        larger = _ordered(larger).distinct()
        roots = larger.groupBy("b").agg(F.min("a").alias("root"))
        hung = F.explode(F.array(F.struct(F.col("root").alias("a"), F.col("a").alias("b")), F.struct(F.col("root").alias("a"), "b")))
        moved = larger.join(roots, "b").select(hung.alias("link")).select("link.a", "link.b")
        rounds += 1
        links = space.store(_ordered(moved).distinct(), f"{name}-{rounds}")
        space.drop(f"{name}-{rounds - 1}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
