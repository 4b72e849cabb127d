"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each node's component.

    ``links`` has columns a, b of any orderable type.  Returns node, root for
    every node that has a link to another one; null ends and links of a node
    to itself are left out.

    Each pass hangs the larger neighbours of every node on its smallest
    neighbour, then does the same for its smaller neighbours, until every node
    hangs on its root.  The number of links never grows, and neighbours are
    only ever reduced to their minimum, so a node with very many links is no
    larger than its partial minima.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        small = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = cut_lineage(small)
        now = _fingerprint(edges)
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a pass changed anything."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
