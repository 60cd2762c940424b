"""Connected components of a link table.

Each round replaces links by links to smaller neighbours (large-star, then
small-star). The number of rounds grows with the logarithm of the longest
chain, and no node's neighbours are ever gathered in one place: only their
minimum is, which is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnionFind:
    """Disjoint sets of integers, to thin out the links of one partition."""

    def __init__(self):
        self._parent: dict[int, int] = {}

    def _root(self, node: int) -> int:
        parent = self._parent
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    def union_all(self, nodes: list[int], others: list[int]) -> None:
        for a, b in zip(nodes, others):
            a, b = self._root(a), self._root(b)
            if a != b:
                self._parent[max(a, b)] = min(a, b)

    def links(self) -> tuple[list[int], list[int]]:
        """Each node that is not its set's root, and that root."""
        pairs = [(n, r) for n in list(self._parent) if (r := self._root(n)) != n]
        return [p[0] for p in pairs], [p[1] for p in pairs]


def _to_minimum(links: DataFrame, include_self: bool) -> DataFrame:
    """Links of every neighbour of a node to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    if include_self:
        least = least.select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is its smallest.

    Links may repeat and point either way; links of a node to itself count for
    nothing. Every round is written to ``folder``, which must be new and on
    shared storage, so a lost executor never repeats earlier rounds.
    """
    spark = links.sparkSession
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b"))
    before, number = None, 0
    while True:
        path = f"{folder}/{number:03d}"
        pairs.distinct().write.parquet(path)
        pairs = spark.read.schema("a long, b long").parquet(path)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before, number = now, number + 1
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_minimum(both, True).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_minimum(large, False)
        pairs = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(small.select("a", F.col("least").alias("b")))
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
