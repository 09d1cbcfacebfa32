"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockpulse.llm.scratch import written


def _to_least(links: DataFrame, kept: Column) -> DataFrame:
    """For each node, tie the neighbours that ``kept`` picks to the least node among it and all its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.where(kept).join(least, "a").select("a", "b", "least")


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the least node that it is connected to.

    Returns ``node`` and ``root``. Links may repeat, run either way or tie a node to itself; nodes without a link
    to another aren't returned. Each round ties every node's greater neighbours to the least node in sight, then
    its lesser ones, until the links form one star for each component; the number of rounds grows with the
    logarithm of the longest chain. A node with very many links is only ever aggregated or joined, never gathered.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = mark(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large, F.lit(True))
        tied = small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = written(tied.unionByName(small.select("a", F.col("least").alias("b"))).distinct())
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
