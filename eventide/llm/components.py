"""Connected components by alternating star contraction, with plain joins and grouping.

Each step links every node's neighbours to the least of them, and the number of
steps grows with the logarithm of the graph. The least neighbour is found by
partial aggregation. The nodes with most links get theirs where the links lie,
from a broadcast table of fixed size; only the links of other nodes, each with a
small share of all, are brought together by node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import new_scratch_path


#: Nodes whose links stay where they are; any other node has less than this fraction of all links.
HUBS = 1000


def saved(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written to the shared scratch folder and read back: later steps don't repeat earlier ones."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(links: DataFrame, at: Column, other: Column, keep: Column | None) -> DataFrame:
    """Links from each node's neighbours (those that ``keep`` allows) to the least node around it."""
    around = links.select(at.alias("at"), other.alias("other"))
    least = around.groupBy("at").agg(F.count("*").alias("n"), F.min("other").alias("least")).withColumn("least", F.least("at", "least"))
    hubs = F.broadcast(least.orderBy(F.desc("n"), "at").limit(HUBS).drop("n"))
    moved = around.join(hubs, "at").unionByName(around.join(hubs, "at", "left_anti").join(least.drop("n"), "at")).select(
        "at", F.col("other").alias("a"), F.col("least").alias("b"))
    if keep is not None:
        moved = moved.where(keep)
    return moved.select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least node of its component (``root``), for every node of the links ``a``, ``b``."""
    a, b = F.col("a"), F.col("b")
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        large = saved(_star(both, a, b, F.col("a") > F.col("at")), "links")
        small = _star(large, a, b, None).unionByName(
            large.groupBy("a").agg(F.min("b").alias("b"))).where(a != b).distinct()
        links = saved(small.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(a.alias("node"), b.alias("root")).unionByName(links.select(b.alias("node"), b.alias("root")).distinct())
        before = state
