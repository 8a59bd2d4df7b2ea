"""Connected components of a table of links, by alternating star contractions.

Each half step links the neighbours of a node to the smallest node that it knows, first those
above the node, then those below it. Links only ever become shorter, until each component is a star
around its smallest node. Links stay a table throughout, and no neighbourhood is gathered: a node
with very many links costs one partial minimum and one join that can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import kept_step


def _linked_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (``node, other``) with the smallest of each node and its others."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(smallest, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both bigint): the smallest
    node that can be reached, itself included. Links from a node to itself do not count."""
    mark = lambda t: t.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = kept_step(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct(), "links")
    before = mark(links)
    while before[0]:
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("x")).select("x.*")
        above = (_linked_to_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        below = _linked_to_smallest(above)
        links = kept_step(below.select(F.col("other").alias("a"), F.col("least").alias("b"))
                          .union(below.select("node", "least")).where("a <> b").distinct(), "links")
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
