"""Connected components of a large set of links, by repeated joins.

Each round points every node's neighbours to the smallest node around it, first
among the larger neighbours, then among the smaller ones.  The links end as
stars around the smallest node of each component, after a number of rounds that
grows with the logarithm of the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.session import saved



def _towards_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Links with the least neighbour of their node; both sides are saved tables, so a hot node's rows can be split."""
    return links.join(saved(links.sparkSession, least, "least"), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has longs ``a, b`` in any order, with repeats.  Returns ``node,
    component`` for every node that has a link to another node, the smallest
    node included.  Links with a null end or from a node to itself are ignored.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links = saved(spark, links.distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = _towards_least(both, least).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = saved(spark, larger.distinct(), "links")
        joined = _towards_least(larger, larger.groupBy("node").agg(F.min("other").alias("least")))
        pairs = F.array(F.struct(F.col("node"), F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))
        links = saved(spark, joined.select(F.inline(pairs)).where("node <> other").distinct(), "links")
    ends = links.select("node", F.col("other").alias("component"))
    return ends.unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
