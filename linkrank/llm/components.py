"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.cells import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two node columns, ``a`` and ``b``, in any direction and with repeats.
    Returns ``node`` and ``component`` for every node that has a link to another one.
    Each step points the neighbours of a node to the smallest of them, first those above
    the node, then those below, until every component is a star.  No neighbour list is
    ever gathered, and both tables of a step are written, so Spark can split hot nodes.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while not _all_stars(links):
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        near = written(both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), "node").alias("least")))
        upper = links.join(near, F.col("low") == F.col("node")).select("high", F.col("least").alias("low"))
        upper = written(upper.distinct())
        near = written(upper.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")))
        lower = upper.join(near, F.col("high") == F.col("node")).where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = written(lower.union(near.select("node", "least")).distinct())
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either points to one smaller node or is only pointed to."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
