"""Comparing the rows of a bucket with each other when some buckets are very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.cells import written
from linkrank.session import shuffle_partitions

#: A list of so many large buckets is sent to every task instead of being joined by shuffle.
FEW_BUCKETS = 100_000


def deal_blocks(rows: DataFrame, block: int) -> DataFrame:
    """Bring the rows of each bucket together, in parts if there are more than ``block``.

    ``rows`` has ``meet`` (the bucket) and ``class_id``.  A large bucket is cut into blocks;
    each pair of blocks (i, j) gets the rows of both, and ``own`` is a row's block.  With i = j
    the rows of one block are to be compared, else those of one with those of the other.
    """
    sizes = rows.groupBy("meet").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    sizes = written(sizes)
    if sizes.count() <= FEW_BUCKETS:
        sizes = F.broadcast(sizes)
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda q: F.struct(F.least("own", q).alias("i"), F.greatest("own", q).alias("j")))
    dealt = rows.join(sizes, "meet", "left").na.fill(1, ["blocks"]).withColumn("own", own).withColumn("pair", F.explode(pairs))
    dealt = dealt.select("meet", "pair.i", "pair.j", "own", *[c for c in rows.columns if c != "meet"])
    return dealt.repartition(shuffle_partitions(rows.sparkSession), "meet", "i", "j").sortWithinPartitions("meet", "i", "j")
