"""Splitting documents into shards of nearly equal size, copies of a text together.

The documents stand in the order of a hash of their text, so the copies of a text
form one group that is never cut.  The smallest shard capacity for which a greedy
walk needs no more shards than asked for is found by search; the cuts are those of
that walk.  Everything is DataFrame work; only a few numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.cells import written
from linkrank.session import shuffle_partitions

GROUP = ["text_hash", "text_crc32", "size"]
#: Capacities tried at once.
TRIES = 24


def _running(docs: DataFrame) -> DataFrame:
    """Documents in group order with the bytes up to and including each, and its position from 1."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + 1
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    order = [*GROUP, "doc_id"]
    dealt = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), *order)
    dealt = written(dealt.withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    parts = parts.select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    upto = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.join(F.broadcast(parts), "part").select(
        *order,
        (F.col("bytes_before") + F.sum("size").over(upto)).alias("upto"),
        (F.col("rows_before") + F.count("*").over(upto)).alias("position"),
    )


def smallest_capacity(groups: DataFrame, shards: int) -> tuple[int, list[tuple[int, int]]]:
    """The least capacity that ``shards`` shards need, and the ends of all but the last.

    ``groups`` has ``upto`` (total size up to the end of each group, in order),
    ``position`` and ``begin`` (the total before the group).  An end is a pair of
    ``upto`` and ``position``.
    """
    total, largest = groups.agg(F.max("upto"), F.max(F.col("upto") - F.col("begin"))).first()
    if total is None:
        return 0, []
    even = -(-total // shards)
    low, high = max(even, largest), even + largest  # a greedy shard lacks less than one group
    best = None
    while best is None or low < high:
        width = high - low
        if best is None:
            tries = sorted({min(low + 2**i - 1, high) for i in range(width.bit_length() + 1)})
        else:
            tries = sorted({low + width * i // TRIES for i in range(TRIES)})
        fits = _greedy_ends(groups, tries, shards, total)
        good = next((c for c in tries if fits[c] is not None), None)
        if good is not None:
            best, high = fits[good], good
        low = max([low, *(c + 1 for c in tries if c < high)])
    return high, best


def _greedy_ends(groups: DataFrame, capacities: list[int], shards: int, total: int) -> dict[int, list[tuple[int, int]] | None]:
    """For each capacity the ends of greedily filled shards, or None if something is left over."""
    ends: dict[int, list[tuple[int, int]]] = {c: [] for c in capacities}
    for _ in range(shards - 1):
        reach = {c: (e[-1][0] if e else 0) + c for c, e in ends.items()}
        near = groups.where(F.col("upto").between(min(e[-1][0] if e else 0 for e in ends.values()), max(reach.values())))
        furthest = near.agg(*[F.max(F.when(F.col("upto") <= r, F.struct("upto", "position"))) for r in reach.values()]).first()
        for e, found in zip(ends.values(), furthest):
            e.append(tuple(found) if found else e[-1])
    return {c: e if total - (e[-1][0] if e else 0) <= c else None for c, e in ends.items()}


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document to a shard so that the largest shard is as small as can be.

    A document's size is the UTF-8 length of its text plus one.  Returns doc_id, size,
    text_crc32, shard from 0, and slot, its place in the shard from 0.  Null texts count
    as empty and are copies of each other; equal or null ids are separate rows; other
    columns are ignored.  With few distinct texts, shards may stay empty.
    """
    rows = written(_running(docs))
    groups = written(rows.groupBy(*GROUP).agg(F.max("upto").alias("upto"), F.max("position").alias("position"), F.min(F.col("upto") - F.col("size")).alias("begin")))
    _, ends = smallest_capacity(groups, shards)
    shard, before = F.lit(0), F.lit(0)
    for i, (upto, position) in enumerate(ends, 1):
        shard = F.when(F.col("upto") > upto, i).otherwise(shard)
        before = F.when(F.col("upto") > upto, position).otherwise(before)
    return rows.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("position") - before - 1).alias("slot"))
