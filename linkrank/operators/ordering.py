"""Sorting, positions and top-k without funnelling rows into one task.

* :func:`top_k` keeps the first ``k`` rows of a total order; Spark plans it as
  ``TakeOrderedAndProject`` (a per-task heap, then ``k`` rows per task merged),
  and numbers only those ``k`` rows.
* :func:`with_positions` numbers every row 1..N: a range-partitioned sort, a
  per-task row index, and per-task offsets from a table with one row per task.
* :func:`with_ties` gives near-equal ranks one common value to order by.
* :func:`top_ranked` takes the best of them without sorting the rest.
* :func:`top_k_per_group` keeps the first ``k`` rows of every group.  Rows are
  first cut to ``k`` per (group, salt bucket), so a huge group never lands in
  one window partition; the survivors (at most ``k * salts`` per group) are
  ranked again per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import TableStash

_LOCAL_BITS = 33

# Neighbours in rank order tie when they differ by at most this share of the larger one.
TIE_GAP = 1e-9


def rank_order(page: str = "page") -> list[Column]:
    """Falling rank, ties by page (binary order), for rows from :func:`with_ties`."""
    return [F.col("tied_rank").desc(), F.col(page).asc()]


def with_ties(df: DataFrame, rank: str = "rank", page: str = "page") -> DataFrame:
    """Add ``tied_rank``: the highest rank of the rows a rank is tied with.

    In falling order a rank ties with the one before it when their gap is at most
    ``TIE_GAP``, so noise from another summation order never reorders pages.  Rows are
    range-sorted once; each sorted part compares its own neighbours, and what reaches
    over its edge comes from a table with one row per part.
    """
    stash = TableStash(df.sparkSession)
    within = Window.partitionBy("_part").orderBy("_id")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)

    def over_edge(rows: DataFrame, value: str) -> DataFrame:
        # ranks fall, so the last value of all earlier parts is their smallest
        lows = rows.groupBy("_part").agg(F.min(value).alias("_low"))
        return rows.join(F.broadcast(lows.select("_part", F.min("_low").over(earlier).alias("_edge"))), "_part")

    placed = df.orderBy(F.col(rank).desc(), F.col(page).asc()).withColumn("_id", F.monotonically_increasing_id())
    placed = stash.save(placed, "by_rank", []).withColumn("_part", F.shiftright("_id", _LOCAL_BITS))
    before = F.coalesce(F.lag(rank).over(within), F.col("_edge"))
    leads = before.isNull() | (before - F.col(rank) > F.abs(before) * TIE_GAP)
    led = over_edge(placed, rank).withColumn("_lead", F.when(leads, F.col(rank))).drop("_edge")
    led = over_edge(stash.save(led, "leads", []), "_lead")
    leader = F.min("_lead").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return led.withColumn("tied_rank", F.coalesce(leader, F.col("_edge"))).drop("_id", "_part", "_lead", "_edge")


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``position``."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_ranked(df: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``page, rank, ...`` with ties by page, and their ``position``.

    Gives the first rows of :func:`with_ties` in :func:`rank_order` without sorting all
    pages: the k best ranks tell where ties begin, and scans for lower neighbours of the
    last one find where its tie ends (mostly a single scan, as ties come from rounding).
    """
    best = [row[0] for row in df.select("rank").orderBy(F.col("rank").desc()).limit(k).collect()]
    leads = [r for before, r in zip([None, *best], best) if before is None or before - r > abs(before) * TIE_GAP]
    floor, lower = None, best[-1] if best else None
    while floor != lower:
        floor = lower
        lower = df.where(F.lit(floor) - F.col("rank") <= abs(floor) * TIE_GAP).agg(F.min("rank")).first()[0]
    leaders = F.array(*[F.lit(r) for r in leads]).cast("array<double>")
    tied = df.where(F.col("rank") >= F.lit(floor)).withColumn(
        "tied_rank", F.array_min(F.filter(leaders, lambda lead: lead >= F.col("rank")))
    )
    return top_k(tied, rank_order(), k).drop("tied_rank")


def with_positions(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Every row with its 1-based place in ``order`` (no gaps, no single-task window)."""
    # written once so that the ids, taken in sort order, are read back unchanged by both uses
    ided = TableStash(df.sparkSession).save(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "positions", []
    )
    part = F.shiftright(F.col("_id"), _LOCAL_BITS)
    local = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ided.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per task of the sort: bounded by the partition count
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        ided.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("long"))
        .drop("_id", "_part", "_off")
    )


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    position: str = "position",
    salt_of: Column | None = None,
    salts: int = 64,
) -> DataFrame:
    """First ``k`` rows of every group of ``group`` in ``order``, numbered 1..k."""
    salt = salt_of if salt_of is not None else F.pmod(F.xxhash64(*[c for c in df.columns]), F.lit(salts))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(position, F.row_number().over(final).cast("int")).where(F.col(position) <= k)
