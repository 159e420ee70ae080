"""From when to when each link existed, by its observations in the order of their time.

A link that is observed again and again may have a large share of all observations.  Its
history is therefore cut by day: the rows of a day are compared with each other, and only
one row per link and day is needed to connect the days.  Links seen on a single day get
nothing back from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.events import is_valid, utc_day

LINK = ["src", "dst"]
SEEN = {"event_time": "timestamp", "event_id": "long", "action": "string"}


def link_periods(links: DataFrame, events: DataFrame) -> DataFrame:
    """Every period in which a link existed: ``src, dst, period, valid_from, valid_to``.

    ``links`` (``src, dst``) exist from the start, so their first period has no
    ``valid_from``; a link that still exists has no ``valid_to``.  An ``add`` begins a period
    if the link is absent, a ``drop`` ends it if the link is present, and of several
    observations at one time the one with the largest event_id counts.
    """
    given = links.select(*LINK).distinct().select(*LINK, *[F.lit(None).cast(kind).alias(name) for name, kind in SEEN.items()])
    seen = events.where(is_valid()).select(F.col("src_page").alias("src"), F.col("dst_page").alias("dst"), *SEEN)
    # the crawl's links come before all days
    rows = given.unionByName(seen).where("src is not null and dst is not null").withColumn("day", F.coalesce(utc_day(), F.lit("0001-01-01").cast("date")))
    # all steps within a day, here and below, work on this one shuffle
    rows = rows.repartition(*LINK, "day").groupBy(*LINK, "day", "event_time").agg(F.max(F.struct("event_id", "action")).alias("last"))
    rows = rows.select(*LINK, "day", "event_time", (F.coalesce("last.action", F.lit("add")) == "add").alias("present"))

    # rows that repeat the state before them say nothing; a day's first row is judged by the days before
    within = Window.partitionBy(*LINK, "day").orderBy("event_time")
    rows = rows.withColumn("before", F.lag("present").over(within)).where("before is null or before <> present")
    ends = rows.groupBy(*LINK, "day").agg(
        F.min_by("present", F.struct("event_time")).alias("first"),
        F.max_by("present", F.struct("event_time")).alias("last"),
        F.count(F.when(F.col("present"), 1)).alias("adds"),
        F.min(F.when(~F.col("present"), F.col("event_time"))).alias("drop"),
    )
    days = Window.partitionBy(*LINK).orderBy("day")
    later = Window.partitionBy(*LINK).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("carried", F.coalesce(F.lag("last").over(days), F.lit(False)))
    # an add that only repeats the day before begins no period
    begun = F.col("adds") - F.when(F.col("first") & F.col("carried"), 1).otherwise(0)
    ends = ends.withColumn("begun", F.coalesce(F.sum(begun).over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ends = ends.withColumn("next_drop", F.last("drop", ignorenulls=True).over(later))

    # a day that no other day of its link concerns needs nothing from here
    ends = ends.where("carried or begun > 0 or next_drop is not null").select(*LINK, "day", "carried", "begun", "next_drop")
    rows = rows.join(ends, [*LINK, "day"], "left").where(F.col("present") != F.coalesce("before", "carried", F.lit(False)))
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    period = F.coalesce("begun", F.lit(0)) + F.count(F.when(F.col("present"), 1)).over(upto)
    # what follows an add on the same day is a drop
    rows = rows.withColumn("period", period.cast("int")).withColumn("valid_to", F.coalesce(F.lead("event_time").over(within), "next_drop"))
    return rows.where("present").select(*LINK, "period", F.col("event_time").alias("valid_from"), "valid_to")
