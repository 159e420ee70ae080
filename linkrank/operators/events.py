"""Batch operators over crawler link observations.

Observations arrive at least once: copies of a delivery share an
``event_id`` and are identical.  Every operator that counts events first
collapses copies with a partial aggregate on ``event_id`` (so an event
redelivered a million times costs one row per task before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.events import LATE_AFTER_SECONDS, invalid_reason, is_valid, lateness_seconds, utc_day
from linkrank.functions.text import MIN_PAGE_ID_LENGTH, TOKEN_PATTERN
from linkrank.operators.graph import CrawlGraph
from linkrank.operators.ordering import top_k_per_group
from linkrank.operators.pagerank import RankGraph

EVENT_COLUMNS = ["event_id", "src_page", "dst_page", "action", "event_time", "arrival_time", "crawler"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` with its columns unchanged (nulls kept)."""
    return events.dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)


def valid_events(events: DataFrame) -> DataFrame:
    """Distinct events with a target and an ``add``/``drop`` action."""
    return dedupe_events(events.where(is_valid()))


def quarantine_events(events: DataFrame) -> DataFrame:
    """Events that cannot be applied: ``event_id, src_page, reason``."""
    return dedupe_events(events.where(~is_valid())).select("event_id", "src_page", invalid_reason().alias("reason"))


def latest_decisions(valid: DataFrame) -> DataFrame:
    """Per link, the action of its latest observation: ``src, dst, action``.

    Latest is the largest ``(event_time, event_id)``; arrival order is ignored.
    """
    last = F.max(F.struct("event_time", "event_id", "action")).alias("d")
    return (
        valid.groupBy(F.col("src_page").alias("src"), F.col("dst_page").alias("dst"))
        .agg(last)
        .select("src", "dst", F.col("d.action").alias("action"))
    )


def apply_decisions(base: DataFrame, decisions: DataFrame) -> DataFrame:
    """Merge decisions into ``base`` links (``src, dst, links``).

    ``drop`` removes a link, ``add`` keeps its count (1 when new), links
    without a decision keep their count.
    """
    merged = base.join(decisions, ["src", "dst"], "full")
    return merged.where(F.col("action").isNull() | (F.col("action") == "add")).select(
        "src", "dst", F.coalesce(F.col("links"), F.lit(1)).cast("long").alias("links")
    )


def crawl_link_rows(graph: CrawlGraph) -> DataFrame:
    """The links of a crawl as rows of a stored link table."""
    unseen = F.lit(None).cast("struct<event_time: timestamp, event_id: bigint, action: string>")
    return base_links(graph).withColumn("last", unseen)


def observed_link_rows(events: DataFrame) -> DataFrame:
    """The latest valid observation of each link as rows of a stored link table."""
    last = F.max(F.struct("event_time", "event_id", "action")).alias("last")
    found = events.where(is_valid()).groupBy(F.col("src_page").alias("src"), F.col("dst_page").alias("dst")).agg(last)
    return found.select("src", "dst", F.lit(None).cast("long").alias("links"), "last")


def present_links(rows: DataFrame) -> DataFrame:
    """The links that exist by a stored link table: ``src, dst, links`` (1 where only observed)."""
    exists = F.coalesce(F.col("last.action"), F.lit("add")) == "add"
    return rows.where(exists).select("src", "dst", F.coalesce("links", F.lit(1)).cast("long").alias("links"))


def daily_churn(events: DataFrame) -> DataFrame:
    """Per UTC day: ``day, adds, drops, sources, targets`` over valid events."""
    v = valid_events(events).withColumn("day", utc_day())
    return v.groupBy("day").agg(
        F.sum(F.when(F.col("action") == "add", 1).otherwise(0)).cast("long").alias("adds"),
        F.sum(F.when(F.col("action") == "drop", 1).otherwise(0)).cast("long").alias("drops"),
        F.countDistinct("src_page").alias("sources"),
        F.countDistinct("dst_page").alias("targets"),
    )


def crawler_stats(events: DataFrame) -> DataFrame:
    """Per crawler: row and event counts, redeliveries, invalid and late events, worst lateness."""
    per_event = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("crawler").alias("crawler"),
        F.first("dst_page").alias("dst_page"),
        F.first("action").alias("action"),
        F.first("event_time").alias("event_time"),
        F.first("arrival_time").alias("arrival_time"),
    )
    late = lateness_seconds()
    ok = is_valid()
    return per_event.groupBy("crawler").agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("events"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("redelivered"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("invalid"),
        F.sum(F.when(ok & (late > F.lit(float(LATE_AFTER_SECONDS))), 1).otherwise(0)).cast("long").alias("late_events"),
        F.max(late).alias("max_lateness_seconds"),
    )


def pages_named(valid: DataFrame) -> DataFrame:
    """``page, event_id, event_time`` once per page an event names (source or target)."""
    pages = F.array_distinct(F.array("src_page", "dst_page"))
    return valid.select(F.explode(pages).alias("page"), "event_id", "event_time")


def new_pages(events: DataFrame, graph_pages: DataFrame) -> DataFrame:
    """Pages named by valid events but absent from the graph: ``page, first_seen, events``."""
    named = pages_named(valid_events(events))
    per_page = named.groupBy("page").agg(F.min("event_time").alias("first_seen"), F.count(F.lit(1)).alias("events"))
    return per_page.join(graph_pages.select("page"), "page", "left_anti")


def hot_targets(events: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` targets with most valid additions: ``day, position, dst_page, adds``."""
    adds = (
        valid_events(events)
        .where(F.col("action") == "add")
        .groupBy(utc_day().alias("day"), "dst_page")
        .agg(F.count(F.lit(1)).alias("adds"))
    )
    top = top_k_per_group(
        adds, ["day"], [F.col("adds").desc(), F.col("dst_page").asc()], k, salt_of=F.pmod(F.xxhash64("dst_page"), F.lit(64))
    )
    return top.select("day", "position", "dst_page", "adds")


def late_events(events: DataFrame) -> DataFrame:
    """Valid events seen more than six hours before they arrived."""
    late = lateness_seconds()
    return (
        valid_events(events)
        .where(late > F.lit(float(LATE_AFTER_SECONDS)))
        .select("event_id", "src_page", "dst_page", "action", late.alias("lateness_seconds"))
    )


def target_counts(events: DataFrame) -> DataFrame:
    """Per target of valid events: ``dst_page, adds, drops, net``."""
    return (
        valid_events(events)
        .groupBy("dst_page")
        .agg(
            F.sum(F.when(F.col("action") == "add", 1).otherwise(0)).cast("long").alias("adds"),
            F.sum(F.when(F.col("action") == "drop", 1).otherwise(0)).cast("long").alias("drops"),
        )
        .withColumn("net", F.col("adds") - F.col("drops"))
    )


def base_links(graph: CrawlGraph) -> DataFrame:
    """Crawl links with their occurrence counts: ``src, dst, links``."""
    return graph.links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))


def current_links(graph: CrawlGraph, events: DataFrame) -> DataFrame:
    """Crawl links after applying the latest valid observation of each link.

    Redelivered copies cannot change which observation is the latest.
    """
    return apply_decisions(base_links(graph), latest_decisions(events.where(is_valid())))


def current_graph(graph: CrawlGraph, links: DataFrame) -> RankGraph:
    """Pages of the crawl graph plus every endpoint of ``links``; degrees from ``links``."""
    endpoints = (
        graph.pages.select("page")
        .unionByName(links.select(F.col("src").alias("page")))
        .unionByName(links.select(F.col("dst").alias("page")))
        .distinct()
    )
    degree = links.groupBy(F.col("src").alias("page")).agg(F.sum("links").alias("out_degree"))
    pages = endpoints.join(degree, "page", "left").select(
        "page", F.coalesce(F.col("out_degree"), F.lit(0)).cast("long").alias("out_degree")
    )
    return RankGraph(pages, links)


def split_by_text(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links that adjacency-list text can hold, and the others."""
    is_token = [F.col(page).rlike(rf"\A{TOKEN_PATTERN}\z") for page in ("src", "dst")]
    fits = is_token[0] & is_token[1] & (F.length("src") >= MIN_PAGE_ID_LENGTH)
    return links.where(fits), links.where(~fits)


def crawl_text(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``page, line``: every page, then its targets in binary order, repeated links repeated.

    Takes in ``pages`` (``page``) and both ends of ``links``; page ids below the shortest
    length of the ranking graph get no line.  A page's links make one line, so they must fit
    into a task, as they do when the line is read.
    """
    listed = links.groupBy(F.col("src").alias("page")).agg(F.sort_array(F.collect_list(F.struct("dst", "links"))).alias("found"))
    ends = [pages.select("page"), links.select(F.col("dst").alias("page")), links.select(F.col("src").alias("page"))]
    known = ends[0].unionByName(ends[1]).unionByName(ends[2]).distinct().where(F.length("page") >= MIN_PAGE_ID_LENGTH)
    targets = F.flatten(F.transform("found", lambda link: F.array_repeat(link["dst"], link["links"].cast("int"))))
    words = F.concat(F.array("page"), F.coalesce(targets, F.array().cast("array<string>")))
    return known.join(listed, "page", "left").select("page", F.array_join(words, " ").alias("line"))
