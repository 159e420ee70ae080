"""Jobs over crawler link observations: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``link_events.parquet`` and, for the jobs that merge
observations into the crawl, ``crawl_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import events as E
from linkrank.operators.approx import approx_distinct
from linkrank.operators.graph import CrawlGraph
from linkrank.operators.ordering import top_k
from linkrank.operators.pagerank import RankResult, pagerank
from linkrank.functions.text import first_token
from linkrank.plans.crawl import crawl_graph, crawl_lines
from linkrank.session import TableStash, job_folder
from linkrank.sources.merged_table import link_table
from linkrank.sources.sinks import write_lines, write_rows


def link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link observations table of a folder."""
    return spark.read.parquet(f"{data_dir}/link_events.parquet").select(*E.EVENT_COLUMNS)


def rank_current(spark: SparkSession, data_dir: str, **options) -> RankResult:
    """The ranking run over the crawl links merged with every valid observation."""
    return _rank_merged(crawl_graph(spark, data_dir), link_events(spark, data_dir), **options)


def _merged_links(graph: CrawlGraph, events: DataFrame) -> DataFrame:
    merged = E.current_links(graph, events)
    # written once: the page set, the degrees and the edges all read the merged links
    return TableStash(merged.sparkSession).save(merged, "current_links", ["src"], spread=True)


def _rank_merged(graph: CrawlGraph, events: DataFrame, **options) -> RankResult:
    return pagerank(E.current_graph(graph, _merged_links(graph, events)), **options)


def dedupe_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observation, redelivered copies collapsed."""
    return E.dedupe_events(link_events(spark, data_dir))


def link_event_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Observations that cannot be applied, with the reason, written to a folder of their own.

    The Parquet folder is ``out`` or a new one under the checkpoint folder.
    """
    return write_rows(E.quarantine_events(link_events(spark, data_dir)), out or job_folder(spark, "quarantined-events"))


def apply_link_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Crawl links after the latest observation of each link decides whether it exists.

    The observations are merged into a stored link table, in ``out`` or in a new folder
    under the checkpoint folder.  A stream of observations can keep that table current.
    """
    table = link_table(spark, out or job_folder(spark, "links"))
    table.load(E.crawl_link_rows(crawl_graph(spark, data_dir)))
    table.write(E.observed_link_rows(link_events(spark, data_dir)), 0)
    return E.present_links(table.read())


def daily_link_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: links added and removed, pages touched as source and target."""
    return E.daily_churn(link_events(spark, data_dir))


def crawler_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawler: rows, events, redeliveries, invalid and late events, worst lateness."""
    return E.crawler_stats(link_events(spark, data_dir))


def new_pages_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages named by observations but absent from the ranking graph."""
    return E.new_pages(link_events(spark, data_dir), crawl_graph(spark, data_dir).pages)


def hot_targets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each UTC day's five targets with the most link additions."""
    return E.hot_targets(link_events(spark, data_dir))


def rank_current_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final ranks of the up-to-date link graph."""
    return rank_current(spark, data_dir, only_ranks=True).ranks.select("page", "rank", "out_degree", "iterations")


def rank_movers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty pages whose rank moved most between the crawl and the current graph."""
    graph = crawl_graph(spark, data_dir)
    old = pagerank(graph.rank_graph(), only_ranks=True).ranks.select("page", F.col("rank").alias("old_rank"))
    new = _rank_merged(graph, link_events(spark, data_dir), only_ranks=True).ranks.select("page", F.col("rank").alias("new_rank"))
    moved = old.join(new, "page").withColumn("change", F.col("new_rank") - F.col("old_rank"))
    order = [F.abs(F.col("change")).desc(), F.col("page").asc()]
    return top_k(moved, order, k).select("position", "page", "old_rank", "new_rank", "change")


def crawl_backlog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Known pages that the crawl has no line for, by current rank: what to fetch next.

    Pages that only have dropped lines (a short id, a repeated page) were fetched and are
    not listed.  The list is written with the highest rank first, as Parquet files in that
    order, in ``out`` or in a new folder under the checkpoint folder.
    """
    graph = crawl_graph(spark, data_dir)
    links = _merged_links(graph, link_events(spark, data_dir))
    fetched = crawl_lines(spark, data_dir).select(first_token(F.col("line")).alias("page"))
    incoming = links.groupBy(F.col("dst").alias("page")).agg(
        F.sum("links").alias("in_links"), F.count(F.lit(1)).alias("linking_pages")
    )
    waiting = pagerank(E.current_graph(graph, links), only_ranks=True).ranks.join(fetched, "page", "left_anti")
    found = waiting.join(incoming, "page", "left").select(
        "page", "rank", F.coalesce("in_links", F.lit(0)).alias("in_links"), F.coalesce("linking_pages", F.lit(0)).alias("linking_pages")
    )
    return write_rows(found.orderBy(F.col("rank").desc(), "page"), out or job_folder(spark, "crawl-backlog"))


def refresh_crawl_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The crawl text with all observations applied, for the next ranking run: ``page, line``.

    ``<out>/text`` holds the lines, one for each page of at least three characters, and
    ``<out>/left_out`` the links that crawl text cannot hold: from a shorter page id, or with
    an id that is empty or contains white space.  Without ``out`` both lie in a new folder
    under the checkpoint folder.  The old crawl text stays as it is.
    """
    out = out or job_folder(spark, "crawl-text")
    graph = crawl_graph(spark, data_dir)
    links, left_out = E.split_by_text(_merged_links(graph, link_events(spark, data_dir)))
    write_rows(left_out, f"{out}/left_out")
    lines = write_rows(E.crawl_text(graph.pages.select("page"), links), f"{out}/rows")
    write_lines(lines, f"{out}/text")
    return lines


def approx_distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct targets of valid observations, per crawler and overall."""
    v = link_events(spark, data_dir).where(E.is_valid())  # copies do not change a distinct count
    per = approx_distinct(v, ["crawler"], "dst_page", "est_targets")
    overall = approx_distinct(v, [], "dst_page", "est_targets").select(F.lit(None).cast("string").alias("crawler"), "est_targets")
    return per.unionByName(overall)


def approx_daily_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct source pages with observations per UTC day."""
    ev = link_events(spark, data_dir).withColumn("day", E.utc_day())
    return approx_distinct(ev, ["day"], "src_page", "est_sources")

