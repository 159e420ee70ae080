"""Jobs over a crawl: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``crawl_lines.parquet`` (and ``hub_pages.parquet`` for the
hub jobs).  The jobs share the graph and ranking run defined here, so every
report is computed from the same ranking graph:

* lines whose first token is shorter than 3 characters are dropped,
* a page on several lines keeps its first line (file name, then offset),
* targets without a line become pages with no out-links,
* ranks start at 1.0; base 0.15, damping 0.85, no normalisation; the run stops
  at the first round whose sum of squared rank changes is below 1.0.

Report jobs also write their text to the folder ``out``, by default a new one under the
checkpoint folder: ``<out>/text`` holds the report, ``<out>/rows`` the returned table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import state_line
from linkrank.operators import graph as G
from linkrank.operators.approx import heavy_in_degree, rank_quantiles, walk_ranks
from linkrank.operators.hubs import hub_link_stats, hub_restart_ranks, two_hop_reach
from linkrank.operators.ordering import rank_order, top_k, top_k_per_group, top_ranked, with_positions, with_ties
from linkrank.operators.pagerank import RankResult, pagerank
from linkrank.plans.run import run_ranking
from linkrank.session import job_folder
from linkrank.sources.crawl import read_crawl_table
from linkrank.sources.sinks import (
    metric_line, summary_report, top_rank_lines, write_lines, write_metric, write_report, write_rows, write_top_ranks,
)

TOP_K = 10
log = logging.getLogger(__name__)


def crawl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl lines table of a folder."""
    return read_crawl_table(spark, f"{data_dir}/crawl_lines.parquet")


def hub_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated hub pages table of a folder."""
    return spark.read.parquet(f"{data_dir}/hub_pages.parquet")


def crawl_graph(spark: SparkSession, data_dir: str, undeclared: str = "add", materialize: bool = True) -> G.CrawlGraph:
    """The ranking graph of a folder's crawl lines.

    The kept lines are written once (bucketed by page) because every report
    reads them at least twice: for the page set and again for the links.
    """
    return G.build_graph(crawl_lines(spark, data_dir), undeclared=undeclared, materialize=materialize)


def ranking_run(spark: SparkSession, data_dir: str, keep_history: bool = False, **options) -> RankResult:
    """The whole ranking run of the crawl graph (kept lines written once, then ranked)."""
    graph = crawl_graph(spark, data_dir)
    return pagerank(graph.rank_graph(), keep_history=keep_history, **options)


# ---------------------------------------------------------------- parsing


def parse_crawl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line as ``file_name, byte_offset, page, neighbors``."""
    return G.parse_lines(crawl_lines(spark, data_dir))


def quarantine_crawl_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines the ranking graph does not use, with the reason, written to a folder of their own.

    The Parquet folder is ``out`` or a new one under the checkpoint folder.
    """
    return write_rows(G.quarantined_lines(crawl_lines(spark, data_dir)), out or job_folder(spark, "quarantined-lines"))


def duplicate_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages on several lines, the winning line and whether all lines agree."""
    return G.duplicate_page_lines(G.parse_lines(crawl_lines(spark, data_dir)))


def load_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round 0 of the ranking graph: ``page, rank, out_degree, neighbors``."""
    pages = crawl_graph(spark, data_dir).pages
    return pages.select("page", F.lit(1.0).alias("rank"), "out_degree", "neighbors")


def state_text_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Round 0 in rank-state text layout, ``page, line``, also written to ``<out>/iteration0``."""
    pages = crawl_graph(spark, data_dir).pages
    lines = pages.select("page", state_line(F.col("page"), F.lit(1.0), F.col("out_degree"), F.col("neighbors")).alias("line"))
    write_lines(lines, f"{out or job_folder(spark, 'start-state')}/iteration0")
    return lines


def undeclared_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets with no line of their own, with link counts."""
    return G.undeclared_targets(G.kept_lines(G.parse_lines(crawl_lines(spark, data_dir))))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of the ranking graph without out-links; ``declared`` tells whether they have a line."""
    return G.dangling_pages(crawl_graph(spark, data_dir))


def page_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every page of the ranking graph (repeats and self-links counted)."""
    return crawl_graph(spark, data_dir).pages.select("page", "out_degree")


def crawl_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per target occurrence: ``src, slot, dst``."""
    return crawl_graph(spark, data_dir).links


# ------------------------------------------------------------- statistics


def crawl_summary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Size report of the raw non-blank lines: nodes, edges, max, min and mean out-degree."""
    out = out or job_folder(spark, "summary")
    summary = write_rows(G.crawl_summary(crawl_lines(spark, data_dir)), f"{out}/rows")
    write_report(summary_report(summary), f"{out}/text")
    return summary


def summary_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size report as the labelled text block written to the summary folder."""
    return summary_report(crawl_summary(spark, data_dir))


def count_crawl_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every input line, blank lines included."""
    out = out or job_folder(spark, "line-count")
    count = write_rows(G.count_lines(crawl_lines(spark, data_dir)), f"{out}/rows")
    write_metric(count, "NumOfNodes", "num_lines", f"{out}/text")
    return count


def line_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line count as its one-line ``NumOfNodes TAB n`` report."""
    return metric_line(count_crawl_lines(spark, data_dir), "NumOfNodes", "num_lines")


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-links and distinct linking pages of every page of the ranking graph."""
    return G.in_degrees(crawl_graph(spark, data_dir))


def out_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pages have each out-degree."""
    return G.degree_histogram(page_out_degrees(spark, data_dir), "out_degree")


def in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pages have each in-degree, zero included."""
    return G.degree_histogram(in_degrees(spark, data_dir), "in_degree")


def top_pages_by_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most linked-to pages, ties by page."""
    deg = in_degrees(spark, data_dir)
    return top_k(deg, [F.col("in_degree").desc(), F.col("page").asc()], TOP_K).select("position", "page", "in_degree")


def self_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages linking to themselves, with how often and their out-degree."""
    return G.self_links(crawl_graph(spark, data_dir))


def repeated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links listed more than once on the same line, with their count."""
    return G.repeated_links(crawl_graph(spark, data_dir))


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct pages linking to each other, with both counts."""
    return G.reciprocal_links(crawl_graph(spark, data_dir))


def unlinked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that no link points to (their rank is the base 0.15 from round 1)."""
    return G.unlinked_pages(crawl_graph(spark, data_dir))


def links_to_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curated hub: links and linking pages pointing at it, and whether it is a graph page."""
    return hub_link_stats(crawl_graph(spark, data_dir), hub_table(spark, data_dir))


def two_hop_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages within two links of a hub, with the shortest distance and how many hubs reach them."""
    return two_hop_reach(crawl_graph(spark, data_dir), hub_table(spark, data_dir))


def approx_in_degree_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages receiving at least 1% of all links, with their link counts."""
    return heavy_in_degree(crawl_graph(spark, data_dir).links, share=0.01)


# ---------------------------------------------------------------- ranking


def rank_crawl(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Final rank, out-degree and stopping round of every page.

    Every round, the summary and the top ten are written below ``out``, by default a new
    folder under the checkpoint folder.
    """
    out = out or job_folder(spark, "ranking")
    source = f"{data_dir}/crawl_lines.parquet"
    run = run_ranking(spark, crawl_lines(spark, data_dir), f"{out}/work", f"{out}/summary", f"{out}/top", inputs=[source])
    log.info("the ranks settled after %d rounds", run.iterations)
    return run.result.ranks.select("page", "rank", "out_degree", "iterations")


def rank_crawl_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`rank_crawl`, but a crawl with undeclared targets yields only them, unranked."""
    graph = crawl_graph(spark, data_dir)
    missing = G.undeclared_targets(graph.kept)
    if not missing.isEmpty():
        names = [r.page for r in missing.select("page").orderBy("page").limit(20).collect()]
        log.warning("ranking refused: link targets without a line of their own, e.g. %s", ", ".join(names))
        return missing.select(
            "page",
            F.lit(None).cast("double").alias("rank"),
            F.lit(None).cast("long").alias("out_degree"),
            F.lit(0).alias("iterations"),
        )
    return pagerank(graph.rank_graph(), only_ranks=True).ranks.select("page", "rank", "out_degree", "iterations")


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual of every round of the ranking run and whether it met the stop test."""
    return ranking_run(spark, data_dir).trace


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's rank in every round from 0 to the stopping round."""
    return ranking_run(spark, data_dir, keep_history=True).history.select("iteration", "page", "rank")


def rank_mass_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round: page count, total rank and rank held by pages without out-links."""
    hist = ranking_run(spark, data_dir, keep_history=True).history
    return hist.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("rank").alias("total_rank"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
    )


def _top_ten(spark: SparkSession, data_dir: str, out: str | None) -> DataFrame:
    out = out or job_folder(spark, "top-ten")
    top = write_rows(top_ranked(ranking_run(spark, data_dir, only_ranks=True).ranks, TOP_K), f"{out}/rows")
    write_top_ranks(top, f"{out}/text")
    return top


def top_ten_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ten best pages with their ranks and 8-decimal rank text."""
    top = _top_ten(spark, data_dir, out)
    return top_rank_lines(top).join(top, "position").select(
        "position", "page", "rank", F.regexp_extract("line", r"\t(.*)$", 1).alias("rank_text")
    )


def top_ten_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The top-ten report lines ``page TAB rank``, best first."""
    return top_rank_lines(_top_ten(spark, data_dir, out))


def sorted_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages with their 1-based place in falling rank order."""
    return with_positions(with_ties(ranking_run(spark, data_dir, only_ranks=True).ranks.select("page", "rank")), rank_order()).select(
        "position", "page", "rank"
    )


def top_ranked_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best pages whose kept line lies in each crawl file."""
    g = crawl_graph(spark, data_dir)
    ranks = with_ties(pagerank(g.rank_graph(), only_ranks=True).ranks.select("page", "rank"))
    placed = g.kept.select("page", "file_name").join(ranks, "page")
    return top_k_per_group(placed, ["file_name"], rank_order(), 3, salt_of=F.pmod(F.xxhash64("page"), F.lit(64))).select(
        "file_name", "position", "page", "rank"
    )


def rank_and_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rank beside in- and out-degree for every page."""
    graph = crawl_graph(spark, data_dir)
    ranks = pagerank(graph.rank_graph(), only_ranks=True).ranks.select("page", "rank", "out_degree")
    return ranks.join(G.in_degrees(graph).select("page", "in_degree"), "page").select(
        "page", "rank", "in_degree", "out_degree"
    )


def pagerank_fixed_rounds(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Ranks after exactly ``rounds`` rounds, whatever the residual."""
    return ranking_run(spark, data_dir, rounds=rounds, only_ranks=True).ranks.select("page", "rank")


def pagerank_tight_threshold(spark: SparkSession, data_dir: str, threshold: float = 1e-12) -> DataFrame:
    """Ranks run close to the fixed point (residual below ``threshold``)."""
    return ranking_run(spark, data_dir, threshold=threshold, only_ranks=True).ranks.select("page", "rank", "iterations")


def personalized_pagerank_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of a surfer that restarts only at hubs, in proportion to hub weight."""
    return hub_restart_ranks(crawl_graph(spark, data_dir), hub_table(spark, data_dir))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th, 99th and 99.9th percentiles of the final ranks."""
    return rank_quantiles(ranking_run(spark, data_dir, only_ranks=True).ranks, [0.5, 0.9, 0.99, 0.999])


def approx_pagerank_walks(spark: SparkSession, data_dir: str, walks_per_page: int = 8, seed: int = 7) -> DataFrame:
    """Ranks estimated from random walks started at every page."""
    g = crawl_graph(spark, data_dir)
    return walk_ranks(g.pages.select("page", "out_degree"), g.links, walks_per_page=walks_per_page, seed=seed)

