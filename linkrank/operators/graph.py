"""Build the ranking graph from crawl lines and describe its structure.

Input lines have the columns ``file_name, byte_offset, line``; file name
(binary order) then byte offset is the order of the input.  A line's first
token is its page and the other tokens are the pages it links to, in line
order, repeats and self-links kept.

The ranking graph keeps, per page, only its first line, drops lines whose page
id is shorter than ``min_length``, and turns every target without a kept line
into a page with no out-links (``undeclared="add"``) or refuses the crawl
(``undeclared="error"``).

All operators are plain DataFrame transformations.  Grouping by page always
goes through a partial aggregate, so a page repeated on a third of all lines,
or a hub receiving a third of all links, is combined map-side before the
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import MIN_PAGE_ID_LENGTH, first_token, tail, tokens
from linkrank.operators.pagerank import RankGraph
from linkrank.session import TableStash


class UndeclaredTargetsError(ValueError):
    """Raised in strict mode when links point to pages without a line."""

    def __init__(self, pages: list[str], total: int):
        self.pages = pages
        self.total = total
        shown = ", ".join(pages)
        more = f" and {total - len(pages)} more" if total > len(pages) else ""
        super().__init__(f"{total} link target(s) have no line of their own: {shown}{more}")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines holding at least one token."""
    return lines.where(first_token(F.col("line")) != "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: ``file_name, byte_offset, page, neighbors``."""
    return (
        lines.select("file_name", "byte_offset", "line", first_token(F.col("line")).alias("page"))
        .where(F.col("page") != "")
        .select("file_name", "byte_offset", "page", tail(tokens(F.col("line"))).alias("neighbors"))
    )


def candidate_lines(parsed: DataFrame, min_length: int = MIN_PAGE_ID_LENGTH) -> DataFrame:
    """Parsed lines whose page id is long enough to enter the graph."""
    return parsed.where(F.length("page") >= min_length)


def kept_lines(parsed: DataFrame, min_length: int = MIN_PAGE_ID_LENGTH) -> DataFrame:
    """First line of every page: ``page, file_name, byte_offset, neighbors``.

    A partial ``min`` over ``(file_name, byte_offset, neighbors)`` per page
    keeps the earliest line without a window over the page's lines.
    """
    first = F.min(F.struct("file_name", "byte_offset", "neighbors")).alias("k")
    return (
        candidate_lines(parsed, min_length)
        .groupBy("page")
        .agg(first)
        .select("page", "k.file_name", "k.byte_offset", "k.neighbors")
    )


def link_occurrences(kept: DataFrame) -> DataFrame:
    """One row per target occurrence of kept lines: ``src, slot, dst``."""
    return kept.select(F.col("page").alias("src"), F.posexplode("neighbors").alias("pos", "dst")).select(
        "src", (F.col("pos") + 1).cast("int").alias("slot"), "dst"
    )


def undeclared_targets(kept: DataFrame) -> DataFrame:
    """Targets of kept lines that have no kept line: ``page, in_links, linking_pages``."""
    occ = link_occurrences(kept)
    per_pair = occ.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    per_target = per_pair.groupBy(F.col("dst").alias("page")).agg(
        F.sum("n").alias("in_links"), F.count(F.lit(1)).alias("linking_pages")
    )
    return per_target.join(kept.select("page"), "page", "left_anti")


@dataclass(frozen=True)
class CrawlGraph:
    """The ranking graph of a crawl.

    ``kept``: the kept line of every declared page.
    ``pages``: ``page, out_degree, declared, neighbors`` for every page.
    ``links``: ``src, slot, dst`` for every target occurrence.
    """

    kept: DataFrame
    pages: DataFrame
    links: DataFrame

    def rank_graph(self) -> RankGraph:
        """The graph in the form the ranking loop takes (repeats summed per pair)."""
        edges = self.links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
        return RankGraph(self.pages.select("page", "out_degree"), edges)


def build_graph(
    lines: DataFrame, *, min_length: int = MIN_PAGE_ID_LENGTH, undeclared: str = "add", materialize: bool = False
) -> CrawlGraph:
    """Parse, clean and close crawl lines into the ranking graph.

    ``undeclared="add"`` makes every target without a kept line a page with no
    out-links; ``"error"`` raises :class:`UndeclaredTargetsError` naming them;
    ``"keep"`` leaves them out of ``pages`` (for reporting only).

    ``materialize=True`` writes the kept lines once as a table bucketed by page
    under the checkpoint folder, so jobs that read the graph several times (the
    ranking run reads pages and links separately) parse the crawl only once.
    """
    kept = kept_lines(parse_lines(lines), min_length)
    if materialize:
        kept = TableStash(lines.sparkSession).save(kept, "kept", ["page"])
    declared = kept.select(
        "page", F.size("neighbors").cast("long").alias("out_degree"), F.lit(True).alias("declared"), "neighbors"
    )
    links = link_occurrences(kept)
    if undeclared == "error":
        check_declared(kept)
        pages = declared
    elif undeclared == "add":
        targets = links.select(F.col("dst").alias("page")).distinct().join(kept.select("page"), "page", "left_anti")
        added = targets.select(
            "page",
            F.lit(0).cast("long").alias("out_degree"),
            F.lit(False).alias("declared"),
            F.array().cast("array<string>").alias("neighbors"),
        )
        pages = declared.unionByName(added)
    elif undeclared == "keep":
        pages = declared
    else:
        raise ValueError(f"undeclared must be 'add', 'error' or 'keep', not {undeclared!r}")
    return CrawlGraph(kept, pages, links)


def check_declared(kept: DataFrame, show: int = 20) -> None:
    """Raise when any target of ``kept`` has no kept line, naming some of them."""
    missing = undeclared_targets(kept).select("page")
    total = missing.count()
    if total:
        names = [r[0] for r in missing.orderBy("page").limit(show).collect()]
        raise UndeclaredTargetsError(names, total)


def quarantined_lines(lines: DataFrame, min_length: int = MIN_PAGE_ID_LENGTH) -> DataFrame:
    """Lines the ranking graph does not use: ``file_name, byte_offset, line, reason``.

    Reasons: ``blank`` (no token), ``short_id`` (page id under ``min_length``
    characters) and ``repeated_page`` (the page has an earlier line).
    """
    first = first_token(F.col("line"))
    tagged = lines.select("file_name", "byte_offset", "line", F.when(first != "", first).alias("page"))
    blank = tagged.where(F.col("page").isNull()).select("file_name", "byte_offset", "line", F.lit("blank").alias("reason"))
    short = tagged.where(F.col("page").isNotNull() & (F.length("page") < min_length)).select(
        "file_name", "byte_offset", "line", F.lit("short_id").alias("reason")
    )
    candidates = tagged.where(F.length("page") >= min_length)
    winners = candidates.groupBy("page").agg(F.min(F.struct("file_name", "byte_offset")).alias("w")).select(
        F.col("w.file_name").alias("file_name"), F.col("w.byte_offset").alias("byte_offset")
    )
    repeated = candidates.join(winners, ["file_name", "byte_offset"], "left_anti").select(
        "file_name", "byte_offset", "line", F.lit("repeated_page").alias("reason")
    )
    return blank.unionByName(short).unionByName(repeated)


def duplicate_page_lines(parsed: DataFrame, min_length: int = MIN_PAGE_ID_LENGTH) -> DataFrame:
    """Pages on two or more lines: ``page, line_count, kept_file, kept_offset, all_same``.

    ``all_same`` compares target lists through their min and max, so it needs
    no list of a page's lines.
    """
    return (
        candidate_lines(parsed, min_length)
        .groupBy("page")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min(F.struct("file_name", "byte_offset")).alias("w"),
            F.min("neighbors").alias("lo"),
            F.max("neighbors").alias("hi"),
        )
        .where(F.col("line_count") >= 2)
        .select(
            "page",
            "line_count",
            F.col("w.file_name").alias("kept_file"),
            F.col("w.byte_offset").alias("kept_offset"),
            (F.col("lo") == F.col("hi")).alias("all_same"),
        )
    )


def crawl_summary(lines: DataFrame) -> DataFrame:
    """Raw size report over non-blank lines, before any cleaning.

    ``num_nodes, num_edges, max_out_degree, min_out_degree, avg_out_degree``;
    empty input gives zero counts and null max, min and mean.
    """
    deg = lines.select((F.size(tokens(F.col("line"))) - 1).cast("long").alias("d")).where(F.col("d") >= 0)
    return deg.agg(
        F.count(F.lit(1)).cast("long").alias("num_nodes"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("num_edges"),
        F.max("d").alias("max_out_degree"),
        F.min("d").alias("min_out_degree"),
    ).select(
        "*",
        F.when(F.col("num_nodes") > 0, F.col("num_edges") / F.col("num_nodes")).cast("double").alias("avg_out_degree"),
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Every input line, blank ones included: ``num_lines``."""
    return lines.agg(F.count(F.lit(1)).cast("long").alias("num_lines"))


def link_pairs(links: DataFrame) -> DataFrame:
    """Occurrences per distinct link: ``src, dst, n``."""
    return links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def in_degrees(graph: CrawlGraph) -> DataFrame:
    """``page, in_degree, linking_pages`` for every page of the graph (0 when unlinked)."""
    per_target = (
        link_pairs(graph.links)
        .groupBy(F.col("dst").alias("page"))
        .agg(F.sum("n").alias("in_degree"), F.count(F.lit(1)).alias("linking_pages"))
    )
    return graph.pages.select("page").join(per_target, "page", "left").select(
        "page",
        F.coalesce(F.col("in_degree"), F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce(F.col("linking_pages"), F.lit(0)).cast("long").alias("linking_pages"),
    )


def degree_histogram(degrees: DataFrame, column: str) -> DataFrame:
    """How many pages have each value of ``column``: ``column, pages``."""
    return degrees.groupBy(column).agg(F.count(F.lit(1)).alias("pages"))


def self_links(graph: CrawlGraph) -> DataFrame:
    """Pages linking to themselves: ``page, self_links, out_degree``."""
    own = (
        graph.links.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("page"))
        .agg(F.count(F.lit(1)).alias("self_links"))
    )
    return own.join(graph.pages.select("page", "out_degree"), "page")


def repeated_links(graph: CrawlGraph) -> DataFrame:
    """Links listed more than once on one page: ``src, dst, occurrences``."""
    return link_pairs(graph.links).where(F.col("n") >= 2).select("src", "dst", F.col("n").alias("occurrences"))


def reciprocal_links(graph: CrawlGraph) -> DataFrame:
    """Pairs of distinct pages linking both ways: ``page_a, page_b, a_to_b, b_to_a``."""
    pairs = link_pairs(graph.links).where(F.col("src") != F.col("dst"))
    fwd = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"), F.col("n").alias("a_to_b")
    )
    back = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"), F.col("n").alias("b_to_a")
    )
    return fwd.join(back, ["page_a", "page_b"])


def unlinked_pages(graph: CrawlGraph) -> DataFrame:
    """Pages that are the target of no link: ``page, out_degree``."""
    targets = graph.links.select(F.col("dst").alias("page")).distinct()
    return graph.pages.select("page", "out_degree").join(targets, "page", "left_anti")


def dangling_pages(graph: CrawlGraph) -> DataFrame:
    """Pages with no out-links: ``page, declared``."""
    return graph.pages.where(F.col("out_degree") == 0).select("page", "declared")
