"""Which pages a crawler should visit: start pages that reach everything, and pages worth watching.

Pages are handled by number; numbers rise with the page id in binary order, so ties between
numbers are ties between page ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.graph import CrawlGraph
from linkrank.operators.hubs import reachable_pages
from linkrank.operators.segments import number_pages
from linkrank.session import TableStash

#: Pages of a watchlist that are compared at once.  Their shared targets are counted by
#: subset, so one comparison brings at most 2 ** TOGETHER counts to the driver.
TOGETHER = 12


def crawl_seeds(graph: CrawlGraph) -> DataFrame:
    """The fewest pages from which links lead to every page: ``seed, group_pages``.

    A seed stands for the pages that can all reach each other and that nothing else links to;
    it is the smallest of them.  Pages without in-links are seeds of their own, and what they
    reach needs no other seed.  Only what is left has to be searched for groups.
    """
    numbered = number_pages(graph)
    stash = TableStash(graph.pages.sparkSession)
    ids, links = numbered.pages.select("id"), numbered.links
    free = stash.save(ids.join(links.select(F.col("dst").alias("id")).distinct(), "id", "left_anti"), "free", [])
    fed = reachable_pages(links, free.select(F.col("id").alias("page")))
    rest = stash.save(ids.join(fed.select(F.col("page").alias("id")), "id", "left_anti"), "rest", [])
    seeds = free.select("id", F.lit(1).cast("long").alias("group_pages"))
    if not rest.isEmpty():
        # whatever links to one of these pages is one of them
        seeds = seeds.union(_source_groups(stash, rest, links.join(rest.select(F.col("id").alias("dst")), "dst", "left_semi")))
    return numbered.pages.join(seeds, "id").select(F.col("page").alias("seed"), "group_pages")


def _source_groups(stash: TableStash, pages: DataFrame, links: DataFrame) -> DataFrame:
    """``id, group_pages`` of the groups that no other page links to.

    Every page learns the smallest page that reaches it.  Nothing but its own group reaches a
    group without links from outside, so its smallest page keeps its own number, and
    the group is what leads back to that page among those with the same number.
    """
    links = stash.save(links.select("src", "dst"), "rest_links", [])
    least, step = stash.save(pages.select("id", F.col("id").alias("least"), F.lit(True).alias("moved")), "least0", []), 0
    while True:
        step += 1
        moved = Observation(f"least_{stash.tag}_{step}")
        sent = least.where("moved").select(F.col("id").alias("src"), "least").join(links, "src")
        heard = sent.groupBy(F.col("dst").alias("id")).agg(F.min("least").alias("heard"))
        lower = F.coalesce(F.col("heard") < F.col("least"), F.lit(False))
        now = least.join(heard, "id", "left").select("id", F.least("least", "heard").alias("least"), lower.alias("moved"))
        least = stash.save(now.observe(moved, F.count_if("moved").alias("n")), f"least{step}", [])
        stash.discard(f"least{step - 1}")
        if moved.get["n"] == 0:
            break
    for end in ("src", "dst"):
        links = links.join(least.select(F.col("id").alias(end), F.col("least").alias(f"{end}_least")), end)
    links = stash.save(links, "named_links", [])
    back = links.where("src_least = dst_least").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    group = reachable_pages(back, least.where("id = least").select(F.col("id").alias("page"))).select(F.col("page").alias("id"))
    entered = links.where("src_least <> dst_least").select(F.col("dst").alias("id"), F.lit(True).alias("entered")).distinct()
    sizes = group.join(least, "id").join(entered, "id", "left").groupBy("least").agg(
        F.count(F.lit(1)).alias("group_pages"), F.count("entered").alias("entered")
    )
    return sizes.where("entered = 0").select(F.col("least").alias("id"), "group_pages")


def watchlist(graph: CrawlGraph, picks: int = 100, together: int = TOGETHER) -> DataFrame:
    """Pages that link to very many different pages: ``position, page, new_pages, covered_pages``.

    Each pick links to the most pages that no earlier pick links to; the smallest page wins a
    tie.  The best ``together`` pages are compared at once, with the number of open targets
    for every subset of them that links to the same targets.  Their order holds until the
    next best page could do better, since what a page adds only ever falls.
    """
    numbered = number_pages(graph)
    spark = graph.pages.sparkSession
    stash, links = TableStash(spark), numbered.links
    found, covered, step = [], 0, 0
    while len(found) < picks:
        best = links.groupBy("src").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "src").limit(together + 1).collect()
        if not best:
            break
        ids = [r.src for r in best[:together]]
        next_best = [(-r.n, r.src) for r in best[together:]]
        own_bit = F.expr(f"shiftleft(1L, cast(array_position(array({', '.join(f'{i}L' for i in ids)}), src) as int) - 1)")
        shared = links.where(F.col("src").isin(ids)).groupBy("dst").agg(F.bit_or(own_bit).alias("pages"))
        targets = {r.pages: r.n for r in shared.groupBy("pages").agg(F.count(F.lit(1)).alias("n")).collect()}
        chosen = []
        while targets and len(found) < picks:
            adds = [(-sum(n for pages, n in targets.items() if pages >> i & 1), page, i) for i, page in enumerate(ids)]
            lost, page, i = min(adds)
            if next_best and (lost, page) > next_best[0]:
                break
            covered -= lost
            chosen.append(page)
            found.append((len(found) + 1, page, -lost, covered))
            targets = {pages: n for pages, n in targets.items() if not pages >> i & 1}
        step += 1
        seen = links.where(F.col("src").isin(chosen)).select("dst").distinct()
        links = stash.save(links.join(seen, "dst", "left_anti").select("src", "dst"), f"open{step}", [])
        stash.discard(f"open{step - 1}")
    rows = spark.createDataFrame(found, "position int, id bigint, new_pages bigint, covered_pages bigint")
    return numbered.pages.join(F.broadcast(rows), "id").select("position", "page", "new_pages", "covered_pages")
