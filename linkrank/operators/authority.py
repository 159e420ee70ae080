"""Scores that pages give each other along their links: hubs and authorities, and rank gifts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.graph import CrawlGraph
from linkrank.operators.joins import BROADCAST_ROWS
from linkrank.operators.ordering import TIE_GAP, top_k_per_group
from linkrank.operators.pagerank import DAMPING, HOT_DEGREE, pagerank
from linkrank.session import TableStash


class _Links:
    """Links stored by the page that sends, for sums per receiving page with one shuffle.

    Pages with very many links keep them in a table without buckets, which is split freely;
    there are few such pages, so their scores go to every task.
    """

    def __init__(self, stash: TableStash, links: DataFrame, sender: str, receiver: str, hot_degree: int):
        rows = links.select(F.col(sender).alias("page"), F.col(receiver).alias("to"), "links")
        hot = stash.save(rows.groupBy("page").count().where(F.col("count") >= hot_degree).select("page"), f"hot_{sender}", [])
        count = hot.count()
        self.hot_pages = F.broadcast(hot) if count <= BROADCAST_ROWS else hot
        self.few = count <= BROADCAST_ROWS
        self.hot = stash.save(rows.join(self.hot_pages, "page", "left_semi"), f"hot_by_{sender}", []) if count else None
        self.cold = stash.save(rows.join(self.hot_pages, "page", "left_anti") if count else rows, f"by_{sender}", ["page"], spread=True)

    def send(self, scores: DataFrame) -> DataFrame:
        """``page, sum``: what each page receives when pages send ``page, score`` along every link."""
        sent = self.cold.join(scores, "page").select("to", (F.col("score") * F.col("links")).alias("part"))
        if self.hot is not None:
            own = scores.join(self.hot_pages, "page", "left_semi")
            sent = sent.union(self.hot.join(F.broadcast(own) if self.few else own, "page").select("to", F.col("score") * F.col("links")))
        return sent.groupBy(F.col("to").alias("page")).agg(F.sum("part").alias("sum"))


class _Scores:
    """One score per page, written once a round and scaled to length 1 when read."""

    def __init__(self, stash: TableStash, name: str, start: DataFrame):
        self.stash, self.name, self.k, self.length = stash, name, 0, 1.0
        self.table = stash.save(start, f"{name}0", ["page"])

    def read(self) -> DataFrame:
        return self.table.select("page", (F.col("sum") / F.lit(self.length or 1.0)).alias("score"))

    def renew(self, sums: DataFrame) -> float:
        """Take new sums; returns the squared change of the scaled scores.

        The new length is known only after the write, so the change is first measured against
        the old scores times the old length, and then corrected for the difference.
        """
        self.k += 1
        seen, old = Observation(f"{self.stash.tag}_{self.name}{self.k}"), self.read()
        apart, score = F.col("sum") - F.lit(self.length) * F.col("score"), F.col("score")
        rows = sums.join(old, "page", "left").na.fill(0.0, ["score"]).observe(
            seen, *[F.coalesce(F.sum(x), F.lit(0.0)).alias(n) for n, x in (("new", F.col("sum") * F.col("sum")), ("aa", apart * apart), ("ao", apart * score), ("oo", score * score))]
        )
        self.table = self.stash.save(rows.select("page", "sum"), f"{self.name}{self.k}", ["page"])
        found, before = seen.get, self.length
        self.stash.discard(f"{self.name}{self.k - 1}")
        self.length = math.sqrt(found["new"])
        if not self.length:
            return found["oo"]
        grown = self.length - before
        return max(0.0, found["aa"] - 2 * grown * found["ao"] + grown * grown * found["oo"]) / found["new"]


def hubs_and_authorities(graph: CrawlGraph, tolerance: float = 1e-12, max_rounds: int = 200, hot_degree: int = HOT_DEGREE) -> DataFrame:
    """Every page as an authority that good hubs link to and as a hub: ``page, authority, hub, iterations``.

    Scores start at 1.  In each round a page's authority is the sum of the hub scores of the
    links to it, then its hub score the sum of the authorities it links to, each scaled to
    length 1 over all pages.  The run stops, from the second round on, when the squared
    changes of both scores sum to less than ``tolerance``.
    """
    stash = TableStash(graph.pages.sparkSession)
    links = stash.save(graph.rank_graph().edges, "links", [])
    ahead, back = _Links(stash, links, "src", "dst", hot_degree), _Links(stash, links, "dst", "src", hot_degree)
    start = graph.pages.select("page", F.lit(1.0).alias("sum")).repartition(stash.buckets, "page")
    hub, authority, k = _Scores(stash, "hub", start), _Scores(stash, "authority", start), 0
    while k < max_rounds:
        k += 1
        change = authority.renew(ahead.send(hub.read()))
        change += hub.renew(back.send(authority.read()))
        if k > 1 and change < tolerance:
            break
    found = graph.pages.select("page").join(authority.read().withColumnRenamed("score", "authority"), "page", "left")
    found = found.join(hub.read().withColumnRenamed("score", "hub"), "page", "left").na.fill(0.0, ["authority", "hub"])
    return found.select("page", "authority", "hub", F.lit(k).alias("iterations"))


def rank_sources(graph: CrawlGraph, damping: float = DAMPING) -> DataFrame:
    """What each linked page's rank hangs on: ``page, rank, linking_pages, top_source, top_share``.

    A link gives its target a share of the rank that its page had one round before the last.
    Gifts that differ from the largest by at most ``TIE_GAP`` tie with it, and the smallest
    page id of them is the top source.  In-links are aggregated, never gathered.
    """
    ranked = graph.rank_graph()
    result = pagerank(ranked, damping=damping, keep_history=True)
    before = result.history.where((F.col("iteration") == (result.iterations or 0) - 1) & (F.col("out_degree") > 0))
    senders = before.select(F.col("page").alias("src"), (F.lit(damping) * F.col("rank") / F.col("out_degree")).alias("each"))
    gifts = ranked.edges.join(senders, "src").select("src", F.col("dst").alias("page"), (F.col("each") * F.col("links")).alias("gift"))
    gifts = TableStash(graph.pages.sparkSession).save(gifts, "gifts", [])
    most = gifts.groupBy("page").agg(F.max("gift").alias("most"), F.count(F.lit(1)).alias("linking_pages"))
    top = gifts.join(most, "page").where(F.col("gift") >= F.col("most") * (1 - TIE_GAP))
    top = top.groupBy("page").agg(F.min("src").alias("top_source"), F.max("most").alias("most"), F.max("linking_pages").alias("linking_pages"))
    return result.ranks.join(top, "page").select("page", "rank", "linking_pages", "top_source", (F.col("most") / F.col("rank")).alias("top_share"))


def suggest_hubs(graph: CrawlGraph, hubs: DataFrame, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` pages most often linked beside its hubs: ``topic, position, page, citations``.

    ``hubs`` has page_id and topic (null: none).  A page that links to several hubs of a topic
    counts once, and so do repeated links; pages of the hub list are no candidates.
    """
    listed = F.broadcast(hubs.select("page_id", "topic").distinct()) if hubs.count() <= BROADCAST_ROWS else hubs.select("page_id", "topic").distinct()
    links = graph.kept.select(F.col("page").alias("src"), F.explode(F.array_distinct("neighbors")).alias("page")).where("src <> page")
    citing = links.join(listed.where("topic is not null"), F.col("page") == F.col("page_id")).groupBy("src").agg(F.collect_set("topic").alias("topics"))
    beside = links.join(citing, "src").join(listed.select(F.col("page_id").alias("page")).distinct(), "page", "left_anti")
    counts = beside.select(F.explode("topics").alias("topic"), "page").groupBy("topic", "page").agg(F.count(F.lit(1)).alias("citations"))
    order = [F.col("citations").desc(), F.col("page").asc()]
    top = top_k_per_group(counts, ["topic"], order, k, salt_of=F.pmod(F.xxhash64("page"), F.lit(64)))
    return top.select("topic", "position", "page", "citations")
