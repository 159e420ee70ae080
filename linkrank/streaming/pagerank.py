"""Ranks kept current while link observations stream in.

The crawl is ranked from scratch once.  From then on every page has a rank and a
pending amount, the part of its rank that it has not passed on yet.  A batch of
observations changes what its source pages give to their targets; only these
differences become pending, and only pages with more than ``tolerance`` pending pass
it on, over their own links.  A batch ends when no page has more, or when the squares
of what such pages hold add up to no more than ``threshold``; the next batch takes up the
rest.  The links are combined and numbered once for a batch; after that each step shuffles
only what its pages pass on.  Only the rows of pages that changed are added to the ranks.

Ranks are those of the fixed point up to the pending amounts: all errors together are
at most ``damping / (1 - damping)`` times the sum of the absolute pending amounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.events import is_valid
from linkrank.operators.events import crawl_link_rows, observed_link_rows, present_links
from linkrank.operators.graph import CrawlGraph
from linkrank.operators.pagerank import DAMPING, RankGraph, base_for, pagerank, pagerank_step, pass_on
from linkrank.session import TableStash
from linkrank.sources.merged_table import MergedTable, link_table

RANK_SCHEMA = "page string, state struct<batch: int, rank: double, pending: double, out_degree: bigint>"


def _parts(df: DataFrame, page: str, rank=0.0, pending=0.0, out_degree=0) -> DataFrame:
    """Amounts to add up for pages, each a column or a number."""
    amounts = [(rank, "double", "rank"), (pending, "double", "pending"), (out_degree, "long", "out_degree")]
    return df.select(F.col(page).alias("page"), *[F.lit(value).cast(kind).alias(name) for value, kind, name in amounts])


def _added_up(parts: list[DataFrame]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("rank", "pending", "out_degree")]
    return reduce(DataFrame.unionByName, parts).groupBy("page").agg(*sums)


class IncrementalRanker:
    """Ranks and links in a folder, brought up to date by a stream of link observations.

    A page stays listed once it was part of the graph, also when it has lost all links.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance: float = 0.01, threshold: float = 0.1,
                 damping: float = DAMPING, merge_every: int = 16):
        self.spark = spark
        self.folder = folder
        self.tolerance = tolerance
        self.threshold = threshold
        self.damping = damping
        self.links = link_table(spark, f"{folder}/links", merge_every)
        self.ranks = MergedTable(spark, f"{folder}/ranks", RANK_SCHEMA, ["page"], {"state": F.max("state")}, merge_every)

    def load(self, graph: CrawlGraph, **options) -> None:
        """Rank the crawl from scratch, unless the folder holds ranks already."""
        if self.ranks.is_loaded():
            return
        self.links.load(crawl_link_rows(graph))
        whole = graph.rank_graph()
        found = pagerank(whole, damping=self.damping, **options).ranks.select("page", "out_degree", "rank")
        # another round adds to each page what the others have not passed on to it
        after = pagerank_step(RankGraph(found, whole.edges), damping=self.damping).ranks
        both = found.join(after.select("page", F.col("rank").alias("next")), "page")
        self.ranks.load(self._rows(both.withColumn("pending", F.col("next") - F.col("rank")), -1))

    def _rows(self, state: DataFrame, batch: int) -> DataFrame:
        fields = F.struct(F.lit(batch).alias("batch"), "rank", "pending", "out_degree")
        return state.select("page", fields.alias("state"))

    def _stored(self, upto: int | None = None) -> DataFrame:
        return self.ranks.read(upto).select("page", "state.rank", "state.pending", "state.out_degree")

    def current_ranks(self) -> DataFrame:
        """``page, rank, pending, out_degree``; the rank includes what is pending."""
        return self._stored().withColumn("rank", F.col("rank") + F.col("pending"))

    def _links_of(self, sources: DataFrame, upto: int) -> DataFrame:
        # Spark filters the stored rows by source before it combines them
        return present_links(self.links.read(upto).join(sources.select("src"), "src", "left_semi"))

    def _changed(self, stash: TableStash, batch: DataFrame, batch_id: int) -> DataFrame:
        """All pages, with the differences that a batch makes as pending amounts."""
        sources = stash.save(batch.where(is_valid()).select(F.col("src_page").alias("src")).distinct(), "sources", [])
        stored = self._stored(batch_id - 1)
        ranks = stash.save(stored.join(sources.select(F.col("src").alias("page")), "page", "left_semi"), "senders", [])
        parts = []
        for name, upto, sign in (("before", batch_id - 1, -1), ("after", batch_id, 1)):
            links = stash.save(self._links_of(sources, upto), name, [])
            degrees = links.groupBy("src").agg(F.sum("links").alias("degree"))
            givers = degrees.join(ranks.select(F.col("page").alias("src"), "rank"), "src")
            gift = F.lit(sign * self.damping) * F.col("rank") * F.col("links") / F.col("degree")
            parts.append(_parts(links.join(givers, "src"), "dst", pending=gift))
            parts.append(_parts(degrees, "src", out_degree=F.col("degree") * sign))
            # every end of a link is named, those of new pages without a rank too
            parts.append(_parts(links, "dst"))
        changes = _added_up(parts).select("page", F.col("pending").alias("more"), F.col("out_degree").alias("links"))
        # a new page has no rank yet and passes on its base first
        return stored.join(changes, "page", "full").select(
            "page",
            F.coalesce("rank", F.lit(0.0)).alias("rank"),
            (F.coalesce("pending", F.lit(base_for(self.damping))) + F.coalesce("more", F.lit(0.0))).alias("pending"),
            (F.coalesce("out_degree", F.lit(0)) + F.coalesce("links", F.lit(0))).alias("out_degree"),
            F.col("more").isNotNull().alias("changed"),
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.links.write(observed_link_rows(batch), batch_id)
        stash = TableStash(self.spark)
        graph = RankGraph(self._changed(stash, batch, batch_id), present_links(self.links.read(batch_id)))
        state = pass_on(stash, graph, self.tolerance, self.threshold, self.damping)
        self.ranks.write(self._rows(state.where("changed"), batch_id), batch_id)
        stash.discard_all()

    def start(self, events: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Apply a stream of observations to the loaded ranks."""
        writer = events.writeStream.foreachBatch(self._apply).option("checkpointLocation", f"{self.folder}/progress")
        return writer.trigger(**(trigger or {"availableNow": True})).start()
