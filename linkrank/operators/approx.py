"""Approximate and sampling-based summaries of the link graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.joins import bounded_broadcast
from linkrank.operators.pagerank import DAMPING, base_for
from linkrank.session import TableStash


def heavy_in_degree(links: DataFrame, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Pages receiving at least ``share`` of all links: ``page, est_links``.

    ``DataFrame.stat.freqItems`` finds, in one pass with per-task summaries of
    at most ``1 / support`` items, a candidate set that contains every target
    above ``support = share * slack``.  The candidates (a bounded list) are
    then counted exactly over the links, so ``est_links`` is the true count.
    """
    total = links.count()
    spark = links.sparkSession
    if total == 0:
        return spark.createDataFrame([], "page string, est_links bigint")
    support = share * slack
    if support < 1e-4:  # the summaries would grow too large; count every target
        counts = links.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("est_links"))
        return counts.where(F.col("est_links") >= F.lit(share * total))
    candidates = links.select("dst").stat.freqItems(["dst"], support).first()[0]
    cand = spark.createDataFrame([(c,) for c in candidates], "dst string")
    counted = (
        links.join(bounded_broadcast(cand), "dst", "left_semi")
        .groupBy(F.col("dst").alias("page"))
        .agg(F.count(F.lit(1)).alias("est_links"))
    )
    return counted.where(F.col("est_links") >= F.lit(share * total))


def rank_quantiles(ranks: DataFrame, qs: list[float], accuracy: int = 100_000) -> DataFrame:
    """``q, est_rank`` from Spark's Greenwald-Khanna based ``percentile_approx``."""
    est = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "est_rank")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "est_rank"
    )


def _uniform(seed: int, *cols) -> F.Column:
    """A reproducible uniform number in [0, 1) from the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def walk_ranks(
    pages: DataFrame, links: DataFrame, *, walks_per_page: int = 8, damping: float = DAMPING, seed: int = 7
) -> DataFrame:
    """Monte Carlo estimate of unnormalised PageRank: ``page, est_rank, visits``.

    ``walks_per_page`` walks start at every page.  At each step a walk goes on
    with probability ``damping`` along one of its page's link occurrences,
    chosen uniformly, and ends at a page without out-links.  The fixed point
    r = (1-d) + d M^T r equals (1-d) times the expected number of visits a
    page receives from one walk started at every page, so
    ``est_rank = (1-d) * visits / walks_per_page``.

    Walkers carry the out-degree of the page they stand on, so each step is
    one equi-join on ``(src, slot)`` against the link table, written once as a
    table bucketed on both columns: only the walkers shuffle, and walkers
    piling up on a hub spread over its link slots.  Each step is one job that
    writes the walkers' new positions; visits are counted once at the end.
    """
    stash = TableStash(pages.sparkSession)
    degree = pages.select(F.col("page").alias("dst"), F.col("out_degree").alias("dst_degree"))
    steps = stash.save(links.join(degree, "dst").select("src", "slot", "dst", "dst_degree"), "steps", ["src", "slot"], spread=True)
    walkers = pages.select(
        F.col("page").alias("start"),
        F.explode(F.sequence(F.lit(1), F.lit(walks_per_page))).alias("walk"),
        "page",
        "out_degree",
    ).withColumn("step", F.lit(0))
    positions = [stash.save(walkers, "walk0", ["page"], spread=True)]
    step = 0
    while True:
        walkers = positions[-1]
        go_on = _uniform(seed, F.col("start"), F.col("walk"), F.col("step"), F.lit(0)) < F.lit(damping)
        pick = F.floor(_uniform(seed, F.col("start"), F.col("walk"), F.col("step"), F.lit(1)) * F.col("out_degree")) + 1
        moving = walkers.where((F.col("out_degree") > 0) & go_on).select(
            "start", "walk", "step", F.col("page").alias("src"), pick.cast("int").alias("slot")
        )
        step += 1
        moved = moving.join(steps, ["src", "slot"]).select(
            "start", "walk", F.lit(step).alias("step"), F.col("dst").alias("page"), F.col("dst_degree").alias("out_degree")
        )
        alive = Observation(f"walkers_{stash.tag}_{step}")
        saved = stash.save(moved.observe(alive, F.count(F.lit(1)).alias("n")), f"walk{step}", ["page"], spread=True)
        if alive.get["n"] == 0:
            break
        positions.append(saved)
    visits = (
        reduce(DataFrame.unionByName, [p.select("page") for p in positions])
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    scale = base_for(damping) / walks_per_page
    return pages.select("page").join(visits, "page", "left").select(
        "page",
        (F.coalesce(F.col("visits"), F.lit(0)) * F.lit(scale)).alias("est_rank"),
        F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits"),
    )


def approx_distinct(df: DataFrame, group: list[str], column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``column`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(column, rsd).alias(out))

