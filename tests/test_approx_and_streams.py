"""Approximate jobs against exact answers, and streaming jobs across restarts."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkrank.operators import events as E
from linkrank.plans import crawl as C
from linkrank.plans import events as EV
from linkrank.sources.merged_table import link_table
from linkrank.streaming import jobs as J
from linkrank.streaming.pagerank import IncrementalRanker

from row_checks import assert_same_rows


def _dense_solution(pages, edges, base):
    """Exact r = base + 0.85 * M^T r by a dense linear solve (small graphs only)."""
    index = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    m = np.zeros((n, n))
    for src, dst, links, deg in edges:
        m[index[dst], index[src]] += 0.85 * links / deg
    return dict(zip(pages, np.linalg.solve(np.eye(n) - m, np.array([base.get(p, 0.0) for p in pages]))))


def _graph_rows(spark, folder):
    g = C.crawl_graph(spark, folder).rank_graph()
    pages = [r.page for r in g.pages.collect()]
    deg = {r.page: r.out_degree for r in g.pages.collect()}
    edges = [(r.src, r.dst, r.links, deg[r.src]) for r in g.edges.collect()]
    return pages, edges


def test_heavy_hitters_meet_bounds(spark, sf_mid):
    links = C.crawl_edges(spark, sf_mid)
    total = links.count()
    exact = {r.page: r.in_degree for r in C.in_degrees(spark, sf_mid).collect()}
    got = {r.page: r.est_links for r in C.approx_in_degree_heavy_hitters(spark, sf_mid).collect()}
    assert {p for p, d in exact.items() if d >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.009 * total and abs(v - exact[p]) <= 0.001 * total for p, v in got.items())


def test_distinct_counts_within_five_percent(spark, sf_mid):
    valid = E.valid_events(EV.link_events(spark, sf_mid))
    exact = {r.crawler: r.n for r in valid.groupBy("crawler").agg(F.countDistinct("dst_page").alias("n")).collect()}
    exact[None] = valid.select("dst_page").distinct().count()
    got = {r.crawler: r.est_targets for r in EV.approx_distinct_targets(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    days = E.dedupe_events(EV.link_events(spark, sf_mid)).withColumn("day", E.utc_day())
    exact_days = {r.day: r.n for r in days.groupBy("day").agg(F.countDistinct("src_page").alias("n")).collect()}
    got_days = {r.day: r.est_sources for r in EV.approx_daily_sources(spark, sf_mid).collect()}
    assert set(got_days) == set(exact_days)
    assert all(abs(got_days[d] - exact_days[d]) <= 0.05 * exact_days[d] for d in exact_days)


def test_rank_quantiles_within_tolerance(spark, sf_small):
    ranks = sorted(r.rank for r in C.rank_crawl(spark, sf_small).collect())
    n = len(ranks)
    for row in C.approx_rank_quantiles(spark, sf_small).collect():
        target = math.ceil(row.q * n)
        lo = sum(1 for v in ranks if v < row.est_rank) + 1
        hi = sum(1 for v in ranks if v <= row.est_rank)
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_personalized_ranks_match_linear_solve(spark, sf_small):
    pages, edges = _graph_rows(spark, sf_small)
    hubs = {r.page_id: r.weight for r in spark.read.parquet(f"{sf_small}/hub_pages.parquet").collect()}
    present = {p: w for p, w in hubs.items() if p in set(pages)}
    total = sum(present.values())
    exact = _dense_solution(pages, edges, {p: 0.15 * w / total for p, w in present.items()})
    got = {r.page: r.rank for r in C.personalized_pagerank_hubs(spark, sf_small).collect()}
    assert set(got) == {p for p, v in exact.items() if v > 0}
    assert all(abs(v - exact[p]) <= max(1e-6 * exact[p], 1e-10) for p, v in got.items())
    assert sum(got.values()) <= 1 + 1e-9


def test_random_walk_estimate_tracks_fixed_point(spark, sf_small):
    pages, edges = _graph_rows(spark, sf_small)
    exact = _dense_solution(pages, edges, {p: 0.15 for p in pages})
    est = {r.page: r.est_rank for r in C.approx_pagerank_walks(spark, sf_small).collect()}
    assert set(est) == set(pages)
    assert abs(sum(est.values()) - sum(exact.values())) <= 0.05 * sum(exact.values())
    top = max(exact, key=exact.get)
    assert abs(est[top] - exact[top]) <= 0.25 * exact[top]


def _split_events(spark, folder, out, parts=4):
    """Write link_events as ``parts`` files in arrival order, in a folder of our own."""
    events = spark.read.parquet(f"{folder}/link_events.parquet")
    ordered = events.withColumn("_q", F.ntile(parts).over(Window.orderBy("arrival_time", "event_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(out, f"part{i}")
        ordered.where(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, src_paths, dest):
    for p in src_paths:
        name = os.path.basename(p)
        df = spark.read.parquet(p)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(dest, "staging", name))
        files = [f for f in os.listdir(os.path.join(dest, "staging", name)) if f.endswith(".parquet")]
        os.makedirs(os.path.join(dest, "incoming"), exist_ok=True)
        os.replace(os.path.join(dest, "staging", name, files[0]), os.path.join(dest, "incoming", f"{name}.parquet"))


def test_streams_match_batch_across_restart(spark, sf_small, scratch):
    parts = _split_events(spark, sf_small, os.path.join(scratch, "split"))
    incoming = os.path.join(scratch, "feed")
    out = os.path.join(scratch, "out")
    graph = C.crawl_graph(spark, sf_small)
    ranker = IncrementalRanker(spark, os.path.join(out, "ranks"))
    ranker.load(graph)
    table = link_table(spark, f"{out}/links", merge_every=2)
    table.load(E.crawl_link_rows(graph))
    for batch in (parts[:2], parts[2:]):
        _feed(spark, batch, incoming)
        stream = J.event_stream(spark, os.path.join(incoming, "incoming"), files_per_trigger=1)
        J.run_to_end(J.start_dedupe(stream, f"{out}/dedupe", f"{out}/ck-dedupe"))
        J.run_to_end(J.start_target_counts(stream, f"{out}/targets", f"{out}/ck-targets"))
        J.run_to_end(J.start_hourly_counts(stream, f"{out}/hourly", f"{out}/ck-hourly"))
        J.run_to_end(J.start_late_events(stream, f"{out}/late", f"{out}/ck-late"))
        J.run_to_end(J.start_link_upserts(stream, table))
        J.run_to_end(ranker.start(stream))

    events = EV.link_events(spark, sf_small)
    dedupe = spark.read.parquet(f"{out}/dedupe").select(*E.EVENT_COLUMNS)
    want = E.dedupe_events(events)
    assert_same_rows(dedupe, want.columns, want.collect(), ["event_id"])
    want = E.target_counts(events)
    assert_same_rows(J.read_target_counts(spark, f"{out}/targets"), want.columns, want.collect(), ["dst_page"])
    want = E.late_events(events)
    assert_same_rows(spark.read.parquet(f"{out}/late"), want.columns, want.collect(), ["event_id"])
    want = E.current_links(graph, events)
    assert_same_rows(E.present_links(table.read()), want.columns, want.collect(), ["src", "dst"])

    before_end = J.read_hourly_counts(spark, f"{out}/hourly").collect()
    J.close_hourly_counts(spark, f"{out}/hourly", f"{out}/ck-hourly")
    hourly = J.read_hourly_counts(spark, f"{out}/hourly").collect()
    accepted = E.valid_events(events).where(
        (F.unix_micros("arrival_time") - F.unix_micros("event_time")) <= 6 * 3600 * 1_000_000
    )
    exact = accepted.groupBy(F.window("event_time", "1 hour").start.alias("w")).agg(
        F.sum(F.when(F.col("action") == "add", 1).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("action") == "drop", 1).otherwise(0)).alias("d"),
    )
    exact = {r.w: (r.a, r.d) for r in exact.collect()}
    for rows in (before_end, hourly):
        # each window comes once and with its last value
        assert len({r.window_start for r in rows}) == len(rows)
        assert all(exact[r.window_start] == (r.adds, r.drops) for r in rows)
    assert 0 < len(before_end) < len(hourly) == len(exact)

    # the amounts still pending bound how far the ranks are from those of a run from scratch
    final = {r.page: r for r in ranker.current_ranks().collect()}
    scratch_ranks = {r.page: r for r in EV.rank_current(spark, sf_small, threshold=1e-8).ranks.collect()}
    assert set(scratch_ranks) <= set(final)
    assert all(final[p].out_degree == r.out_degree for p, r in scratch_ranks.items())
    bound = 0.85 / 0.15 * sum(abs(r.pending) for r in final.values()) + 1e-3
    assert sum(abs(final[p]["rank"] - r["rank"]) for p, r in scratch_ranks.items()) <= bound
    assert bound < 0.1 * sum(r["rank"] for r in scratch_ranks.values())
