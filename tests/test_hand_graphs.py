"""Small graphs built in the test, with answers worked out by hand."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from linkrank.functions.text import plain_decimal, truncated_fixed
from linkrank.operators import graph as G
from linkrank.operators.ordering import rank_order, top_k, with_positions, with_ties
from linkrank.operators.pagerank import RankGraph, pagerank, pass_on
from linkrank.session import TableStash
from linkrank.sources.crawl import read_crawl_text

TINY = ["aaa bbb ccc", "bbb ccc", "ccc aaa ddd", "ddd", "eee ccc"]


def lines_df(spark, texts, file_name="crawl/part-00000"):
    rows = [(file_name, i * 100, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")


def ranks_of(result):
    return {r.page: r.rank for r in result.ranks.collect()}


def run(spark, texts, **options):
    return pagerank(G.build_graph(lines_df(spark, texts)).rank_graph(), **options)


def test_tiny_three_rounds(spark):
    res = run(spark, TINY)
    assert res.iterations == 3 and res.converged
    got = ranks_of(res)
    want = {"aaa": 0.579515625, "bbb": 0.624671875, "ccc": 1.087390625, "ddd": 0.579515625, "eee": 0.15}
    assert got == pytest.approx(want, rel=1e-12)
    trace = [r.residual for r in res.trace.orderBy("iteration").collect()]
    assert trace == pytest.approx([2.89, 2.2185265625, 0.63643980762], rel=1e-9)


def test_cycle_stops_after_one_round_and_threshold_zero_runs_to_limit(spark):
    cycle = ["aaa bbb", "bbb ccc", "ccc aaa"]
    res = run(spark, cycle)
    assert res.iterations == 1 and ranks_of(res) == pytest.approx({"aaa": 1.0, "bbb": 1.0, "ccc": 1.0})
    capped = run(spark, cycle, threshold=0.0, max_iterations=4)
    assert capped.iterations == 4 and capped.converged is False


def test_repeated_links_and_self_links_count(spark):
    res = run(spark, ["aaa aaa bbb bbb", "bbb"])
    assert res.iterations == 1
    assert ranks_of(res) == pytest.approx({"aaa": 0.15 + 0.85 / 3, "bbb": 0.15 + 0.85 * 2 / 3})


def test_star_hub_rank_has_no_cap(spark):
    texts = ["hub"] + [f"p{i:03d} hub" for i in range(200)]
    res = run(spark, texts)
    got = ranks_of(res)
    assert res.iterations == 3
    assert got["hub"] == pytest.approx(25.65)
    assert all(v == pytest.approx(0.15) for p, v in got.items() if p != "hub")


def test_hot_sources_are_salted_without_changing_ranks(spark):
    texts = TINY + ["big " + " ".join(f"t{i:02d}" for i in range(40)) + " aaa aaa"]
    plain = ranks_of(run(spark, texts))
    salted = ranks_of(run(spark, texts, hot_degree=3))
    assert salted == pytest.approx(plain, rel=1e-12)


def test_undeclared_targets_added_or_refused(spark):
    lines = lines_df(spark, ["aaa zzz"])
    with pytest.raises(G.UndeclaredTargetsError, match="zzz"):
        G.build_graph(lines, undeclared="error")
    res = pagerank(G.build_graph(lines).rank_graph())
    assert res.iterations == 1 and ranks_of(res) == pytest.approx({"aaa": 0.15, "zzz": 1.0})


def test_any_whitespace_separates_tokens(spark):
    # made-up lines with leading, doubled, tab and trailing blanks
    g = G.build_graph(lines_df(spark, [" aaa  bbb\tccc ", "bbb ", "ccc"]))
    assert {r.page: r.out_degree for r in g.pages.collect()} == {"aaa": 2, "bbb": 0, "ccc": 0}


def test_three_node_counts(spark):
    lines = lines_df(spark, ["aaa bbb", "aaa", "bbb", "x aaa", ""])
    assert G.count_lines(lines).first().num_lines == 5
    summary = G.crawl_summary(lines).first()
    assert (summary.num_nodes, summary.num_edges, summary.max_out_degree, summary.min_out_degree) == (4, 2, 1, 0)
    pages = {r.page: r.neighbors for r in G.build_graph(lines).pages.collect()}
    assert pages == {"aaa": ["bbb"], "bbb": []}


def test_empty_input(spark):
    lines = lines_df(spark, [])
    res = pagerank(G.build_graph(lines).rank_graph())
    assert res.iterations == 0 and res.ranks.count() == 0 and res.trace.count() == 0
    s = G.crawl_summary(lines).first()
    assert (s.num_nodes, s.num_edges, s.max_out_degree, s.min_out_degree, s.avg_out_degree) == (0, 0, None, None, None)


def test_numeric_order_ties_by_page_and_positions(spark):
    df = spark.createDataFrame(
        [("e", 6.0), ("d", 9.5), ("c", 11.0), ("b", 12.0), ("a", 30.0), ("z", 0.15), ("y", 0.15 + 1e-16)],
        "page string, rank double",
    )
    top = [r.page for r in top_k(with_ties(df), rank_order(), 10).orderBy("position").collect()]
    assert top == ["a", "b", "c", "d", "e", "y", "z"]
    pos = {r.page: r.position for r in with_positions(with_ties(df.repartition(3)), rank_order()).collect()}
    assert pos == {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5, "y": 6, "z": 7}


def test_ranks_tie_by_the_gap_between_neighbours(spark):
    near, far = 1.2345678905, 0.5
    ranks = [("b", near * (1 + 1e-12)), ("a", near * (1 - 1e-12)), ("d", far * (1 + 3e-9)), ("c", far)]
    ranks += [(f"z{i:03}", 0.15 * (1 + i % 7 * 1e-12)) for i in range(300)]
    df = spark.createDataFrame(ranks, "page string, rank double").repartition(5)
    rows = sorted(with_positions(with_ties(df), rank_order()).collect(), key=lambda r: r.position)
    assert [r.page for r in rows] == ["a", "b", "d", "c", *(f"z{i:03}" for i in range(300))]
    assert [r.position for r in rows] == list(range(1, 305))
    assert with_ties(df.where("rank is null")).collect() == []


def test_groups_stop_on_their_own(spark):
    g = G.build_graph(lines_df(spark, TINY)).rank_graph()
    single = ranks_of(pagerank(g))
    two_runs = F.explode(F.array(F.lit("r1"), F.lit("r2"))).alias("run")
    pages = g.pages.select("*", two_runs)
    edges = g.edges.select("*", two_runs)
    cycle = G.build_graph(lines_df(spark, ["aaa bbb", "bbb aaa"])).rank_graph()
    pages = pages.unionByName(cycle.pages.withColumn("run", F.lit("r3")))
    edges = edges.unionByName(cycle.edges.withColumn("run", F.lit("r3")))
    res = pagerank(RankGraph(pages, edges, keys=("run",)), keep_history=True)
    rows = res.ranks.collect()
    for r in rows:
        if r.run == "r3":
            assert r.iterations == 1 and r.rank == pytest.approx(1.0)
        else:
            assert r.iterations == 3 and r.rank == pytest.approx(single[r.page], rel=1e-12)
    assert res.history.where("run = 'r3'").select("iteration").distinct().count() == 2
    assert res.history.where("run = 'r1'").select("iteration").distinct().count() == 4


def test_number_formats_in_spark(spark):
    df = spark.createDataFrame([(1e-4,), (12345678.9,), (0.575,), (1.0,), (195 / 93,), (1.08739062,)], "x double")
    got = [tuple(r) for r in df.select(plain_decimal(F.col("x")), truncated_fixed(F.col("x"))).collect()]
    assert got == [
        ("0.0001", "0.0001000000"),
        ("12345678.9", "12345678.9000000000"),
        ("0.575", "0.5750000000"),
        ("1.0", "1.0000000000"),
        (repr(195 / 93), "2.0967741900"),
        ("1.08739062", "1.0873906200"),
    ]


def test_text_files_keep_line_order(spark, scratch):
    path = os.path.join(scratch, "crawl.txt")
    with open(path, "w") as fh:
        fh.write("aaa bbb\naaa ccc\nbbb aaa\n\n")
    lines = read_crawl_text(spark, path)
    assert lines.count() == 4
    pages = {r.page: r.neighbors for r in G.build_graph(lines).pages.collect()}
    assert pages["aaa"] == ["bbb"]


def test_text_line_order_survives_many_splits(spark, scratch):
    path = os.path.join(scratch, "many.txt")
    texts = [f"p{i:04d} " + " ".join(f"t{j}" for j in range(i % 7)) for i in range(400)]
    with open(path, "w") as fh:
        fh.write("\n".join(texts) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        rows = read_crawl_text(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    ordered = [r.line for r in sorted(rows, key=lambda r: (r.file_name, r.byte_offset))]
    assert ordered == texts
    assert len({r.byte_offset for r in rows}) == len(rows)


def test_pending_ranks_are_passed_on_along_links(spark):
    pages = spark.createDataFrame(
        [("aaa", 1.0, 1.0, 2, False), ("bbb", 1.0, 0.0, 1, False), ("ccc", 1.0, 0.004, 0, False), ("ddd", 1.0, 0.0, 0, False)],
        "page string, rank double, pending double, out_degree bigint, changed boolean",
    )
    edges = spark.createDataFrame([("aaa", "bbb", 1), ("aaa", "ccc", 1), ("bbb", "ccc", 1)], "src string, dst string, links bigint")
    for hot_degree in (1 << 15, 2):
        stash = TableStash(spark)
        found = pass_on(stash, RankGraph(pages, edges), tolerance=0.01, threshold=0.0, damping=0.5, hot_degree=hot_degree)
        got = {r.page: (r["rank"], r.pending, r.changed) for r in found.collect()}
        stash.discard_all()
        # ccc gets 0.25 in the first round, and 0.125 by way of bbb in the second
        assert got["aaa"] == (2.0, 0.0, True) and got["bbb"] == (1.25, 0.0, True) and got["ddd"] == (1.0, 0.0, False)
        assert got["ccc"] == (pytest.approx(1.379), 0.0, True)
