"""Runs that only need the final ranks, and how links find their target."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import build_graph
from linkrank.operators.pagerank import _number_edges, pagerank


def _random_graph(spark):
    rnd = random.Random(3)
    names = [f"page{i}" for i in range(60)]
    lines = [" ".join([n, *(rnd.choice(names[:40]) for _ in range(rnd.randrange(6)))]) for n in names]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, byte_offset bigint, line string")
    return build_graph(rows, materialize=True).rank_graph()


@pytest.mark.parametrize("options", [
    {"threshold": 1e-9}, {"threshold": 1e9}, {"threshold": 5.0}, {"rounds": 7},
    {"threshold": 1e-9, "max_iterations": 7}, {"threshold": 1e-6, "hot_degree": 3},
])
def test_ranks_alone_are_those_of_the_whole_run(spark, options):
    graph = _random_graph(spark)
    whole, alone = pagerank(graph, **options), pagerank(graph, only_ranks=True, **options)
    assert (alone.iterations, alone.converged) == (whole.iterations, whole.converged)
    expected = {r.page: r["rank"] for r in whole.ranks.collect()}
    assert {r.page: r["rank"] for r in alone.ranks.collect()} == pytest.approx(expected, rel=1e-12)
    assert alone.trace.count() <= 4  # only these rounds took in all pages


@pytest.mark.parametrize("short", [F.xxhash64, F.length])
def test_links_find_their_target_even_if_pages_share_a_short_key(spark, short):
    pages = spark.createDataFrame([("aaa", 1, 2), ("bbb", 2, 0), ("cccc", 3, 1)], "page string, id bigint, out_degree bigint")
    edges = spark.createDataFrame([("aaa", "bbb", 1), ("aaa", "cccc", 1), ("cccc", "aaa", 1), ("cccc", "gone", 1)], "src string, dst string, links bigint")
    found = _number_edges(pages, pages, edges, [], short)
    assert sorted((r.src, r.dst, r.sends) for r in found.collect()) == [(1, 2, False), (1, 3, True), (3, 1, True)]
