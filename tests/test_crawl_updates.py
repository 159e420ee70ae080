"""The next crawl's worklist, the refreshed crawl text, the report commands and the best ranks."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.operators import events as E
from linkrank.operators.graph import build_graph
from linkrank.operators.ordering import rank_order, top_k, top_ranked, with_ties
from linkrank.plans import events as EV
from linkrank.plans.reports import main
from linkrank.sources.crawl import read_crawl_text


def test_backlog_lists_pages_without_a_line(spark, sf_small, scratch):
    out = os.path.join(scratch, "backlog")
    got = EV.crawl_backlog(spark, sf_small, out).collect()
    lines = [r.line.split() for r in spark.read.parquet(f"{sf_small}/crawl_lines.parquet").collect()]
    fetched = {tokens[0] for tokens in lines if tokens}
    ranks = {r.page: r["rank"] for r in EV.rank_current_graph(spark, sf_small).collect()}
    into, linking = Counter(), defaultdict(set)
    for r in EV.apply_link_events(spark, sf_small).collect():
        into[r.dst] += r.links
        linking[r.dst].add(r.src)
    assert {r.page: (r.in_links, r.linking_pages) for r in got} == {p: (into[p], len(linking[p])) for p in set(ranks) - fetched}
    assert all(r["rank"] == pytest.approx(ranks[r.page]) for r in got)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    written = [r["rank"] for f in files for r in spark.read.parquet(os.path.join(out, f)).collect()]
    assert written == sorted(written, reverse=True) and len(written) == len(got)


def test_refreshed_text_holds_the_current_links(spark, sf_small, scratch):
    out = os.path.join(scratch, "refreshed")
    rows = EV.refresh_crawl_text(spark, sf_small, out).collect()
    assert len({r.page for r in rows}) == len(rows) and all(r.line.split(" ")[0] == r.page for r in rows)
    graph = build_graph(read_crawl_text(spark, f"{out}/text"), undeclared="add")
    again = E.base_links(graph)
    left_out = spark.read.parquet(f"{out}/left_out")
    want = {tuple(r) for r in EV.apply_link_events(spark, sf_small).collect()}
    assert {tuple(r) for r in again.unionByName(left_out).collect()} == want
    # applying the observations to the new text changes nothing
    twice, _ = E.split_by_text(E.current_links(graph, EV.link_events(spark, sf_small)))
    assert {tuple(r) for r in twice.collect()} == {tuple(r) for r in again.collect()}


def test_text_lines_of_odd_links(spark):
    links = spark.createDataFrame(
        [("page1", "b", 2), ("page1", "a", 1), ("p", "page1", 1), ("page1", "two words", 1), ("page1", "", 1), ("page2\u00a0", "page1", 1)],
        "src string, dst string, links bigint",
    )
    fits, left_out = E.split_by_text(links)
    assert {(r.src, r.dst) for r in left_out.collect()} == {("p", "page1"), ("page1", "two words"), ("page1", "")}
    lines = E.crawl_text(spark.createDataFrame([("alone",)], "page string"), fits)
    assert sorted(r.line for r in lines.collect()) == ["alone", "page1 a b b", "page2\u00a0 page1"]


def test_report_commands_write_once(spark, scratch):
    source = os.path.join(scratch, "in.txt")
    with open(source, "w", newline="") as f:
        f.write("aaa bbb\rccc\n\nbbb\n")
    main(["size", source, os.path.join(scratch, "size")])
    main(["lines", source, os.path.join(scratch, "lines")])
    size = "\n".join(r.value for r in spark.read.text(os.path.join(scratch, "size")).collect())
    assert "nodes: 2" in size and "edges: 2" in size and "max out degree: 2" in size
    assert [r.value for r in spark.read.text(os.path.join(scratch, "lines")).collect()] == ["NumOfNodes\t3"]
    with pytest.raises(FileExistsError):
        main(["lines", source, os.path.join(scratch, "lines")])
    assert os.path.exists(os.path.join(scratch, "lines", "_SUCCESS"))


@pytest.mark.parametrize("k", [1, 3, 5, 40])
def test_best_ranks_equal_those_of_the_full_order(spark, k):
    step = 6e-10  # near neighbours tie, and a tie may reach over several of them
    ranks = [2.0, 2.0 - step, 1.5, 1.0, 1.0 - step, 1.0 - 2 * step, 1.0 - 3 * step, 0.15, 0.15, 0.15, 0.15]
    rows = spark.createDataFrame([(f"p{len(ranks) - i:02}", r) for i, r in enumerate(ranks)], "page string, rank double")
    want = top_k(with_ties(rows), rank_order(), k).select("position", "page").collect()
    assert top_ranked(rows, k).select("position", "page").collect() == want
    assert top_ranked(rows.where(F.lit(False)), k).count() == 0
