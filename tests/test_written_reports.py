"""Report jobs leave their text in the folder they are given."""

from __future__ import annotations

from linkrank.plans import crawl as C
from linkrank.plans import saved as SV


def _text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_crawl_reports(spark, sf_small, scratch):
    summary = C.crawl_summary(spark, sf_small, f"{scratch}/summary").first()
    found = _text(spark, f"{scratch}/summary/text")
    assert found[:3] == ["the graph summary: \t", f"total number of nodes: {summary.num_nodes}", f"total number of edges: {summary.num_edges}"]
    count = C.count_crawl_lines(spark, sf_small, f"{scratch}/count").first()
    assert _text(spark, f"{scratch}/count/text") == [f"NumOfNodes\t{count.num_lines}"]
    top = C.top_ten_pages(spark, sf_small, f"{scratch}/top").orderBy("position").collect()
    assert _text(spark, f"{scratch}/top/text") == [f"{r.page}\t{r.rank_text}" for r in top] and len(top) == 10
    state = C.state_text_lines(spark, sf_small, f"{scratch}/state").collect()
    assert sorted(_text(spark, f"{scratch}/state/iteration0")) == sorted(r.line for r in state)


def test_saved_round_reports(spark, sf_small, scratch):
    pairs = SV.pair_saved_rounds(spark, sf_small, f"{scratch}/pairs").where("rank is not null and prev_rank is not null")
    assert len(_text(spark, f"{scratch}/pairs")) == pairs.count() > 0
    residuals = {(r.run, r.iteration): r.residual for r in SV.saved_round_residuals(spark, sf_small, f"{scratch}/squares").collect()}
    written = spark.read.text(f"{scratch}/squares/text").collect()
    assert {(r.run, r.iteration): float(r.value.removeprefix("square value:\t")) for r in written} == residuals


def test_next_round_is_written(spark, sf_small, scratch):
    found = SV.pagerank_round(spark, sf_small, f"{scratch}/next")
    assert len(_text(spark, f"{scratch}/next/runs/*/iteration*")) == found.count() > 0
