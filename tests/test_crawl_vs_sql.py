"""Crawl jobs compared with their reference SQL on the small and odd tables."""

from __future__ import annotations

import os

import pytest

from linkrank.plans import crawl as C
from linkrank.plans import crawl_sql as Q

from row_checks import assert_same_rows, duck_rows

CASES = [
    ("parse_crawl_lines", Q.PARSE_CRAWL_LINES, ["file_name", "byte_offset"]),
    ("quarantine_crawl_lines", Q.QUARANTINE_CRAWL_LINES, ["file_name", "byte_offset"]),
    ("duplicate_page_lines", Q.DUPLICATE_PAGE_LINES, ["page"]),
    ("load_link_graph", Q.LOAD_LINK_GRAPH, ["page"]),
    ("state_text_lines", Q.STATE_TEXT_LINES, ["page"]),
    ("undeclared_targets", Q.UNDECLARED_TARGETS, ["page"]),
    ("dangling_pages", Q.DANGLING_PAGES, ["page"]),
    ("page_out_degrees", Q.PAGE_OUT_DEGREES, ["page"]),
    ("crawl_edges", Q.CRAWL_EDGES, ["src", "slot"]),
    ("crawl_summary", Q.CRAWL_SUMMARY, None),
    ("summary_report_text", Q.SUMMARY_REPORT_TEXT, None),
    ("count_crawl_lines", Q.COUNT_CRAWL_LINES, None),
    ("line_count_text", Q.LINE_COUNT_TEXT, None),
    ("in_degrees", Q.IN_DEGREES, ["page"]),
    ("out_degree_histogram", Q.OUT_DEGREE_HISTOGRAM, ["out_degree"]),
    ("in_degree_histogram", Q.IN_DEGREE_HISTOGRAM, ["in_degree"]),
    ("top_pages_by_in_degree", Q.TOP_PAGES_BY_IN_DEGREE, ["position"]),
    ("self_links", Q.SELF_LINKS, ["page"]),
    ("repeated_links", Q.REPEATED_LINKS, ["src", "dst"]),
    ("reciprocal_links", Q.RECIPROCAL_LINKS, ["page_a", "page_b"]),
    ("unlinked_pages", Q.UNLINKED_PAGES, ["page"]),
    ("links_to_hubs", Q.LINKS_TO_HUBS, ["page_id"]),
    ("two_hop_from_hubs", Q.TWO_HOP_FROM_HUBS, ["page"]),
    ("rank_crawl", Q.RANK_CRAWL, ["page"]),
    ("convergence_trace", Q.CONVERGENCE_TRACE, ["iteration"]),
    ("rank_history", Q.RANK_HISTORY, ["iteration", "page"]),
    ("rank_mass_by_round", Q.RANK_MASS_BY_ROUND, ["iteration"]),
    ("sorted_ranks", Q.SORTED_RANKS, ["page"]),
    ("top_ten_pages", Q.TOP_TEN_PAGES, ["position"]),
    ("top_ten_text", Q.TOP_TEN_TEXT, ["position"]),
    ("top_ranked_per_file", Q.TOP_RANKED_PER_FILE, ["file_name", "position"]),
    ("rank_and_degrees", Q.RANK_AND_DEGREES, ["page"]),
    ("pagerank_fixed_rounds", Q.PAGERANK_FIXED_ROUNDS, ["page"]),
    ("rank_crawl_strict", Q.RANK_CRAWL_STRICT, ["page"]),
    ("pagerank_tight_threshold", Q.PAGERANK_TIGHT_THRESHOLD, ["page"]),
]

TABLES = ["crawl_lines", "hub_pages"]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, sf_small, name, sql, key):
    names, rows = duck_rows(sql, sf_small, TABLES)
    assert_same_rows(getattr(C, name)(spark, sf_small), names, rows, key)


ODD = ["parse_crawl_lines", "quarantine_crawl_lines", "duplicate_page_lines", "undeclared_targets", "rank_crawl",
       "top_ten_text", "crawl_summary", "reciprocal_links"]


@pytest.mark.parametrize("name,sql,key", [c for c in CASES if c[0] in ODD], ids=ODD)
def test_odd_tables(spark, data_root, name, sql, key):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    names, rows = duck_rows(sql, odd, TABLES)
    assert_same_rows(getattr(C, name)(spark, odd), names, rows, key)


def test_stop_round_inside_sql_cap(spark, sf_small):
    trace = C.convergence_trace(spark, sf_small).collect()
    assert 1 <= len(trace) < Q.ROUND_CAP
    assert trace[-1].converged and not any(r.converged for r in trace[:-1])
