"""Saved-round and link-event jobs compared with their reference SQL."""

from __future__ import annotations

import os

import pytest

from linkrank.plans import crawl as CR
from linkrank.plans import events as EV
from linkrank.plans import events_sql as EQ
from linkrank.plans import saved as SV
from linkrank.plans import saved_sql as SQ

from row_checks import assert_same_rows, duck_rows

SAVED = [
    ("read_saved_rounds", SQ.READ_SAVED_ROUNDS, ["run", "iteration", "page"]),
    ("uncommitted_round_files", SQ.UNCOMMITTED_ROUND_FILES, ["file_name"]),
    ("validate_saved_rounds", SQ.VALIDATE_SAVED_ROUNDS, ["run", "iteration"]),
    ("pair_saved_rounds", SQ.PAIR_SAVED_ROUNDS, ["run", "iteration", "page"]),
    ("saved_round_residuals", SQ.SAVED_ROUND_RESIDUALS, ["run", "iteration"]),
    ("rank_pair_text", SQ.RANK_PAIR_TEXT, ["run", "iteration", "page"]),
    ("pagerank_round", SQ.PAGERANK_ROUND, ["run", "page"]),
    ("resume_stopped_run", SQ.RESUME_STOPPED_RUN, ["run", "page"]),
    ("rank_saved_segments", SQ.RANK_SAVED_SEGMENTS, ["run", "page"]),
]

EVENTS = [
    ("dedupe_link_events", EQ.DEDUPE_LINK_EVENTS, ["event_id"]),
    ("link_event_quarantine", EQ.LINK_EVENT_QUARANTINE, ["event_id"]),
    ("apply_link_events", EQ.APPLY_LINK_EVENTS, ["src", "dst"]),
    ("daily_link_churn", EQ.DAILY_LINK_CHURN, ["day"]),
    ("crawler_delivery_stats", EQ.CRAWLER_DELIVERY_STATS, ["crawler"]),
    ("new_pages_from_events", EQ.NEW_PAGES_FROM_EVENTS, ["page"]),
    ("hot_targets_by_day", EQ.HOT_TARGETS_BY_DAY, ["day", "position"]),
    ("rank_current_graph", EQ.RANK_CURRENT_GRAPH, ["page"]),
]

TABLES = ["crawl_lines", "link_events", "saved_rounds", "hub_pages"]


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name,sql,key", SAVED, ids=[c[0] for c in SAVED])
def test_saved_rounds(spark, data_root, name, sql, key):
    for folder in _folders(data_root):
        names, rows = duck_rows(sql, folder, TABLES)
        assert_same_rows(getattr(SV, name)(spark, folder), names, rows, key)


@pytest.mark.parametrize("name,sql,key", EVENTS, ids=[c[0] for c in EVENTS])
def test_link_events(spark, data_root, name, sql, key):
    for folder in _folders(data_root):
        names, rows = duck_rows(sql, folder, TABLES)
        assert_same_rows(getattr(EV, name)(spark, folder), names, rows, key)


def test_rank_movers_against_both_runs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    old = {r.page: r.rank for r in CR.rank_crawl(spark, folder).collect()}
    new = {r.page: r.rank for r in EV.rank_current_graph(spark, folder).collect()}
    moved = sorted(((abs(new[p] - old[p]), p) for p in old.keys() & new.keys()), key=lambda t: (-round(t[0], 9), t[1]))
    got = EV.rank_movers(spark, folder).orderBy("position").collect()
    assert [r.page for r in got] == [p for _, p in moved[:20]]
    assert all(r.change == pytest.approx(new[r.page] - old[r.page]) for r in got)
