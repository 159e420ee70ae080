"""Segments, regions, link periods and page standings against plain versions on small random graphs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.operators import authority, periods
from linkrank.operators import graph as G
from linkrank.operators.pagerank import pagerank
from linkrank.plans.events import apply_link_events

LINES = "file_name string, byte_offset bigint, line string"


def _graph(spark, lines):
    return G.build_graph(spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], LINES), materialize=True)


def _links(lines):
    """Pages and links (with repeats) of lines with one line per page."""
    links = [(line.split()[0], to) for line in lines for to in line.split()[1:]]
    return sorted({p for link in links for p in link} | {line.split()[0] for line in lines}), links


def _reach(starts, links):
    after = defaultdict(set)
    for a, b in links:
        after[a].add(b)
    seen, todo = set(starts), list(starts)
    while todo:
        for b in after[todo.pop()] - seen:
            seen.add(b)
            todo.append(b)
    return seen


def _regions(lines):
    pages, links = _links(lines)
    turned = [(b, a) for a, b in links]
    sets = {frozenset(_reach([p], links) & _reach([p], turned)) for p in pages}
    core = min(sets, key=lambda s: (-len(s), min(s)))
    ahead, back, near = _reach(core, links), _reach(core, turned), _reach(core, links + turned)
    return {p: "core" if p in core else "in" if p in back else "out" if p in ahead else "attached" if p in near else "apart" for p in pages}


def _random_lines(seed, pages, links):
    rnd = random.Random(seed)
    names = [f"p{rnd.randrange(10**6)}x{i}" for i in range(pages)]
    to = defaultdict(list)
    for _ in range(links):
        to[rnd.choice(names)].append(rnd.choice(names))
    return [" ".join([n, *to[n]]) for n in names]


CHAIN = [f"pg{i} pg{i + 1}" for i in range(7)]
GRAPHS = {
    "random": _random_lines(2, 30, 42),
    "chain into a ring": [*CHAIN, "pg7 pg5", "alone"],
    "equal rings": ["bbb ccc", "ccc bbb ddd", "ddd eee", "eee ddd", "aaa bbb", "zzz eee", "yyy zzz aaa", "xxx xxx"],
    "no links": ["ccc", "bbb bbb", "aaa"],
}


def _periods(links, events):
    latest = {}
    for event_id, src, dst, action, time in events:
        if dst is not None and action in ("add", "drop"):
            latest[src, dst, time] = max(latest.get((src, dst, time), (-1, "")), (event_id, action))
    found = {link: [[None, None]] for link in links}
    for (src, dst, time), (_, action) in sorted(latest.items(), key=lambda x: x[0][2]):
        own = found.setdefault((src, dst), [])
        present = bool(own) and own[-1][1] is None
        if action == "add" and not present:
            own.append([time, None])
        elif action == "drop" and present:
            own[-1][1] = time
    return {(*link, i + 1, *p) for link, own in found.items() for i, p in enumerate(own)}


def test_periods(spark):
    rnd, start = random.Random(5), dt.datetime(2026, 3, 1)
    links = {(f"s{i % 4}", f"t{i % 7}") for i in range(12)}
    events = []
    for i in range(1500):
        src, dst = ("hot", "link") if i % 3 == 0 else (f"s{rnd.randrange(5)}", rnd.choice(["t1", "t2", "t9", None]))
        events.append((i, src, dst, rnd.choice(["add", "add", "drop", "drop", "Add", None]), start + dt.timedelta(hours=rnd.randrange(200))))
    events += events[:200]
    rnd.shuffle(events)
    rows = spark.createDataFrame(events, "event_id bigint, src_page string, dst_page string, action string, event_time timestamp")
    given = spark.createDataFrame([*links, *links], "src string, dst string")
    found = [tuple(r) for r in periods.link_periods(given, rows).collect()]
    assert len(found) == len(set(found)) and set(found) == _periods(links, events)


def test_periods_shuffle_the_observations_once(spark):
    start = dt.datetime(2026, 3, 1)
    events = [(i, f"s{i % 50}", f"t{i % 7}", ("add", "drop")[i % 3 % 2], start + dt.timedelta(hours=i)) for i in range(400)]
    rows = spark.createDataFrame(events, "event_id bigint, src_page string, dst_page string, action string, event_time timestamp")
    found = periods.link_periods(spark.createDataFrame([("s1", "t1")], "src string, dst string"), rows)
    found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def _dense_scores(lines):
    pages, links = _links(lines)
    at = {p: i for i, p in enumerate(pages)}
    m = np.zeros((len(pages), len(pages)))
    for (a, b), n in Counter(links).items():
        m[at[a], at[b]] = n
    hub = authority_ = np.ones(len(pages))
    for k in range(1, 201):
        old = authority_, hub
        authority_ = m.T @ hub
        authority_ = authority_ / (np.linalg.norm(authority_) or 1)
        hub = m @ authority_
        hub = hub / (np.linalg.norm(hub) or 1)
        if k > 1 and ((authority_ - old[0]) ** 2).sum() + ((hub - old[1]) ** 2).sum() < 1e-12:
            break
    return {p: (pytest.approx(authority_[i], abs=1e-9), pytest.approx(hub[i], abs=1e-9), k) for p, i in at.items()}


@pytest.mark.parametrize("lines, hot", [(_random_lines(7, 25, 200), 1 << 15), (_random_lines(7, 25, 200), 8), (["aaa", "bbb"], 8)])
def test_hubs_and_authorities(spark, lines, hot):
    found = authority.hubs_and_authorities(_graph(spark, lines), hot_degree=hot).collect()
    assert {r.page: (r.authority, r.hub, r.iterations) for r in found} == _dense_scores(lines)


def test_rank_sources(spark):
    lines = [*_random_lines(8, 30, 90), "hub one two", "hub2 one two", "one one one two", "two"]
    graph = _graph(spark, lines)
    result = pagerank(graph.rank_graph(), keep_history=True)
    before = {r.page: r["rank"] for r in result.history.where(F.col("iteration") == result.iterations - 1).collect()}
    rank = {r.page: r["rank"] for r in result.ranks.collect()}
    pages, links = _links(lines)
    out, gifts = Counter(a for a, _ in links), defaultdict(dict)
    for (a, b), n in Counter(links).items():
        gifts[b][a] = 0.85 * n * before[a] / out[a]
    found = {r.page: r for r in authority.rank_sources(graph).collect()}
    assert set(found) == set(gifts)
    for page, own in gifts.items():
        row, most = found[page], max(own.values())
        assert row["rank"] == pytest.approx(rank[page]) == pytest.approx(0.15 + sum(own.values()))
        assert (row.linking_pages, row.top_source) == (len(own), min(a for a, g in own.items() if g >= most * (1 - 1e-9)))
        assert row.top_share == pytest.approx(most / rank[page]) and 0 < row.top_share < 1


def test_suggested_hubs(spark):
    lines = _random_lines(9, 50, 500)
    pages, links = _links(lines)
    topics = [(pages[0], "a"), (pages[1], "a"), (pages[2], "b"), (pages[3], None), ("absent", "c")]
    hubs = spark.createDataFrame([(p, t, 1.0) for p, t in topics], "page_id string, topic string, weight double")
    links = {(a, b) for a, b in links if a != b}
    expected = set()
    for topic in "abc":
        citing = {a for a, b in links if (b, topic) in topics}
        counts = Counter(b for a, b in links if a in citing and b not in dict(topics))
        top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected |= {(topic, i + 1, page, n) for i, (page, n) in enumerate(top)}
    assert {tuple(r) for r in authority.suggest_hubs(_graph(spark, lines), hubs).collect()} == expected
