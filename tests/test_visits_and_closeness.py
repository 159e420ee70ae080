"""Crawl seeds, watchlists, cores and click distances against plain versions on small graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from linkrank.operators import visits
from linkrank.operators import graph as G

LINES = "file_name string, byte_offset bigint, line string"


def _lines(seed, pages, links):
    rnd = random.Random(seed)
    names = [f"p{rnd.randrange(10**6)}x{i}" for i in range(pages)]
    to = defaultdict(list)
    for _ in range(links):
        to[rnd.choice(names)].append(rnd.choice(names))
    return [" ".join([n, *to[n]]) for n in names]


GRAPHS = {
    "sparse": _lines(2, 40, 45),
    "dense": _lines(3, 30, 150),
    "rings": ["ccc bbb", "bbb ccc ddd", "ddd eee", "eee ddd", "zzz yyy", "yyy zzz ddd", "own own", "alone"],
    "ring fed by a ring": ["aaa bbb", "bbb aaa", "mmm nnn aaa", "nnn mmm", "zzz yyy mmm", "yyy zzz"],
    "no links": ["ccc", "bbb bbb", "aaa"],
}


def _links(lines):
    """Targets of every page, without self-links."""
    after = {w: set() for line in lines for w in line.split()}
    for line in lines:
        page, *to = line.split()
        after[page] |= set(to) - {page}
    return after


def _distances(after, start):
    found, todo = {start: 0}, [start]
    for page in todo:
        for to in after[page] - set(found):
            found[to] = found[page] + 1
            todo.append(to)
    return found


@pytest.fixture(params=GRAPHS)
def case(request, spark):
    lines = GRAPHS[request.param]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], LINES)
    return _links(lines), G.build_graph(rows, materialize=True)


def test_seeds(case):
    after, graph = case
    reach = {p: set(_distances(after, p)) for p in after}
    groups = {frozenset(q for q in reach[p] if p in reach[q]) for p in after}
    expected = {(min(g), len(g)) for g in groups if not any(after[p] & g for p in after if p not in g)}
    rows = visits.crawl_seeds(graph).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert set().union(*(reach[r.seed] for r in rows)) == set(after)


@pytest.mark.parametrize("picks, together", [(100, 12), (7, 2)])
def test_watchlist(case, picks, together):
    after, graph = case
    expected, seen = [], set()
    while len(expected) < picks:
        page = min(after, key=lambda p: (-len(after[p] - seen), p))
        new = len(after[page] - seen)
        if not new:
            break
        seen |= after[page]
        expected.append((len(expected) + 1, page, new, len(seen)))
    assert sorted(tuple(r) for r in visits.watchlist(graph, picks, together).collect()) == expected
