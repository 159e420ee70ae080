"""Components against a union-find over the same links."""

import random

import pytest

from linkrank.llm.components import connected_components


def _plain(links):
    head = {}

    def find(x):
        while head.setdefault(x, x) != x:
            x = head[x]
        return x

    for a, b in links:
        if a != b:
            a, b = sorted((find(a), find(b)))
            head[b] = a
    return {x: find(x) for x in head}


RND = random.Random(9)
GRAPHS = {
    "none": [],
    "self": [(4, 4)],
    "path": [(i, i + 1) for i in range(70)],
    "shuffled path": (lambda p: list(zip(p, p[1:])))(RND.sample(range(60), 60)),
    "star": [(i, 50) for i in range(100)],
    "random": [(RND.randrange(150), RND.randrange(150)) for _ in range(110)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    links = GRAPHS[name]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == _plain(links)
