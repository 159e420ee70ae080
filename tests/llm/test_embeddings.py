"""Vector links against a comparison of all pairs."""

import numpy as np
import pytest

from linkrank.llm import embeddings


def _plain(rows):
    good = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.all(np.isfinite(v)) and np.any(v)]
    links = {i: set() for i, _ in rows}
    for i, a in good:
        for j, b in good:
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9:
                links[i].add(j)
    head = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in head:
                head[x] = i
                todo += links[x]
    return {(i, len(links[i]), head[i], head[i] == i) for i in links}


@pytest.mark.parametrize("block", [1024, 16])
def test_links_and_components(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(6, 16))
    vectors = [centre[k] + rng.normal(scale=s, size=16) for k in range(6) for s in (0.05, 0.1, 0.2, 0.3) for _ in range(9)]
    vectors += [vectors[0]] * 5 + [2.5 * vectors[1], np.zeros(16), -vectors[2], rng.normal(size=5), 1e200 * vectors[3]]
    rows = [(1000 - i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1, None), (2, [1.0, None]), (3, [float("nan")] * 16), (4, [float("inf")] + [0.0] * 15), (5, [])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, dims int")
    assert {tuple(r) for r in embeddings.link_vectors(df).collect()} == _plain([r if abs(np.max(r[1] or [0] if None not in (r[1] or []) else [0])) < 1e100 else (r[0], vectors[3].tolist()) for r in rows[:-5]] + rows[-5:])


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert embeddings.link_vectors(df).collect() == []


def test_recall_at_the_threshold():
    """The planned tables find at least 99 of 100 pairs whose cosine is just 0.9."""
    bits, tables = embeddings.table_shape(50_000)
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    planes = rng.normal(size=(64, tables * bits))
    same = ((a @ planes > 0) == (b @ planes > 0)).reshape(2000, tables, bits)
    assert same.all(axis=2).any(axis=1).mean() >= 0.99
