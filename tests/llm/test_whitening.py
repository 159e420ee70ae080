"""Whitened vectors against a dense computation, and tables without components."""

import numpy as np
import pytest

from linkrank.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int"


def _check(found, rows, components):
    good = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000) for i, v in rows if v is not None and None not in v and np.all(np.isfinite(v))]
    fit = np.unique([x for _, x in good], axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == len(good) * components
    mine = {(r.vec_id, r.component): r for r in found}
    for k in range(components):
        plain = np.array([(x - total / n) @ axes[:, k] / np.sqrt(values[k]) for _, x in good])
        own = np.array([mine[i, k + 1].whitened for i, _ in good])
        assert min(np.abs(plain - own).max(), np.abs(plain + own).max()) < 1e-9
        assert mine[good[0][0], k + 1].explained == pytest.approx(values[k] / values.sum())
    for i, x in good:
        assert mine[i, 1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, total))
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


@pytest.mark.parametrize("block", [1024, 7])
def test_equals_a_dense_computation(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "ROWS", block)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(150, 20)) @ rng.normal(size=(20, 20)) * 0.3
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, *[vectors[0]] * 60, -vectors[1]])]
    odd = [(901, None), (902, [1.0, None]), (903, [float("nan")] * 20), (904, [float("inf")] + [0.0] * 19)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA).repartition(5)
    _check(whitening.whiten(df).collect(), rows + odd, 16)


def test_short_vectors_repeated_rows_and_null_ids(spark):
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [2.0]), (2**60 + 1, [-1.0, 3.0]), (4, [])]
    found = whitening.whiten(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).where("component = 1").collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(str(r[0]) for r in rows)
    assert {r.n for r in found} == {4}


def test_extreme_entries_do_not_fail(spark):
    rows = [(1, [1e30, 0.0], 0), (2, [-1e30, 1.0], 0), (3, [0.0, 0.0], 0)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.deviation for r in found if r.vec_id == 1} == {None}


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], [(1, [], 0)]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
