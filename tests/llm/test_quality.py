"""The quality network learns from small made-up rows and treats every text alike."""

import random
import zlib

import numpy as np
import pytest

from linkrank.llm import quality


def _texts(n, seed):
    rnd = random.Random(seed)
    for i in range(n):
        words = ["".join(rnd.choices("aeioulmnrst", k=rnd.randrange(2, 8))) for _ in range(rnd.randrange(20, 200))]
        good = i % 3 > 0
        yield (" ".join(words) if good else " ".join(w.upper() + "!!" for w in words)), int(good)


def test_separates_unseen_texts():
    texts, labels = zip(*_texts(240, 1))
    net = quality.QualityNet().fit(list(texts), np.array(labels, np.float32), epochs=10)
    seen, truth = zip(*_texts(90, 2))
    assert np.mean((net.score(list(seen)) >= quality.GOOD) == np.array(truth)) > 0.95


def test_gradient_matches_differences():
    texts, labels = zip(*_texts(6, 3))
    net, raw, y = quality.QualityNet(), [t.encode() for t in texts], np.array(labels, np.float32)

    def loss():
        p = net.score(list(texts))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    grads = net._gradients(quality.Batch(raw), y)
    for name, at in [("out", 3), ("out", 20), ("base", 0), ("bias", 2), ("filters", (10, 1))]:
        keep = net.w[name][at]
        net.w[name][at] = keep + 2e-3
        up = loss()
        net.w[name][at] = keep - 2e-3
        slope = (up - loss()) / 4e-3
        net.w[name][at] = keep
        assert slope == pytest.approx(grads[name][at], abs=2e-2 * max(1, abs(slope)))


def test_score_does_not_depend_on_neighbours(monkeypatch):
    texts = [t for t, _ in _texts(20, 4)] + ["", "a", "x" * 128, "y" * 120, "same same same", "same same same"]
    net = quality.QualityNet()
    net.w["filters"][7::8] = 1  # respond strongly to repeated words
    alone = [net.score([t])[0] for t in texts]
    assert np.allclose(net.score(texts), alone, atol=1e-6)
    monkeypatch.setattr(quality, "PIECE", 300)
    assert np.allclose(net.score(texts[-6:]), alone[-6:], atol=1e-6)


def test_documents_with_gaps(spark):
    rows = [(i, t, q) for i, (t, q) in enumerate(_texts(80, 5))]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(900, None, "s"), (None, "no id", "s")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(900, 1), (None, 0), (901, None)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in quality.score_documents(docs, labels).collect()}
    assert len(got) == 82 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert all(r.held_out == (i is not None and zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.predicted}


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "plain text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.score_documents(docs, labels).first().predicted == 1
    assert quality.score_documents(docs.limit(0), labels).collect() == []
