"""Ranked search against scores of all documents, computed term by term."""

import math
import random
import re

import pytest

from linkrank.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def _plain(docs, items, k=10):
    words = [(i, _terms(text)) for i, text in docs]
    n, length = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    found = set()
    for item, text in items:
        scores = []
        for doc, own in words:
            score, m = 0, 100 - 90 + (90 * len(own) * n) // max(length, 1)
            for term in set(_terms(text)) & set(own):
                df, tf = sum(term in w for _, w in words), own.count(term)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * ((1000000000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k])}
    return found


def _search(spark, docs, items):
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    items = spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, doc_id string")
    found = [tuple(r) for r in ranked_search.rank_documents(docs, items).collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.mark.parametrize("block, rows, queries", [(64, 10_000, 10_000), (4, 50, 5)])
def test_equals_scoring_every_document(spark, monkeypatch, block, rows, queries):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "PASS", queries)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    rnd = random.Random(3)
    words = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(600)] + ["Ünïcode", "ünïcode", "日本語", "X", "x2"]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 5, 40, 200])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " .,-\t"), (2003, "A" * 50_000 + " w1 " * 9000)]
    items = [(i, ", ".join(rnd.choices(words, k=rnd.choice([1, 3, 20])))) for i in range(16)]
    items += [(50, docs[7][1]), (51, None), (52, "absent"), (53, "ÜNÏCODE Ünïcode ünïcode"), (54, "日本語!")]
    try:
        assert _search(spark, docs, items) == _plain(docs, items)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (4, "c"), (5, "c d e f")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b b"), (None, "a b")], "item_id bigint, text string")
    found = ranked_search.rank_documents(docs, items).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(i, *x) for i in (None, 1) for x in ((1, None), (2, 3), (3, 3))]
    assert len({r.score for r in found}) == 1


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "a")]), ([(1, "a")], [(1, "")])])
def test_nothing_to_find(spark, docs, items):
    assert _search(spark, docs, items) == set()
