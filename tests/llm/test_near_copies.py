"""Near copies against a comparison of all pairs of small made-up documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import near_copies as nc
from linkrank.llm.near_copies import aligned_similarity, drop_near_copies, labelled_runs

WORDS = ["".join(random.Random(i).choices("aeioulmnrstéß", k=6)) for i in range(900)]


def _documents():
    rnd = random.Random(2)
    texts = []
    for size in (60, 300, 1200):
        for _ in range(12):
            base = rnd.choices(WORDS, k=size)
            for edits in (0, 0, 1, 2, size // 60, size // 30, size // 10):
                new = list(base)
                for _ in range(edits):
                    new[rnd.randrange(len(new))] = rnd.choice(WORDS)
                texts.append(" ".join(new))
    rnd.shuffle(texts)
    texts += ["", None, "", " \n", "two words", "two words", "Two words!"] + ["again and again " * 40] * 3
    return list(enumerate(texts, 10))


def _plain(rows):
    """Groups by comparing every pair."""
    own = {i: h for (i, _), h in zip(rows, labelled_runs([t or "" for _, t in rows]))}
    head = {i: i for i in own}
    for a in own:
        for b in own:
            if a < b and head[a] != head[b] and aligned_similarity(own[a], own[b]) >= 0.8:
                old, new = max(head[a], head[b]), min(head[a], head[b])
                head = {k: new if v == old else v for k, v in head.items()}
    return head


def test_groups_equal_those_of_all_pairs(spark):
    rows = _documents()
    docs = spark.createDataFrame([(*r, 1) for r in rows] + [(None, "no id", 1)], "doc_id bigint, text string, size int")
    got = nc.near_copies(docs).collect()
    want = _plain(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: r.group_id for r in got} == want
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, *sorted(set(want.values()))]


def test_one_row_of_each_group_stays(spark):
    """Ids that are null or repeated do not decide which texts stay."""
    a, b, c, d = (" ".join(random.Random(i).choices(WORDS, k=80)) for i in range(4))
    near = a + " more"
    rows = [(1, a), (1, a), (2, near), (2, b), (None, b), (None, c), (None, c), (None, near), (3, d), (3, d + " end"), (4, ""), (4, ""), (None, " "), (None, " "), (None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, id string")
    got = drop_near_copies(docs)
    assert got.columns == docs.columns
    got = [(r.doc_id, r.text) for r in got.collect()]
    (third,) = {(3, d), (3, d + " end")} & set(got)
    want = [(1, a), (2, b), (None, c), third, (4, ""), (None, " "), (None, " "), (None, None)]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert {(r.doc_id, r.group_id) for r in nc.near_copies(docs).collect()} == {(1, 1), (2, 1), (2, 2), (3, 3), (4, 4)}


@pytest.mark.parametrize("similarity", [0.4, 0.5, 0.6, 0.8])
def test_pairs_of_any_similarity_become_candidates(similarity):
    rnd = np.random.default_rng(6)
    factors = nc._factors(8, nc.orders_for(similarity))
    both = round(400 * similarity)
    for _ in range(300):
        runs = rnd.integers(0, 2**63, 400, dtype=np.uint64)
        a, b = runs[: both + (400 - both) // 2], np.append(runs[:both], runs[both + (400 - both) // 2 :])
        assert np.isin(nc.ordered_minima(a, factors), nc.ordered_minima(b, factors)).any()
    assert nc.orders_for(0.8) == 14


def test_white_space_is_no_word(spark):
    signs = [chr(i) for i in range(0x3100) if chr(i).isspace()] + ["a", "\u200b", "\u180e", "ß"]
    rows = spark.createDataFrame([(x,) for x in signs], "text string").select("text", F.col("text").rlike(nc.WORD).alias("word")).collect()
    assert [r.text for r in rows if r.word] == signs[-4:]


def test_alignment_sees_order():
    rnd = random.Random(5)
    words = rnd.choices(WORDS, k=400)
    a, same, turned = labelled_runs([" ".join(words), " ".join(words).upper(), " ".join(words[200:] + words[:200])])
    assert aligned_similarity(a, same) == 1
    assert aligned_similarity(a, turned) < 0.5
    assert len(np.unique(labelled_runs(["la " * 50])[0])) == 46


def test_no_documents(spark):
    assert nc.near_copies(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
