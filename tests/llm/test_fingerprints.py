"""Winnowing against a plain reading of its definition."""

import hashlib
import random

import numpy as np
import pytest

from linkrank.llm import fingerprints as fp


def _plain(text, k, window):
    """Rightmost smallest hash of each window, from the hashes of the single runs."""
    k = min(k, len(text))
    if not text:
        return []
    hashes = [int(fp.winnow(text[i : i + k], k, window)[0] >> fp.PLACE_BITS) for i in range(len(text) - k + 1)]
    kept = []
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i : i + window]
        at = i + max(j for j, h in enumerate(part) if h == min(part))
        if not kept or kept[-1][1] != at:
            kept.append((hashes[at], at))
    return kept


@pytest.mark.parametrize("text", ["", "a", "abc", "ab" * 60, "é𝄞" * 30, "".join(random.Random(5).choices("abcd ", k=400))])
def test_winnow_matches_definition(text):
    got = [(int(x >> fp.PLACE_BITS), int(x & fp.PLACES)) for x in fp.winnow(text, 5, 8)]
    assert got == _plain(text, 5, 8)


def test_slabs_do_not_change_the_result(monkeypatch):
    text = "".join(random.Random(1).choices("abcdef", k=5000))
    whole = fp.winnow(text)
    monkeypatch.setattr(fp, "SLAB", 700)
    assert np.array_equal(whole, fp.winnow(text))


def test_shared_run_is_always_found():
    rnd = random.Random(3)
    shared = "".join(rnd.choices("abcdefgh", k=fp.K + fp.WINDOW - 1))
    for _ in range(20):
        a = "".join(rnd.choices("ijkl", k=rnd.randrange(300))) + shared
        b = shared + "".join(rnd.choices("mnop", k=rnd.randrange(300)))
        assert fp.likeness(fp.winnow(a), fp.winnow(b)) > 0


def test_short_texts_are_recognised_by_their_half():
    rnd = random.Random(4)
    for n in [*range(46, 200)] * 3:
        a, b = ("".join(rnd.choices(letters, k=n)) for letters in ("abcdefgh", "ijklmnop"))
        assert fp.likeness(fp.winnow(a), fp.winnow(a[: n - n // 2] + b[: n // 2])) > 0


def test_splice_over_a_ring_of_odd_documents(spark):
    rnd = random.Random(7)
    docs = [(i * 3, "".join(rnd.choices("abc déß", k=rnd.choice([0, 1, 50, 400, 3000]))), "x") for i in range(60)]
    docs += [(1000, None, None), (1001, docs[5][1], "y"), (None, "no id", "z")]
    got = fp.splice_likeness(spark.createDataFrame(docs, "doc_id bigint, text string, cell string")).collect()
    assert len(got) == len(docs)
    ring = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0), reverse=True)
    for (doc_id, text, _), (_, after, _) in zip(ring, ring[1:] + ring[:1]):
        row = next(r for r in got if r.doc_id == doc_id)
        text, after = text or "", after or ""
        half = len(text) // 2
        new = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(new.encode()).hexdigest())
        assert row.fingerprint == fp.fingerprint_text(fp.winnow(text))
        assert row.edited_fingerprint == fp.fingerprint_text(fp.winnow(new))
        assert row.near_next == fp.likeness(fp.winnow(text), fp.winnow(after))


def test_no_documents_and_one(spark):
    schema = "doc_id bigint, text string"
    assert fp.splice_likeness(spark.createDataFrame([], schema)).collect() == []
    (row,) = fp.splice_likeness(spark.createDataFrame([(4, "abcd")], schema)).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest()


def test_array_form_keeps_positions(spark):
    df = spark.createDataFrame([("a" * 10 + "bcd" * 40,), (None,)], "text string")
    rows = fp.document_fingerprints(df).collect()
    assert [p.position for p in rows[0].fingerprints] == sorted(p.position for p in rows[0].fingerprints)
    assert rows[1].fingerprints == []
