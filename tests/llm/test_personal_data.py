"""Personal-data spans; all names and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from linkrank.llm import personal_data as pd_
from linkrank.llm.tagger import Tagger


def _rows(n=300):
    rnd = random.Random(3)
    words = ["the", "house", "over", "3.", "known", "AKIA77QX", "water", "page 12", "2024"]
    for i in range(n):
        found = rnd.choice([
            f"+1 ({rnd.randrange(200, 999)}) 555-{rnd.randrange(1000, 9999)}",
            f"ann.{rnd.randrange(99)}@mail{rnd.randrange(9)}.example.com",
            f"{rnd.randrange(256)}.{rnd.randrange(256)}.0.{rnd.randrange(256)}",
            "4111 1111 1111 1111",
            "",
        ])
        yield i, found, " ".join([*rnd.choices(words, k=rnd.randrange(40)), found, *rnd.choices(words, k=rnd.randrange(40))])


def test_patterns():
    text = "a@b.c, x@y 1.2.3.4.5 1.2.3.256 or 4111-1111-1111-1111 or 4111111111111112 +1 (202) 555-0143. +12"
    found = [(k, text[a:b]) for k, a, b in pd_.pattern_spans(text)]
    assert found == [("email", "a@b.c"), ("ip", "1.2.3.4"), ("card", "4111-1111-1111-1111"), ("phone", "+1 (202) 555-0143")]


def test_tagger_gradient():
    rng = np.random.default_rng(2)
    codes, tags, net = rng.integers(0, 98, (3, 7)), rng.integers(0, 3, (3, 7)), Tagger(3)
    grads = net.gradients(codes, tags)[1]
    for name, w in net.w.items():
        at = (codes[0, 2], 5) if name.endswith("_in") else tuple(0 for _ in w.shape)
        keep = w[at]
        w[at] = keep + 1e-5
        up = net.gradients(codes, tags)[0]
        w[at] = keep - 1e-5
        slope = (up - net.gradients(codes, tags)[0]) / 2e-5
        w[at] = keep
        assert slope == pytest.approx(grads[name][at], abs=1e-6), name


def test_decode_is_the_best_path():
    import itertools

    rng = np.random.default_rng(4)
    net, codes = Tagger(3), rng.integers(0, 98, (2, 5))
    net.w["move"] = rng.normal(size=(3, 3))
    tags = net.decode(codes)
    for i in range(2):
        ways = np.array(list(itertools.product(range(3), repeat=5)))
        costs = [net.gradients(codes[i : i + 1], w[None])[0] for w in ways]
        assert ways[np.argmin(costs)].tolist() == tags[i].tolist()


def test_documents(spark):
    made = list(_rows())
    rows = [*((i, t) for i, _, t in made), (900, None), (901, ""), (902, "Call (202) 555-0143 or 202-555-0199 today " + "and so on " * 30), (None, "x@y.org")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, n_chars int")
    got = {r.doc_id: r for r in pd_.find_personal_data(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        base = pd_.pattern_spans(text or "")
        assert [got[i][f"n_{k}"] for k in pd_.KINDS] == [sum(s[0] == k for s in base) for k in pd_.KINDS]
        assert got[i].base_sha256 == hashlib.sha256(pd_.span_text(base).encode()).hexdigest()
        assert {pd_.span_text([s]) for s in base} <= set(got[i].spans.split(","))
    more = 0
    for i, found, text in made:  # whatever the tagger adds lies in the data put there
        added = set(got[i].spans.split(",")) - {"", *pd_.span_text(pd_.pattern_spans(text)).split(",")}
        more += len(added)
        for _, a, b in (s.split(":") for s in added):
            assert text[int(a) : int(b)] in found
    assert more  # such as card numbers with another number right after them
    masked = {r.doc_id: r for r in pd_.mask_personal_data(docs).collect()}
    assert masked[None].text == "[EMAIL]" and masked[None].n_chars == 7
    assert masked[900].text is None and masked[901].text == ""
    assert not any(pd_.pattern_spans(r.text or "") for r in masked.values())


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "no data")], "doc_id bigint, text string")
    assert pd_.find_personal_data(docs).first().spans == ""
    assert pd_.find_personal_data(docs.limit(0)).collect() == []


#: The patterns as they are defined, without the changes that keep their time in proportion to the text.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = sum(d if i % 2 == 0 else 2 * d if d < 5 else 2 * d - 9 for i, d in enumerate(digits[::-1]))
            fine = {
                "email": True,
                "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if fine[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_patterns_equal_their_definition():
    """Random texts of the characters that matter, all made up."""
    rnd = random.Random(2)
    for _ in range(30_000):
        text = "".join(rnd.choice(["a", "Z", "@", ".", "-", "_", "+", " ", "(", "0", "1", "4", "25", "255", "4111 1111 1111 1111", "é"]) for _ in range(rnd.randrange(40)))
        assert pd_.pattern_spans(text) == _plain_spans(text), text


def test_long_runs():
    start = time.process_time()
    assert pd_.pattern_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    for run in ("1" * 1_000_000, "a" * 1_000_000 + "@ 1", "+1" + "-" * 1_000_000, "1 " * 500_000):
        assert pd_.pattern_spans(run) == []
    assert time.process_time() - start < 10


def test_tagger_finds_respelled_data():
    """Trained on one half of the made-up rows, it finds respelled data of the other half that no pattern matches."""
    rows = [(text[max(text.find(found) - 20, 0) :][: pd_.WINDOW], found) for _, found, text in _rows(400)]
    windows = [(text, [s for s in pd_.pattern_spans(text) if text[s[1] : s[2]] == found]) for text, found in rows]
    tagger, rnd = pd_.fit_tagger(windows[::2]), random.Random(6)
    found = missed = 0
    for text, spans in windows[1::2]:
        for kind, a, b in spans[:1]:
            new = pd_.respelled(kind, text[a:b], rnd)
            text = text[:a] + new + text[b:]
            base, spans = pd_.all_spans(text, tagger)
            valid = kind == "email" or kind == "phone" and re.search(r"[0-9][ ().-]+[0-9]", new)
            if valid and not any(s[1] < a + len(new) and s[2] > a for s in base):
                found += (kind, a, a + len(new)) in spans
                missed += (kind, a, a + len(new)) not in spans
    assert found + missed >= 30 and found >= 0.9 * (found + missed), (found, missed)
