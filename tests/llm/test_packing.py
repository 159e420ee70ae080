"""Packing against the library's own ids and a search over all cuts."""

import gc
import itertools
import random
import weakref

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkrank.llm import packing, tokens
from linkrank.llm.tokens import Stretches, tokenizer, vocabulary_path

BYTES = vocabulary_path("byte_bpe_50k.json")
WORDS = vocabulary_path("word_bpe_49k.json")
ODD = ["", " ", "  ", "a", "a b", "a  b", "a   b\n", "\n \n b", " \t x  \n\n y ", "it's we'll  'd", "x  y 　z", "\x1c \x1d a", "é é ß Σας", "a <|endoftext|> b", "one. Two!\nThree", "12 345  6"]


@pytest.mark.parametrize("path, spaced", [(BYTES, True), (WORDS, False)])
def test_ids_equal_those_of_whole_texts(path, spaced):
    rnd = random.Random(2)
    texts = ODD + ["".join(rnd.choices(["a", "bc", " ", " ", "\n", ".", "'s", "É", "7", "\t"], k=60)) for _ in range(400)]
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    words = tokenizer(path, spaced)
    codes, pieces = words.number(texts)
    for text, part in zip(texts, np.split(codes, np.cumsum(pieces)[:-1])):
        assert words.expand(part).tolist() == own.encode(text, add_special_tokens=False).ids, repr(text)


def test_cuts_are_the_cheapest():
    rnd = random.Random(4)
    for _ in range(60):
        places = np.cumsum([0] + [rnd.randrange(1, 6) for _ in range(9)])
        penalties = np.array([rnd.choice([0, 1, 3]) for _ in places], float)

        def cost(cuts):
            if max(np.diff(places[list(cuts)])) > 8:
                return np.inf
            return sum(8 - (places[b] - places[a]) + penalties[b] for a, b in itertools.pairwise(cuts))

        inner = range(1, len(places) - 1)
        ways = ((0, *c, len(places) - 1) for n in range(len(places)) for c in itertools.combinations(inner, n))
        assert cost(packing.choose_cuts(places, penalties, 8)) == min(map(cost, ways))


def test_every_id_lies_in_one_piece(spark):
    rnd = random.Random(6)
    rows = [(i, " ".join(rnd.choices(["word", "and", "end.", "longer", "naïve"], k=rnd.choice([0, 3, 400, 5000]))), i) for i in range(60)]
    rows += [(3, "again", 1), (None, "no id", 1), (70, None, 1), (71, "x" * 9000, 1)] + [(80 + i, t, 0) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(3)
    got = packing.pack_documents(docs, BYTES).collect()
    own = Tokenizer.from_file(BYTES)
    own.encode_special_tokens = True
    want = sorted((i is None, i or 0, own.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, _ in rows)
    whole, held = [], []
    for r in got:  # the pieces of a document follow each other
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(held)
        held += ids
        if len(held) == r.doc_tokens:
            whole.append((r.doc_id is None, r.doc_id or 0, held))
            held = []
    assert sorted(whole) == want and not held
    used = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(used.values()) <= 1024
    assert sum(used.values()) / 1024 / len(used) > 0.95
    assert packing.pack_documents(docs.limit(0), BYTES).count() == 0


def test_stretch_table_restarts_when_full():
    words = Stretches(lambda x: [[len(p)] for p in x], spaced=True)
    words.number(["a bb ccc"])
    words.clear()
    codes, _ = words.number(["ccc a"])
    assert words.expand(codes).tolist() == [3, 2]


def test_tables_are_bounded_and_end_with_their_task(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT", 100)
    words = tokenizer(vocabulary_path("byte_bpe_50k.json"), True)
    for i in range(20):
        words.make_room()
        codes, _ = words.number([" ".join(f"w{i}x{j}" for j in range(60))])
        assert len(words.expand(codes)) and len(words.codes) <= 161
    table = weakref.ref(words)
    del words
    gc.collect()
    assert table() is None and not tokenizer(vocabulary_path("byte_bpe_50k.json"), True).codes
