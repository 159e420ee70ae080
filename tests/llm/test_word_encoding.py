"""Ids by distinct words against those of whole texts."""

import hashlib
import random

import pytest
import tiktoken

from linkrank.llm import word_encoding as we
from linkrank.llm.tokens import BYTE_SPLIT, vocabulary_path

RANKS = vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("block", [2**24, 300])
def test_ids_and_round_trip(spark, monkeypatch, block):
    monkeypatch.setattr(we, "BLOCK", block)
    rnd = random.Random(5)
    texts = [None, "", " ", "a  b\n\n c ", "it's  we'll", "\x1c \x1d a\x00", "日本語 и ещё <|endoftext|>", "x" * 3000]
    texts += ["".join(rnd.choices(["the", "été", " ", " ", "\n", ".", "'s", "7", "\t"], k=rnd.randrange(90))) for _ in range(300)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, "again", 0), (None, "no id", 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, block int")
    got = we.describe_ids(we.encode_documents(df, RANKS)).collect()
    own = tiktoken.Encoding("t", pat_str=BYTE_SPLIT, mergeable_ranks=we.read_ranks(RANKS), special_tokens={})

    def row(i, text):
        ids = own.encode_ordinary(text or "")
        return i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    assert sorted(map(tuple, got), key=str) == sorted((row(i, t) for i, t, _ in rows), key=str)


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert we.encode_documents(df, RANKS).collect() == []
