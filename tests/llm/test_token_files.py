"""Exact round trips of the entropy coder and of token files."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkrank.llm import entropy_coder as ec
from linkrank.llm.token_files import read_token_files, write_token_files
from linkrank.llm.tokens import vocabulary_path

WORDS = vocabulary_path("word_bpe_49k.json")


@pytest.mark.parametrize("size", [0, 1, 1023, 1025, 600_000])
def test_coder_round_trip(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 49_000)
    values, counts = np.unique(ids, return_counts=True)
    table = ec.Frequencies(dict(zip(values.tolist(), counts.tolist())))
    coded = table.encode(ids)
    assert np.array_equal(table.decode(coded), ids)
    if size > 10_000:
        share = counts / size
        assert len(coded.words) * 8 / size < -(share * np.log2(share)).sum() * 1.02 + 0.1
        assert np.array_equal(table.decode_part(coded, 1), ids[ec.CHECKPOINT * ec.LANES :])
        with pytest.raises(ValueError):
            table.decode(coded._replace(words=coded.words[:400] + b"\x01" + coded.words[401:]))


def test_files_hold_all_documents_in_order(spark, scratch):
    rnd = random.Random(1)
    rows = [(i * 7 % 1000, " ".join(rnd.choices(["Éa", "the", "It's", "12", "."], k=rnd.randrange(80))), 0) for i in range(400)]
    rows += [(2000, None, 0), (5, "second row", 0), (5, "first row", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int")
    write_token_files(docs, f"{scratch}/ids", WORDS)
    got = sorted(read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    own = Tokenizer.from_file(WORDS)
    start = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/none", WORDS)
    assert read_token_files(spark, f"{scratch}/none").collect() == []
