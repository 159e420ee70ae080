"""Shard capacity against a search over all contiguous partitions."""

import itertools
import random
import zlib
from collections import defaultdict

import pytest

from linkrank.llm import sharding


@pytest.mark.parametrize("seed", range(3))
def test_capacity_is_the_smallest(spark, seed):
    rnd = random.Random(seed)
    sizes = [rnd.choice([1, 2, 5, 40]) for _ in range(11)]
    ends = list(itertools.accumulate(sizes))
    groups = spark.createDataFrame([(e, i + 1, e - s) for i, (e, s) in enumerate(zip(ends, sizes))], "upto bigint, position bigint, begin bigint")
    want = min(
        max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cuts, len(sizes))))
        for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), 3)
    )
    assert sharding.smallest_capacity(groups, 4)[0] == want


def test_documents_keep_copies_together(spark):
    rnd = random.Random(8)
    texts = ["copy" * 30] * 60 + [None, "", ""] + ["é" * rnd.randrange(400) for _ in range(300)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(5, "twice the id", 0), (None, "no id", 0)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string, size int")).collect()
    assert len(got) == len(rows)
    shards, of_text = defaultdict(list), defaultdict(set)
    by_id = {i: t or "" for i, t, _ in rows}
    for r in got:
        shards[r.shard].append(r)
        of_text[r.text_crc32, r.size].add(r.shard)
        if r.doc_id != 5:
            raw = by_id[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    total = sum(r.size for r in got)
    assert max(sum(r.size for r in s) for s in shards.values()) <= total / 8 + 60 * 121


def test_no_documents_and_one(spark):
    schema = "doc_id bigint, text string"
    assert sharding.shard_documents(spark.createDataFrame([], schema)).collect() == []
    (row,) = sharding.shard_documents(spark.createDataFrame([(1, "a")], schema)).collect()
    assert (row.size, row.shard, row.slot) == (2, 0, 0)
