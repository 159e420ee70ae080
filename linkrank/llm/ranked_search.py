"""Ranked search for many queries at once, over posting lists in blocks of similar documents.

Documents are read in segments.  In each, a term's posting list is cut into blocks of
documents with similar weights, and a block keeps the largest weight of every term in it.
The sum of these for a query is a bound that no document of the block exceeds, so a block is
skipped only if its bound falls short of the worst score that the query keeps.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.cells import LOWEST, written
from linkrank.llm.tokens import runs
from linkrank.operators.ordering import top_k_per_group

#: ASCII characters that belong to no term become spaces; only A to Z are made lower-case.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Queries that one pass over the documents answers, so that their terms fit in every task.
PASS = 10_000
#: Documents in a block, about, and the length of the sketches that tell which are similar.
BLOCK, SKETCH = 64, 16
RESULT = "item_id bigint, doc_id bigint, score bigint"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of digits, letters and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def _count_terms(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms, and the queries' terms in it with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            size, ends, terms, counts = [], [0], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(filter(known.__contains__, words))
                terms += map(known.__getitem__, found)
                counts += found.values()
                size.append(len(words))
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])

    rows = docs.select(F.coalesce("doc_id", F.lit(LOWEST)).cast("bigint").alias("doc_id"), "text")
    return written(rows.mapInArrow(apply, "doc_id bigint, size bigint, terms array<int>, counts array<int>"))


class Segment:
    """Documents as rows of term weights, with the posting list of each term."""

    def __init__(self, ends: np.ndarray, terms: np.ndarray, weights: np.ndarray, width: int):
        self.start, self.size, self.terms, self.weights = ends[:-1], np.diff(ends), terms, weights
        self.row = np.repeat(np.arange(len(self.size)), self.size)
        order = np.argsort(terms, kind="stable")
        self.listed, self.edges = self.row[order], np.searchsorted(terms[order], np.arange(width + 1))
        self.most = np.zeros(width, np.int64)
        np.maximum.at(self.most, terms, weights)
        signs = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (width, SKETCH))
        sums = np.vstack([np.zeros(SKETCH), np.cumsum(signs[terms] * weights[:, None], axis=0, dtype=float)])
        sketch = sums[ends[1:]] - sums[self.start]
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.blocks: dict[int, tuple] = {}

    def list_blocks(self, term: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A posting list's documents in order of their block, where blocks begin, and their largest weights.

        The blocks form around documents taken evenly from the list.  ``wanted`` are the
        terms that queries with this one have: the others are left out of the summaries.
        """
        if term not in self.blocks:
            docs = self.listed[self.edges[term] : self.edges[term + 1]]
            centres = self.sketch[docs[:: max(BLOCK, math.isqrt(len(docs)))]]
            near = (self.sketch[docs] @ centres.T).argmax(axis=1)
            order = np.argsort(near, kind="stable")
            docs, near = docs[order], np.unique(near[order], return_inverse=True)[1]
            place = np.full(len(self.most), -1)
            place[wanted] = np.arange(len(wanted))
            at = runs(self.start[docs], self.size[docs])
            column, block = place[self.terms[at]], np.repeat(near, self.size[docs])
            top = np.zeros((near[-1] + 1) * len(wanted), np.int64)
            np.maximum.at(top, (block * len(wanted) + column)[column >= 0], self.weights[at][column >= 0])
            self.blocks[term] = docs, np.searchsorted(near, np.arange(near[-1] + 2)), top.reshape(-1, len(wanted))
        return self.blocks[term]

    def scores(self, docs: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        asked = np.zeros(len(self.most), np.int64)
        asked[query] = 1
        at = runs(self.start[docs], self.size[docs])
        sums = np.append(0, np.cumsum(self.weights[at] * asked[self.terms[at]]))
        ends = np.append(0, np.cumsum(self.size[docs]))
        return sums[ends[1:]] - sums[ends[:-1]]

    def search(self, query: np.ndarray, together: dict[int, np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that may score ``least`` or more, with their scores.

        Terms are taken by falling weight until the rest together cannot reach ``least``.
        """
        query = query[self.most[query] > 0]
        query = query[np.argsort(-self.most[query], kind="stable")]
        rest = np.cumsum(self.most[query][::-1])[::-1]
        found = []
        for term in query[rest >= max(least, 1)].tolist():
            docs, begins, top = self.list_blocks(term, together[term])
            bound = top[:, np.searchsorted(together[term], query)].sum(axis=1)
            good = np.flatnonzero(bound >= least)
            found.append(docs[runs(begins[good], begins[good + 1] - begins[good])])
        docs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return docs, self.scores(docs, query)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    Both tables have a ``text``; docs a doc_id and items an item_id.  Scores are those of
    BM25 in whole numbers, a term of the item counting once.  Equal scores rank by doc_id
    (null first).  Null texts have no terms; items that share an item_id are one item with
    the terms of all their texts; repeated documents rank each; other columns are ignored.
    """
    parts = math.ceil(items.count() / PASS)
    own = F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1)))
    found = [_rank(docs, items.where(own == i), k) for i in range(parts)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")


def _rank(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    asked: dict[int | None, set[bytes]] = {}
    for item in items.select("item_id", "text").collect():
        asked.setdefault(item.item_id, set()).update(terms_of(item.text))
    codes = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    queries = [(i, np.array(sorted(codes[t] for t in terms), np.int64)) for i, terms in asked.items()]
    together: dict[int, set[int]] = {}
    for _, query in queries:
        for term in query.tolist():
            together.setdefault(term, set()).update(query.tolist())

    rows = _count_terms(docs, codes)
    total = rows.where("size > 0").agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    holding = np.zeros(len(codes), np.int64)
    for row in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    rarity = np.array([math.floor(1000 * math.log((2 * total.n + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((rarity, queries, {t: np.array(sorted(x)) for t, x in together.items()}))
    n, length = total.n, total["size"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, queries, together = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            lists = batch["terms"]
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            terms, counts = lists.flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
            damp = 10 + 90 * batch["size"].to_numpy() * n // max(length, 1)
            weights = rarity[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damp, np.diff(ends))))
            segment, ids = Segment(ends, terms, weights, len(rarity)), batch["doc_id"].to_numpy()
            for i, (_, query) in enumerate(queries):
                kept, scores = best[i]
                found, new = segment.search(query, together, int(scores[-1]) if len(kept) == k else 1)
                kept, scores = np.append(kept, ids[found[new > 0]]), np.append(scores, new[new > 0])
                order = np.lexsort((kept, -scores))[:k]
                best[i] = kept[order], scores[order]
        flat = [(queries[i][0], int(d), int(s)) for i, (ids, scores) in enumerate(best) for d, s in zip(ids, scores)]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in flat], pa.int64()) for c in range(3)], ["item_id", "doc_id", "score"])

    top = written(rows.select("doc_id", "size", "terms", "counts").mapInArrow(apply, RESULT))
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    ranked = top_k_per_group(top, ["item_id"], order, k, "rank")
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(LOWEST)).alias("doc_id"), "score")
