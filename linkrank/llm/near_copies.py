"""Near-duplicate documents by order-preserving minimum hashes.

A document's runs of five words are numbered by occurrence, so repeated runs differ.
For each of several random orders the three smallest runs are put back into text order
and hashed together: two documents that share most of their text in the same order
agree on some of these hashes.  Candidates are then verified by a banded alignment.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.buckets import deal_blocks
from linkrank.llm.cells import written
from linkrank.llm.components import connected_components
from linkrank.llm.tokens import runs, text_groups
from linkrank.session import shuffle_partitions

WORDS, SIMILARITY = 5, 0.8
#: Runs kept from each random order, and the chance to miss a pair that is just similar enough.
KEPT, MISSED = 3, 5e-5
#: Smallest hashes carried to turn away pairs that are clearly less alike.
SAMPLE, MARGIN = 64, 0.2
#: Documents of a bucket that are compared in one task; larger buckets take one task for each pair of blocks.
BLOCK = 512
#: Finds a character that is not white space.
WORD = r"(?U)[^\s\x1c-\x1f]"
EDGES = ".,;:!?\"'()[]{}«»„“”‚‘’…-–—*"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _factors(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) | np.uint64(1)


FACTORS = _factors(9, KEPT + WORDS)


def orders_for(similarity: float) -> int:
    """Random orders that pairs of this similarity need to agree on one of them."""
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    return math.ceil(math.log(MISSED) / math.log1p(-min(similarity, 0.99) ** KEPT))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def labelled_runs(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the five-word runs of each text in order; the n-th copy of a run has its own hash.

    Words are compared without case and without punctuation at their edges.  A text of
    fewer than five words is one run; a text without words has none.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pa.array(texts, pa.large_string())))
    words, count = lists.flatten().dictionary_encode(), np.diff(lists.offsets.to_numpy())
    plain = [w.strip(EDGES).casefold() or w for w in words.dictionary.to_pylist()]
    known = pd.util.hash_array(np.array(plain, object), categorize=False) if plain else np.empty(0, np.uint64)
    codes = known[words.indices.to_numpy()]
    found = []
    for text, own in zip(texts, np.split(codes, np.cumsum(count)[:-1])):
        if not len(own) or not text.strip():
            found.append(np.empty(0, np.uint64))
            continue
        k = min(WORDS, len(own))
        h = np.zeros(len(own) - k + 1, np.uint64)
        for j in range(k):
            h += own[j : len(own) - k + 1 + j] * FACTORS[KEPT + j]
        found.append(_mix(_number_copies(h)))
    return found


def _number_copies(h: np.ndarray) -> np.ndarray:
    """Add to each hash a multiple of how often it came before."""
    order = np.argsort(h, kind="stable")
    same = np.append(False, h[order[1:]] == h[order[:-1]])
    if not same.any():
        return h
    starts = np.flatnonzero(~same)
    earlier = np.empty(len(h), np.uint64)
    earlier[order] = runs(np.zeros(len(starts), np.int64), np.diff(starts, append=len(h)))
    return h + earlier * MIX


def ordered_minima(own: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash for each random order, given by its factor: its smallest runs, in the order of the text."""
    kept, keys = min(KEPT, len(own)), []
    step = max(1, 2**20 // len(own))  # fewer orders at a time for very long texts
    for i in range(0, len(factors), step):
        mixed = own * factors[i : i + step, None]
        least = np.argpartition(mixed, kept - 1, axis=1)[:, :kept]
        least.sort(axis=1)
        keys.append((own[least] * FACTORS[:kept]).sum(axis=1, dtype=np.uint64))
    return _mix(np.concatenate(keys) + np.arange(len(factors), dtype=np.uint64))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of the runs of two texts that an alignment matches in order.

    Matches lie in the band that texts of at least this similarity cannot leave; every
    run occurs once, so the longest rising chain of matches is the best alignment.
    """
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = total * (1 - least) / (1 + least)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if np.all(j[1:] > j[:-1]):
        chain = len(j)
    else:
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        chain = len(tails)
    return chain / (total - chain)


def _sketch(orders: int):
    factors = _factors(8, orders)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_groups(texts):
                found = batch.iloc[part].drop(columns="text")
                own = labelled_runs(texts[part])
                found["size"] = [len(h) for h in own]
                found["keys"] = [ordered_minima(h, factors).astype(np.int64) if len(h) else [] for h in own]
                found["sample"] = [np.sort(np.partition(h, SAMPLE - 1)[:SAMPLE] if len(h) > SAMPLE else h).tobytes() for h in own]
                yield found

    return apply


def _maybe_alike(least: float):
    def apply(a: pd.Series, b: pd.Series) -> pd.Series:
        """Whether the smallest hashes of two documents leave the similarity possible."""
        found = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            whole = len(x) < SAMPLE and len(y) < SAMPLE
            either = np.union1d(x, y)[: None if whole else SAMPLE]
            both = np.isin(either, x) & np.isin(either, y)
            found.append(both.sum() >= (least - MARGIN) * len(either))
        return pd.Series(found)

    return F.pandas_udf(apply, "boolean")


def _verify(least: float):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come in pairs: the two texts of a candidate."""
        last = None
        for batch in batches:
            found = []
            codes, texts = pd.factorize(batch["text"])  # one document may lead many pairs
            texts = texts.tolist()
            own = [h for part in text_groups(texts) for h in labelled_runs(texts[part])]
            for a, b, runs_of in zip(batch["a"], batch["b"], map(own.__getitem__, codes)):
                if last and last[:2] == (a, b):
                    if aligned_similarity(last[2], runs_of, least) >= least:
                        found.append((a, b))
                    last = None
                else:
                    last = (a, b, runs_of)
            yield pd.DataFrame(found, columns=["a", "b"])

    return apply


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents that are copies of each other, exactly or nearly.

    Returns doc_id, group_id (the smallest doc_id among all documents linked directly
    or through others) and kept (whether the document is that one).  Documents link if
    an alignment matches at least ``similarity`` of their five-word runs.  Texts that are
    null or have no words stay alone; rows without an id are passed over; rows that repeat an
    id with different texts are each grouped by their own text.  Other columns are ignored.
    """
    rows, classes = _grouped_texts(docs.where("doc_id is not null"), similarity)
    heads = classes.select(F.col("class_id").alias("group"), F.col("id").alias("group_id"))
    found = rows.join(classes.select("k1", "k2", "group"), ["k1", "k2"], "left").join(heads, "group", "left")
    found = found.select(F.col("id").alias("doc_id"), F.coalesce("group_id", "id").alias("group_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def _row_key() -> list[Column]:
    """Whether a row lacks an id, its id, and two hashes of its text."""
    text = F.coalesce("text", F.lit(""))
    no_id = F.col("doc_id").isNull().cast("bigint").alias("no_id")
    return [no_id, F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("id"), F.xxhash64(text).alias("k1"), F.crc32(text).alias("k2")]


def _grouped_texts(docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The key and number of runs of every row, and the distinct texts that have words.

    A text has a ``class_id``, the smallest key of its rows (those without an id come last)
    and its ``group``, the smallest class_id among all texts linked to it.  Class ids
    rise with the keys.

    Equal texts are compared once.  In each bucket every text is first compared with
    the bucket's first one; only texts that are then still in different groups are
    compared with each other, inside the tasks, until their groups are joined or no pair
    is left.  No list of pairs is made and no link between groups is lost.
    """
    key = ["no_id", "id", "k1", "k2"]
    rows = docs.select(*_row_key(), F.coalesce("text", F.lit("")).alias("text"))
    schema = "no_id bigint, id bigint, k1 bigint, k2 bigint, size int, keys array<bigint>, sample binary"
    sketches = written(rows.mapInPandas(_sketch(orders_for(similarity)), schema))
    first = F.min(F.struct("no_id", "id", "size", "keys", "sample")).alias("first")
    classes = sketches.where("size > 0").groupBy("k1", "k2").agg(first).select("k1", "k2", "first.*")
    classes = written(classes.orderBy(*key).withColumn("class_id", F.monotonically_increasing_id()))
    buckets = classes.select("class_id", F.explode("keys").alias("key"))
    heads = buckets.groupBy("key").agg(F.min("class_id").alias("head"), F.max("class_id").alias("last")).where("head < last")
    buckets = written(buckets.join(heads, "key").select("key", "head", "class_id"))
    several = classes.select("class_id", *key).join(buckets.select("class_id").distinct(), "class_id", "left_semi")
    texts = written(rows.join(several, key).select("class_id", "text").dropDuplicates(["class_id"]))
    samples = classes.select("class_id", "sample", "size")

    def linked(pairs: DataFrame) -> DataFrame:
        a, b = (samples.select(F.col("class_id").alias(x), F.col("sample").alias(f"{x}_sample"), F.col("size").alias(f"{x}_size")) for x in "ab")
        sized = pairs.join(a, "a").join(b, "b").where(F.least("a_size", "b_size") >= similarity * F.greatest("a_size", "b_size"))
        likely = sized.where(_maybe_alike(similarity)("a_sample", "b_sample")).select("a", "b")
        sides = likely.select("a", "b", F.explode(F.array("a", "b")).alias("class_id")).join(texts, "class_id")
        sides = sides.repartition(shuffle_partitions(docs.sparkSession), "a", "b").sortWithinPartitions("a", "b")
        return written(sides.select("a", "b", "text").mapInPandas(_verify(similarity), "a bigint, b bigint"))

    stars = buckets.where("class_id <> head").select(F.col("head").alias("a"), F.col("class_id").alias("b")).distinct()
    links = linked(stars)
    groups = connected_components(links)
    apart = _still_apart(buckets, groups).join(classes.select("class_id", "keys"), "class_id").join(texts, "class_id")
    apart = deal_blocks(apart.withColumnRenamed("key", "meet"), BLOCK)
    links = links.union(written(apart.mapInPandas(_join_groups(similarity), "a bigint, b bigint")))
    groups = connected_components(links).withColumnRenamed("node", "class_id")
    classes = classes.select("class_id", *key).join(groups, "class_id", "left")
    return sketches.select(*key, "size"), classes.select("class_id", *key, F.coalesce("component", "class_id").alias("group"))


def _still_apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the buckets that hold texts of several groups, with the group of each."""
    own = buckets.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    own = written(own.select("key", "class_id", F.coalesce("component", "class_id").alias("of")))
    mixed = own.groupBy("key").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high").select("key")
    return own.join(mixed, "key", "left_semi")


def _join_groups(least: float):
    """Links between the groups that meet in a bucket, one for each two groups that have any."""

    def links(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
        texts, keys = rows["text"].tolist(), np.stack(rows["keys"].to_numpy())
        runs_of = [h for part in text_groups(texts) for h in labelled_runs(texts[part])]
        size, ids, group = np.array([len(h) for h in runs_of]), rows["class_id"].tolist(), rows["of"].to_numpy().copy()
        own, across = rows["own"].to_numpy(), rows["i"].iat[0] != rows["j"].iat[0]
        codes = np.split(pd.factorize(np.concatenate(runs_of))[0], np.cumsum(size)[:-1])
        marked = np.zeros(size.sum(), bool)
        at = int(np.flatnonzero(keys[0] == rows["meet"].iat[0])[0])
        for a in range(len(rows)):
            fit = (group != group[a]) & (np.minimum(size, size[a]) >= least * np.maximum(size, size[a]))
            fit[: a + 1] = False
            fit &= ~(keys[:, :at] == keys[a, :at]).any(axis=1)  # compared in an earlier bucket
            if across:
                fit &= own != own[a]
            rest = np.flatnonzero(fit)
            if len(rest):
                marked[codes[a]] = True
                hits = marked[np.concatenate([codes[b] for b in rest])]
                marked[codes[a]] = False
                shared = np.add.reduceat(hits, np.cumsum(size[rest]) - size[rest], dtype=np.int64)
                # no alignment matches more runs than the two texts share
                rest = rest[shared >= least / (1 + least) * (size[a] + size[rest]) - 1e-6]
            for b in rest.tolist():
                if group[a] != group[b] and aligned_similarity(runs_of[a], runs_of[b], least) >= least:
                    group[group == group[b]] = group[a]
                    yield ids[a], ids[b]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[["meet", "i", "j"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            for a, b in zip(starts, starts[1:]):
                yield pd.DataFrame(links(held.iloc[a:b]), columns=["a", "b"])
            held = held.iloc[starts[-1] :]
        if held is not None and len(held):
            yield pd.DataFrame(links(held), columns=["a", "b"])

    return apply


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id.

    Rows without an id take part and come after all others.  Of rows that repeat both id
    and text one stays; rows that repeat an id with different texts are judged by their
    texts.  Rows without an id and without words have nothing to compare, so all stay.
    """
    key = ["no_id", "id", "k1", "k2"]
    rows, classes = _grouped_texts(docs, similarity)
    heads = classes.where("group = class_id").select("k1", "k2", F.struct("no_id", "id").alias("head"))
    copies = rows.where("size > 0").join(heads, ["k1", "k2"], "left")
    copies = copies.where(F.col("head").isNull() | (F.col("head.no_id") != F.col("no_id")) | (F.col("head.id") != F.col("id")))
    no_id, *rest = _row_key()
    empty = F.col("doc_id").isNull() & ~F.coalesce("text", F.lit("")).rlike(WORD)
    no_id = F.when(empty, F.monotonically_increasing_id() + 2).otherwise(no_id).alias("no_id")
    single = docs.select(F.struct("*").alias("doc"), no_id, *rest).dropDuplicates(key)
    return single.join(copies.select(*key).distinct(), key, "left_anti").select("doc.*")
