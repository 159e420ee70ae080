"""Byte-level token ids of documents, with every distinct word of the corpus encoded once.

The split pattern of a rank file cuts texts into words that are encoded apart.  Blocks of
documents number their distinct words; the words are dealt by a hash over all blocks, so
that equal ones meet, are encoded, and go back to their blocks, where the documents are
put together again from the places of their words.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import BYTE_SPLIT, Stretches, runs, text_groups
from linkrank.session import ensure_checkpoint_dir, shuffle_partitions

#: Characters in a block of documents, about, and parts into which its words are dealt.
BLOCK, DEALS = 2**24, 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Bytes and id of each token of a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, lowest bytes first and highest last, which compresses well."""
    return np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(4, -1).T.tobytes(), "<u4").astype(np.int64)


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of two kinds: documents as places of words, and the words of a block by deal."""
    pattern, block = regex.compile(BYTE_SPLIT), TaskContext.get().partitionId() << 24
    words: dict[str, int] = {}

    def cut(parts: list[str]) -> list[list[int]]:
        return [[words.setdefault(w, len(words)) for w in pattern.findall(p)] for p in parts]

    def close() -> pd.DataFrame:
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        deal = np.fromiter((zlib.crc32(w) % DEALS for w in raw), np.int64, len(raw))
        order = np.argsort(deal, kind="stable")
        own = [p for p in np.split(order, np.flatnonzero(np.diff(deal[order])) + 1) if len(p)]
        return pd.DataFrame({
            "block": block, "deal": [deal[p[0]] for p in own], "doc_id": None, "places": [_packed(p) for p in own],
            "sizes": [_packed([len(raw[i]) for i in p]) for p in own], "words": [b"".join([raw[i] for i in p]) for p in own],
        })

    stretches, held = Stretches(cut, spaced=True), 0
    for batch in batches:
        texts = [t or "" for t in batch["text"]]
        for part in text_groups(texts):
            codes, count = stretches.number(texts[part])
            size, found = stretches.count[codes], stretches.expand(codes)
            upto = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(count))]
            places = [_packed(found[a:b]) for a, b in zip(upto, upto[1:])]
            yield pd.DataFrame({"block": block, "deal": -1, "doc_id": batch["doc_id"].iloc[part], "places": places, "sizes": None, "words": None})
            held += sum(map(len, texts[part]))
            if held >= BLOCK:
                yield close()
                block, held = block + 1, 0
                words.clear()
                stretches.clear()
    if words:
        yield close()


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every whole text, and the bytes they decode to.

    Returns doc_id, ids (array of int) and decoded (binary).  ``ranks`` is the path of a
    rank file.  A null text is empty and has no ids; repeated and null doc_ids are
    separate rows; other columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(read_ranks(ranks))  # as large as the vocabulary
    parts = shuffle_partitions(spark)
    schema = "block bigint, deal int, doc_id bigint, places binary, sizes binary, words binary"
    name = f"corpus_words_{uuid.uuid4().hex}"
    split = docs.select("doc_id", "text").mapInPandas(_split, schema)
    # a task's documents share their block, so they are written by block without a shuffle
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}"
    split.write.bucketBy(parts, "block").options(path=path, compression="zstd").saveAsTable(name)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merge = tiktoken.Encoding("own", pat_str="(?s:.+)", mergeable_ranks=known.value, special_tokens={})
        deal, ids_of = None, {}
        for batch in batches:
            counts, ids = [], []
            for own, sizes, words in zip(batch["deal"], batch["sizes"], batch["words"]):
                if own != deal:
                    deal, ids_of = own, {}
                ends = np.cumsum(_unpacked(sizes)).tolist()
                found = []
                for a, b in zip([0, *ends], ends):
                    word = words[a:b]
                    if word not in ids_of:
                        ids_of[word] = merge.encode_ordinary(word.decode("utf-8", "surrogatepass"))
                    found.append(ids_of[word])
                counts.append(_packed([len(f) for f in found]))
                ids.append(_packed([i for f in found for i in f]))
            yield pd.DataFrame({"block": batch["block"], "places": batch["places"], "counts": counts, "ids": ids})

    def assemble(own: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        places = np.concatenate([np.empty(0, np.int64), *map(_unpacked, words["places"])])
        counts = np.concatenate([np.empty(0, np.int64), *map(_unpacked, words["counts"])])
        ids = np.concatenate([np.empty(0, np.int64), *map(_unpacked, words["ids"])]).astype(np.int32)
        start, count = np.empty_like(places), np.empty_like(places)
        start[places], count[places] = np.cumsum(counts) - counts, counts
        token = [b""] * (max(known.value.values()) + 1)
        for raw, i in known.value.items():
            token[i] = raw
        found = [ids[runs(start[p], count[p])] for p in map(_unpacked, own["places"])]
        decoded = [b"".join(map(token.__getitem__, f.tolist())) for f in found]
        return pd.DataFrame({"doc_id": own["doc_id"], "ids": found, "decoded": decoded})

    table = spark.table(name)
    dealt = table.where("deal >= 0").select("deal", "block", "places", "sizes", "words").repartition(parts, "deal").sortWithinPartitions("deal")
    words = dealt.mapInPandas(encode, "block bigint, places binary, counts binary, ids binary")
    texts = table.where("deal < 0").select("block", "doc_id", "places")
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInPandas(assemble, "doc_id bigint, ids array<int>, decoded binary")


def describe_ids(encoded: DataFrame) -> DataFrame:
    """Number of ids, and hashes of the ids as decimal text and of the decoded bytes."""
    text = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(text, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
