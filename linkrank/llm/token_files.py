"""Token-id files: the ids of a corpus in document order, entropy-coded in blocks.

A folder holds ``frequencies`` (id, count), which all blocks share, and ``blocks``.  A
block has the ids of some documents: ``start`` (ids of all documents before it), the
documents' ids and sizes, and the coded ids with checkpoints and a checksum.  Blocks are
decoded apart from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.cells import ordered_cells, written
from linkrank.llm.entropy_coder import Coded, Frequencies
from linkrank.llm.tokens import text_groups, tokenizer
from linkrank.session import shuffle_partitions

#: Ids in a block, about; a document is never split.
BLOCK = 2**20
END_ID = 1


def _tokenized(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Ids of each document in order, with the number of ids before it in its cell.

    Each task ends with a row that has only ``counts``: how often it saw each id.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, before, words, total = None, 0, tokenizer(vocabulary, spaced=False), np.zeros(0, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_groups(texts):
                words.make_room()
                codes, pieces = words.number(texts[part])
                ids, upto = words.expand(codes), np.append(0, np.cumsum(words.count[codes]))
                ends = upto[np.append(0, np.cumsum(pieces))]
                found = batch.iloc[part].drop(columns="text")
                found["ids"] = [np.append(ids[a:b], end_id).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(ends, ends[1:])]
                place = []
                for own, size in zip(found["cell"], np.diff(ends) + 1):
                    cell, before = own, before if own == cell else 0
                    place.append(before)
                    before += int(size)
                own = np.bincount(np.append(ids, end_id), minlength=len(total))
                own[end_id] += len(found) - 1
                own[: len(total)] += total
                total = own
                yield found.assign(before=place, size=np.diff(ends) + 1, counts=None)[names]
        yield pd.DataFrame([dict.fromkeys(names) | {"counts": total.astype("<i8").tobytes()}])

    schema = "cell int, doc_id bigint, before bigint, size bigint, ids binary, counts binary"
    names = [x.split()[0] for x in schema.split(", ")]
    rows = ordered_cells(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    dealt = rows.repartition(shuffle_partitions(docs.sparkSession), "cell").sortWithinPartitions("cell", "doc_id", "text")
    return dealt.select("cell", "doc_id", "text").mapInPandas(apply, schema)


def _ids(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(4, -1).T.tobytes(), "<u4")


def _each_count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for data in batch["counts"]:
            total = np.frombuffer(data, "<i8")
            found = np.flatnonzero(total)
            yield pd.DataFrame({"id": found, "count": total[found]})


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to a new folder.

    Documents stand in the order of doc_id (null first), equal ids in the order of their
    text.  A null text is empty; other columns are ignored.
    """
    tokens = written(_tokenized(docs, vocabulary, end_id), "zstd")
    counts = tokens.where("counts is not null").select("counts").mapInPandas(_each_count, "id bigint, count bigint")
    counts.groupBy("id").agg(F.sum("count").alias("count")).write.parquet(f"{path}/frequencies")
    tokens = tokens.where("counts is null").drop("counts")
    cells = tokens.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").collect()
    base = dict(zip([c.cell for c in cells], np.cumsum([0, *(c["size"] for c in cells)]).tolist()))
    shared = tokens.sparkSession.sparkContext.broadcast(_frequencies(tokens.sparkSession, path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, after = [], 0, None

        def block() -> pd.DataFrame:
            ids = np.concatenate([_ids(r.ids) for r in held])
            known = [r.doc_id is not None and r.doc_id == r.doc_id for r in held]
            doc_ids = np.array([int(r.doc_id) if k else 0 for r, k in zip(held, known)], "<i8")
            row = {"start": base[held[0].cell] + held[0].before, "known": bytes(known), "doc_ids": doc_ids.tobytes(), "sizes": np.array([r.size for r in held], "<i8").tobytes()}
            return pd.DataFrame([row | shared.value.encode(ids)._asdict()])

        for batch in batches:
            for row in batch.itertuples(index=False):
                start = base[row.cell] + row.before
                if held and (size >= BLOCK or start != after):
                    yield block()
                    held, size = [], 0
                held.append(row)
                size, after = size + row.size, start + row.size
        if held:
            yield block()

    schema = "start bigint, known binary, doc_ids binary, sizes binary, size bigint, states binary, places binary, words binary, crc32 bigint"
    tokens.mapInPandas(encode, schema).write.parquet(f"{path}/blocks", compression="none")


def _frequencies(spark: SparkSession, path: str) -> Frequencies:
    """One number for each id of the vocabulary."""
    return Frequencies({r["id"]: r["count"] for r in spark.read.schema("id bigint, count bigint").parquet(f"{path}/frequencies").collect()})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: doc_id, start, n_tokens and ids (little-endian, 32 bits each)."""
    shared = spark.sparkContext.broadcast(_frequencies(spark, path))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = shared.value.decode(Coded(row.size, row.states, row.places, row.words, row.crc32)).astype("<u4")
                sizes = np.frombuffer(row.sizes, "<i8")
                ends = np.cumsum(sizes)
                doc_ids = pd.array(np.frombuffer(row.doc_ids, "<i8"), "Int64")
                doc_ids[~np.frombuffer(row.known, bool)] = pd.NA
                yield pd.DataFrame({"doc_id": doc_ids, "start": row.start + ends - sizes, "n_tokens": sizes, "ids": [ids[b - n : b].tobytes() for n, b in zip(sizes, ends)]})

    return spark.read.parquet(f"{path}/blocks").mapInPandas(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
