"""Packing documents into training sequences of a fixed length, in their order.

The cuts between sequences are chosen by dynamic programming over the ends of
documents and sentences, with a few places inside long sentences.  The cost of a
sequence is its padding plus a penalty for what its last cut breaks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import Stretches, text_groups, tokenizer

LENGTH = 1024
END_ID = 0
#: Padding tokens that one cut at the end of a sentence, or inside one, may save at least.
SENTENCE_CUT, INNER_CUT = 4, 24
#: Tokens between the places inside a sentence where it may be cut.
INNER_STEP = 64


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The cheapest way to cut a stream, as indices into ``places``.

    ``places`` rises from 0 to the end of the stream in steps of at most ``length``.
    The best start for a sequence is the smallest cost plus position within reach,
    which a monotone queue yields in constant time.
    """
    queue, best, back = deque([(0.0, 0, 0)]), 0.0, [0]
    add, pop, shift = queue.append, queue.pop, queue.popleft
    for j, (place, penalty) in enumerate(zip(places[1:].tolist(), penalties[1:].tolist()), 1):
        while place - queue[0][1] > length:
            shift()
        least, _, i = queue[0]
        back.append(i)
        best = least + length + penalty  # cost up to here plus this position
        while queue and queue[-1][0] >= best:
            pop()
        add((best, place, j))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return np.array(cuts[::-1])


def cut_places(documents: np.ndarray, sentences: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts and their penalties, from the ends of documents and of sentences."""
    step = min(INNER_STEP, length)
    ends = np.union1d(np.append(0, documents), sentences)
    more = np.maximum(np.diff(ends) - 1, 0) // step
    inner = np.repeat(ends[:-1], more) + step * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    places = np.concatenate([ends, inner])
    penalties = np.full(len(places), float(INNER_CUT))
    penalties[: len(ends)] = np.where(np.isin(ends, documents), 0, SENTENCE_CUT)
    order = np.argsort(places)
    return places[order], penalties[order]


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    A document's ids are those of its whole text (null: empty) and ``end_id``.
    Returns one row per piece of a document: doc_id, start (its ids before the
    piece), doc_tokens, sequence_id, offset in the sequence, and the ids as
    little-endian unsigned 32-bit numbers.  Documents keep the order in which they
    are read and are packed in stretches of some million characters, so no text is
    shuffled; sequence ids rise within a stretch.  Rows with equal or null ids are
    packed like any others.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, words = TaskContext.get().partitionId() << 33, tokenizer(vocabulary, spaced=True)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for part in text_groups(texts):
                words.make_room()
                table, sequence = pack_group(words, texts[part], sequence)
                table["doc_id"] = batch["doc_id"].iloc[part].array[table.pop("row")]
                yield table[names]

    def pack_group(words: Stretches, texts: list[str], sequence: int) -> tuple[pd.DataFrame, int]:
        codes, pieces = words.number(texts)
        ids, size = words.expand(codes), words.count[codes]
        last = np.cumsum(pieces)
        upto = np.append(0, np.cumsum(size))
        tokens = upto[last] - upto[last - pieces]
        stream = np.insert(ids, np.cumsum(tokens), end_id).astype("<u4")
        ends = np.cumsum(tokens + 1)
        before = np.repeat(np.arange(len(texts)), pieces)  # end ids of earlier documents
        sentences = (upto[1:] + before)[words.ends[codes]]
        places, penalties = cut_places(ends, sentences, length)
        cuts = places[choose_cuts(places, penalties, length)]
        begin = np.union1d(cuts[:-1], np.append(0, ends[:-1]))
        stop = np.append(begin[1:], len(stream))
        row = np.searchsorted(ends, begin, "right")
        at = np.searchsorted(cuts, begin, "right") - 1
        found = {
            "row": row,
            "start": begin - (ends - tokens - 1)[row],
            "doc_tokens": tokens[row] + 1,
            "sequence_id": sequence + at,
            "offset": begin - cuts[at],
            "ids": [stream[a:b].tobytes() for a, b in zip(begin, stop)],
        }
        return pd.DataFrame(found), sequence + len(cuts) - 1

    schema = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(pack, schema)


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their number and checksum."""
    length = (F.octet_length("ids") / 4).cast("bigint")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
