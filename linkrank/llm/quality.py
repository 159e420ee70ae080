"""Document quality from a byte-level convolutional network in numpy.

Each UTF-8 byte has eight input channels: its character class, and whether it
repeats the word before.  Learned filters slide over the bytes; their responses
are max-pooled in overlapping chunks of 256 bytes that cover the whole text, and
the mean and maximum over the chunks are combined into one probability.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = 16
CHANNELS = 8
#: Filters move by one cell of bytes and see two; a pooling chunk is two blocks of 16 cells.
CELL, BLOCK = 8, 128
#: Labelled documents used for training, at most.
TRAIN_ROWS = 3000
EPOCHS = 12
#: Bytes worked on at a time; a longer text is pooled piece by piece.
PIECE = 2**20
GOOD = 0.3


def _byte_classes() -> np.ndarray:
    """Channels of each byte value: upper, lower, digit, white space, punctuation, symbol, non-ASCII."""
    table = np.zeros((256, CHANNELS), np.float32)
    for b in range(1, 256):
        c = chr(b)
        kind = 6 if b > 127 else 0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c in ".,;:'\"()-" else 5
        table[b, kind] = 1
    return table


CLASSES = _byte_classes()


def _raw(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


class Batch:
    """Texts laid out one after another, each padded to whole blocks and ended by a blank cell."""

    def __init__(self, raw: list[bytes]):
        room = [(len(r) + CELL) // BLOCK * BLOCK + BLOCK for r in raw]
        data = np.frombuffer(b"".join(r.ljust(n, b"\0") for r, n in zip(raw, room)), np.uint8)
        self.blocks = np.array(room) // BLOCK
        self.first = np.cumsum(self.blocks) - self.blocks
        x = CLASSES[data]
        x[:, 7] = self._repeats(data, self.first * BLOCK)
        self.cells = x.reshape(-1, CELL * CHANNELS)

    @staticmethod
    def _repeats(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """1 where a byte equals the one at the same place of the word before in its text."""
        begins = np.flatnonzero(np.append(True, data[:-1] <= 32) & (data > 32))
        if len(begins) < 2:
            return np.zeros(len(data), np.float32)
        lag = np.diff(begins, prepend=begins[0])
        text = np.searchsorted(texts, begins, "right")
        lag[text != np.append(-1, text[:-1])] = 0
        word = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(data)))
        place = np.arange(begins[0], len(data))
        same = np.zeros(len(data), np.float32)
        same[begins[0] :] = (data[place - lag[word]] == data[place]) & (lag[word] > 0) & (data[place] > 0)
        return same

    def chunks(self, filters: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Filter responses, max-pooled by block."""
        k = filters.shape[1]
        both = self.cells @ np.concatenate([filters[: CELL * CHANNELS], filters[CELL * CHANNELS :]], axis=1)
        seen = both[:, :k] + bias
        seen[:-1] += both[1:, k:]
        np.maximum(seen, 0, out=seen)
        seen[(self.first + self.blocks) * (BLOCK // CELL) - 1] = 0  # there the next text begins
        return seen.reshape(-1, BLOCK // CELL, k)


class QualityNet:
    """Filters, pooling and the final logistic unit, with training by Adam."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.w = {
            "filters": rng.normal(0, 0.15, (2 * CELL * CHANNELS, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
            "base": np.zeros(1, np.float32),
        }

    def _pooled(self, batch: Batch) -> tuple[np.ndarray, ...]:
        cells = batch.chunks(self.w["filters"], self.w["bias"])
        blocks = cells.max(axis=1)
        chunks = blocks.copy()
        inner = np.ones(len(blocks), bool)
        inner[batch.first + batch.blocks - 1] = False  # the last block of a text is a chunk of its own
        ahead = np.flatnonzero(inner)
        chunks[ahead] = np.maximum(blocks[ahead], blocks[ahead + 1])
        mean = np.add.reduceat(chunks, batch.first) / batch.blocks[:, None]
        return cells, blocks, chunks, np.concatenate([mean, np.maximum.reduceat(chunks, batch.first)], axis=1)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality for each text."""
        total, most = np.zeros((len(texts), FILTERS)), np.zeros((len(texts), FILTERS), np.float32)
        chunks, held, size = np.zeros(len(texts)), [], 0

        def pool() -> None:
            batch = Batch([piece for _, piece in held])
            pooled, of = self._pooled(batch)[-1], [i for i, _ in held]
            np.add.at(total, of, pooled[:, :FILTERS] * batch.blocks[:, None])
            np.maximum.at(most, of, pooled[:, FILTERS:])
            np.add.at(chunks, of, batch.blocks)
            held.clear()

        for i, text in enumerate(texts):
            raw = _raw(text)
            for start in range(0, max(len(raw), 1), PIECE):
                held.append((i, raw[start : start + PIECE]))
                size += len(held[-1][1])
                if size >= PIECE:
                    pool()
                    size = 0
        if held:
            pool()
        z = total / np.maximum(chunks, 1)[:, None] @ self.w["out"][:FILTERS] + most @ self.w["out"][FILTERS:] + self.w["base"]
        return 1 / (1 + np.exp(-np.clip(z.astype(float), -30, 30)))

    def _gradients(self, batch: Batch, labels: np.ndarray) -> dict[str, np.ndarray]:
        cells, blocks, chunks, pooled = self._pooled(batch)
        p = 1 / (1 + np.exp(-np.clip(pooled @ self.w["out"] + self.w["base"], -30, 30)))
        dz = ((p - labels) / len(labels)).astype(np.float32)
        dpool = dz[:, None] * self.w["out"]
        text = np.repeat(np.arange(len(labels)), batch.blocks)
        dchunk = (dpool[:, :FILTERS] / batch.blocks[:, None])[text]
        top = chunks == pooled[text, FILTERS:]
        dchunk += top * (dpool[:, FILTERS:] / np.add.reduceat(top, batch.first, dtype=np.float32))[text]
        dblock = np.where(chunks == blocks, dchunk, 0)
        dblock[1:] += np.where(chunks[:-1] != blocks[:-1], dchunk[:-1], 0)
        block, k = np.nonzero((dblock != 0) & (blocks > 0))
        at = block * (BLOCK // CELL) + cells[block, :, k].argmax(axis=1)
        g = dblock[block, k]
        dfilters = np.zeros_like(self.w["filters"])
        for f in range(FILTERS):
            mine = k == f
            i, w = at[mine], g[mine]
            dfilters[: CELL * CHANNELS, f] = w @ batch.cells[i]
            dfilters[CELL * CHANNELS :, f] = w @ batch.cells[np.minimum(i + 1, len(batch.cells) - 1)]
        return {"filters": dfilters, "bias": np.bincount(k, g, FILTERS), "out": dz @ pooled, "base": dz.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, batch_rows: int = 32, rate: float = 0.01, seed: int = 1) -> QualityNet:
        """Train on whole texts with cross-entropy; no texts leave the net as it is."""
        rng, step = np.random.default_rng(seed), 0
        m = {k: np.zeros_like(v) for k, v in self.w.items()}
        v = {k: np.zeros_like(x) for k, x in self.w.items()}
        total = epochs * -(-len(texts) // batch_rows)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for rows in (order[i : i + batch_rows] for i in range(0, len(order), batch_rows)):
                step += 1
                pace = rate * min(1, 2 * (1 - step / (total + 1)))
                for k, g in self._gradients(Batch([_raw(texts[i]) for i in rows]), labels[rows]).items():
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.001 * (g * g - v[k])
                    self.w[k] -= (pace * m[k] / (1 - 0.9**step) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.w)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> QualityNet:
        net = cls()
        net.w = dict(np.load(io.BytesIO(data)))
        return net


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is one of the fifth that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> QualityNet:
    """Train on at most ``rows`` labelled documents that are not held out.

    The rows are taken in the order of a hash of their id, so the same tables give
    the same net.  Rows without an id, text or label are passed over; with no rows
    left, the net stays untrained and scores every text near 0.5.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out()).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    found = sorted((r.doc_id, r.text, r.quality) for r in texts.collect())
    return QualityNet().fit([t for _, t, _ in found], np.array([q for _, _, q in found], np.float32))


def quality_score(net: QualityNet, text: str = "text") -> Column:
    """Score of each whole text, 0 to 1; a null text counts as empty."""
    weights = net.to_bytes()

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = QualityNet.from_bytes(weights)
        for texts in batches:
            yield pd.Series(own.score([t or "" for t in texts]))

    apply.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(apply, "double")(F.col(text))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's score, whether it was held out of training, and the verdict.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 up).  Ids
    and other columns are never inputs of a score, and equal texts score alike.
    """
    score = quality_score(train_quality(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches 0.3, with all their columns."""
    return docs.where(quality_score(train_quality(docs, labels)) >= GOOD)
