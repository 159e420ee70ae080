"""Document fingerprints by winnowing.

Every run of ``k`` code points is hashed with a rolling hash; of every ``window``
neighbouring hashes the smallest is kept, the rightmost one on ties, with its
position.  Two texts that share ``k + window - 1`` code points in a row therefore
share at least one fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.cells import ordered_cells
from linkrank.session import shuffle_partitions

#: Half of a text of 46 code points or more always shares a fingerprint with the whole.
K, WINDOW = 8, 16
#: A fingerprint is one 64-bit number: hash in the upper bits, position (modulo 2**26) in the lower.
PLACE_BITS = np.uint64(26)
PLACES = np.uint64(2**26 - 1)
SLAB = 2**22
BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    """The first n powers of the hash base or of its inverse, modulo 2**64."""
    if len(_powers[way]) < n:
        base = BASE if way == "up" else pow(BASE, -1, 2**64)
        steps = np.full(max(n, 2 * len(_powers[way])), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def _gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k code points; equal runs have equal hashes wherever they stand."""
    n = len(codes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _power("up", n), out=sums[1:])
    h = (sums[k:] - sums[:-k]) * _power("down", n - k + 1)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every ``window`` neighbours, in a logarithmic number of passes."""
    window, reach = min(window, len(values)), 1
    while 2 * reach <= window:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = window - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def winnow(text: str, k: int = K, window: int = WINDOW) -> np.ndarray:
    """Fingerprints of a text in order of position; empty for an empty text.

    A text of fewer than ``k`` code points is hashed as a whole.  Long texts are
    worked through in overlapping slabs, so memory does not grow with the text.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    k = min(k, len(codes))
    kept = []
    for start in range(0, max(len(codes) - k + 1, 0) if k else 0, SLAB):
        grams = _gram_hashes(codes[start : start + SLAB + window + k - 2], k)
        place = np.arange(start, start + len(grams), dtype=np.uint64) & PLACES
        low = _window_minima((grams & ~PLACES) | (PLACES - place), window)
        kept.append(low[np.append(True, low[1:] != low[:-1])])
    if not kept:
        return np.empty(0, np.uint64)
    found = np.concatenate(kept)
    found = found[np.append(True, found[1:] != found[:-1])]
    return (found & ~PLACES) | (PLACES - (found & PLACES))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of two fingerprints that both have; 1 if both are empty."""
    a, b = np.unique(a >> PLACE_BITS), np.unique(b >> PLACE_BITS)
    both = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - both
    return both / either if either else 1.0


def fingerprint_text(found: np.ndarray) -> str:
    """Fingerprints as text, 16 hexadecimal digits each."""
    return found.astype(">u8").tobytes().hex()


def document_fingerprints(docs: DataFrame, text: str = "text", k: int = K, window: int = WINDOW) -> DataFrame:
    """Add ``fingerprints``, an array of (hash, position); a null text has none."""

    def apply(texts: pd.Series) -> pd.Series:
        prints = (winnow(t or "", k, window) for t in texts)
        return pd.Series([[(int(x >> PLACE_BITS), int(x & PLACES)) for x in p] for p in prints])

    kind = "array<struct<hash:bigint,position:bigint>>"
    return docs.withColumn("fingerprints", F.pandas_udf(apply, kind)(F.col(text)))


def splice_likeness(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """How far the fingerprint of each text survives when its second half is replaced.

    The documents form a ring by falling ``doc_id`` (null ids last, equal ids by
    falling text).  The last floor(n/2) code points of each text give way to the
    first as many of the next document's text.  Returns one row per document:
    doc_id, n_chars, the hash of the edited text, both fingerprints, and their
    likeness to each other and to the next document's fingerprint.  Null texts
    count as empty; a single document is its own next one; other columns are
    ignored.

    Texts move once, to cells of neighbouring ids; the first document of each cell
    also goes to the cell before it.
    """
    spark = docs.sparkSession
    rows = ordered_cells(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    tops = sorted(rows.groupBy("cell").agg(F.max("doc_id").alias("top")).collect())
    before = [tops[(i + 1) % len(tops)] for i in range(len(tops))]
    guests = spark.createDataFrame([(t["top"], b["cell"]) for t, b in zip(tops, before)], "top bigint, guest_of int")
    rows = rows.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("top")), "left")
    places = F.array(F.struct("cell", F.lit(False).alias("guest")), F.struct(F.col("guest_of").alias("cell"), F.lit(True).alias("guest")))
    rows = rows.select("doc_id", "text", F.explode(F.filter(places, lambda p: p["cell"].isNotNull())).alias("at"))
    order = [F.col("cell").desc(), F.col("guest"), F.col("doc_id").desc_nulls_last(), F.col("text").desc()]
    dealt = rows.select("at.*", "doc_id", "text").repartition(shuffle_partitions(spark), "cell").sortWithinPartitions(*order)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # (cell, guest, doc_id, text, fingerprint) of the row before
        for batch in batches:
            out = []
            for cell, guest, doc_id, text in zip(batch["cell"], batch["guest"], batch["doc_id"], batch["text"]):
                if last and last[0] == cell and last[1] and guest:
                    continue  # further documents with the id of the first one
                own = winnow(text, k, window)
                if last and last[0] == cell and not last[1]:
                    out.append(edited(*last[2:], text, own))
                last = (cell, guest, doc_id, text, own)
            yield pd.DataFrame(out, columns=names)

    def edited(doc_id, text: str, own: np.ndarray, after: str, next_own: np.ndarray) -> tuple:
        half = len(text) // 2
        new = text[: len(text) - half] + after[:half]
        changed = winnow(new, k, window)
        digest = hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest()
        prints = fingerprint_text(own), fingerprint_text(changed)
        return None if pd.isna(doc_id) else int(doc_id), len(text), digest, *prints, likeness(own, changed), likeness(own, next_own)

    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    names = [x.split()[0] for x in schema.split(", ")]
    return dealt.mapInPandas(compare, schema)
