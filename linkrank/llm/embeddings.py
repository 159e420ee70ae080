"""Near-duplicate vectors by random-hyperplane signs and exact cosines.

Each vector gets a bucket in several tables: the signs of its products with random
directions.  Vectors that share a bucket are compared exactly, and a pair counts in
the first table where both meet, so no list of pairs is needed to count links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from linkrank.llm.buckets import deal_blocks
from linkrank.llm.cells import written
from linkrank.llm.components import connected_components
from linkrank.session import shuffle_partitions

COSINE = 0.9
#: Chance that a pair just at the threshold meets in no table.
MISSED = 0.003
#: Larger buckets are compared block by block.
BLOCK = 1024


def table_shape(vectors: int, cosine: float = COSINE) -> tuple[int, int]:
    """Signs per table, for some hundred vectors in a bucket, and the tables they need."""
    bits = min(16, max(4, round(math.log2(max(vectors, 2))) - 8))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - meet))


def _usable(vector: str) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1; squares of extreme values stay finite."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _labels(link: np.ndarray) -> np.ndarray:
    """The first row of each row's component in a symmetric link matrix."""
    label = np.arange(len(link))
    while True:
        least = np.where(link, label, len(link)).min(axis=1)
        now = np.minimum(label, least)
        now = now[now]
        if np.array_equal(now, label):
            return label
        label = now


def link_vectors(vectors: DataFrame, cosine: float = COSINE, seed: int = 1) -> DataFrame:
    """Links and components of all vectors whose cosine reaches ``cosine``.

    Returns vec_id, n_links (other rows linked directly), component_id (the smallest
    vec_id reachable) and kept (whether that is the row's own).  Vectors that are null,
    zero or hold null or non-finite components link with nothing, nor do vectors of
    different lengths link with each other.  Equal vectors are compared once and counted
    each.  Rows with a null vec_id are passed over; rows that repeat a vec_id link like
    others.  Every pair that is reported has been checked in double precision; a pair at
    the threshold is missed with a chance of 0.3 percent, closer pairs far more rarely.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    usable = rows.where(_usable("v"))
    classes = usable.groupBy("v").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    classes = classes.withColumn("dims", F.size("v"))
    shape = classes.agg(F.count("*"), F.collect_set("dims")).first()
    bits, tables = table_shape(shape[0], cosine)
    rng = np.random.default_rng(seed)
    planes = {d: rng.normal(size=(d, tables * bits)) for d in sorted(shape[1])}
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType == FloatType() else "<f8"

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                x = np.stack(part["v"].to_numpy())
                signs = (_units(x) @ planes[dims] > 0).reshape(len(x), tables, bits)
                bucket = (signs @ (1 << np.arange(bits))).astype("<u2")
                for t in range(tables):
                    yield pd.DataFrame({
                        "meet": (dims * tables + t) << 16 | bucket[:, t].astype(np.int64), "at": t, "class_id": part["class_id"], "copies": part["copies"],
                        "vector": [r.tobytes() for r in x.astype(kind)], "buckets": [r.tobytes() for r in bucket],
                    })

    dealt = classes.repartition(shuffle_partitions(vectors.sparkSession), "class_id").mapInPandas(
        deal, "meet bigint, at int, class_id bigint, copies bigint, vector binary, buckets binary"
    )
    found = deal_blocks(dealt, BLOCK).mapInPandas(_compare(cosine, kind), "class_id bigint, links bigint, near bigint")
    found = written(found.groupBy("class_id", "near").agg(F.sum("links").alias("links")))
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    heads = connected_components(found.select(F.col("class_id").alias("a"), F.col("near").alias("b")))
    classes = classes.join(counts, "class_id", "left").join(heads.withColumnRenamed("node", "class_id"), "class_id", "left")
    member = classes.select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("head"))
    joined = usable.join(member, "v").select("vec_id", "n_links", F.col("head").alias("component_id"))
    alone = rows.where(~_usable("v")).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return joined.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _compare(cosine: float, kind: str):
    """Count the links first met in each bucket, and name one near neighbour for each vector."""

    def links(group: pd.DataFrame) -> pd.DataFrame | None:
        x = _units(np.frombuffer(b"".join(group["vector"]), kind).astype(float).reshape(len(group), -1))
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        if group["i"].iat[0] != group["j"].iat[0]:
            own = group["own"].to_numpy()
            near &= own[:, None] != own  # pairs within a block are counted there
        if not near.any():
            return None
        a, b = np.nonzero(near)
        seen = np.frombuffer(b"".join(group["buckets"]), "<u2").reshape(len(group), -1)
        met = np.zeros(len(a), bool)
        for t in range(group["at"].iat[0]):
            met |= seen[a, t] == seen[b, t]
        ids = group["class_id"].to_numpy()
        count = np.bincount(a[~met], group["copies"].to_numpy()[b[~met]], len(ids)).astype(np.int64)
        head = ids[_labels(near)]
        return pd.DataFrame({"class_id": ids, "links": count, "near": head})[near.any(axis=1)]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[["meet", "i", "j"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            yield from compared(held, starts)
            held = held.iloc[starts[-1] :]
        if held is not None:
            yield from compared(held, np.array([0, len(held)]))

    def compared(held: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        """All groups but the one that begins last and may go on."""
        several = np.flatnonzero(np.diff(starts) > 1)
        found = [links(held.iloc[starts[k] : starts[k + 1]]) for k in several]
        found = [f for f in found if f is not None]
        if found:
            yield pd.concat(found)

    return stream
