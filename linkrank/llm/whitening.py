"""Whitening of embeddings with distributed block matrices.

The rows are centred and cut into blocks of a fixed number of rows.  A product of block
matrices gives their scatter matrix, whose eigenvectors are found on the driver (it has one
row per dimension), and a second product projects all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.cells import written
from linkrank.session import shuffle_partitions

#: Rows of a block; the last one of a task is filled up with zeros, which change no product.
ROWS = 1024
#: Steps to one unit of a vector entry, and what is added to make the steps positive.
STEPS, SHIFT = 64, 1_000_000
#: Entries beyond this many steps count as this many.
LARGEST = 2.0**61


def _steps(vectors: DataFrame) -> DataFrame:
    """``vec_id`` as text and ``x``, the entries in whole steps, for all finite vectors."""
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    x = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))) + SHIFT)
    rows = vectors.where(fine).select(F.col("vec_id").cast("string").alias("vec_id"), x.alias("x"))
    dims = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(SHIFT).cast("bigint"), F.lit(dims) - F.size("x"))))


def _blocks(rows: DataFrame, n: int, sums: list[int]) -> DataFrame:
    """Blocks of centred rows with the ids of the rows and their exact deviations."""
    base, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch.iloc[i : i + ROWS] for i in range(0, len(batch), ROWS)):
                x = np.stack(part["x"]) - base
                whole = x if (n * (int(np.abs(x).max()) + 1)) ** 2 * len(sums) < 2**63 else x.astype(object)
                deviations = ((n * whole - rest) ** 2).sum(axis=1).tolist()
                row = {"ids": part["vec_id"].tolist(), "deviations": [v if v < 2**63 else None for v in deviations]}
                yield pd.DataFrame([row | {"centred": (x - rest / n).tobytes()}])

    return rows.mapInPandas(apply, "ids array<string>, deviations array<bigint>, centred binary")


class _Blocks:
    """Centred rows as block matrices.

    A product's blocks are dealt to tasks over a square grid, so one column of blocks would
    reach few tasks.  Block r therefore stands in column r modulo ``side``, and the scatter
    of the rows comes in side * side parts.
    """

    def __init__(self, rows: DataFrame, n: int, sums: list[int]):
        blocks = written(_blocks(rows, n, sums))
        self.dims, self.count = len(sums), blocks.count()
        self.side = math.ceil(math.sqrt(min(self.count, shuffle_partitions(rows.sparkSession))))
        self.numbered = blocks.rdd.zipWithIndex()

    def _matrix(self, upright: bool) -> BlockMatrix:
        dims, side, rows = self.dims, self.side, ROWS

        def block(item: tuple) -> tuple:
            own, r = np.frombuffer(item[0].centred).reshape(-1, dims), item[1]
            values = np.concatenate([own, np.zeros((rows - len(own), dims))]).ravel()
            if upright:
                return (r, r % side), DenseMatrix(rows, dims, values, isTransposed=True)
            return (r // side % side, r), DenseMatrix(dims, rows, values)

        size = (ROWS * self.count, dims * side)
        shape = (ROWS, dims, *size) if upright else (dims, ROWS, *size[::-1])
        return BlockMatrix(self.numbered.map(block), *shape)

    def scatter(self) -> np.ndarray:
        """Sum of the products of all rows with themselves."""
        parts = self._matrix(upright=False).multiply(self._matrix(upright=True)).blocks
        return parts.map(lambda b: b[1].toArray()).treeReduce(np.add)

    def project(self, onto: np.ndarray) -> RDD:
        """Pairs of block number and the block's rows multiplied by ``onto``."""
        dims, width = onto.shape
        own = DenseMatrix(dims, width, onto.ravel(order="F"))
        copies = self.numbered.context.parallelize(range(self.side), 1).map(lambda j: ((j, j), own))
        side = BlockMatrix(copies, dims, width, dims * self.side, width * self.side)
        return self._matrix(upright=True).multiply(side).blocks.map(lambda b: (b[0][0], b[1].toArray()))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors on their main components, scaled to unit variance.

    Entries are first rounded down to steps of 1/64.  Mean and covariance are those of the
    distinct vectors, so copies carry no weight.  Returns for each row and component:
    vec_id, component (1 has the largest variance), n (distinct vectors), deviation (squared
    distance of n * x from the sum of all distinct x, null if it exceeds a bigint), whitened,
    explained (the component's share of the variance) and identity_error (largest difference
    of the whitened vectors' covariance from the identity).

    Vectors that are null or hold null or non-finite entries are left out; shorter vectors
    are filled up with zeros.  Repeated rows and null ids are kept, other columns ignored.
    Components without variance are left out, so equal vectors alone, like none, give no rows.
    """
    spark, kind = vectors.sparkSession, vectors.schema["vec_id"].dataType
    schema = "vec_id string, deviation bigint, whitened array<double>"
    rows = written(_steps(vectors))
    fit = written(rows.select("x").distinct())
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("s"))
    sums = sums.orderBy("pos").collect()
    n, values, onto, error = 0, np.zeros(0), None, 0.0
    if sums:
        n, totals = sums[0].n, [int(s.s) for s in sums]
        blocks = _Blocks(fit.select(F.lit("").alias("vec_id"), "x"), n, totals)
        values, axes = np.linalg.eigh(blocks.scatter() / n)
        found = [i for i in range(len(values))[::-1] if values[i] > values[-1] * len(values) * 1e-15][:components]
        onto = axes[:, found] / np.sqrt(values[found]) if found else None
    if onto is None:
        result = spark.createDataFrame([], schema)
    else:
        covariance = blocks.project(onto).map(lambda b: b[1].T @ b[1]).treeReduce(np.add) / n
        error = float(np.abs(covariance - np.eye(len(found))).max())
        blocks = _Blocks(rows, n, totals)
        names = blocks.numbered.map(lambda b: (b[1], (b[0].ids, b[0].deviations)))
        result = names.join(blocks.project(onto)).flatMap(lambda b: zip(*b[1][0], b[1][1].tolist()))
        result = written(spark.createDataFrame(result, schema))
        values = values[found] / values.sum()
    each = result.select(F.col("vec_id").cast(kind).alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
    share = F.element_at(F.lit([float(v) for v in values] or [0.0]), F.col("at") + 1)
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(error).alias("identity_error"),
    )
