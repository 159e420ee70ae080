"""Splitting a table into ordered cells of about equal size.

Jobs that need neighbours or running positions in key order work on cells: every
row of a cell has smaller keys than the rows of the next one, so only one summary
row per cell is ever gathered to connect them.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir, shuffle_partitions

LOWEST = -(2**63)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ordered_cells(df: DataFrame, key: str, cells: int | None = None) -> DataFrame:
    """Add ``cell``, which rises with the integer column ``key`` (null: lowest).

    The cuts are quantiles of the key over all rows, four cells to a shuffle
    partition unless ``cells`` says otherwise.  Equal keys share a cell.
    """
    cells = cells or 4 * shuffle_partitions(df.sparkSession)
    shares = [i / cells for i in range(1, cells)]
    cuts = sorted(set(df.agg(F.percentile_approx(key, shares, 100_000)).first()[0] or [])) if shares else []
    return df.withColumn("cell", _cuts_up_to(F.coalesce(F.col(key), F.lit(LOWEST)), cuts))


def _cuts_up_to(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted cuts are not above ``value``, by a search in two levels."""
    if not cuts:
        return F.lit(0)
    step = math.ceil(math.sqrt(len(cuts)))
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    row = F.size(F.filter(F.lit([g[0] for g in groups]), lambda c: c <= value))
    within = F.size(F.filter(F.element_at(F.array(*[F.lit(g) for g in groups]), row), lambda c: c <= value))
    return F.when(row == 0, 0).otherwise((row - 1) * step + within)


def written(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared checkpoint folder and read it from there.

    Later steps then neither repeat the work before it nor depend on an executor
    that may be lost.  Like other checkpoints, the files stay until the folder is
    cleared.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
