"""Readers for crawl lines.

Both readers return ``file_name string, byte_offset bigint, line string``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_crawl_table(spark: SparkSession, path: str) -> DataFrame:
    """Crawl lines stored as a table with ``file_name, byte_offset, line``."""
    return spark.read.parquet(path).select("file_name", "byte_offset", "line")


def read_crawl_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Adjacency-list text files: a file, a folder with all files below it, or several.

    Only a line feed ends a line; a carriage return separates tokens like a space.
    ``file_name`` is the plain path, so files come in the order of their names.
    ``byte_offset`` orders the lines of a file, but is no exact position: it is twice the
    start of the line's input split plus the number of lines that its task read before.
    A task reads no more bytes, hence no more lines, than lie between two splits, so lines
    of a later split always come later, and no line has to be moved to be numbered.
    """
    lines_before = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    # the metadata holds a URI, in which a space is %20 but a plus sign stands for itself
    plain_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        plain_path.alias("file_name"),
        (F.col("_metadata.file_block_start") * 2 + lines_before).alias("byte_offset"),
        F.col("value").alias("line"),
    )
