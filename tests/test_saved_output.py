"""Overwriting a run, path checks, refused targets, and files per bucket."""

import glob

import pytest
from pyspark.sql import functions as F

from linkrank.operators.approx import heavy_in_degree
from linkrank.operators.graph import UndeclaredTargetsError
from linkrank.plans import crawl, events
from linkrank.session import TableStash


def _lines(spark, *lines):
    return spark.createDataFrame([("f", 100 * i, x) for i, x in enumerate(lines)], "file_name string, byte_offset bigint, line string")


def test_one_file_for_each_bucket(spark):
    stash = TableStash(spark, buckets=4)
    stash.save(spark.range(0, 4000, 1, 8).withColumn("k", F.col("id") % 97), "spread", ["k"], spread=True)
    assert len(glob.glob(f"{stash.root.removeprefix('file:')}/spread/part-*")) <= 4


def test_small_shares_are_counted_exactly(spark):
    links = spark.range(20_000).select(F.when(F.col("id") < 3, "hot").otherwise(F.col("id").cast("string")).alias("dst"))
    assert [tuple(r) for r in heavy_in_degree(links, share=1e-4).collect()] == [("hot", 3)]


def test_quarantined_rows_are_written_apart(spark, sf_small, tmp_path):
    for job, name in ((crawl.quarantine_crawl_lines, "lines"), (events.link_event_quarantine, "events")):
        rows = job(spark, sf_small, out=f"{tmp_path}/{name}")
        assert 0 < rows.count() == spark.read.parquet(f"{tmp_path}/{name}").count()
