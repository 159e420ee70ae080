"""Streaming jobs run over a whole ``link_events`` table: ``(spark, data_dir) -> DataFrame``.

Each entry point streams ``data_dir/link_events.parquet`` to the end with an
``availableNow`` trigger into a fresh folder under the session's checkpoint
root, then returns the job's output table.  Production runs call the
``start_*`` functions of :mod:`linkrank.streaming.jobs` with their own source
folder, output and checkpoint paths and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.crawl import crawl_graph
from linkrank.operators.events import crawl_link_rows, present_links
from linkrank.session import job_folder
from linkrank.sources.merged_table import link_table
from linkrank.streaming import jobs as J
from linkrank.streaming.pagerank import IncrementalRanker


def _events_path(data_dir: str) -> str:
    return f"{data_dir}/link_events.parquet"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.event_stream(spark, _events_path(data_dir))


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations streamed to an append-only table, each event exactly once."""
    folder = job_folder(spark, "stream-dedupe")
    J.run_to_end(J.start_dedupe(_stream(spark, data_dir), f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/out")


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observations that arrived more than six hours late, collected from the stream."""
    folder = job_folder(spark, "stream-late")
    J.run_to_end(J.start_late_events(_stream(spark, data_dir), f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/out")


def stream_hourly_link_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Adds and drops per UTC hour of event time, events up to six hours late accepted.

    Each hour is written once, when it is final.  Later events go to a table of their own,
    ``late`` beside the counts, in ``out`` or in a new folder under the checkpoint folder.
    """
    folder = out or job_folder(spark, "stream-hourly")
    J.run_to_end(J.start_late_events(_stream(spark, data_dir), f"{folder}/late", f"{folder}/late-progress"))
    J.run_to_end(J.start_hourly_counts(_stream(spark, data_dir), f"{folder}/counts", f"{folder}/progress"))
    J.close_hourly_counts(spark, f"{folder}/counts", f"{folder}/progress")
    return J.read_hourly_counts(spark, f"{folder}/counts")


def stream_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running adds, drops and net per target, kept in streaming state."""
    folder = job_folder(spark, "stream-targets")
    J.run_to_end(J.start_target_counts(_stream(spark, data_dir), f"{folder}/out", f"{folder}/checkpoint"))
    return J.read_target_counts(spark, f"{folder}/out")


def stream_upsert_links(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The crawl's link table kept current by merging streamed observations into it.

    The table lies in ``out`` or in a new folder under the checkpoint folder.  Given the
    folder of an earlier run, the job applies only what has arrived since.
    """
    table = link_table(spark, out or job_folder(spark, "stream-links"))
    if not table.is_loaded():
        table.load(crawl_link_rows(crawl_graph(spark, data_dir)))
    J.run_to_end(J.start_link_upserts(_stream(spark, data_dir), table))
    return present_links(table.read())


def update_ranks(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Bring the ranks in ``out`` up to date with the observations that have arrived since.

    The first run ranks the crawl from scratch.  Returns ``page, rank, pending, out_degree``.
    """
    ranker = IncrementalRanker(spark, out)
    if not ranker.ranks.is_loaded():
        ranker.load(crawl_graph(spark, data_dir))
    J.run_to_end(ranker.start(_stream(spark, data_dir)))
    return ranker.current_ranks()
