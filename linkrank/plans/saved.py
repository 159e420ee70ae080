"""Jobs over rank state saved by earlier runs: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``saved_rounds.parquet`` (``file_name, byte_offset, line``).
Each run covers its own closed segment graph, so runs are ranked side by side
in one loop keyed by ``run``; every run stops on its own residual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import plain_decimal
from linkrank.operators import rounds as R
from linkrank.operators.joins import bounded_broadcast
from linkrank.operators.pagerank import RankGraph, RankResult, pagerank
from linkrank.session import TableStash, job_folder
from linkrank.sources.rank_state import parse_state, read_state_table
from linkrank.sources.sinks import write_rank_state, write_round_lines, write_rounds, write_rows


def saved_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved rank-state lines table of a folder."""
    return read_state_table(spark, f"{data_dir}/saved_rounds.parquet")


def saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed saved lines, typed."""
    return parse_state(saved_lines(spark, data_dir))


def segment_graph(state: DataFrame, start: DataFrame | None = None) -> RankGraph:
    """Graph of each run from one round of its lines.

    ``start`` (``run, iteration``) picks the round per run; its ranks become
    the start values and its number the start round.  Without it round 0 is
    used with every rank at 1.0.
    """
    if start is None:
        rows = state.where(F.col("iteration") == 0).withColumn("rank", F.lit(1.0))
    else:
        rows = state.join(start, ["run", "iteration"], "left_semi")
    pages = rows.select("run", "page", "out_degree", "rank", F.col("iteration").alias("start"))
    edges = (
        rows.select("run", F.col("page").alias("src"), F.explode("neighbors").alias("dst"))
        .groupBy("run", "src", "dst")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    return RankGraph(pages, edges, keys=("run",))


def _latest(state: DataFrame) -> DataFrame:
    return R.last_committed_round(state).select("run", F.col("last").alias("iteration"))


def resume_runs(state: DataFrame, **options) -> RankResult:
    """Continue every run from its last committed round until it converges."""
    return pagerank(segment_graph(state, bounded_broadcast(_latest(state))), **options)


def write_resumed_rounds(lines: DataFrame, out_root: str, mode: str = "errorifexists", **options) -> RankResult:
    """Resume every run of saved ``lines`` and write its new rounds as rank-state text.

    Round k of run r goes to ``<out_root>/runs/<r>/iteration<k>`` for every k
    after the run's last committed round; committed rounds and attempt output
    of the input are neither read back nor touched.  Only run names and round
    numbers reach the driver.  The lines of all new rounds are stored once, by run
    and round, so that the Spark job of each folder reads only its own.
    """
    state = parse_state(lines)
    stash = TableStash(lines.sparkSession)
    # one row per run
    latest = bounded_broadcast(stash.save(_latest(state), "latest", []))
    last = stash.save(state.join(latest, ["run", "iteration"], "left_semi"), "last", ["run", "page"], spread=True)
    result = resume_runs(last, keep_history=True, **options)
    new = (
        result.history.join(latest.withColumnRenamed("iteration", "last"), "run")
        .where(F.col("iteration") > F.col("last"))
        .join(last.select("run", "page", "neighbors"), ["run", "page"])
    )
    new = write_rounds(new.select("run", "iteration", "page", "rank", "out_degree", "neighbors"), f"{stash.root}/rounds")
    for row in new.select("run", "iteration").distinct().orderBy("run", "iteration").collect():
        part = new.where((F.col("run") == row.run) & (F.col("iteration") == row.iteration))
        write_rank_state(part, f"{out_root}/runs/{row.run}/iteration{row.iteration}", mode)
    return result


def read_saved_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed rank-state lines of every run and round as typed rows."""
    return saved_state(spark, data_dir).drop("file_name")


def uncommitted_round_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt files left by stopped runs, and whether their round was committed anyway."""
    lines = saved_lines(spark, data_dir)
    return R.uncommitted_files(lines, parse_state(lines))


def validate_saved_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed round: page count, repeated pages, wrong degrees, missing targets, page-set change."""
    return R.validate_rounds(saved_state(spark, data_dir))


def pair_saved_rounds(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each page's rank in every committed round beside the round before, also written as pair text to ``out``."""
    pairs = R.pair_rounds(saved_state(spark, data_dir))
    write_round_lines(R.pair_text(pairs), out or job_folder(spark, "rank-pairs"))
    return pairs


def saved_round_residuals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sum of squared rank changes between consecutive committed rounds.

    ``<out>/text`` gets the residual line of each run and round, ``<out>/rows`` the returned table.
    """
    out = out or job_folder(spark, "residuals")
    found = write_rows(R.round_residuals(R.pair_rounds(saved_state(spark, data_dir))), f"{out}/rows")
    line = F.concat(F.lit("square value:\t"), plain_decimal(F.col("residual")))
    write_round_lines(found.select("run", "iteration", line.alias("line")), f"{out}/text")
    return found


def rank_pair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired ranks rendered as ``page TAB rank prev_rank `` lines."""
    return R.pair_text(R.pair_rounds(saved_state(spark, data_dir)))


def pagerank_round(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One more round from each run's last committed round, also written as rank-state text below ``out``."""
    lines = saved_lines(spark, data_dir)
    state = parse_state(lines)
    latest = _latest(state)
    ranks = write_resumed_rounds(lines, out or job_folder(spark, "next-round"), rounds=1).ranks
    links = state.join(latest, ["run", "iteration"], "left_semi").select("run", "page", "neighbors")
    return ranks.join(links, ["run", "page"]).select(
        "run", F.col("iterations").alias("round"), "page", "rank", "out_degree", "neighbors"
    )


def resume_stopped_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every stopped run continued from its last committed round until it converges.

    The new rounds are also written as rank-state text below ``out``.
    """
    return write_resumed_rounds(saved_lines(spark, data_dir), out or job_folder(spark, "resumed")).ranks.select("run", "page", "rank", "iterations")


def rank_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's segment ranked afresh from round 0, to cross-check resumed runs."""
    return pagerank(segment_graph(saved_state(spark, data_dir))).ranks.select("run", "page", "rank", "iterations")
