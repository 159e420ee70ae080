"""Checks and comparisons of saved ranking rounds.

Input rows come from :func:`linkrank.sources.rank_state.parse_state`; every
operator groups by ``(run, iteration)`` and, where rounds are compared, joins
on ``(run, iteration, page)`` after shifting the earlier round forward by one,
so no round is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import pair_line
from linkrank.sources.rank_state import UNCOMMITTED, iteration_of, run_of


def committed_rounds(state: DataFrame) -> DataFrame:
    """Distinct ``run, iteration`` with committed lines."""
    return state.select("run", "iteration").distinct()


def last_committed_round(state: DataFrame) -> DataFrame:
    """``run, last`` = highest committed iteration per run."""
    return state.groupBy("run").agg(F.max("iteration").alias("last"))


def uncommitted_files(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Attempt files: ``file_name, run, iteration, line_count, committed_round``."""
    files = (
        lines.where(F.col("file_name").rlike(UNCOMMITTED))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .select(
            "file_name",
            run_of(F.col("file_name")).alias("run"),
            iteration_of(F.col("file_name")).alias("iteration"),
            "line_count",
        )
    )
    done = committed_rounds(state).withColumn("committed_round", F.lit(True))
    return files.join(done, ["run", "iteration"], "left").select(
        "file_name", "run", "iteration", "line_count", F.coalesce(F.col("committed_round"), F.lit(False)).alias("committed_round")
    )


def validate_rounds(state: DataFrame) -> DataFrame:
    """Per committed round: ``pages, repeated_pages, bad_degree, missing_targets, page_set_changed``."""
    per_page = state.groupBy("run", "iteration", "page").agg(F.count(F.lit(1)).alias("lines"))
    page_stats = per_page.groupBy("run", "iteration").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.when(F.col("lines") > 1, 1).otherwise(0)).alias("repeated_pages")
    )
    bad = state.groupBy("run", "iteration").agg(
        F.sum(F.when(~F.col("out_degree").eqNullSafe(F.size("neighbors")), 1).otherwise(0)).alias("bad_degree")
    )
    targets = state.select("run", "iteration", F.explode("neighbors").alias("page")).distinct()
    missing = (
        targets.join(per_page.select("run", "iteration", "page"), ["run", "iteration", "page"], "left_anti")
        .groupBy("run", "iteration")
        .agg(F.count(F.lit(1)).alias("missing_targets"))
    )
    base = per_page.where(F.col("iteration") == 0).select("run", "page")
    base_size = base.groupBy("run").agg(F.count(F.lit(1)).alias("base_pages"))
    shared = (
        per_page.select("run", "iteration", "page")
        .join(base, ["run", "page"])
        .groupBy("run", "iteration")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return (
        page_stats.join(bad, ["run", "iteration"])
        .join(missing, ["run", "iteration"], "left")
        .join(shared, ["run", "iteration"], "left")
        .join(base_size, "run", "left")
        .select(
            "run",
            "iteration",
            "pages",
            F.col("repeated_pages").cast("long").alias("repeated_pages"),
            F.col("bad_degree").cast("long").alias("bad_degree"),
            F.coalesce(F.col("missing_targets"), F.lit(0)).cast("long").alias("missing_targets"),
            (
                (F.col("pages") != F.coalesce(F.col("base_pages"), F.lit(0)))
                | (F.coalesce(F.col("shared"), F.lit(0)) != F.coalesce(F.col("base_pages"), F.lit(0)))
            ).alias("page_set_changed"),
        )
    )


def pair_rounds(state: DataFrame) -> DataFrame:
    """Each page's rank in round k beside round k-1: ``run, iteration, page, rank, prev_rank``.

    Only rounds k >= 1 whose round k-1 is also committed; a page found in one
    of the two rounds has null in the other.
    """
    rounds = committed_rounds(state)
    both = rounds.join(
        rounds.select("run", (F.col("iteration") + 1).alias("iteration")), ["run", "iteration"]
    ).where(F.col("iteration") >= 1)
    cur = state.select("run", "iteration", "page", "rank")
    prev = state.select("run", (F.col("iteration") + 1).alias("iteration"), "page", F.col("rank").alias("prev_rank"))
    return cur.join(prev, ["run", "iteration", "page"], "full").join(both, ["run", "iteration"], "left_semi").select(
        "run", "iteration", "page", "rank", "prev_rank"
    )


def round_residuals(pairs: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Sum of squared changes per paired round: ``run, iteration, residual, below_threshold``."""
    d = F.col("rank") - F.col("prev_rank")
    return (
        pairs.groupBy("run", "iteration")
        .agg(F.coalesce(F.sum(F.when(F.col("rank").isNotNull() & F.col("prev_rank").isNotNull(), d * d)), F.lit(0.0)).alias("residual"))
        .withColumn("below_threshold", F.col("residual") < F.lit(threshold))
    )


def pair_text(pairs: DataFrame) -> DataFrame:
    """Pair layout ``page TAB rank SPACE prev_rank SPACE`` where both ranks exist."""
    return pairs.where(F.col("rank").isNotNull() & F.col("prev_rank").isNotNull()).select(
        "run", "iteration", "page", pair_line(F.col("page"), F.col("rank"), F.col("prev_rank")).alias("line")
    )

