"""Text outputs in the layouts other tools read back.

Every text writer takes a DataFrame with a ``line`` (or one-row ``report``) column
and a folder; ``mode`` is passed to Spark's writer, so an existing folder is
only replaced when the caller asks for ``"overwrite"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import pair_line, plain_decimal, state_line, truncated_fixed


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``line`` column as text part files."""
    df.select("line").write.mode(mode).text(path)


def write_rows(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write all rows as Parquet and return them read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_rounds(df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet, one folder for each ``run`` and ``iteration``, and return them read back."""
    df.write.partitionBy("run", "iteration").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_round_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``run, iteration, line`` as text, one folder for each run and round."""
    df.select("run", "iteration", "line").write.partitionBy("run", "iteration").mode(mode).text(path)


def write_ordered_lines(df: DataFrame, order: str, path: str, mode: str = "errorifexists") -> None:
    """Write a small, already-limited result as one text file in ``order``."""
    df.coalesce(1).sortWithinPartitions(order).select("line").write.mode(mode).text(path)


def rank_state_lines(state: DataFrame) -> DataFrame:
    """``page, line`` in rank-state layout from ``page, rank, out_degree, neighbors``."""
    return state.select("page", state_line(F.col("page"), F.col("rank"), F.col("out_degree"), F.col("neighbors")).alias("line"))


def top_rank_lines(top: DataFrame) -> DataFrame:
    """``position, line`` = ``page TAB rank`` cut to 8 and printed with 10 decimals."""
    return top.select("position", F.concat(F.col("page"), F.lit("\t"), truncated_fixed(F.col("rank"))).alias("line"))


def summary_report(summary: DataFrame) -> DataFrame:
    """The labelled size report as one ``report`` string."""

    def num(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    return summary.select(
        F.concat(
            F.lit("the graph summary: \t\n"),
            F.lit("total number of nodes: "), num("num_nodes"), F.lit("\n"),
            F.lit("total number of edges: "), num("num_edges"), F.lit("\n"),
            F.lit("max out degree: "), num("max_out_degree"), F.lit("\n"),
            F.lit("min out degree: "), num("min_out_degree"), F.lit("\n"),
            F.lit("average out degree: "), F.coalesce(plain_decimal(F.col("avg_out_degree")), F.lit("null")), F.lit("\n"),
        ).alias("report")
    )


def metric_line(df: DataFrame, label: str, column: str) -> DataFrame:
    """One ``label TAB value`` line per row of ``df``."""
    return df.select(F.concat(F.lit(label), F.lit("\t"), F.col(column).cast("string")).alias("line"))


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-row ``report`` column as a single text file (its own newlines kept)."""
    text = report.select(F.regexp_replace("report", r"\n$", "").alias("line"))
    text.coalesce(1).write.mode(mode).text(path)


def write_rank_state(state: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``page, rank, out_degree, neighbors`` as rank-state text."""
    write_lines(rank_state_lines(state), path, mode)


def write_rank_pairs(pairs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``page, rank, prev_rank`` as rank-pair text."""
    write_lines(pairs.select(pair_line(F.col("page"), F.col("rank"), F.col("prev_rank")).alias("line")), path, mode)


def write_top_ranks(top: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``position, page, rank`` rows as one ordered text file, best first."""
    write_ordered_lines(top_rank_lines(top), "position", path, mode)


def write_metric(df: DataFrame, label: str, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``label TAB value`` lines (a residual, a line count) as one text file."""
    metric_line(df, label, column).coalesce(1).write.mode(mode).text(path)
