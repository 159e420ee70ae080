"""Two reports on a crawl, each a job of its own with a command line.

``size`` writes the labelled graph size report and ``lines`` the number of lines, as text::

    python -m linkrank.plans.reports size INPUT OUTPUT [--table]
    python -m linkrank.plans.reports lines INPUT OUTPUT [--table]

``INPUT`` is adjacency-list text (a file, a folder or a glob), or with ``--table`` a Parquet
table of ``file_name, byte_offset, line``.  An ``OUTPUT`` that exists is refused.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import count_lines, crawl_summary
from linkrank.plans.run import check_output
from linkrank.sources.crawl import read_crawl_table, read_crawl_text
from linkrank.sources.sinks import summary_report, write_metric, write_report


def write_size_report(lines: DataFrame, out: str) -> None:
    """Nodes, edges and out-degrees of the raw lines."""
    write_report(summary_report(crawl_summary(lines)), out)


def write_line_count(lines: DataFrame, out: str) -> None:
    """The number of lines, blank ones included."""
    write_metric(count_lines(lines), "NumOfNodes", "num_lines", out)


REPORTS = {"size": write_size_report, "lines": write_line_count}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Report the size of a crawl.")
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--table", action="store_true", help="INPUT is a Parquet table of crawl lines")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("linkrank-report").getOrCreate()
    check_output(spark, args.input, args.output)
    read = read_crawl_table if args.table else read_crawl_text
    REPORTS[args.report](read(spark, args.input), args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
