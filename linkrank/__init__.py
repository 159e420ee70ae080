"""linkrank: link analysis of large crawled web graphs on Spark.

The package turns adjacency-list crawl text into a ranking graph, ranks its
pages with iterative (unnormalised) PageRank, and reports graph statistics,
top pages and round-by-round history.  It also reads rank state left behind by
earlier runs, merges crawler link observations into the graph, and keeps link
tables and ranks current with Structured Streaming.

Layout:

* ``functions`` - column expressions (tokenising, number formatting, event checks)
* ``sources``   - readers and writers for crawl text, rank-state text and events
* ``operators`` - DataFrame-to-DataFrame building blocks (graph, ranking loop, top-k)
* ``plans``     - whole jobs that read tables from a folder and return results
* ``streaming`` - Structured Streaming jobs over link observations
"""

from linkrank.session import ensure_checkpoint_dir

__all__ = ["ensure_checkpoint_dir"]
