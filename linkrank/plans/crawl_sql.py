"""Reference SQL (DuckDB dialect) for the crawl jobs, used by the tests.

Each constant states what a job of :mod:`linkrank.plans.crawl` returns, over
tables registered under their own names (``crawl_lines``, ``hub_pages``).
The ranking statements unroll the rounds with a recursive CTE up to
``ROUND_CAP`` rounds, which the tests check lies beyond the stopping round.
"""

ROUND_CAP = 60

# The ranking graph: kept lines, link occurrences and pages with out-degrees.
RANKING_GRAPH = r"""
toks AS (
  SELECT file_name, byte_offset, line, regexp_extract_all(line, '[^ \t\r\n\f]+') AS t FROM crawl_lines),
parsed AS (
  SELECT file_name, byte_offset, t[1] AS page, t[2:] AS neighbors FROM toks WHERE len(t) > 0),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY file_name, byte_offset) AS rn
  FROM parsed WHERE length(page) >= 3),
kept AS (SELECT page, file_name, byte_offset, neighbors FROM ordered WHERE rn = 1),
occ AS (
  SELECT page AS src, CAST(i AS INTEGER) AS slot, neighbors[i] AS dst
  FROM kept, range(1, len(neighbors) + 1) r(i)),
pages AS (
  SELECT page, CAST(len(neighbors) AS BIGINT) AS out_degree, true AS declared, neighbors FROM kept
  UNION ALL
  SELECT DISTINCT dst, CAST(0 AS BIGINT), false, CAST([] AS VARCHAR[]) FROM occ
  WHERE dst NOT IN (SELECT page FROM kept))
"""

# Every round of the run, its residual and the stopping round.
def ranking_run(cap: int = ROUND_CAP, threshold: float = 1.0, links: str = "edges") -> str:
    """History, trace, stopping round and final ranks, unrolled to ``cap`` rounds.

    ``links`` names a relation ``(src, dst, links)``; pages' out-degrees are
    taken from the ``pages`` relation.
    """
    edges = "" if links != "edges" else ",\nedges AS (SELECT src, dst, count(*) AS links FROM occ GROUP BY ALL)"
    return f"""{edges},
moves AS (
  SELECT e.src, e.dst, CAST(e.links AS DOUBLE) / p.out_degree AS w FROM {links} e JOIN pages p ON p.page = e.src
  UNION ALL SELECT page, page, NULL FROM pages),
history(iteration, page, rank) AS (
  SELECT 0, page, CAST(1.0 AS DOUBLE) FROM pages
  UNION ALL
  SELECT h.iteration + 1, m.dst, 0.15 + 0.85 * coalesce(sum(h.rank * m.w), 0)
  FROM history h JOIN moves m ON m.src = h.page
  WHERE h.iteration < {cap} GROUP BY h.iteration, m.dst),
trace AS (
  SELECT c.iteration, sum((c.rank - p.rank) * (c.rank - p.rank)) AS residual
  FROM history c JOIN history p ON c.page = p.page AND c.iteration = p.iteration + 1
  GROUP BY c.iteration),
stop AS (SELECT coalesce(min(iteration), {cap}) AS k FROM trace WHERE residual < {threshold!r}),
final AS (SELECT page, rank FROM history WHERE iteration = (SELECT k FROM stop))
"""


RANKING_RUN = "WITH RECURSIVE " + RANKING_GRAPH + ranking_run()

PARSE_CRAWL_LINES = "WITH " + RANKING_GRAPH + "SELECT file_name, byte_offset, page, neighbors FROM parsed"

QUARANTINE_CRAWL_LINES = (
    "WITH "
    + RANKING_GRAPH
    + """
SELECT file_name, byte_offset, line, 'blank' AS reason FROM toks WHERE len(t) = 0
UNION ALL SELECT t.file_name, t.byte_offset, t.line, 'short_id' FROM toks t WHERE len(t) > 0 AND length(t[1]) < 3
UNION ALL SELECT o.file_name, o.byte_offset, t.line, 'repeated_page' FROM ordered o
  JOIN toks t USING (file_name, byte_offset) WHERE o.rn > 1"""
)

DUPLICATE_PAGE_LINES = (
    "WITH "
    + RANKING_GRAPH
    + """
SELECT page, count(*) AS line_count,
       min(file_name) FILTER (WHERE rn = 1) AS kept_file, min(byte_offset) FILTER (WHERE rn = 1) AS kept_offset,
       count(DISTINCT neighbors) = 1 AS all_same
FROM ordered GROUP BY page HAVING count(*) >= 2"""
)

LOAD_LINK_GRAPH = (
    "WITH " + RANKING_GRAPH + "SELECT page, CAST(1.0 AS DOUBLE) AS rank, out_degree, neighbors FROM pages"
)

STATE_TEXT_LINES = (
    "WITH "
    + RANKING_GRAPH
    + """SELECT page, CASE WHEN out_degree > 0
  THEN page || chr(9) || '1.0 ' || CAST(out_degree AS VARCHAR) || ' ' || array_to_string(neighbors, ' ')
  ELSE page || chr(9) || '1.0' END AS line FROM pages"""
)

UNDECLARED_TARGETS = (
    "WITH "
    + RANKING_GRAPH
    + """SELECT dst AS page, count(*) AS in_links, count(DISTINCT src) AS linking_pages
FROM occ WHERE dst NOT IN (SELECT page FROM kept) GROUP BY dst"""
)

DANGLING_PAGES = "WITH " + RANKING_GRAPH + "SELECT page, declared FROM pages WHERE out_degree = 0"

PAGE_OUT_DEGREES = "WITH " + RANKING_GRAPH + "SELECT page, out_degree FROM pages"

CRAWL_EDGES = "WITH " + RANKING_GRAPH + "SELECT src, slot, dst FROM occ"

CRAWL_SUMMARY = r"""
WITH d AS (
  SELECT CAST(len(regexp_extract_all(line, '[^ \t\r\n\f]+')) - 1 AS BIGINT) AS d FROM crawl_lines)
SELECT CAST(count(*) AS BIGINT) AS num_nodes, CAST(coalesce(sum(d), 0) AS BIGINT) AS num_edges,
       max(d) AS max_out_degree, min(d) AS min_out_degree,
       CASE WHEN count(*) > 0 THEN sum(d) / count(*) END AS avg_out_degree
FROM d WHERE d >= 0"""

COUNT_CRAWL_LINES = "SELECT CAST(count(*) AS BIGINT) AS num_lines FROM crawl_lines"

LINE_COUNT_TEXT = "SELECT 'NumOfNodes' || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM crawl_lines"

IN_DEGREES = (
    "WITH "
    + RANKING_GRAPH
    + """SELECT p.page, CAST(count(o.dst) AS BIGINT) AS in_degree, CAST(count(DISTINCT o.src) AS BIGINT) AS linking_pages
FROM pages p LEFT JOIN occ o ON o.dst = p.page GROUP BY p.page"""
)

OUT_DEGREE_HISTOGRAM = (
    "WITH " + RANKING_GRAPH + "SELECT out_degree, CAST(count(*) AS BIGINT) AS pages FROM pages GROUP BY out_degree"
)

IN_DEGREE_HISTOGRAM = (
    "WITH "
    + RANKING_GRAPH
    + """, deg AS (SELECT p.page, count(o.dst) AS in_degree FROM pages p LEFT JOIN occ o ON o.dst = p.page GROUP BY p.page)
SELECT CAST(in_degree AS BIGINT) AS in_degree, CAST(count(*) AS BIGINT) AS pages FROM deg GROUP BY in_degree"""
)

TOP_PAGES_BY_IN_DEGREE = (
    "WITH "
    + RANKING_GRAPH
    + """, deg AS (SELECT p.page, CAST(count(o.dst) AS BIGINT) AS in_degree FROM pages p LEFT JOIN occ o ON o.dst = p.page GROUP BY p.page)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, page) AS INTEGER) AS position, page, in_degree
FROM deg ORDER BY in_degree DESC, page LIMIT 10"""
)

SELF_LINKS = (
    "WITH "
    + RANKING_GRAPH
    + """SELECT o.src AS page, CAST(count(*) AS BIGINT) AS self_links, any_value(p.out_degree) AS out_degree
FROM occ o JOIN pages p ON p.page = o.src WHERE o.src = o.dst GROUP BY o.src"""
)

REPEATED_LINKS = (
    "WITH "
    + RANKING_GRAPH
    + "SELECT src, dst, CAST(count(*) AS BIGINT) AS occurrences FROM occ GROUP BY src, dst HAVING count(*) >= 2"
)

RECIPROCAL_LINKS = (
    "WITH "
    + RANKING_GRAPH
    + """, pairs AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS n FROM occ WHERE src <> dst GROUP BY src, dst)
SELECT a.src AS page_a, a.dst AS page_b, a.n AS a_to_b, b.n AS b_to_a
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""
)

UNLINKED_PAGES = (
    "WITH " + RANKING_GRAPH + "SELECT page, out_degree FROM pages WHERE page NOT IN (SELECT dst FROM occ)"
)

LINKS_TO_HUBS = (
    "WITH "
    + RANKING_GRAPH
    + """SELECT h.page_id, h.topic,
  CAST((SELECT count(*) FROM occ WHERE dst = h.page_id) AS BIGINT) AS in_links,
  CAST((SELECT count(DISTINCT src) FROM occ WHERE dst = h.page_id) AS BIGINT) AS linking_pages,
  h.page_id IN (SELECT page FROM pages) AS in_graph
FROM hub_pages h"""
)

TWO_HOP_FROM_HUBS = (
    "WITH "
    + RANKING_GRAPH
    + """, hubs AS (SELECT page_id AS hub FROM hub_pages WHERE page_id IN (SELECT page FROM pages)),
reach AS (
  SELECT hub, hub AS page, 0 AS hops FROM hubs
  UNION ALL SELECT h.hub, o.dst, 1 FROM hubs h JOIN occ o ON o.src = h.hub
  UNION ALL SELECT h.hub, o2.dst, 2 FROM hubs h JOIN occ o1 ON o1.src = h.hub JOIN occ o2 ON o2.src = o1.dst)
SELECT page, CAST(min(hops) AS INTEGER) AS hops, CAST(count(DISTINCT hub) AS BIGINT) AS hubs_reaching
FROM reach GROUP BY page"""
)

RANK_CRAWL = (
    RANKING_RUN
    + """SELECT f.page, f.rank, p.out_degree, CAST((SELECT k FROM stop) AS INTEGER) AS iterations
FROM final f JOIN pages p USING (page)"""
)

CONVERGENCE_TRACE = (
    RANKING_RUN
    + """SELECT CAST(iteration AS INTEGER) AS iteration, residual, residual < 1.0 AS converged
FROM trace WHERE iteration <= (SELECT k FROM stop)"""
)

RANK_HISTORY = (
    RANKING_RUN
    + "SELECT CAST(iteration AS INTEGER) AS iteration, page, rank FROM history WHERE iteration <= (SELECT k FROM stop)"
)

RANK_MASS_BY_ROUND = (
    RANKING_RUN
    + """SELECT CAST(h.iteration AS INTEGER) AS iteration, CAST(count(*) AS BIGINT) AS pages, sum(h.rank) AS total_rank,
  coalesce(sum(h.rank) FILTER (WHERE p.out_degree = 0), 0.0) AS dangling_rank
FROM history h JOIN pages p USING (page) WHERE h.iteration <= (SELECT k FROM stop) GROUP BY h.iteration"""
)

SORTED_RANKS = (
    RANKING_RUN
    + """SELECT row_number() OVER (ORDER BY rank DESC, page) AS position, page, rank FROM final"""
)

TOP_TEN_PAGES = (
    RANKING_RUN
    + """SELECT CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS position, page, rank,
  CAST(CAST(trunc(CAST(rank AS DECIMAL(30,16)) * 100000000) / 100000000 AS DECIMAL(38,10)) AS VARCHAR) AS rank_text
FROM final ORDER BY rank DESC, page LIMIT 10"""
)

TOP_TEN_TEXT = (
    RANKING_RUN
    + """SELECT CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS position,
  page || chr(9) || CAST(CAST(trunc(CAST(rank AS DECIMAL(30,16)) * 100000000) / 100000000 AS DECIMAL(38,10)) AS VARCHAR) AS line
FROM final ORDER BY rank DESC, page LIMIT 10"""
)

TOP_RANKED_PER_FILE = (
    RANKING_RUN
    + """, placed AS (
  SELECT k.file_name, f.page, f.rank,
         row_number() OVER (PARTITION BY k.file_name ORDER BY f.rank DESC, f.page) AS position
  FROM final f JOIN kept k USING (page))
SELECT file_name, CAST(position AS INTEGER) AS position, page, rank FROM placed WHERE position <= 3"""
)

RANK_AND_DEGREES = (
    RANKING_RUN
    + """SELECT f.page, f.rank, CAST((SELECT count(*) FROM occ o WHERE o.dst = f.page) AS BIGINT) AS in_degree, p.out_degree
FROM final f JOIN pages p USING (page)"""
)

PAGERANK_FIXED_ROUNDS = RANKING_RUN + "SELECT page, rank FROM history WHERE iteration = 10"

RANK_CRAWL_STRICT = (
    RANKING_RUN
    + """, und AS (SELECT DISTINCT dst AS page FROM occ WHERE dst NOT IN (SELECT page FROM kept))
SELECT page, CAST(NULL AS DOUBLE) AS rank, CAST(NULL AS BIGINT) AS out_degree, 0 AS iterations FROM und
UNION ALL
SELECT f.page, f.rank, p.out_degree, CAST((SELECT k FROM stop) AS INTEGER)
FROM final f JOIN pages p USING (page) WHERE NOT EXISTS (SELECT 1 FROM und)"""
)

PAGERANK_TIGHT_THRESHOLD = (
    "WITH RECURSIVE "
    + RANKING_GRAPH
    + ranking_run(cap=200, threshold=1e-12)
    + "SELECT page, rank, CAST((SELECT k FROM stop) AS INTEGER) AS iterations FROM final"
)

SUMMARY_REPORT_TEXT = (
    "WITH s AS ("
    + CRAWL_SUMMARY
    + """)
SELECT 'the graph summary: ' || chr(9) || chr(10)
  || 'total number of nodes: ' || CAST(num_nodes AS VARCHAR) || chr(10)
  || 'total number of edges: ' || CAST(num_edges AS VARCHAR) || chr(10)
  || 'max out degree: ' || coalesce(CAST(max_out_degree AS VARCHAR), 'null') || chr(10)
  || 'min out degree: ' || coalesce(CAST(min_out_degree AS VARCHAR), 'null') || chr(10)
  || 'average out degree: ' || coalesce(CAST(avg_out_degree AS VARCHAR), 'null') || chr(10) AS report
FROM s"""
)
