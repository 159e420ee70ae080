"""Reference SQL (DuckDB dialect) for the saved-round jobs, used by the tests."""

ROUND_CAP = 60

# Committed lines of saved rounds, typed.
SAVED_STATE = r"""
committed AS (
  SELECT regexp_extract(file_name, '^(?:.*/)?runs/([^/]+)/iteration([0-9]+)/', 1) AS run,
         CAST(regexp_extract(file_name, '^(?:.*/)?runs/([^/]+)/iteration([0-9]+)/', 2) AS INTEGER) AS iteration,
         split_part(line, chr(9), 1) AS page,
         string_split(regexp_extract(line, '^[^\t]*\t(.*)$', 1), ' ') AS f
  FROM saved_rounds
  WHERE NOT regexp_matches(file_name, '(^|/)_')
    AND regexp_matches(file_name, '^(?:.*/)?runs/([^/]+)/iteration([0-9]+)/')),
state AS (
  SELECT run, iteration, page, CAST(f[1] AS DOUBLE) AS rank,
         CASE WHEN len(f) > 1 THEN CAST(f[2] AS BIGINT) ELSE 0 END AS out_degree,
         CASE WHEN len(f) > 2 THEN f[3:] ELSE CAST([] AS VARCHAR[]) END AS neighbors
  FROM committed),
rounds AS (SELECT DISTINCT run, iteration FROM state),
pairs AS (
  SELECT coalesce(c.run, p.run) AS run, coalesce(c.iteration, p.iteration + 1) AS iteration,
         coalesce(c.page, p.page) AS page, c.rank, p.rank AS prev_rank
  FROM state c FULL JOIN state p
    ON c.run = p.run AND c.iteration = p.iteration + 1 AND c.page = p.page)
"""

READ_SAVED_ROUNDS = "WITH " + SAVED_STATE + "SELECT run, iteration, page, rank, out_degree, neighbors FROM state"

UNCOMMITTED_ROUND_FILES = r"""
SELECT file_name,
  regexp_extract(file_name, '^(?:.*/)?runs/([^/]+)/iteration([0-9]+)/', 1) AS run,
  CAST(regexp_extract(file_name, '^(?:.*/)?runs/([^/]+)/iteration([0-9]+)/', 2) AS INTEGER) AS iteration,
  CAST(count(*) AS BIGINT) AS line_count,
  EXISTS (SELECT 1 FROM saved_rounds s2
          WHERE NOT regexp_matches(s2.file_name, '(^|/)_')
            AND regexp_extract(s2.file_name, '^(?:.*/)?runs/([^/]+)/iteration([0-9]+)/', 0)
              = regexp_extract(s.file_name, '^(?:.*/)?runs/([^/]+)/iteration([0-9]+)/', 0)) AS committed_round
FROM saved_rounds s WHERE regexp_matches(file_name, '(^|/)_') GROUP BY file_name"""

VALIDATE_SAVED_ROUNDS = (
    "WITH "
    + SAVED_STATE
    + """, per_page AS (SELECT run, iteration, page, count(*) AS n FROM state GROUP BY ALL),
base AS (SELECT run, page FROM per_page WHERE iteration = 0)
SELECT r.run, r.iteration,
  (SELECT CAST(count(*) AS BIGINT) FROM per_page p WHERE p.run = r.run AND p.iteration = r.iteration) AS pages,
  (SELECT CAST(count(*) AS BIGINT) FROM per_page p WHERE p.run = r.run AND p.iteration = r.iteration AND n > 1) AS repeated_pages,
  (SELECT CAST(count(*) AS BIGINT) FROM state s WHERE s.run = r.run AND s.iteration = r.iteration AND s.out_degree IS DISTINCT FROM len(s.neighbors)) AS bad_degree,
  (SELECT CAST(count(DISTINCT t) AS BIGINT) FROM (SELECT unnest(neighbors) AS t FROM state s WHERE s.run = r.run AND s.iteration = r.iteration) x
     WHERE t NOT IN (SELECT page FROM per_page p WHERE p.run = r.run AND p.iteration = r.iteration)) AS missing_targets,
  EXISTS (SELECT page FROM per_page p WHERE p.run = r.run AND p.iteration = r.iteration
          EXCEPT SELECT page FROM base b WHERE b.run = r.run)
  OR EXISTS (SELECT page FROM base b WHERE b.run = r.run
          EXCEPT SELECT page FROM per_page p WHERE p.run = r.run AND p.iteration = r.iteration) AS page_set_changed
FROM rounds r"""
)

PAIR_SAVED_ROUNDS = (
    "WITH "
    + SAVED_STATE
    + """SELECT p.run, CAST(p.iteration AS INTEGER) AS iteration, p.page, p.rank, p.prev_rank FROM pairs p
WHERE p.iteration >= 1
  AND (p.run, p.iteration) IN (SELECT (run, iteration) FROM rounds)
  AND (p.run, p.iteration - 1) IN (SELECT (run, iteration) FROM rounds)"""
)

SAVED_ROUND_RESIDUALS = (
    "WITH "
    + SAVED_STATE
    + """, kept AS (""" + PAIR_SAVED_ROUNDS.split(SAVED_STATE, 1)[1] + """)
SELECT run, iteration, coalesce(sum((rank - prev_rank) * (rank - prev_rank)), 0.0) AS residual,
  coalesce(sum((rank - prev_rank) * (rank - prev_rank)), 0.0) < 1.0 AS below_threshold
FROM kept GROUP BY run, iteration"""
)

RANK_PAIR_TEXT = (
    "WITH "
    + SAVED_STATE
    + """, kept AS (""" + PAIR_SAVED_ROUNDS.split(SAVED_STATE, 1)[1] + """)
SELECT run, iteration, page, page || chr(9) || CAST(rank AS VARCHAR) || ' ' || CAST(prev_rank AS VARCHAR) || ' ' AS line
FROM kept WHERE rank IS NOT NULL AND prev_rank IS NOT NULL"""
)

# Rounds of every run from a start round (``start_rows``: run, iteration, page, rank).
_SEGMENT_RUN = """,
start_rows AS ({start}),
seg_pages AS (SELECT s.run, s.page, s.out_degree, s.neighbors, r.iteration AS start, r.rank
  FROM state s JOIN start_rows r USING (run, iteration, page)),
moves AS (
  SELECT run, page AS src, unnest(neighbors) AS dst, 1.0 / out_degree AS w FROM seg_pages WHERE out_degree > 0
  UNION ALL SELECT run, page, page, NULL FROM seg_pages),
history(run, iteration, page, rank) AS (
  SELECT run, start, page, rank FROM seg_pages
  UNION ALL
  SELECT h.run, h.iteration + 1, m.dst, 0.15 + 0.85 * coalesce(sum(h.rank * m.w), 0)
  FROM history h JOIN moves m ON m.run = h.run AND m.src = h.page
  WHERE h.iteration < {cap} GROUP BY h.run, h.iteration, m.dst),
trace AS (
  SELECT c.run, c.iteration, sum((c.rank - p.rank) * (c.rank - p.rank)) AS residual
  FROM history c JOIN history p ON c.run = p.run AND c.page = p.page AND c.iteration = p.iteration + 1
  GROUP BY c.run, c.iteration),
stop AS (SELECT run, coalesce(min(iteration) FILTER (WHERE residual < 1.0), {cap}) AS k FROM trace GROUP BY run)
"""

_LAST = "SELECT run, iteration, page, rank FROM state WHERE (run, iteration) IN (SELECT (run, max(iteration)) FROM state GROUP BY run)"
_ZERO = "SELECT run, iteration, page, CAST(1.0 AS DOUBLE) AS rank FROM state WHERE iteration = 0"

RESUME_STOPPED_RUN = (
    "WITH RECURSIVE "
    + SAVED_STATE
    + _SEGMENT_RUN.format(start=_LAST, cap=ROUND_CAP)
    + """SELECT h.run, h.page, h.rank, CAST(s.k AS INTEGER) AS iterations
FROM history h JOIN stop s ON s.run = h.run AND h.iteration = s.k"""
)

RANK_SAVED_SEGMENTS = (
    "WITH RECURSIVE "
    + SAVED_STATE
    + _SEGMENT_RUN.format(start=_ZERO, cap=ROUND_CAP)
    + """SELECT h.run, h.page, h.rank, CAST(s.k AS INTEGER) AS iterations
FROM history h JOIN stop s ON s.run = h.run AND h.iteration = s.k"""
)

PAGERANK_ROUND = (
    "WITH RECURSIVE "
    + SAVED_STATE
    + _SEGMENT_RUN.format(start=_LAST, cap=ROUND_CAP)
    + """SELECT h.run, CAST(h.iteration AS INTEGER) AS round, h.page, h.rank, p.out_degree, p.neighbors
FROM history h JOIN seg_pages p ON p.run = h.run AND p.page = h.page AND h.iteration = p.start + 1"""
)
