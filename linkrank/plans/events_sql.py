"""Reference SQL (DuckDB dialect) for the link-event jobs, used by the tests."""

from linkrank.plans.crawl_sql import RANKING_GRAPH, ranking_run

EVENTS = """
events AS (SELECT DISTINCT ON (event_id) * FROM link_events),
valid AS (SELECT * FROM events WHERE dst_page IS NOT NULL AND action IN ('add', 'drop'))
"""

DEDUPE_LINK_EVENTS = (
    "WITH " + EVENTS + "SELECT event_id, src_page, dst_page, action, event_time, arrival_time, crawler FROM events"
)

LINK_EVENT_QUARANTINE = (
    "WITH "
    + EVENTS
    + """SELECT event_id, src_page, CASE WHEN dst_page IS NULL THEN 'no_target' ELSE 'bad_action' END AS reason
FROM events WHERE NOT (dst_page IS NOT NULL AND coalesce(action IN ('add', 'drop'), false))"""
)

APPLY_LINK_EVENTS = (
    "WITH "
    + RANKING_GRAPH
    + ", "
    + EVENTS
    + """, base AS (SELECT src, dst, count(*) AS links FROM occ GROUP BY ALL),
decided AS (SELECT src_page AS src, dst_page AS dst, arg_max(action, (event_time, event_id)) AS action
            FROM valid GROUP BY ALL)
SELECT coalesce(b.src, d.src) AS src, coalesce(b.dst, d.dst) AS dst, CAST(coalesce(b.links, 1) AS BIGINT) AS links
FROM base b FULL JOIN decided d ON b.src = d.src AND b.dst = d.dst
WHERE d.action IS NULL OR d.action = 'add'"""
)

DAILY_LINK_CHURN = (
    "WITH "
    + EVENTS
    + """SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
  CAST(count(*) FILTER (WHERE action = 'add') AS BIGINT) AS adds,
  CAST(count(*) FILTER (WHERE action = 'drop') AS BIGINT) AS drops,
  CAST(count(DISTINCT src_page) AS BIGINT) AS sources, CAST(count(DISTINCT dst_page) AS BIGINT) AS targets
FROM valid GROUP BY ALL"""
)

CRAWLER_DELIVERY_STATS = (
    "WITH "
    + EVENTS
    + """, copies AS (SELECT event_id, count(*) AS n FROM link_events GROUP BY event_id)
SELECT crawler, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS events,
  CAST(sum(n) - count(*) AS BIGINT) AS redelivered,
  CAST(count(*) FILTER (WHERE NOT (dst_page IS NOT NULL AND coalesce(action IN ('add', 'drop'), false))) AS BIGINT) AS invalid,
  CAST(count(*) FILTER (WHERE dst_page IS NOT NULL AND action IN ('add', 'drop')
        AND epoch_us(arrival_time) - epoch_us(event_time) > 21600000000) AS BIGINT) AS late_events,
  max((epoch_us(arrival_time) - epoch_us(event_time)) / 1e6) AS max_lateness_seconds
FROM events JOIN copies USING (event_id) GROUP BY crawler"""
)

NEW_PAGES_FROM_EVENTS = (
    "WITH "
    + RANKING_GRAPH
    + ", "
    + EVENTS
    + """, named AS (SELECT DISTINCT page, event_id, event_time FROM (
    SELECT src_page AS page, event_id, event_time FROM valid UNION ALL SELECT dst_page, event_id, event_time FROM valid))
SELECT page, min(event_time) AS first_seen, CAST(count(*) AS BIGINT) AS events FROM named
WHERE page NOT IN (SELECT page FROM pages) GROUP BY page"""
)

HOT_TARGETS_BY_DAY = (
    "WITH "
    + EVENTS
    + """, adds AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, dst_page, CAST(count(*) AS BIGINT) AS adds
  FROM valid WHERE action = 'add' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY adds DESC, dst_page) AS position FROM adds)
SELECT day, CAST(position AS INTEGER) AS position, dst_page, adds FROM ranked WHERE position <= 5"""
)

STREAM_LATE_EVENTS = (
    "WITH "
    + EVENTS
    + """SELECT event_id, src_page, dst_page, action, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM valid WHERE epoch_us(arrival_time) - epoch_us(event_time) > 21600000000"""
)

STREAM_TARGET_COUNTS = (
    "WITH "
    + EVENTS
    + """SELECT dst_page, CAST(count(*) FILTER (WHERE action = 'add') AS BIGINT) AS adds,
  CAST(count(*) FILTER (WHERE action = 'drop') AS BIGINT) AS drops,
  CAST(count(*) FILTER (WHERE action = 'add') - count(*) FILTER (WHERE action = 'drop') AS BIGINT) AS net
FROM valid GROUP BY dst_page"""
)

STREAM_HOURLY_LINK_COUNTS = (
    "WITH "
    + EVENTS
    + """, accepted AS (SELECT * FROM valid WHERE epoch_us(arrival_time) - epoch_us(event_time) <= 21600000000)
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start,
  date_trunc('hour', timezone('UTC', event_time)) + INTERVAL 1 HOUR AS window_end,
  CAST(count(*) FILTER (WHERE action = 'add') AS BIGINT) AS adds,
  CAST(count(*) FILTER (WHERE action = 'drop') AS BIGINT) AS drops
FROM accepted GROUP BY ALL"""
)

RANK_CURRENT_GRAPH = (
    "WITH RECURSIVE "
    + RANKING_GRAPH.replace("pages AS (", "graph_pages AS (")
    + ", "
    + EVENTS
    + """, base AS (SELECT src, dst, count(*) AS links FROM occ GROUP BY ALL),
decided AS (SELECT src_page AS src, dst_page AS dst, arg_max(action, (event_time, event_id)) AS action
            FROM valid GROUP BY ALL),
applied AS (
  SELECT coalesce(b.src, d.src) AS src, coalesce(b.dst, d.dst) AS dst, coalesce(b.links, 1) AS links
  FROM base b FULL JOIN decided d ON b.src = d.src AND b.dst = d.dst
  WHERE d.action IS NULL OR d.action = 'add'),
pages AS (
  SELECT q.page, CAST(coalesce(sum(a.links), 0) AS BIGINT) AS out_degree FROM (
    SELECT page FROM graph_pages UNION SELECT src FROM applied UNION SELECT dst FROM applied) q
  LEFT JOIN applied a ON a.src = q.page GROUP BY q.page)"""
    + ranking_run(links="applied")
    + """SELECT f.page, f.rank, p.out_degree, CAST((SELECT k FROM stop) AS INTEGER) AS iterations
FROM final f JOIN pages p USING (page)"""
)
