"""Reference SQL (DuckDB dialect) stating what the catalog queries return."""

# Items of every body that is one JSON object holding an items array; items need full_name and clone_url.
SEARCH_ITEMS_SQL = """
WITH p AS (
  SELECT page_id, query, fetched_at, CASE WHEN coalesce(json_valid(body), false) THEN body END AS js FROM search_pages
),
o AS (SELECT * FROM p WHERE json_type(js) = 'OBJECT' AND json_type(json_extract(js, '$.items')) = 'ARRAY'),
e AS (
  SELECT page_id, query, fetched_at, js, unnest(range(json_array_length(json_extract(js, '$.items'))::BIGINT)) AS i
  FROM o
),
f AS (SELECT page_id, query, fetched_at, i, json_extract(js, '$.items[' || i || ']') AS j FROM e)
SELECT page_id, i::INTEGER AS item_index,
  json_extract_string(j, '$.full_name') AS full_name, json_extract_string(j, '$.clone_url') AS clone_url,
  lower(json_extract_string(j, '$.language')) AS language, json_extract_string(j, '$.description') AS description,
  TRY_CAST(json_extract_string(j, '$.stargazers_count') AS BIGINT) AS stars,
  TRY_CAST(json_extract_string(j, '$.updated_at') AS TIMESTAMPTZ) AS updated_at, query, fetched_at
FROM f
WHERE json_extract_string(j, '$.full_name') IS NOT NULL AND json_extract_string(j, '$.clone_url') IS NOT NULL
"""

FLATTEN_SEARCH_PAGES_SQL = SEARCH_ITEMS_SQL

PROJECT_TARGETS_SQL = """
SELECT page_id, item_index, full_name AS name, clone_url AS url, 'Hasn''t yet validated' AS status
FROM (""" + SEARCH_ITEMS_SQL + ")"

_CANDIDATES = """
WITH items AS (""" + SEARCH_ITEMS_SQL + """),
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY clone_url ORDER BY fetched_at DESC, page_id DESC, item_index ASC) AS rn
    FROM items) WHERE rn = 1
)
"""

TOP_BY_LANGUAGE_SQL = _CANDIDATES + """
, l AS (SELECT * FROM (VALUES ('python', 1), ('javascript', 2), ('go', 3), ('java', 4), ('ruby', 5)) t(language, lpos)),
r AS (
  SELECT l.language, l.lpos, c.full_name AS name, c.clone_url AS url, c.stars,
    row_number() OVER (PARTITION BY l.language ORDER BY c.stars DESC NULLS LAST, c.clone_url) AS rank
  FROM c JOIN l ON c.language = l.language
)
SELECT language, rank::INTEGER AS rank, name, url, stars FROM r WHERE rank <= 100
"""

CURATE_CATALOG_SQL = """
WITH t AS (""" + TOP_BY_LANGUAGE_SQL + """),
l AS (SELECT * FROM (VALUES ('python', 1), ('javascript', 2), ('go', 3), ('java', 4), ('ruby', 5)) v(language, lpos)),
tl AS (SELECT t.*, l.lpos FROM t JOIN l USING (language)),
off AS (SELECT lpos, coalesce(sum(count(*)) OVER (ORDER BY lpos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
        FROM tl GROUP BY lpos)
SELECT (off.o + tl.rank - 1)::BIGINT AS position, name, url, NULL::VARCHAR AS status FROM tl JOIN off USING (lpos)
"""

SEARCH_RECENT_SQL = _CANDIDATES + """
, m AS (
  SELECT * FROM c WHERE contains(lower(full_name), 'cli') OR coalesce(contains(lower(description), 'cli'), false)
    OR clone_url IN (SELECT clone_url FROM items WHERE query = 'cli')
  ORDER BY updated_at DESC NULLS LAST, clone_url LIMIT 100
)
SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, clone_url)::INTEGER AS rank, full_name AS name,
  clone_url AS url, description, stars, updated_at
FROM m
"""

NEW_TARGETS_SQL = """
WITH items AS (""" + SEARCH_ITEMS_SQL + """),
f AS (SELECT * FROM items WHERE clone_url NOT IN (SELECT url FROM watchlist)),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clone_url ORDER BY fetched_at, page_id, item_index) AS rn
                     FROM f) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY fetched_at, page_id, item_index)::BIGINT AS arrival, full_name AS name,
  clone_url AS url, 'Hasn''t yet validated' AS status
FROM k
"""

MERGE_CATALOG_SQL = """
WITH n AS (""" + NEW_TARGETS_SQL + """)
SELECT position, name, url, status FROM watchlist
UNION ALL
SELECT (SELECT coalesce(max(position), -1) FROM watchlist) + arrival AS position, name, url, status FROM n
"""

READ_CATALOG_SQL = """
SELECT (row_number() OVER (ORDER BY position) - 1)::BIGINT AS idx, position, name, url, status FROM watchlist
"""

_CURSOR = """
cur AS (SELECT coalesce((SELECT next_index FROM cursor_history ORDER BY run_id DESC LIMIT 1), 0) AS cursor,
               coalesce((SELECT max(run_id) FROM cursor_history), -1) AS last_run),
n AS (SELECT count(*) AS n FROM watchlist)
"""

ROTATE_BATCH_SQL = """
WITH c AS (""" + READ_CATALOG_SQL + "), " + _CURSOR + """,
s AS (SELECT range AS slot FROM range(20))
SELECT s.slot::INTEGER AS slot, c.idx, c.position, c.name, c.url
FROM s CROSS JOIN n CROSS JOIN cur JOIN c ON c.idx = (cur.cursor + s.slot) % n.n
WHERE n.n > 0
"""

ADVANCE_CURSOR_SQL = "WITH " + _CURSOR + """
SELECT (last_run + 1)::BIGINT AS run_id, cursor::BIGINT AS previous_index, 20 AS scan_count,
  (CASE WHEN n = 0 THEN cursor ELSE (cursor + 20) % n END)::BIGINT AS next_index
FROM cur CROSS JOIN n
"""

CURSOR_REPLAY_SQL = """
WITH n AS (SELECT count(*) AS n FROM watchlist),
r AS (SELECT run_id, scan_count, next_index, sum(scan_count) OVER (ORDER BY run_id) AS total FROM cursor_history)
SELECT run_id, scan_count, (CASE WHEN n = 0 THEN 0 ELSE total % n END)::BIGINT AS expected_next, next_index,
  (CASE WHEN n = 0 THEN 0 ELSE total % n END) = next_index AS agrees
FROM r CROSS JOIN n
"""

NEXT_SCAN_FORECAST_SQL = """
WITH c AS (""" + READ_CATALOG_SQL + "), " + _CURSOR + """
SELECT position, name, url, ((((idx - cursor) % n) + n) % n // 20)::BIGINT AS runs_until
FROM c CROSS JOIN cur CROSS JOIN n WHERE n > 0
"""


def _staleness() -> str:
    from leakaudit.plans.scans_sql import SCAN_RESULTS_SQL

    return """
WITH r AS (""" + SCAN_RESULTS_SQL + """),
u AS (SELECT repo_url AS url, max(scanned_at) AS last_scanned_at, count(*)::BIGINT AS scans,
             count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok_scans FROM r GROUP BY repo_url)
SELECT w.position, w.name, w.url, u.last_scanned_at, coalesce(u.scans, 0)::BIGINT AS scans,
  coalesce(u.ok_scans, 0)::BIGINT AS ok_scans,
  floor((epoch_us(TIMESTAMPTZ '2026-09-01 00:00:00+00') - epoch_us(u.last_scanned_at)) / 86400000000)::BIGINT
    AS days_since
FROM watchlist w LEFT JOIN u ON w.url = u.url
"""


CATALOG_STALENESS_SQL = _staleness()
