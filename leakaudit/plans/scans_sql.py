"""Reference SQL (DuckDB dialect) stating what the scan-output queries return.

Each constant is a self-contained query over tables registered under their own names; the test
suite runs it in DuckDB and compares the rows with the Spark query of the same name.
"""

# One row per (run_id, slot) with the parsed envelope fields and the derived status.
_SCAN_RESULTS_CTE = """
WITH o AS (SELECT DISTINCT * FROM scan_outputs),
v AS (SELECT *, coalesce(json_valid(stdout), false) AS valid_json FROM o),
p AS (
  SELECT *, CASE WHEN valid_json AND json_type(CASE WHEN valid_json THEN stdout END) = 'OBJECT' THEN true
                 ELSE false END AS parsed FROM v
),
q AS (SELECT *, CASE WHEN parsed THEN stdout END AS js FROM p),
s AS (
  SELECT *,
    CASE WHEN clone_status <> 'ok' THEN 'fetch_failed'
         WHEN scanner_status = 'timeout' THEN 'timeout'
         WHEN scanner_status = 'not_started' OR NOT parsed THEN 'scan_failed'
         ELSE 'ok' END AS status
  FROM q
),
r AS (
  SELECT run_id, slot, repo_name, repo_url, scanned_at, status,
    CASE WHEN status = 'ok' THEN coalesce(TRY_CAST(json_extract_string(js, '$.files_scanned') AS BIGINT), 0)
         ELSE 0 END::BIGINT AS files_scanned,
    TRY_CAST(branches AS BIGINT) AS branches_count,
    CAST(floor(TRY_CAST(regexp_extract(size_label, '^\\s*([0-9]+(\\.[0-9]+)?)\\s*([BKMGT]?)\\s*$', 1) AS DECIMAL(30,6))
         * CASE regexp_extract(size_label, '^\\s*([0-9]+(\\.[0-9]+)?)\\s*([BKMGT]?)\\s*$', 3)
             WHEN 'K' THEN 1024 WHEN 'M' THEN 1048576 WHEN 'G' THEN 1073741824 WHEN 'T' THEN 1099511627776
             ELSE 1 END) AS BIGINT) AS repo_size_bytes,
    CASE WHEN status = 'ok' THEN TRY_CAST(json_extract_string(js, '$.scan_duration_seconds') AS DECIMAL(12,2))
         END AS scan_duration,
    CASE WHEN status = 'ok' THEN coalesce(json_array_length(json_extract(js, '$.findings')), 0)
         ELSE 0 END::BIGINT AS findings
  FROM s
)
"""

SCAN_RESULTS_SQL = _SCAN_RESULTS_CTE + "SELECT * FROM r"

DEDUPE_SCAN_OUTPUTS_SQL = """
SELECT run_id, slot, any_value(repo_name) AS repo_name, any_value(repo_url) AS repo_url,
  any_value(scanned_at) AS scanned_at, any_value(recorded_at) AS recorded_at,
  any_value(clone_status) AS clone_status, any_value(scanner_status) AS scanner_status,
  any_value(branches) AS branches, any_value(size_label) AS size_label, any_value(stdout) AS stdout,
  count(*)::INTEGER AS copies
FROM scan_outputs GROUP BY run_id, slot
"""

READ_SCAN_OUTPUTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM scan_outputs),
v AS (SELECT *, coalesce(json_valid(stdout), false) AS valid_json FROM o),
p AS (
  SELECT *, CASE WHEN valid_json AND json_type(CASE WHEN valid_json THEN stdout END) = 'OBJECT' THEN true
                 ELSE false END AS parsed FROM v
),
q AS (SELECT *, CASE WHEN parsed THEN stdout END AS js FROM p)
SELECT run_id, slot, repo_name, repo_url, scanned_at, parsed,
  coalesce(TRY_CAST(json_extract_string(js, '$.files_scanned') AS BIGINT), 0)::BIGINT AS files_scanned,
  coalesce(TRY_CAST(json_extract_string(js, '$.scan_duration_seconds') AS DECIMAL(12,2)), 0)::DECIMAL(12,2)
    AS scan_duration,
  coalesce(json_array_length(json_extract(js, '$.findings')), 0)::BIGINT AS findings
FROM q
"""

DAILY_TOTALS_SQL = _SCAN_RESULTS_CTE + """
SELECT CAST(timezone('UTC', scanned_at) AS DATE) AS date, count(*)::BIGINT AS repos,
  sum(files_scanned)::BIGINT AS files, sum(findings)::BIGINT AS findings,
  coalesce(sum(scan_duration), 0)::DECIMAL(18,2) AS duration
FROM r GROUP BY 1
"""

PREVIOUS_DAY_SQL = "SELECT * FROM (" + DAILY_TOTALS_SQL + ") ORDER BY date DESC LIMIT 1"

RUN_SUMMARY_SQL = _SCAN_RESULTS_CTE + """
SELECT run_id, min(scanned_at) AS started_at, count(*)::BIGINT AS targets,
  count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok_scans,
  count(*) FILTER (WHERE status <> 'ok')::BIGINT AS failed,
  sum(findings)::BIGINT AS findings,
  count(*) FILTER (WHERE status <> 'ok') = 0 AS succeeded
FROM r GROUP BY run_id
"""

SCAN_THROUGHPUT_DAILY_SQL = _SCAN_RESULTS_CTE + """
SELECT CAST(timezone('UTC', scanned_at) AS DATE) AS date, count(*)::BIGINT AS scans,
  sum(files_scanned)::BIGINT AS files, coalesce(sum(scan_duration), 0)::DECIMAL(18,2) AS duration,
  CASE WHEN coalesce(sum(scan_duration), 0) = 0 THEN NULL
       ELSE sum(files_scanned)::DOUBLE / sum(scan_duration)::DOUBLE END AS files_per_second
FROM r WHERE status = 'ok' AND files_scanned > 0 GROUP BY 1
"""

SCAN_FAILURE_RATES_SQL = _SCAN_RESULTS_CTE + """
, d AS (SELECT CAST(timezone('UTC', scanned_at) AS DATE) AS date, status FROM r)
SELECT date, status, count(*)::BIGINT AS scans,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY date) AS share
FROM d GROUP BY date, status
"""

SUMMARY_LEDGER_SQL = """
SELECT date, printf('| %s | %d | %d | %d | %ss |', strftime(date, '%Y-%m-%d'), repos, files, findings,
  CAST(duration AS VARCHAR)) AS line
FROM (""" + DAILY_TOTALS_SQL + ")"

# Findings unpacked from every envelope that is a JSON object with a findings array.
NORMALIZE_FINDINGS_SQL = """
WITH o AS (SELECT DISTINCT * FROM scan_outputs),
w AS (SELECT *, CASE WHEN coalesce(json_valid(stdout), false) THEN stdout END AS js FROM o),
p AS (
  SELECT run_id, slot, repo_name, scanned_at, js AS stdout FROM w
  WHERE json_type(js) = 'OBJECT' AND json_type(json_extract(js, '$.findings')) = 'ARRAY'
),
e AS (
  SELECT run_id, slot, repo_name, scanned_at,
    unnest(range(json_array_length(json_extract(stdout, '$.findings'))::BIGINT)) AS i, stdout
  FROM p
),
f AS (
  SELECT run_id, slot, repo_name, scanned_at, i, json_extract(stdout, '$.findings[' || i || ']') AS j FROM e
),
v AS (
  SELECT run_id, slot, repo_name, scanned_at, i,
    json_extract_string(j, '$.rule') AS rule_, json_extract_string(j, '$.type') AS type_,
    json_extract_string(j, '$.filepath') AS filepath, json_extract_string(j, '$.line_num') AS line_num,
    json_extract_string(j, '$.match') AS match_, json_extract_string(j, '$.secret') AS secret_,
    json_extract_string(j, '$.entropy') AS entropy, json_extract_string(j, '$.score') AS score,
    json_extract_string(j, '$.risk_score') AS risk_score, json_extract_string(j, '$.risk') AS risk,
    json_extract_string(j, '$.confidence') AS confidence, json_extract_string(j, '$.suggestion') AS suggestion,
    json_extract_string(j, '$.context') AS context, json_extract_string(j, '$.commit_id') AS commit_id,
    json_extract_string(j, '$.commit_author') AS commit_author, json_extract_string(j, '$.commit_date') AS commit_date
  FROM f
)
SELECT run_id, slot, i::INTEGER AS finding_index, coalesce(rule_, type_, 'Unknown') AS rule, filepath,
  TRY_CAST(line_num AS INTEGER) AS line_num, coalesce(match_, secret_) AS match,
  coalesce(TRY_CAST(entropy AS DOUBLE), 0.0) AS entropy,
  coalesce(TRY_CAST(score AS DOUBLE), TRY_CAST(risk_score AS DOUBLE), 0.0) AS score, risk,
  TRY_CAST(confidence AS DOUBLE) AS confidence, coalesce(suggestion, 'No suggestion provided.') AS suggestion,
  coalesce(context, '') AS context, commit_id, commit_author,
  TRY_CAST(commit_date AS TIMESTAMPTZ) AS commit_date
FROM v WHERE line_num IS NOT NULL AND risk IS NOT NULL
"""

FINDING_TRENDS_SQL = """
WITH n AS (""" + NORMALIZE_FINDINGS_SQL.replace("SELECT run_id, slot, i::INTEGER", "SELECT run_id, slot, repo_name, scanned_at, i::INTEGER") + """),
d AS (SELECT CAST(timezone('UTC', scanned_at) AS DATE) AS day, risk, rule, repo_name FROM n)
SELECT CASE GROUPING(day, risk, rule) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
  day, risk, rule, count(*)::BIGINT AS findings, count(DISTINCT repo_name)::BIGINT AS repos
FROM d GROUP BY ROLLUP (day, risk, rule)
"""
