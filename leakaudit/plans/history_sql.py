"""Reference SQL (DuckDB dialect) stating what the history queries return."""

# Lines de-duplicated, each with the nearest header at or above it in its repository.
_OWNED = """
l AS (SELECT DISTINCT repo_name, line_no, line FROM change_log),
h AS (SELECT *, starts_with(line, 'COMMIT|') AND len(string_split(line, '|')) >= 4 AS is_header, starts_with(line, ':') AS is_file FROM l),
o AS (
  SELECT *, max(CASE WHEN is_header THEN line_no END)
    OVER (PARTITION BY repo_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
  FROM h
),
hd AS (SELECT repo_name, line_no AS header_line_no, string_split(substr(line, 8), '|') AS f FROM o WHERE is_header),
vh AS (
  SELECT repo_name, header_line_no, f[1] AS commit_id, array_to_string(f[2:len(f) - 1], '|') AS commit_author,
    coalesce(TRY_STRPTIME(trim(f[len(f)]), '%Y-%m-%dT%H:%M:%S%z'),
             TRY_STRPTIME(trim(f[len(f)]), '%Y-%m-%dT%H:%M:%S.%f%z')) AS commit_date
  FROM hd WHERE len(f) >= 3
)
"""

PARSE_CHANGE_LOG_SQL = "WITH " + _OWNED + """,
fc AS (SELECT repo_name, owner AS header_line_no, count(*) AS n FROM o WHERE is_file AND owner IS NOT NULL GROUP BY ALL)
SELECT vh.repo_name, vh.header_line_no, commit_id, commit_author, commit_date, coalesce(n, 0)::INTEGER AS n_files
FROM vh LEFT JOIN fc USING (repo_name, header_line_no)
"""

# C-quoted path -> text: octal escapes are bytes, other escapes their characters, decoded as UTF-8.
_UNQUOTE = """
CASE WHEN starts_with({p}, '"') AND ends_with({p}, '"') AND length({p}) >= 2 THEN
  decode(unhex(array_to_string(list_transform(
    regexp_extract_all(substr({p}, 2, length({p}) - 2), '(?s)\\\\[0-7]{{3}}|\\\\.|.'),
    lambda t: CASE
      WHEN length(t) = 4 AND starts_with(t, '\\') THEN printf('%02X',
        (ascii(substr(t, 2, 1)) - 48) * 64 + (ascii(substr(t, 3, 1)) - 48) * 8 + (ascii(substr(t, 4, 1)) - 48))
      WHEN t = '\\t' THEN '09' WHEN t = '\\n' THEN '0A' WHEN t = '\\r' THEN '0D'
      WHEN t = '\\a' THEN '07' WHEN t = '\\b' THEN '08' WHEN t = '\\f' THEN '0C' WHEN t = '\\v' THEN '0B'
      WHEN length(t) = 2 AND starts_with(t, '\\') THEN hex(substr(t, 2, 1))
      ELSE hex(t) END), '')))
ELSE {p} END
"""

EXPLODE_CHANGES_SQL = "WITH " + _OWNED + """,
fl AS (
  SELECT repo_name, line_no, owner AS header_line_no,
    string_split(substr(split_part(line, chr(9), 1), 2), ' ') AS meta,
    string_split(substr(line, length(split_part(line, chr(9), 1)) + 2), chr(9)) AS paths
  FROM o WHERE is_file AND owner IS NOT NULL
),
x AS (
  SELECT fl.repo_name, fl.line_no, vh.commit_id, vh.commit_author, vh.commit_date,
    meta[5] AS status, meta[1] AS old_mode, meta[2] AS new_mode,
    paths[1] AS p_old, paths[len(paths)] AS p_new,
    CASE WHEN meta[4] = repeat('0', 40) THEN NULL ELSE meta[4] END AS blob_id
  FROM fl JOIN vh USING (repo_name, header_line_no)
)
SELECT repo_name, line_no, commit_id, commit_author, commit_date, status, old_mode, new_mode,
  """ + _UNQUOTE.format(p="p_old") + """ AS old_path,
  """ + _UNQUOTE.format(p="p_new") + """ AS filepath,
  blob_id
FROM x
"""

FILTER_CHANGES_SQL = "SELECT * FROM (" + EXPLODE_CHANGES_SQL + ") WHERE left(status, 1) IN ('A', 'M', 'R', 'C')"

_OBJECTS = """
obj AS (
  SELECT blob_id, any_value(obj_type) AS obj_type, any_value(size) AS size,
    any_value(octet_length(content)) AS n_bytes FROM git_objects GROUP BY blob_id
)
"""

RESOLVE_CONTENTS_SQL = "WITH w AS (" + FILTER_CHANGES_SQL + "), " + _OBJECTS + """
SELECT w.repo_name, w.line_no, w.commit_id, w.filepath, w.blob_id, obj.obj_type, obj.size,
  CASE WHEN w.blob_id IS NULL OR obj.obj_type IS NULL THEN 'missing'
       WHEN obj.obj_type <> 'blob' THEN 'not_blob'
       WHEN obj.n_bytes = 0 THEN 'empty' END AS skip_reason
FROM w LEFT JOIN obj ON w.blob_id = obj.blob_id
"""

QUARANTINE_INPUTS_SQL = """
SELECT repo_name, line_no, commit_id, filepath, blob_id, skip_reason AS reason
FROM (""" + RESOLVE_CONTENTS_SQL + ") WHERE skip_reason IS NOT NULL"

FILES_SCANNED_SQL = """
WITH w AS (""" + FILTER_CHANGES_SQL + """),
r AS (SELECT DISTINCT repo_name FROM change_log)
SELECT r.repo_name, count(w.line_no)::BIGINT AS files_scanned FROM r LEFT JOIN w USING (repo_name) GROUP BY r.repo_name
"""

BRANCH_COUNTS_SQL = """
SELECT repo_name, count(*) FILTER (WHERE trim(ref) <> '' AND NOT contains(ref, '->'))::BIGINT AS branches_count
FROM (SELECT DISTINCT * FROM remote_refs) GROUP BY repo_name
"""

REPO_SIZES_SQL = """
WITH x AS (""" + EXPLODE_CHANGES_SQL + "), " + _OBJECTS + """,
r AS (SELECT DISTINCT repo_name FROM change_log),
u AS (SELECT DISTINCT repo_name, blob_id FROM x WHERE blob_id IS NOT NULL),
s AS (SELECT u.repo_name, sum(obj.size) AS b FROM u JOIN obj ON u.blob_id = obj.blob_id AND obj.obj_type = 'blob'
      GROUP BY u.repo_name),
t AS (SELECT r.repo_name, coalesce(s.b, 0)::BIGINT AS size_bytes FROM r LEFT JOIN s USING (repo_name))
SELECT repo_name, size_bytes,
  CASE WHEN size_bytes >= 1073741824 THEN
         CASE WHEN size_bytes / 1073741824.0 < 10 THEN printf('%.1f', round(size_bytes / 1073741824.0, 1)) || 'G'
              ELSE CAST(round(size_bytes / 1073741824.0) AS BIGINT)::VARCHAR || 'G' END
       WHEN size_bytes >= 1048576 THEN
         CASE WHEN size_bytes / 1048576.0 < 10 THEN printf('%.1f', round(size_bytes / 1048576.0, 1)) || 'M'
              ELSE CAST(round(size_bytes / 1048576.0) AS BIGINT)::VARCHAR || 'M' END
       WHEN size_bytes >= 1024 THEN
         CASE WHEN size_bytes / 1024.0 < 10 THEN printf('%.1f', round(size_bytes / 1024.0, 1)) || 'K'
              ELSE CAST(round(size_bytes / 1024.0) AS BIGINT)::VARCHAR || 'K' END
       ELSE size_bytes::VARCHAR || 'B' END AS size_label
FROM t
"""

COMMIT_ACTIVITY_BY_MONTH_SQL = """
WITH c AS (""" + PARSE_CHANGE_LOG_SQL + """)
SELECT repo_name, CAST(date_trunc('month', timezone('UTC', commit_date)) AS DATE) AS month, count(*)::BIGINT AS commits,
  count(DISTINCT commit_author)::BIGINT AS authors, sum(n_files)::BIGINT AS file_changes
FROM c WHERE commit_date IS NOT NULL GROUP BY ALL
"""

BLOB_REUSE_STATS_SQL = """
SELECT repo_name, count(*)::BIGINT AS versions, count(DISTINCT blob_id)::BIGINT AS distinct_blobs,
  count(*)::DOUBLE / count(DISTINCT blob_id) AS reuse_ratio
FROM (""" + FILTER_CHANGES_SQL + """) WHERE blob_id IS NOT NULL GROUP BY repo_name
"""

PSEUDONYMIZE_AUTHORS_SQL = """
SELECT commit_author, 'author-' || left(sha256('fp-salt-1' || chr(0) || commit_author), 12) AS author_key,
  count(*)::BIGINT AS commits, count(DISTINCT repo_name)::BIGINT AS repos
FROM (""" + PARSE_CHANGE_LOG_SQL + ") GROUP BY commit_author"
