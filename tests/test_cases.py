"""Small hand-built cases: rotation, parsing, envelopes, statuses, rule validation, report round trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leakaudit.operators import catalog as cat
from leakaudit.operators import scans as sc
from leakaudit.operators.rules import InvalidRulesError, RULE_SCHEMA, load_rules, validate_rules
from leakaudit.sinks import render
from leakaudit.sources import changelog as cl
from leakaudit.sources import reports as rp
from leakaudit.sources import scan_outputs as so
from leakaudit.sources import search
from leakaudit.sources.tables import SCHEMAS


def _catalog(spark, n):
    rows = [(i * 10, f"org/r{i}", f"https://example.com/org/r{i}.git", None) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMAS["watchlist"])


def _cursor(spark, value):
    return spark.createDataFrame([(value, 0)], "cursor bigint, last_run bigint")


@pytest.mark.parametrize("n,cursor,count,slots,nxt", [
    (10, 0, 3, [0, 1, 2], 3),
    (10, 8, 3, [8, 9, 0], 1),
    (3, 0, 5, [0, 1, 2, 0, 1], 2),
    (10, 2, 5, [2, 3, 4, 5, 6], 7),
    (0, 4, 3, [], 4),
    (10, 4, 0, [], 4),
    (4, 9, 2, [1, 2], 3),
])
def test_rotation_and_cursor(spark, n, cursor, count, slots, nxt):
    indexed = cat.read_catalog(_catalog(spark, n))
    batch = cat.rotate_batch(indexed, _cursor(spark, cursor), count).orderBy("slot").collect()
    assert [r.idx for r in batch] == slots
    assert [r.slot for r in batch] == list(range(len(slots)))
    adv = cat.advance_cursor(_cursor(spark, cursor), cat.catalog_size(_catalog(spark, n)), count).first()
    assert adv.next_index == nxt and adv.previous_index == cursor and adv.run_id == 1


def test_merge_catalog_keeps_old_rows_and_is_idempotent(spark):
    catalog = spark.createDataFrame([(5, "a/x", "u1", "validated")], SCHEMAS["watchlist"])
    incoming = spark.createDataFrame(
        [("a/x", "u1", cat.DISCOVERED, dt.datetime(2026, 1, 1), 1, 0),
         ("b/y", "u2", cat.DISCOVERED, dt.datetime(2026, 1, 1), 1, 1),
         ("b/y", "u2", cat.DISCOVERED, dt.datetime(2026, 1, 2), 2, 0)],
        "name string, url string, status string, fetched_at timestamp, page_id bigint, item_index int")
    merged = cat.merge_catalog(catalog, cat.new_targets(incoming, catalog))
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows == [(5, "a/x", "u1", "validated"), (6, "b/y", "u2", cat.DISCOVERED)]
    again = cat.merge_catalog(merged, cat.new_targets(incoming, merged))
    assert sorted(tuple(r) for r in again.collect()) == rows
    empty = spark.createDataFrame([], SCHEMAS["watchlist"])
    first = cat.merge_catalog(empty, cat.new_targets(incoming, empty)).orderBy("position").collect()
    assert [(r.position, r.url) for r in first] == [(0, "u1"), (1, "u2")]


def test_search_pages_bad_bodies_give_no_rows(spark):
    good = '{"total_count": 2, "items": [{"full_name": "a/b", "clone_url": "u", "language": "Go", "stargazers_count": 3, "updated_at": "2026-01-01T00:00:00Z"}, {"full_name": null, "clone_url": "v"}]}'
    pages = spark.createDataFrame([
        (1, "go", "stars", dt.datetime(2026, 1, 1), 200, good),
        (2, "api", "updated", dt.datetime(2026, 1, 1), 200, good[:40]),
        (3, "api", "updated", dt.datetime(2026, 1, 1), 502, ""),
        (4, "api", "updated", dt.datetime(2026, 1, 1), 403, '{"message": "rate limited"}'),
        (5, "api", "updated", dt.datetime(2026, 1, 1), 200, '[1, 2]'),
    ], SCHEMAS["search_pages"])
    rows = search.flatten_search_pages(pages).collect()
    assert [(r.page_id, r.item_index, r.language, r.stars) for r in rows] == [(1, 0, "go", 3)]
    assert rows[0].updated_at == dt.datetime(2026, 1, 1)


def _log(spark, lines, repo="o/r"):
    return spark.createDataFrame([(repo, i, line) for i, line in enumerate(lines)], SCHEMAS["change_log"])


def test_change_log_headers_files_and_paths(spark):
    # made-up history lines
    z = "0" * 40
    a, b = "a" * 40, "b" * 40
    lines = [
        "warning: refname 'HEAD' is ambiguous.",
        f":000000 100644 {z} {a} A\tstray.txt",
        "COMMIT|" + "1" * 40 + "|Ann | release bot|2025-01-02T03:04:05+02:00",
        "",
        f":100644 100644 {a} {b} R087\told name.txt\t\"new \\303\\251\\\"q\\\".txt\"",
        f":100644 000000 {b} {z} D\tgone.txt",
        "",
        "COMMIT|" + "2" * 40 + "|Bob|yesterday",
        "",
        "COMMIT|" + "3" * 40 + "| Cy|",
        "COMMIT|short",
        f":100644 100644 {a} {b} M\tafter_bad_header.txt",
    ]
    commits = cl.parse_change_log(_log(spark, lines)).orderBy("header_line_no").collect()
    assert [(c.commit_author, c.commit_date, c.n_files) for c in commits] == [
        ("Ann | release bot", dt.datetime(2025, 1, 2, 1, 4, 5), 2), ("Bob", None, 0), (" Cy", None, 1)]
    changes = cl.explode_changes(_log(spark, lines)).orderBy("line_no").collect()
    assert [(c.status, c.old_path, c.filepath, c.blob_id) for c in changes] == [
        ("R087", "old name.txt", 'new é"q".txt', b), ("D", "gone.txt", "gone.txt", None),
        ("M", "after_bad_header.txt", "after_bad_header.txt", b)]
    kept = cl.filter_changes(cl.explode_changes(_log(spark, lines))).collect()
    assert sorted(c.status for c in kept) == ["M", "R087"]


def _outputs(spark, rows):
    base = dict(run_id=1, slot=0, repo_name="o/r", repo_url="u", scanned_at=dt.datetime(2026, 5, 16, 23, 0),
                recorded_at=dt.datetime(2026, 5, 17), clone_status="ok", scanner_status="ok", branches="3",
                size_label="7.4M", stdout=None)
    data = []
    for i, r in enumerate(rows):
        d = dict(base, slot=i)
        d.update(r)
        data.append(tuple(d[c] for c in so.SCAN_OUTPUT_COLUMNS))
    return spark.createDataFrame(data, SCHEMAS["scan_outputs"])


def test_every_outcome_keeps_its_row(spark):
    ok = '{"findings": [{"rule": "email", "line_num": 3, "risk": "MEDIUM"}], "files_scanned": 150, "scan_duration_seconds": 2.675}'
    outs = _outputs(spark, [
        dict(stdout=ok),
        dict(clone_status="timeout", scanner_status=None, branches="Unknown", size_label="Unknown"),
        dict(clone_status="error", scanner_status=None, branches="0", size_label="Unknown"),
        dict(scanner_status="timeout"),
        dict(scanner_status="not_started"),
        dict(stdout='{"findings": [], "files_scanned": 12'),
        dict(stdout='{"files_scanned": 4}', size_label="512K"),
    ])
    got = sc.scan_results(so.dedupe_scan_outputs(outs)).orderBy("slot").collect()
    assert [r.status for r in got] == ["ok", "fetch_failed", "fetch_failed", "timeout", "scan_failed", "scan_failed", "ok"]
    assert [r.files_scanned for r in got] == [150, 0, 0, 0, 0, 0, 4]
    assert [r.findings for r in got] == [1, 0, 0, 0, 0, 0, 0]
    assert [None if r.scan_duration is None else str(r.scan_duration) for r in got] == ["2.68", None, None, None, None, None, None]
    assert [r.branches_count for r in got] == [3, None, 0, 3, 3, 3, 3]
    assert got[0].repo_size_bytes == int(7.4 * 1024 * 1024) and got[6].repo_size_bytes == 512 * 1024
    assert got[1].repo_size_bytes is None


def test_normalize_findings_fallbacks(spark):
    env = ('{"findings": [{"type": "email", "secret": "x", "line_num": 1, "risk": "LOW", "risk_score": 2, '
           '"confidence": "Unknown"}, {"rule": "r", "risk": "HIGH"}, {"rule": "r2", "line_num": 7, "risk": "HIGH", '
           '"commit_date": "2020-01-01T00:00:00+01:00"}]}')
    rows = so.normalize_findings(_outputs(spark, [dict(stdout=env)])).orderBy("finding_index").collect()
    assert [(r.finding_index, r.rule, r.match, r.score, r.confidence, r.suggestion, r.context) for r in rows] == [
        (0, "email", "x", 2.0, None, so.NO_SUGGESTION, ""), (2, "r2", None, 0.0, None, so.NO_SUGGESTION, "")]
    assert rows[1].commit_date == dt.datetime(2019, 12, 31, 23, 0)


def test_validate_rules_names_the_first_problem(spark):
    rows = [
        ("ok", "secret", None, "HIGH", None, "abc[0-9]+", 9.0, 0.9, "s"),
        ("", "secret", None, "HIGH", None, "x", 9.0, 0.9, "s"),
        ("dup", "secret", None, "HIGH", None, "x", 9.0, 0.9, "s"),
        ("dup", "pii", None, "HIGH", None, "y", 9.0, 0.9, "s"),
        ("kind", "other", None, "HIGH", None, "x", 9.0, 0.9, "s"),
        ("risk", "pii", None, "SEVERE", None, "x", 9.0, 0.9, "s"),
        ("region", "pii", "apac", "LOW", None, "x", 9.0, 0.9, "s"),
        ("validator", "pii", None, "LOW", "crc", "x", 9.0, 0.9, "s"),
        ("pattern", "pii", None, "LOW", None, "a(b", 9.0, 0.9, "s"),
        ("empty", "pii", None, "LOW", None, "a*", 9.0, 0.9, "s"),
    ]
    rules = spark.createDataFrame(rows, RULE_SCHEMA)
    got = [(r.rule, r.valid, r.problem) for r in validate_rules(rules).collect()]
    want = [("ok", True, None), ("", False, "empty_name"), ("dup", False, "duplicate_name"),
            ("dup", False, "duplicate_name"), ("kind", False, "bad_kind"), ("risk", False, "bad_risk"),
            ("region", False, "bad_region"), ("validator", False, "bad_validator"),
            ("pattern", False, "bad_pattern"), ("empty", False, "empty_match")]
    assert sorted(got) == sorted(want)
    with pytest.raises(InvalidRulesError):
        load_rules(rules)


def test_rendered_reports_parse_back(spark, sf001):
    from leakaudit.sources.tables import read_table

    outputs = so.dedupe_scan_outputs(read_table(spark, sf001, "scan_outputs"))
    results = sc.scan_results(outputs, keep_size_text=True)
    findings = so.normalize_findings(outputs)
    fragments = render.render_daily_report(results, findings).groupBy("date").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "text"))).alias("f"))
    docs = fragments.select("date", F.array_join("f.text", "\n").alias("body"))
    reports = docs.select(F.monotonically_increasing_id().alias("report_id"), F.col("date").alias("report_date"),
                          F.lit("daily").alias("kind"), F.lit("f.md").alias("file_name"), "body")
    parsed = rp.parse_daily_reports(reports)
    got = sorted(repr((r.repo_name, r.files_scanned, r.branches, r.size_label, r.findings,
                       None if r.duration is None else str(r.duration))) for r in parsed.collect())
    want = sorted(repr((r.repo_name, r.files_scanned, r.branches_count, r.size_text or "Unknown", r.findings,
                        None if r.scan_duration is None else str(r.scan_duration))) for r in results.collect())
    assert got == want
    totals = {r.date: (r.repos, r.files, r.findings) for r in rp.archive_daily_totals(parsed).collect()}
    expected = {r.date: (r.repos, r.files, r.findings) for r in sc.daily_totals(results).collect()}
    assert totals == expected


def test_report_parsing_ignores_fenced_and_finding_headings(spark):
    # a made-up archived report: one missing separator, a fenced line starting with ###, a finding heading
    body = "\n".join([
        "# Daily Secret Scan Report - 2026-04-27", "", "---", "",
        "### a/one", "", "**URL:** u1", "", "- **Files Scanned:** 10", "- **Branches:** Unknown",
        "- **Size:** 7.4M", "- **Duration:** 1.50s", "- **Findings:** 1", "",
        "#### Finding: email in `x`", "**Context:**", "```", "### not a block", "- **Files Scanned:** 999", "```", "",
        "### a/two", "", "**URL:** u2", "", "- **Files Scanned:** 5", "- **Branches:** 2", "- **Size:** Unknown",
        "- **Duration:** 0s", "- **Findings:** 0", "", "*No secrets detected.*", "", "---",
    ])
    reports = spark.createDataFrame([(1, dt.date(2026, 4, 27), "daily", "f.md", body)], SCHEMAS["daily_reports"])
    rows = rp.parse_daily_reports(reports).orderBy("block").collect()
    assert [(r.repo_name, r.repo_url, r.files_scanned, r.branches, r.size_label, str(r.duration), r.findings)
            for r in rows] == [("a/one", "u1", 10, None, "7.4M", "1.50", 1), ("a/two", "u2", 5, 2, "Unknown", "0.00", 0)]


def test_catalog_json_round_trip(spark, tmp_path):
    from leakaudit.sources.catalog_files import read_catalog_json, write_catalog_json

    catalog = spark.createDataFrame([(0, "a/x", "u1", None), (1, "b/y", "u2", "validated"), (2, "a/x", "u1", None)],
                                    SCHEMAS["watchlist"])
    path = str(tmp_path / "catalog.json")
    write_catalog_json(catalog, path)
    back = read_catalog_json(spark, path).orderBy("position").collect()
    assert [tuple(r) for r in back] == [(0, "a/x", "u1", None), (1, "b/y", "u2", "validated"), (2, "a/x", "u1", None)]
    assert read_catalog_json(spark, str(tmp_path / "missing.json")).count() == 0
    with pytest.raises(FileNotFoundError):
        read_catalog_json(spark, str(tmp_path / "missing.json"), missing_ok=False)


def test_pseudonymous_reports_print_no_names(spark, sf001):
    from leakaudit.plans import reports

    names = {r.commit_author for r in so.normalize_findings(so.dedupe_scan_outputs(
        spark.read.parquet(f"{sf001}/scan_outputs.parquet"))).collect() if r.commit_author}
    text = "\n".join(r.text for r in reports.render_findings(spark, sf001, pseudonymous=True).collect())
    assert names and not any(f"| {n} |" in text for n in names)
    assert "| author-" in text


def test_connected_components_follow_long_chains(spark):
    from leakaudit.operators import graph

    names = [f"n{i:02d}" for i in range(12)]
    pairs = [(names[i], names[i + 1]) for i in range(0, 9)] + [("n11", "n10")]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in names + ["solo"]], "node string")
    got = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    want = {n: "n00" for n in names[:10]}
    want.update({"n10": "n10", "n11": "n10", "solo": "solo"})
    assert got == want
