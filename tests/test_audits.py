"""Audit jobs against plain versions and small hand-built cases."""

import datetime as dt
import heapq
import random

import duckdb
import regex

from leakaudit.functions.findings import DEFAULT_SALT
from leakaudit.operators import catalog as cat
from leakaudit.operators import reconciliation as rec
from leakaudit.operators.known_values import known_places_in
from leakaudit.operators.rule_search import RuleSearch, needed_pieces
from leakaudit.plans import audits, history
from leakaudit.sources import changelog as cl
from leakaudit.sources.tables import SCHEMAS, Tables

DAY = dt.datetime(2026, 1, 1, 12)
RESULTS = ("run_id bigint, slot int, repo_name string, repo_url string, scanned_at timestamp, status string, "
           "files_scanned bigint, findings bigint")


def plain_origins(versions, values):
    """Each value followed back version by version."""
    held = {}
    for blob, rule, value in values:
        held.setdefault(blob, set()).add((rule, value))
    by_line = {(v.repo_name, v.line_no): v for v in versions}

    def before(v):
        lines = [w.line_no for w in versions if v.old_id and w.repo_name == v.repo_name and w.header_line_no > v.header_line_no
                 and w.filepath == v.old_path and w.blob_id == v.old_id]
        return by_line[v.repo_name, min(lines)] if lines else None

    previous = {key: before(v) for key, v in by_line.items()}
    reached = {}
    for v in versions:
        for value in held.get(v.blob_id, ()):
            at = v
            while (up := previous[at.repo_name, at.line_no]) is not None and value in held.get(up.blob_id, ()):
                at = up
            reached.setdefault((v.repo_name, at.line_no, *value), []).append(v.filepath)
    return {key: (len(paths), len(set(paths))) for key, paths in reached.items()}


def test_leak_origins_equal_a_plain_walk(spark, odd):
    got = audits.leak_origin_run(spark, odd).collect()
    versions = cl.filter_changes(cl.explode_changes(Tables(spark, odd).change_log, lineage=True)).collect()
    values = history._all_detections(spark, odd, salt=DEFAULT_SALT).select("blob_id", "rule", "fingerprint").distinct().collect()
    assert {(r.repo_name, r.line_no, r.rule, r.fingerprint): (r.versions, r.paths) for r in got} == plain_origins(versions, values)
    assert len(got) > 20 and max(r.versions for r in got) > 2


def test_timetable_gives_each_slot_to_the_first_free_worker(spark):
    rng = random.Random(5)
    runs = {run: [rng.randrange(0, 5000) for _ in range(size)] for run, size in enumerate([1, 4, 37, 100])}
    slots = spark.createDataFrame([(run, i, cents / 100) for run, all_ in runs.items() for i, cents in enumerate(all_)],
                                  "run_id bigint, slot int, duration double").selectExpr(
        "run_id", "slot", "cast(duration as decimal(12,2)) duration")
    got = {(r.run_id, r.slot): r for r in cat.timetable(slots, 5).collect()}
    for run, durations in runs.items():
        free, ends = [0] * 5, []
        for i, cents in enumerate(durations):
            start = heapq.heappop(free)
            heapq.heappush(free, start + cents)
            ends.append(start + cents)
            assert (got[run, i].starts_at * 100, got[run, i].ends_at * 100) == (start, start + cents)
        assert {got[run, i].run_seconds * 100 for i in range(len(durations))} == {max(ends)}


def test_upkeep_keeps_first_targets_and_the_next_turn(spark):
    rows = [(10, "a", "u1", cat.DISCOVERED), (20, "b", "u2", None), (30, "a2", "u1", "other"), (40, "c", "u3", cat.DISCOVERED)]
    indexed = cat.read_catalog(spark.createDataFrame(rows, SCHEMAS["watchlist"]))
    results = spark.createDataFrame([(1, 0, "a", "u1", DAY, "ok", 1, 0), (1, 1, "c", "u3", DAY, "timeout", 0, 0)], RESULTS)

    def tidy(df, cursor):
        return [tuple(r) for r in cat.tidied_catalog(df, cursor, results).orderBy("idx").collect()]

    kept = [(0, 10, "a", "u1", "validated"), (1, 20, "b", "u2", None), (2, 40, "c", "u3", cat.DISCOVERED)]
    for cursor, following in ((0, 0), (2, 2), (3, 2), (5, 1)):  # rank 2 is dropped, so rank 3 is next; 5 wraps to 1
        assert tidy(indexed, cursor) == [(*row, row[0] == following) for row in kept]
    again = cat.read_catalog(spark.createDataFrame([row[1:] for row in kept], SCHEMAS["watchlist"]))
    assert tidy(again, 2) == [(*row, row[0] == 2) for row in kept]
    assert tidy(indexed.where("false"), 3) == []


def test_reports_and_scans_are_reconciled(spark):
    day = DAY.date()
    scans = [("same", "ok", 5, 1), ("unreported", "ok", 5, 1), ("failed", "timeout", 0, 0), ("other", "ok", 5, 1)]
    results = spark.createDataFrame([(1, i, n, n, DAY, s, f, k) for i, (n, s, f, k) in enumerate(scans)], RESULTS)
    blocks = spark.createDataFrame(
        [(day, "daily", "same", 5, 1, False), (day, "daily", "failed", None, None, True), (day, "daily", "other", 6, 1, False),
         (day, "daily", "unknown", 1, 0, True), (day, "cumulative", "unreported", 5, 1, False),
         (dt.date(2026, 1, 2), "cumulative", "late", 1, 0, True)],
        "report_date date, kind string, repo_name string, files_scanned bigint, findings bigint, clean boolean")
    got = {r.repo_name: r for r in rec.reconciled_reports(results, blocks, blocks).collect()}
    assert {name: r.problem for name, r in got.items()} == {
        "same": None, "unreported": "not_reported", "failed": "failed_as_clean", "other": "different",
        "unknown": "not_recorded", "late": "not_recorded"}
    assert got["failed"].reported_files == 0 and got["failed"].clean_blocks == 1


def test_missed_findings(spark):
    results = spark.createDataFrame([(1, 0, "r", "u", DAY, "ok", 9, 0), (2, 0, "r", "u", DAY - dt.timedelta(1), "ok", 8, 0),
                                     (3, 0, "gone", "u", DAY, "ok", 9, 0), (4, 0, "quiet", "u", DAY, "ok", 7, 0)], RESULTS)
    scans = rec.latest_ok_scans(results, spark.createDataFrame([("r",), ("quiet",)], "repo_name string"))
    finding = "repo_name string, rule string, filepath string, commit_id string, line_num int"
    early, late = DAY - dt.timedelta(2), DAY + dt.timedelta(2)
    expected = spark.createDataFrame(
        [("r", "email", "f", "c1", 1, early), ("r", "email", "f", "c1", 1, early), ("r", "email", "f", "c1", 2, early),
         ("r", "email", "f", "c2", 1, late), ("r", "email", "f", "c3", 1, None)], finding + ", commit_date timestamp").selectExpr(
        "*", "'m' match", "'x' context", "'LOW' risk", "1.0D score")
    reported = spark.createDataFrame([(1, 0, "email", "f", "c1", 1), (1, 0, "email", "f", None, 1), (2, 0, "email", "f", "c1", 2)],
                                     "run_id bigint, slot int, rule string, filepath string, commit_id string, line_num int")
    held = rec.held_against_history(scans, reported, expected)
    got = {r.repo_name: r for r in rec.missed_counts(scans, expected, held).collect()}
    assert set(got) == {"r", "quiet"} and got["quiet"].files_scanned == 7
    assert (got["r"].run_id, got["r"].history_files, got["r"].confirmed, got["r"].missed, got["r"].unconfirmed) == (1, 3, 1, 1, 1)
    assert (got["quiet"].history_files, got["quiet"].confirmed, got["quiet"].missed, got["quiet"].unconfirmed) == (0, 0, 0, 0)


def test_places_of_known_values(spark):
    texts = {1: "abcabc xabcx 🙂abc", 2: "", 3: "ca" * 40, 4: None}
    values = ["abc", "bca", "cacacac", "", "missing"]
    got = known_places_in(spark.createDataFrame(list(texts.items()), "text_id int, text string"),
                          spark.createDataFrame([("r", v) for v in values], "rule string, value string"), ["rule"])
    assert sorted((r.text_id, r.start, r.length) for r in got.collect()) == sorted(
        (i, at, len(v)) for i, text in texts.items() for v in values if v
        for at in range(len(text or "")) if text.startswith(v, at))


def test_redacted_reports_hold_no_known_value_and_no_name(spark, sf001, tmp_path):
    values = [r.value for r in history._all_detections(spark, sf001, keep_value=True).select("value").distinct().limit(50).collect()]
    body = "\n".join(["| **Author** | Ann | Bee |", "| **Author** | Unknown |", *(f"x{v}x" for v in values), "plain"])  # made up
    for name in ("git_objects", "scan_rules"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    reports = [(1, DAY.date(), "daily", "f", body), (2, DAY.date(), "daily", "g", "nothing\r\nhere\n")]
    spark.createDataFrame(reports, SCHEMAS["daily_reports"]).write.parquet(str(tmp_path / "daily_reports.parquet"))
    full, untouched = audits.report_redaction_run(spark, str(tmp_path)).orderBy("report_id").collect()
    assert untouched.redacted_body == "nothing\r\nhere\n" and untouched.authors == untouched.regions == 0
    assert full.authors == 1 and "Ann" not in full.redacted_body and full.redacted_body.endswith("plain")
    assert "| **Author** | Unknown |" in full.redacted_body and full.regions > 0
    assert not [v for v in values if v in full.redacted_body]


def test_rules_run_only_where_their_text_occurs(sf001):
    patterns = duckdb.sql(f"select rule, pattern from '{sf001}/scan_rules.parquet'").fetchall() + [
        ("choice", "(?i)(alpha|be+ta)[0-9]"), ("optional", "(?:xyz)?q[0-9]"), ("fuzzy", "(?:needle){e<=1}"),
        ("class", "[[:digit:]]]+z"), ("set", r"\p{Lu}ppercase"), ("repeat", "(?:ab1){2}"), ("scoped", "(?i:KEY)_[0-9]")]
    texts = ["ALPHA1 beeeta2 q7 xyzq8", "a neeedle", "5]]z Uppercase ab1ab1", "key_1 Key_2", "", "-----BEGIN PRIVATE KEY-----\n" * 9] + [
        bytes(r[0]).decode("utf-8", "ignore") for r in duckdb.sql(f"select content from '{sf001}/git_objects.parquet' limit 300").fetchall()]
    search = RuleSearch(patterns)
    for text in texts:
        plain = [(rule, m.span()) for rule, p in patterns for m in regex.compile(p, regex.ASCII).finditer(text)]
        assert [(rule, m.span()) for rule, m in search.matches(text)] == plain
    assert needed_pieces("AKIA[0-9]{16}") == [frozenset({"akia"})] and needed_pieces("(?:needle){e<=1}") == []
