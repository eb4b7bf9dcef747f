"""Purge plan, text audit, catalog sweep, scan deltas, ledger repair and closed days against plain Python."""

import collections
import datetime as dt
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leakaudit.plans import catalog, history, history_sql, jobs, scans
from leakaudit.session import dataset_dir
from leakaudit.sources import reports as rp
from leakaudit.sources.tables import read_table
from leakaudit.streaming import jobs as st
from tests import brute
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_purge_plan(spark, base):
    changes = duck(base).sql(history_sql.EXPLODE_CHANGES_SQL).df()
    commits = duck(base).sql(history_sql.PARSE_CHANGE_LOG_SQL).df()
    rules = [r for r in brute.load_rules(base) if r["risk"] == "HIGH"]
    values = brute.detections(base, rules).groupby("blob_id").apply(lambda g: len(set(zip(g.rule, g.value))), include_groups=False)
    want = {}
    for (repo, blob), g in changes[changes.blob_id.isin(values.index)].groupby(["repo_name", "blob_id"]):
        oldest = g.loc[g.line_no.idxmax()]
        above = commits[(commits.repo_name == repo) & (commits.header_line_no <= oldest.line_no)]
        want[repo, blob] = (values[blob], g.filepath.nunique(), oldest.commit_id, len(above))
    got = {(r.repo_name, r.blob_id): tuple(r)[2:] for r in history.history_purge_plan(spark, base).collect()}
    assert got == want


def test_text_leak_audit(spark, base):
    rules = brute.load_rules(base)
    risk = {r["rule"]: r["risk"] for r in rules}
    found = collections.defaultdict(list)
    for store, origin in (("documents", "source"), ("conversations", "role")):
        rows = duck(base).sql(f"SELECT {origin}, text FROM '{base}/{store}.parquet'").fetchall()
        for i, (where, text) in enumerate(rows):
            for d in brute.detect_text("", text or "", rules):
                found[store, where, d["rule"]].append((i, d["value"]))
    want = {k: (risk[k[2]], len(v), len({i for i, _ in v}), len({x for _, x in v})) for k, v in found.items()}
    got = {(r.store, r.origin, r.rule): tuple(r)[3:] for r in history.text_leak_audit(spark, base).collect()}
    assert got == want


def test_catalog_sweep_takes_every_target_in_turn(spark, sf001):
    targets = [r.position for r in catalog.read_catalog(spark, sf001).orderBy("idx").collect()]
    start = catalog.rotate_batch(spark, sf001).orderBy("slot").first().position
    at, n = targets.index(start), len(targets)
    rows = jobs.catalog_sweep_run(spark, sf001, count=7).orderBy("run_id", "slot").collect()
    assert [r.position for r in rows] == [targets[(at + i) % n] for i in range(-(-n // 7) * 7)]
    assert [r.next_index for r in rows] == [(at + (i // 7 + 1) * 7) % n for i in range(len(rows))]
    files = {r.repo_name: r.files_scanned for r in history.files_scanned(spark, sf001).collect()}
    found = {r.repo_name: r.findings for r in history.finding_counts(spark, sf001).collect()}
    assert all((r.files_scanned, r.findings) == (files.get(r.name, 0), found.get(r.name, 0)) for r in rows)
    assert jobs.catalog_sweep_run(spark, sf001, count=7).orderBy("run_id", "slot").collect() == rows


def test_a_moved_cursor_starts_a_sweep_of_its_own(spark, tmp_path):
    for name in ("watchlist", "cursor_history", "change_log", "git_objects", "scan_rules"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    first = jobs.catalog_sweep_run(spark, str(tmp_path), count=50)
    runs = first.select("run_id").distinct().count()
    cursors = read_table(spark, str(tmp_path), "cursor_history").toPandas().sort_values("run_id")
    moved = cursors.tail(1).assign(run_id=cursors.run_id.max() + 1, next_index=3)
    pd.concat([cursors, moved]).to_parquet(tmp_path / "cursor_history.parquet", coerce_timestamps="us")
    second = jobs.catalog_sweep_run(spark, str(tmp_path), count=50).orderBy("run_id", "slot").collect()
    targets = [r.position for r in catalog.read_catalog(spark, str(tmp_path)).orderBy("idx").collect()]
    assert len({r.run_id for r in second}) == runs and len(second) == 50 * runs
    assert second[0].position == targets[3 % len(targets)] and second[0].run_id == moved.run_id.iloc[0] + 1


def test_scan_deltas(spark, base):
    found = collections.defaultdict(set)
    for f in scans.normalize_findings(spark, base).collect():
        found[f.run_id, f.slot].add((f.rule, f.filepath, f.line_num, f.commit_id))
    ok = [r for r in scans.scan_results(spark, base).collect() if r.status == "ok"]
    last, want = {}, {}
    for r in sorted(ok, key=lambda r: (r.scanned_at, r.run_id, r.slot)):
        key, before = (r.run_id, r.slot), last.get(r.repo_url)
        now, old = found[key], found[before] if before else set()
        want[key] = (*(before or (None, None)), len(now - old), len(now & old), len(old - now))
        last[r.repo_url] = key
    got = {(r.run_id, r.slot): tuple(r)[4:] for r in jobs.scan_delta_run(spark, base).collect()}
    assert got == want
    written = spark.read.parquet(dataset_dir(spark, base, "new_findings"))
    assert written.count() == sum(w[2] for w in want.values())


def test_ledger_repair(spark, base):
    reports = read_table(spark, base, "daily_reports")
    known = {r.date: ("scans", *tuple(r)[1:]) for r in scans.daily_totals(spark, base).collect()}
    blocks = rp.parse_daily_reports(reports).toPandas()
    for kind in ("daily", "cumulative"):
        for (day,) in reports.where((F.col("kind") == kind) & F.col("report_date").isNotNull()).select("report_date").distinct().collect():
            b = blocks[(blocks.kind == kind) & (blocks.report_date == day)]
            seconds = sum(x for x in b.duration if not pd.isna(x))
            known.setdefault(day, (kind, len(b), int(b.files_scanned.sum()), int(b.findings.sum()), seconds))
    first, last = min(known), max(known)
    want = {d: known.get(d, ("missing", None, None, None, None))
            for d in (first + dt.timedelta(days=i) for i in range((last - first).days + 1))}
    for _ in range(2):
        assert {r.date: tuple(r)[1:] for r in jobs.ledger_repair_run(spark, base).collect()} == want
    ledger = spark.read.parquet(dataset_dir(spark, base, "repaired_ledger"))
    assert {r.date for r in ledger.collect()} == {d for d, w in want.items() if w[0] != "missing"}


def test_closed_days_are_emitted_once_however_the_rows_are_cut(spark, sf001):
    raw = read_table(spark, sf001, "scan_outputs")
    arrived = {(r.run_id, r.slot): r.recorded_at for r in raw.collect()}
    latest = max(arrived.values())
    for late in (0, 9):
        def closing(day, late=late):
            return dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1 + late)

        want = collections.defaultdict(lambda: [0, 0, 0])
        for r in scans.scan_results(spark, sf001).collect():
            day = r.scanned_at.date()
            if arrived[r.run_id, r.slot] < closing(day) <= latest:
                want[day] = [a + b for a, b in zip(want[day], (1, r.files_scanned, r.findings))]
        root = tempfile.mkdtemp(prefix="leakaudit-closed-")
        out = dataset_dir(spark, root, "closed")
        cuts = [None, *raw.selectExpr("percentile_approx(recorded_at, array(0.3, 0.7)) AS c").first().c, None]
        for low, high in zip(cuts, cuts[1:]):
            part = raw.where(F.lit(True) if low is None else F.col("recorded_at") > low).where(
                F.lit(True) if high is None else F.col("recorded_at") <= high)
            part.coalesce(1).write.mode("append").parquet(f"{root}/scan_outputs.parquet")
            query = st.closed_day_totals_stream(spark, root, out, st.stream_checkpoint(spark, out, "t"), lateness_days=late)
            query.awaitTermination()
            assert query.exception() is None
        rows = spark.read.parquet(f"{out}/totals").collect()
        assert len(rows) == len(want) > 0
        assert {r.date: [r.repos, r.files, r.findings] for r in rows} == want
