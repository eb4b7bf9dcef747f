"""Jobs write their tables, can be re-run without changing them, and return what the queries define."""

import datetime as dt
import os
import pathlib

import pytest

from pyspark.sql import functions as F

from leakaudit.plans import catalog, history, jobs, scans
from leakaudit.session import dataset_dir
from tests.oracle import normalized


def _rows(df):
    return normalized(df.collect())


def test_scan_output_ingest_is_idempotent(spark, sf001):
    first = _rows(jobs.scan_output_ingest(spark, sf001))
    second = _rows(jobs.scan_output_ingest(spark, sf001))
    assert first == second == _rows(scans.scan_results(spark, sf001))
    parts = os.listdir(dataset_dir(spark, sf001, "ingest", "scans"))
    assert any(p.startswith("day=") for p in parts)


def test_daily_rollup_writes_report_and_one_ledger_line(spark, sf001):
    day = scans.daily_totals(spark, sf001).orderBy("date").first().date
    as_of = (day + dt.timedelta(days=1)).isoformat()
    a = jobs.daily_rollup_run(spark, sf001, as_of=as_of).collect()
    b = jobs.daily_rollup_run(spark, sf001, as_of=as_of).collect()
    assert a == b and len(a) == 1 and a[0].date == day
    ledger = spark.read.parquet(dataset_dir(spark, sf001, "rollup", "ledger")).where(F.col("date") == day)
    assert ledger.count() == 1
    report = spark.read.text(dataset_dir(spark, sf001, "rollup", "cumulative_reports")).where(F.col("date") == day)
    text = "\n".join(r.value for r in report.collect())
    assert f"# Totals of {day}" in text
    assert jobs.daily_rollup_run(spark, sf001, as_of="2030-01-01").count() == 0


def test_write_catalog_modes(spark, sf001):
    first = _rows(jobs.write_catalog(spark, sf001))
    second = _rows(jobs.write_catalog(spark, sf001))
    assert first == second == _rows(catalog.merge_catalog(spark, sf001))
    curated = _rows(jobs.write_catalog(spark, sf001, mode="curation"))
    assert curated == _rows(catalog.curate_catalog(spark, sf001))
    assert _rows(jobs.catalog_curation_run(spark, sf001)) == curated
    # the curation job keeps its own table by default, so discovery output is unchanged
    jobs.write_catalog(spark, sf001, catalog_path=dataset_dir(spark, sf001, "fresh_catalog"))
    assert _rows(jobs.write_catalog(spark, sf001, catalog_path=dataset_dir(spark, sf001, "fresh_catalog"))) == first


def test_discovery_run_laws(spark, sf001):
    added = jobs.catalog_discovery_run(spark, sf001, keyword="cli", seed=3).collect()
    watch = spark.read.parquet(f"{sf001}/watchlist.parquet")
    urls = {r.url for r in watch.collect()}
    top = max(r.position for r in watch.collect())
    assert len(added) <= 20
    assert len({r.url for r in added}) == len(added)
    assert all(r.url not in urls for r in added)
    assert sorted(r.position for r in added) == list(range(top + 1, top + 1 + len(added)))
    assert all(r.status == "Hasn't yet validated" for r in added)


def test_full_history_audit_writes_masked_findings(spark, sf001):
    summary = _rows(jobs.full_history_audit(spark, sf001))
    assert summary == _rows(history.full_history_summary(spark, sf001))
    written = spark.read.parquet(dataset_dir(spark, sf001, "audit", "findings"))
    assert _rows(written) == _rows(history.scan_history(spark, sf001).select(*written.columns))
    quarantined = spark.read.parquet(dataset_dir(spark, sf001, "audit", "quarantine"))
    assert _rows(quarantined) == _rows(history.quarantine_inputs(spark, sf001))


def test_daily_scan_run(spark, sf001):
    rows = jobs.daily_scan_run(spark, sf001).orderBy("slot").collect()
    batch = catalog.rotate_batch(spark, sf001).orderBy("slot").collect()
    assert [r.url for r in rows] == [r.url for r in batch]
    files = {r.repo_name: r.files_scanned for r in history.files_scanned(spark, sf001).collect()}
    counts = {r.repo_name: r.findings for r in history.finding_counts(spark, sf001).collect()}
    for r in rows:
        assert r.files_scanned == files.get(r.name, 0)
        assert r.findings == counts.get(r.name, 0)
    index = {r.position: r.idx for r in catalog.read_catalog(spark, sf001).collect()}
    following = jobs.daily_scan_run(spark, sf001).orderBy("slot").collect()
    names = {i: n for i, n in ((index[r.position], r.name) for r in catalog.read_catalog(spark, sf001).collect())}
    first = index[batch[0].position]
    assert [r.name for r in following] == [names[(first + 20 + i) % len(names)] for i in range(20)]
    cursor = spark.read.parquet(dataset_dir(spark, sf001, "runs", "cursor")).collect()
    assert len({r.run_id for r in cursor}) == len(cursor) == 2


def test_report_archive_import(spark, sf001):
    got = _rows(jobs.report_archive_import(spark, sf001))
    from leakaudit.sources import reports as rp
    from leakaudit.sources.tables import read_table

    want = _rows(rp.archive_daily_totals(rp.parse_daily_reports(read_table(spark, sf001, "daily_reports"))))
    assert got == want


def test_written_findings_pass_an_independent_audit(spark, sf001):
    from leakaudit.operators import masking_audit
    from leakaudit.operators.rules import all_rules, load_rules
    from leakaudit.sources.tables import Tables

    jobs.full_history_audit(spark, sf001)
    written = spark.read.parquet(dataset_dir(spark, sf001, "audit", "findings"))
    t = Tables(spark, sf001)
    row = masking_audit.audit(written, t.git_objects, all_rules(load_rules(t.scan_rules))).first()
    assert row.rows_checked == written.count() > 0
    assert row.leaks == 0


def test_a_broken_masker_fails_the_audit(spark, sf001, monkeypatch):
    from leakaudit.operators import detection
    from leakaudit.plans import history

    monkeypatch.setattr(detection, "merged_regions", lambda spans: [])  # hides nothing
    with pytest.raises(history.MaskingLeakError):
        history.audit_masking(spark, sf001)


def test_daily_scan_run_writes_its_report(spark, sf001):
    jobs.daily_scan_run(spark, sf001)
    reports = pathlib.Path(dataset_dir(spark, sf001, "runs", "reports"))
    latest = max(reports.iterdir(), key=lambda p: int(p.name.split("=")[1]))
    text = "".join(p.read_text() for p in sorted(latest.glob("date=*/part-*.txt")))
    assert text.startswith("# Repository scans of ")
    assert text.count("\n### ") == 20


def test_summary_ledger_document_has_one_header(spark, sf001):
    rows = jobs.summary_ledger_table(spark, sf001).collect()
    jobs.summary_ledger_table(spark, sf001)
    lines = [r.value for r in spark.read.text(dataset_dir(spark, sf001, "ledger_document")).collect()]
    assert lines[0].startswith("| Date |") and lines[1].startswith("|---")
    assert lines[2:] == [r.line for r in sorted(rows, key=lambda r: r.date)]
