"""Streaming jobs end equal to their batch twins, across several batches and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leakaudit.operators import findings as fnd
from leakaudit.plans import catalog, history, scans
from leakaudit.session import dataset_dir
from leakaudit.sources.tables import read_table
from leakaudit.streaming import jobs as st
from tests.oracle import normalized


def _rows(df):
    return normalized(df.collect())


@pytest.fixture(scope="module")
def staged(spark, sf001):
    """A copy of the sf0.01 tables where growing tables are folders that receive files in steps."""
    root = tempfile.mkdtemp(prefix="leakaudit-stream-")
    for name in ("watchlist", "scan_rules", "cursor_history", "remote_refs", "daily_reports"):
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    return root


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_scan_output_streams_equal_batch_after_restart(spark, sf001, staged):
    raw = read_table(spark, sf001, "scan_outputs")
    # deliver in recorded_at order: late rows and re-delivered copies land in later files
    ordered = raw.withColumn("_k", F.percent_rank().over(Window.orderBy("recorded_at", "run_id", "slot")))
    parts = [ordered.where((F.col("_k") >= lo) & (F.col("_k") < hi)).drop("_k")
             for lo, hi in ((0, 0.4), (0.4, 0.8), (0.8, 1.01))]
    path = f"{staged}/scan_outputs.parquet"
    totals_sink = dataset_dir(spark, staged, "t", "totals")
    scans_sink = dataset_dir(spark, staged, "t", "scans")
    counts_sink = dataset_dir(spark, staged, "t", "counts")
    ledger_sink = dataset_dir(spark, staged, "t", "ledger")
    for i, part in enumerate(parts):
        _append(part, path)
        if i == 1:
            continue
        for start, sink in ((lambda s, c: st.daily_totals_stream(spark, staged, s, c, max_files_per_trigger=1), totals_sink),
                            (lambda s, c: st.finding_counts_stream(spark, staged, s, c, max_files_per_trigger=1), counts_sink),
                            (lambda s, c: st.daily_totals_stream(spark, staged, s, c, max_files_per_trigger=1, ledger=True), ledger_sink),
                            (lambda s, c: st.scan_output_ingest_stream(spark, staged, s, s + "_q", c, max_files_per_trigger=1), scans_sink)):
            q = start(sink, st.stream_checkpoint(spark, sink, "t"))
            q.awaitTermination()
            assert q.exception() is None
    assert _rows(spark.read.parquet(totals_sink).select("date", "repos", "files", "findings", "duration")) == \
        _rows(scans.daily_totals(spark, sf001))
    assert _rows(spark.read.parquet(ledger_sink).select("date", "line")) == _rows(scans.summary_ledger(spark, sf001))
    assert _rows(spark.read.parquet(counts_sink).select("repo_name", "findings", "high")) == \
        _rows(scans.stream_finding_counts_batch(spark, sf001))
    want = scans.scan_results(spark, sf001).select(*st.SCANS_STREAM_COLUMNS)
    assert _rows(spark.read.parquet(scans_sink).select(*st.SCANS_STREAM_COLUMNS)) == _rows(want)


def test_new_targets_stream_emits_each_url_once(spark, sf001, staged):
    pages = read_table(spark, sf001, "search_pages")
    path = f"{staged}/search_pages.parquet"
    cut = pages.approxQuantile("page_id", [0.5], 0.0)[0]
    sink = dataset_dir(spark, staged, "t", "targets")
    for part in (pages.where(F.col("page_id") <= cut), pages.where(F.col("page_id") > cut)):
        _append(part.orderBy("fetched_at"), path)
        q = st.new_targets_stream(spark, staged, sink, st.stream_checkpoint(spark, sink, "t"))
        q.awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == got.select("url").distinct().count()
    batch = catalog.new_targets(spark, staged).select("url")
    assert sorted(r.url for r in got.collect()) == sorted(r.url for r in batch.collect())


def test_incremental_history_scan_equals_batch_scan(spark, sf001, staged):
    log = read_table(spark, sf001, "change_log")
    objects = read_table(spark, sf001, "git_objects")
    # file lines can arrive before or after their header, objects before or after their versions
    log_parts = [log.where(F.pmod(F.col("line_no"), F.lit(3)) == k) for k in (2, 0, 1)]
    obj_parts = [objects.where(F.pmod(F.xxhash64("blob_id"), F.lit(2)) == k) for k in (1, 0)]
    out = dataset_dir(spark, staged, "t", "history")
    steps = [(log_parts[0], obj_parts[0]), (log_parts[1], None), (log_parts[2], obj_parts[1])]
    for lines, objs in steps:
        _append(lines, f"{staged}/change_log.parquet")
        if objs is not None:
            _append(objs, f"{staged}/git_objects.parquet")
        q = st.history_scan_stream(spark, staged, out, st.stream_checkpoint(spark, out, "t"), max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None
    got = spark.read.parquet(f"{out}/findings")
    keys = ["repo_name", "line_no", "rule", "start"]
    assert got.count() == got.select(*keys).distinct().count()
    want = history.scan_history(spark, sf001, seed=fnd.DEFAULT_SEED)
    cols = ["repo_name", "line_no", "commit_id", "filepath", "blob_id", "rule", "start", "line_num", "match", "context", "risk"]
    assert _rows(got.select(*cols)) == _rows(want.select(*cols))
    assert os.path.isdir(out)
