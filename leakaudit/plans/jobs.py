"""Jobs: multi-step runs that write tables and return what they produced.

Every job writes under ``dataset_dir(spark, base, ...)``: a folder under the session's output root,
namespaced by the input folder, so runs over different inputs never mix. Each job is safe to re-run:
writes are keyed upserts, keyed appends or overwrites of the partitions the run owns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.operators import catalog as cat
from leakaudit.operators import findings as fnd
from leakaudit.operators import history as hist
from leakaudit.operators import scans as sc
from leakaudit.operators.ordering import global_index, with_scalars
from leakaudit.operators.rules import all_rules, load_rules
from leakaudit.plans.history import MaskingLeakError
from leakaudit.session import checkpointed, dataset_dir, path_exists
from leakaudit.sinks import render
from leakaudit.sinks.tables import append_new_by_key, read_or_empty, upsert
from leakaudit.sources import reports as rp
from leakaudit.sources import scan_outputs as so
from leakaudit.sources import search
from leakaudit.sources.tables import Tables, state_of
from leakaudit.functions.timefmt import utc_date


log = logging.getLogger(__name__)




# --- catalog ------------------------------------------------------------------------------------

def catalog_table(spark: SparkSession, base: str, name: str = "catalog") -> str:
    """Default location of a persisted catalog for the inputs under ``base``.

    Each catalog job keeps its own table unless the caller passes one ``catalog_path`` to all of them,
    so running one job never changes what another returns.
    """
    return dataset_dir(spark, base, name)


def _catalog_now(spark: SparkSession, base: str, path: str) -> DataFrame:
    """The persisted catalog, imported from the watchlist on first use."""
    if not path_exists(spark, path):
        Tables(spark, base).watchlist.select(*cat.CATALOG_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*cat.CATALOG_COLUMNS)


def catalog_discovery_run(spark: SparkSession, base: str, keyword: str = "api", seed: int = 0, n: int = 20,
                          k: int = 100, catalog_path: str | None = None) -> DataFrame:
    """Search recent repositories by keyword, sample n, append the unseen ones to the catalog.

    Sampling comes before de-duplication against the catalog, so fewer than n may be added.
    The catalog is written only when something was added; the added rows are returned and their
    number is logged.
    """
    path = catalog_path or catalog_table(spark, base, "discovered_catalog")
    t = Tables(spark, base)
    items = search.flatten_search_pages(t.search_pages)
    picked = cat.sample_targets(cat.search_recent(cat.candidates(items), keyword, k), n, seed)
    picked = picked.withColumn("status", F.lit(cat.DISCOVERED))
    current = _catalog_now(spark, base, path)
    fresh = picked.join(current.select("url"), "url", "left_anti").dropDuplicates(["url"])
    numbered = global_index(fresh, ["url"], "arrival")
    top = current.agg(F.coalesce(F.max("position"), F.lit(-1)).alias("_max"))
    added = with_scalars(numbered, top).select(
        (F.col("_max") + F.col("arrival") + 1).cast("bigint").alias("position"), "name", "url", "status")
    added = checkpointed(added)
    appended = append_new_by_key(spark, added, path, "url")
    log.info("catalog discovery added %d targets to %s", appended, path)
    return added


def catalog_curation_run(spark: SparkSession, base: str, catalog_path: str | None = None) -> DataFrame:
    """Rebuild the catalog from the top-starred repositories of five languages and overwrite it."""
    path = catalog_path or catalog_table(spark, base, "curated_catalog")
    t = Tables(spark, base)
    items = search.flatten_search_pages(t.search_pages)
    curated = checkpointed(cat.curate_catalog(cat.top_by_language(cat.candidates(items))))
    curated.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*cat.CATALOG_COLUMNS)


def write_catalog(spark: SparkSession, base: str, mode: str = "discovery", catalog_path: str | None = None) -> DataFrame:
    """Persist the catalog: discovery appends only new targets (skipping the write when there are
    none); curation replaces the table. Returns the table as read back."""
    path = catalog_path or catalog_table(spark, base)
    if mode == "curation":
        return catalog_curation_run(spark, base, catalog_path=path)
    t = Tables(spark, base)
    current = _catalog_now(spark, base, path)
    items = search.flatten_search_pages(t.search_pages)
    additions = cat.new_targets(cat.arrival_order(cat.project_targets(items), items), current)
    merged_new = cat.merge_catalog(current, additions).join(current.select("url"), "url", "left_anti")
    appended = append_new_by_key(spark, merged_new.select(*cat.CATALOG_COLUMNS), path, "url")
    log.info("catalog write added %d targets to %s", appended, path)
    return spark.read.parquet(path).select(*cat.CATALOG_COLUMNS)


# --- history ------------------------------------------------------------------------------------

def _check_masking(scan: fnd.HistoryScan) -> None:
    """Stop before writing if any masked output would still hold a raw value of its text."""
    leaks = scan.leaking_detections()
    if leaks:
        raise MaskingLeakError(f"{leaks} masked findings still hold a raw detected value; nothing written")


def full_history_audit(spark: SparkSession, base: str, seed: int = fnd.DEFAULT_SEED) -> DataFrame:
    """Validate rules, scan every history, write masked findings and quarantine, return per-repo summary."""
    t = Tables(spark, base)
    rules = all_rules(load_rules(t.scan_rules))
    scan = fnd.HistoryScan(spark, t.change_log, t.git_objects, rules, seed=seed).materialize(leak_check=True)
    _check_masking(scan)
    findings_path = dataset_dir(spark, base, "audit", "findings")
    quarantine_path = dataset_dir(spark, base, "audit", "quarantine")
    scan.scan_history().write.mode("overwrite").parquet(findings_path)
    hist.quarantine(scan.resolved).write.mode("overwrite").parquet(quarantine_path)
    return fnd.history_summary(scan, scan.findings())


def daily_scan_run(spark: SparkSession, base: str, count: int = 20, seed: int = fnd.DEFAULT_SEED) -> DataFrame:
    """Take the next batch by rotation, scan each target's whole history, record per-slot results,
    findings, quarantine, the day's report, and finally the advanced cursor.

    The rotation goes on from the latest run, given or saved by this job; a run that stopped before it
    saved its cursor is repeated."""
    t = Tables(spark, base)
    rules = all_rules(load_rules(t.scan_rules))
    out = dataset_dir(spark, base, "runs")
    given = t.cursor_history.select("run_id", "next_index")
    saved = read_or_empty(spark, f"{out}/cursor", given).select(*given.columns)
    cursor = checkpointed(cat.saved_cursor(given.unionByName(saved)))
    batch = checkpointed(cat.rotate_batch(cat.read_catalog(t.watchlist), cursor, count))
    run_id = cursor.first()["last_run"] + 1
    names = batch.select(F.col("name").alias("repo_name")).distinct()
    # the batch holds at most `count` rows, so its names are broadcast to prune history before any work
    log = t.change_log.join(F.broadcast(names), "repo_name", "left_semi")
    scan = fnd.HistoryScan(spark, log, t.git_objects, rules, seed=seed).materialize(only_named_objects=True, leak_check=True)
    _check_masking(scan)
    findings = scan.findings().withColumn("run_id", F.lit(run_id).cast("bigint"))
    findings = findings.drop("fingerprint")
    upsert(spark, findings, f"{out}/findings", ["run_id", "repo_name", "line_no", "rule", "start"], "run_id")
    quarantined = hist.quarantine(scan.resolved).withColumn("run_id", F.lit(run_id).cast("bigint"))
    upsert(spark, quarantined, f"{out}/quarantine", ["run_id", "repo_name", "line_no"], "run_id")
    written = read_or_empty(spark, f"{out}/findings", findings).where(F.col("run_id") == run_id)
    per_repo = (
        hist.files_scanned(scan.repos, scan.wanted)
        .join(fnd.finding_counts(scan.repos, written), "repo_name", "left")
        .join(hist.repo_sizes(scan.repos, scan.changes, scan.objects).select("repo_name", "size_bytes"), "repo_name", "left")
    )
    refs = hist.branch_counts(t.remote_refs.join(F.broadcast(names), "repo_name", "left_semi"))
    results = (
        batch.join(per_repo, batch["name"] == per_repo["repo_name"], "left").drop("repo_name")
        .join(refs, batch["name"] == refs["repo_name"], "left")
        .select("slot", "name", "url",
                F.coalesce("files_scanned", F.lit(0)).cast("bigint").alias("files_scanned"),
                F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"),
                F.col("branches_count").cast("bigint").alias("branches_count"),
                F.col("size_bytes").cast("bigint").alias("repo_size_bytes"))
        .withColumn("run_id", F.lit(run_id).cast("bigint"))
    )
    upsert(spark, results, f"{out}/results", ["run_id", "slot"], "run_id")
    _write_run_report(spark, read_or_empty(spark, f"{out}/results", results).where(F.col("run_id") == run_id),
                      written, f"{out}/reports/run_id={run_id}")
    n = cat.catalog_size(t.watchlist)
    new_cursor = cat.advance_cursor(cursor, n, count)
    upsert(spark, new_cursor.withColumn("saved_at", F.current_timestamp()), f"{out}/cursor", ["run_id"], "run_id")
    return read_or_empty(spark, f"{out}/results", results).where(F.col("run_id") == run_id).select(
        "slot", "name", "url", "files_scanned", "findings", "branches_count", "repo_size_bytes")


def _write_run_report(spark: SparkSession, slots: DataFrame, findings: DataFrame, path: str) -> None:
    """The run's part of the day's report: per slot its url, metrics and masked finding blocks.

    Each run writes its own file under the day, so several runs a day append rather than replace.
    Durations are not known from the tables and print as Unknown.
    """
    from leakaudit.functions.text import human_size

    view = slots.select(
        "run_id", "slot", F.col("name").alias("repo_name"), F.col("url").alias("repo_url"),
        F.current_timestamp().alias("scanned_at"), F.lit("ok").alias("status"), "files_scanned", "branches_count",
        human_size(F.col("repo_size_bytes")).alias("size_text"),
        F.lit(None).cast("decimal(12,2)").alias("scan_duration"), "findings")
    per_slot = findings.join(slots.select("slot", F.col("name").alias("repo_name")), "repo_name").withColumn(
        "rule_order", F.xxhash64("rule"))
    render.write_documents(render.render_daily_report(view, per_slot, ("line_no", "start", "rule_order")), path)


# --- scanner outputs ----------------------------------------------------------------------------

SCANS_COLUMNS = sc.SCAN_RESULT_COLUMNS


def scan_output_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load raw scanner outputs, de-duplicate, derive statuses, quarantine unreadable envelopes and
    upsert the scans table (partitioned by UTC day); write unpacked findings. Returns the scans table."""
    raw = Tables(spark, base).scan_outputs
    outputs = so.dedupe_scan_outputs(raw)
    out = dataset_dir(spark, base, "ingest")
    bad = so.with_envelope(outputs).where(F.col("stdout").isNotNull() & ~F.col("_parsed")).select(
        "run_id", "slot", "repo_name", "scanned_at", "recorded_at", F.lit("unparseable_envelope").alias("reason"))
    bad = bad.withColumn("day", utc_date(F.col("scanned_at")))
    upsert(spark, bad, f"{out}/quarantine", ["run_id", "slot"], "day")
    scans = sc.scan_results(outputs).withColumn("day", utc_date(F.col("scanned_at")))
    upsert(spark, scans, f"{out}/scans", ["run_id", "slot"], "day")
    found = so.normalize_findings(outputs).select(*so.NORMALIZED_COLUMNS, "scanned_at").withColumn(
        "day", utc_date(F.col("scanned_at"))).drop("scanned_at")
    upsert(spark, found, f"{out}/findings", ["run_id", "slot", "finding_index"], "day")
    return read_or_empty(spark, f"{out}/scans", scans).select(*SCANS_COLUMNS)


def daily_rollup_run(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Total the scans of the day before ``as_of`` (by default of the last day with scans), write that
    day's cumulative report and upsert its ledger line."""
    raw = Tables(spark, base).scan_outputs
    outputs = so.dedupe_scan_outputs(sc.scanned_on(raw, sc.day_before(raw, as_of)))
    results = sc.scan_results(outputs, keep_size_text=True)
    day = checkpointed(sc.ledger_line(sc.daily_totals(results)))
    if day.isEmpty():
        return day
    out = dataset_dir(spark, base, "rollup")
    findings = so.normalize_findings(outputs)
    doc = render.render_cumulative_report(results, findings, day)
    render.write_documents(doc, f"{out}/cumulative_reports")
    upsert(spark, day.select("date", "line"), f"{out}/ledger", ["date"], "date")
    return day.select("date", "repos", "files", "findings", "duration", "line")


LEDGER_HEADER = "| Date | Repositories | Files | Findings | Duration |\n|---|---|---|---|---|"


def summary_ledger_table(spark: SparkSession, base: str) -> DataFrame:
    """Upsert every day's ledger line by date, rewrite the ledger document (one header line, then the
    lines in date order) and return the ledger rows."""
    results = sc.results_from_raw(Tables(spark, base).scan_outputs)
    lines = sc.ledger_line(sc.daily_totals(results)).select("date", "line")
    path = dataset_dir(spark, base, "ledger")
    upsert(spark, lines, path, ["date"], "date")
    ledger = read_or_empty(spark, path, lines).select("date", "line")
    write_ledger_document(ledger, dataset_dir(spark, base, "ledger_document"))
    return ledger


def write_ledger_document(ledger: DataFrame, path: str) -> None:
    """The ledger as one Markdown file: a single header line, then one line per day in date order.

    One row per day is small (a line per calendar day), so the document is written by one task.
    """
    header = ledger.sparkSession.createDataFrame([(0, None, LEDGER_HEADER)], "part int, date date, line string")
    body = ledger.select(F.lit(1).alias("part"), "date", "line")
    (header.unionByName(body).repartition(1).sortWithinPartitions("part", "date").select("line")
     .write.mode("overwrite").text(path))


# --- report archive -----------------------------------------------------------------------------

def report_archive_import(spark: SparkSession, base: str) -> DataFrame:
    """Turn archived daily reports into daily totals, writing the parsed blocks as imported scans."""
    parsed = rp.parse_daily_reports(Tables(spark, base).daily_reports)
    out = dataset_dir(spark, base, "archive")
    blocks = parsed.withColumn("source_report_id", F.col("report_id"))
    upsert(spark, blocks, f"{out}/scans", ["report_id", "block"], "report_date")
    imported = read_or_empty(spark, f"{out}/scans", blocks).select(*rp.PARSED_COLUMNS)
    return rp.archive_daily_totals(imported)


# --- runs over what earlier runs left -------------------------------------------------------------

def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Write whole partitions; the others of the table stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


def catalog_sweep_run(spark: SparkSession, base: str, count: int = 20, seed: int = fnd.DEFAULT_SEED) -> DataFrame:
    """Scan the whole catalog once, as successive runs of ``count`` targets from the saved cursor on.

    The histories of all open runs are scanned in one pass. Each run's cursor is saved after its results;
    started again after a stop, the job takes up the runs without a saved cursor. Once any input table has
    changed, a new sweep starts, with tables of its own."""
    t = Tables(spark, base)
    state = state_of(t.watchlist, t.cursor_history, t.change_log, t.git_objects, t.scan_rules)
    out = dataset_dir(spark, base, "sweep", f"by_{count}", state)
    cursor = cat.saved_cursor(t.cursor_history).first()
    slots = checkpointed(cat.sweep_slots(cat.read_catalog(t.watchlist), cursor["cursor"], cursor["last_run"], count))
    cursors = slots.select("run_id", "next_index").distinct()
    done = read_or_empty(spark, f"{out}/cursors", cursors).select("run_id")
    todo = checkpointed(slots.join(done, "run_id", "left_anti"))
    if not todo.isEmpty():
        names = todo.select(F.col("name").alias("repo_name")).distinct()
        log_lines = t.change_log.join(names, "repo_name", "left_semi")
        scan = fnd.HistoryScan(spark, log_lines, t.git_objects, all_rules(load_rules(t.scan_rules)), seed=seed)
        _check_masking(scan.materialize(leak_check=True))
        runs = todo.select("run_id", F.col("name").alias("repo_name")).distinct()
        replace_partitions(scan.scan_history().join(runs, "repo_name"), f"{out}/findings", "run_id")
        figures = hist.files_scanned(scan.repos, scan.wanted).join(fnd.finding_counts(scan.repos, scan.findings()), "repo_name")
        results = todo.join(figures.withColumnRenamed("repo_name", "name"), "name", "left").na.fill(0, ["files_scanned", "findings"])
        replace_partitions(results, f"{out}/results", "run_id")
        replace_partitions(cursors.join(todo.select("run_id"), "run_id", "left_semi"), f"{out}/cursors", "run_id")
    empty = slots.withColumns({"files_scanned": F.lit(0).cast("bigint"), "findings": F.lit(0).cast("bigint")})
    return read_or_empty(spark, f"{out}/results", empty).select(
        F.col("run_id").cast("bigint").alias("run_id"), "slot", "position", "name", "next_index", "files_scanned", "findings")


def scan_delta_run(spark: SparkSession, base: str) -> DataFrame:
    """Per successful scan, the findings that are new, repeated or gone since the repository's previous
    successful scan; the new ones are written, masked, to their own table."""
    outputs = so.dedupe_scan_outputs(Tables(spark, base).scan_outputs)
    scans = checkpointed(sc.with_previous_scan(sc.scan_results(outputs)))
    found = so.normalize_findings(outputs).select("run_id", "slot", *sc.FINDING_KEY, "risk", "match")
    changes = checkpointed(sc.finding_changes(scans, found))
    fresh = changes.where(F.col("in_scan") & ~F.col("in_previous")).drop("in_scan", "in_previous")
    fresh.write.mode("overwrite").parquet(dataset_dir(spark, base, "new_findings"))
    return sc.scan_deltas(scans, changes)


def ledger_repair_run(spark: SparkSession, base: str) -> DataFrame:
    """The daily ledger with days without recorded scans filled from archived reports; days without
    either are named, and left out of the written ledger."""
    t = Tables(spark, base)
    archived = rp.archive_totals(rp.parse_daily_reports(t.daily_reports))
    days = checkpointed(sc.repaired_totals(sc.daily_totals(sc.results_from_raw(t.scan_outputs)), t.daily_reports, archived))
    lines = sc.ledger_line(days.where(F.col("source") != "missing")).select("date", "line")
    upsert(spark, lines, dataset_dir(spark, base, "repaired_ledger"), ["date"], "date")
    return days
