"""Jobs that hold the catalog, the scans, the reports and the stored history against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.functions.findings import DEFAULT_SALT, pseudonymous_lines
from leakaudit.operators import catalog as cat
from leakaudit.operators import detection as det
from leakaudit.operators import findings as fnd
from leakaudit.operators import history as hist
from leakaudit.operators import reconciliation as rec
from leakaudit.operators import scans as sc
from leakaudit.operators.known_values import known_places_in
from leakaudit.operators.lineage import leak_origins
from leakaudit.operators.rules import all_rules, load_rules
from leakaudit.session import checkpointed, dataset_dir
from leakaudit.sources import changelog as cl
from leakaudit.sources import reports as rp
from leakaudit.sources import scan_outputs as so
from leakaudit.sources.tables import Tables


def catalog_upkeep_run(spark: SparkSession, base: str) -> DataFrame:
    """The catalog without repeated targets and with scanned discoveries marked as validated. Writes it, and
    the cursor from which rotation goes on without leaving a target out."""
    t = Tables(spark, base)
    cursor = cat.saved_cursor(t.cursor_history).first()["cursor"]
    tidy = checkpointed(cat.tidied_catalog(cat.read_catalog(t.watchlist), cursor, sc.results_from_raw(t.scan_outputs)))
    tidy.select(*cat.CATALOG_COLUMNS).write.mode("overwrite").parquet(dataset_dir(spark, base, "upkeep", "catalog"))
    tidy.where("is_next").select(F.col("idx").alias("next_index")).write.mode("overwrite").parquet(
        dataset_dir(spark, base, "upkeep", "cursor"))
    return tidy


def sweep_timetable(spark: SparkSession, base: str, count: int = 100, workers: int = 5, limit: int = 3500) -> DataFrame:
    """How long each run of a full catalog sweep will take, from the latest known scan time of each target; a
    target without one is given the longest time a scan may take."""
    t = Tables(spark, base)
    catalog = cat.read_catalog(t.watchlist)
    cursor = cat.saved_cursor(t.cursor_history).first()
    slots = cat.sweep_slots(catalog, cursor["cursor"], cursor["last_run"], count).drop("next_index")
    latest = sc.results_from_raw(t.scan_outputs).where("status = 'ok' and scan_duration is not null").groupBy(
        F.col("repo_url").alias("url")).agg(F.max_by("scan_duration", F.struct("scanned_at", "run_id", "slot")).alias("seen"))
    timed = slots.join(catalog.select("position", "url"), "position").join(latest, "url", "left").select(
        "run_id", "slot", "position", "name", F.col("seen").isNotNull().alias("known"),
        F.coalesce("seen", F.lit(limit)).cast("decimal(12,2)").alias("duration"))
    return cat.timetable(timed, workers).select(
        "run_id", "slot", "position", "name", "known", "duration", "starts_at", "ends_at", "run_seconds")


def report_reconciliation_run(spark: SparkSession, base: str) -> DataFrame:
    """Scans never reported, reports without a scan, and failed scans published as clean."""
    t = Tables(spark, base)
    return rec.reconciled_reports(sc.results_from_raw(t.scan_outputs), rp.parse_daily_reports(t.daily_reports, clean=True), t.daily_reports)


def missed_findings_audit(spark: SparkSession, base: str, seed: int = fnd.DEFAULT_SEED) -> DataFrame:
    """Each repository's latest successful scan held against its stored history. The findings that it missed
    are written, masked, as a table."""
    t = Tables(spark, base)
    outputs = so.dedupe_scan_outputs(t.scan_outputs)
    scans = checkpointed(rec.latest_ok_scans(sc.scan_results(outputs), hist.repo_names(t.change_log)))
    scan = fnd.HistoryScan(spark, t.change_log, t.git_objects, all_rules(load_rules(t.scan_rules)), seed=seed)
    held = checkpointed(rec.held_against_history(scans, so.normalize_findings(outputs).drop("repo_name"), scan.findings()))
    held.where("expected and not reported").select("repo_name", *rec.FINDING, "shown.*").write.mode("overwrite").parquet(
        dataset_dir(spark, base, "missed_findings"))
    return rec.missed_counts(scans, scan.wanted, held)


def leak_origin_run(spark: SparkSession, base: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Every leaked value traced back through edits, renames and copies to the commit that brought it in, with
    the versions and paths it reached."""
    t = Tables(spark, base)
    versions = cl.filter_changes(cl.explode_changes(t.change_log, lineage=True))
    found = det.detect(det.blob_texts(t.git_objects), all_rules(load_rules(t.scan_rules)), salt=salt)
    return leak_origins(checkpointed(versions), found.select("blob_id", "rule", "fingerprint"))


def report_redaction_run(spark: SparkSession, base: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """The archived reports, safe to publish: author names become pseudonyms, and every value known from
    repository contents is masked wherever it stands. Writes the redacted reports."""
    t = Tables(spark, base)
    known = det.detect(det.blob_texts(t.git_objects), all_rules(load_rules(t.scan_rules)), keep_value=True).select("rule", "value")
    lines = t.daily_reports.withColumn("lines", pseudonymous_lines(F.col("body"), salt))
    named = lines.select("report_id", "report_date", "kind", F.array_join("lines.line", "\n").alias("body"),
                         F.size(F.filter("lines.replaced", lambda x: x)).cast("bigint").alias("authors"))
    places = known_places_in(named.select(F.col("report_id").alias("text_id"), F.col("body").alias("text")), known, ["rule"])
    found = places.groupBy(F.col("text_id").alias("report_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "rule", "length"))).alias("found"))
    none = F.array().cast("array<struct<start:int,rule:string,length:int>>")
    masked = named.join(found, "report_id", "left").withColumn("m", det.masking(F.col("body"), F.coalesce("found", none), False))
    path = dataset_dir(spark, base, "redacted_reports")
    masked.select("report_id", "report_date", "kind", F.col("m.text").alias("redacted_body"), "authors",
                  F.col("m.regions").cast("bigint").alias("regions")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
