"""Per-slot scan results and their roll-ups by run and by day."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit.functions.text import size_label_bytes
from leakaudit.functions.timefmt import utc_date
from leakaudit.operators.ordering import global_index
from leakaudit.session import checkpointed
from leakaudit.sources import scan_outputs as so

SCAN_RESULT_COLUMNS = ["run_id", "slot", "repo_name", "repo_url", "scanned_at", "status", "files_scanned",
                       "branches_count", "repo_size_bytes", "scan_duration", "findings"]


def scan_results(outputs: DataFrame, keep_size_text: bool = False) -> DataFrame:
    """Exactly one row per (run_id, slot), with an explicit status for every failure kind.

    ``outputs`` should already hold one row per (run_id, slot) (see ``dedupe_scan_outputs``).
    """
    e = so.with_envelope(outputs)
    status = (
        F.when(F.col("clone_status") != "ok", F.lit("fetch_failed"))
        .when(F.col("scanner_status") == "timeout", F.lit("timeout"))
        .when((F.col("scanner_status") == "not_started") | ~F.col("_parsed"), F.lit("scan_failed"))
        .otherwise(F.lit("ok"))
    )
    e = e.withColumn("status", status)
    ok = F.col("status") == "ok"
    files = F.coalesce(F.col("_env.files_scanned").try_cast("bigint"), F.lit(0))
    found = F.coalesce(F.size(F.col("_env.findings")), F.lit(0))
    found = F.when(found < 0, F.lit(0)).otherwise(found)
    return e.select(
        "run_id", "slot", "repo_name", "repo_url", "scanned_at", "status",
        F.when(ok, files).otherwise(F.lit(0)).cast("bigint").alias("files_scanned"),
        F.col("branches").try_cast("bigint").alias("branches_count"),
        size_label_bytes(F.col("size_label")).alias("repo_size_bytes"),
        F.when(ok, F.col("_env.scan_duration_seconds").try_cast("decimal(12,2)")).alias("scan_duration"),
        F.when(ok, found).otherwise(F.lit(0)).cast("bigint").alias("findings"),
        *([F.col("size_label").alias("size_text")] if keep_size_text else []),
    )


def results_from_raw(scan_outputs: DataFrame, keep_size_text: bool = False) -> DataFrame:
    """scan_results over raw, possibly re-delivered output rows."""
    return scan_results(so.dedupe_scan_outputs(scan_outputs), keep_size_text)


def daily_totals(results: DataFrame) -> DataFrame:
    """One row per UTC day with scans: scans, files, findings and the exact total duration."""
    return (
        results.withColumn("date", utc_date(F.col("scanned_at")))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("repos"),
             F.sum("files_scanned").cast("bigint").alias("files"),
             F.sum("findings").cast("bigint").alias("findings"),
             F.coalesce(F.sum("scan_duration"), F.lit(0)).cast("decimal(18,2)").alias("duration"))
    )


def day_before(scan_outputs: DataFrame, as_of: str | dt.date | None = None) -> dt.date | None:
    """The UTC day before ``as_of``; without one, the last day with scans (None when there is none)."""
    if as_of is None:
        return scan_outputs.agg(utc_date(F.max("scanned_at"))).first()[0]
    return dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=1)


def scanned_on(scan_outputs: DataFrame, day: dt.date | None) -> DataFrame:
    """The output rows of one UTC day, by a range that the Parquet scan can skip row groups with."""
    if day is None:
        return scan_outputs.where(F.lit(False))
    start, end = (F.lit(f"{d}T00:00:00Z").cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
    return scan_outputs.where((F.col("scanned_at") >= start) & (F.col("scanned_at") < end))


def run_summary(results: DataFrame) -> DataFrame:
    return results.groupBy("run_id").agg(
        F.min("scanned_at").alias("started_at"),
        F.count(F.lit(1)).alias("targets"),
        F.count_if(F.col("status") == "ok").alias("ok_scans"),
        F.count_if(F.col("status") != "ok").alias("failed"),
        F.sum("findings").cast("bigint").alias("findings"),
    ).withColumn("succeeded", F.col("failed") == 0)


def finding_trends(findings: DataFrame) -> DataFrame:
    """Findings by day, risk and rule with subtotals (levels 0 to 3), naming no repository.

    Repositories are numbered once, and each group keeps a bitmap of its numbers for every 32,768 of them. A
    level merges the bitmaps of the level below, so findings are read once and distinct counts stay exact."""
    keys = ["day", "risk", "rule"]
    per_repo = checkpointed(findings.groupBy(utc_date(F.col("scanned_at")).alias("day"), "risk", "rule", "repo_name").agg(
        F.count(F.lit(1)).alias("findings")))
    numbers = global_index(per_repo.select("repo_name").where("repo_name is not null").distinct(), ["repo_name"], "number")
    place = F.col("number") + 1
    group = checkpointed(per_repo.join(numbers, "repo_name", "left").withColumns(
        {"part": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)}).groupBy(*keys, "part").agg(
        F.sum("findings").alias("findings"), F.bitmap_construct_agg("bit").alias("held")))
    types, levels = dict(group.dtypes), []
    for level in range(len(keys) + 1):
        kept = keys[:len(keys) - level]
        total = group.groupBy(*kept).agg(
            F.sum("findings").alias("findings"), F.coalesce(F.sum(F.bitmap_count("held")), F.lit(0)).alias("repos"))
        levels.append(total.where("findings is not null").select(F.lit(level).alias("level"), *[
            (F.col(k) if k in kept else F.lit(None).cast(types[k])).alias(k) for k in keys], "findings", "repos"))
        group = group.groupBy(*kept[:-1], "part").agg(F.sum("findings").alias("findings"), F.bitmap_or_agg("held").alias("held"))
    return reduce(DataFrame.unionByName, levels)


def scan_throughput_daily(results: DataFrame) -> DataFrame:
    ok = results.where((F.col("status") == "ok") & (F.col("files_scanned") > 0))
    out = ok.withColumn("date", utc_date(F.col("scanned_at"))).groupBy("date").agg(
        F.count(F.lit(1)).alias("scans"),
        F.sum("files_scanned").cast("bigint").alias("files"),
        F.coalesce(F.sum("scan_duration"), F.lit(0)).cast("decimal(18,2)").alias("duration"))
    return out.withColumn(
        "files_per_second",
        F.when(F.col("duration") == 0, F.lit(None)).otherwise(F.col("files") / F.col("duration").cast("double")))


def scan_failure_rates(results: DataFrame) -> DataFrame:
    by = results.withColumn("date", utc_date(F.col("scanned_at"))).groupBy("date", "status").agg(
        F.count(F.lit(1)).alias("scans"))
    per_day = by.groupBy("date").agg(F.sum("scans").alias("_day"))
    return by.join(per_day, "date").select(
        "date", "status", "scans", (F.col("scans") / F.col("_day")).cast("double").alias("share"))


def approx_duration_quantiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    ok = results.where((F.col("status") == "ok") & (F.col("files_scanned") > 0) & F.col("scan_duration").isNotNull())
    q = F.percentile_approx(F.col("scan_duration").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return ok.withColumn("date", utc_date(F.col("scanned_at"))).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def ledger_line(totals: DataFrame) -> DataFrame:
    """``| date | repos | files | findings | duration s |`` per day."""
    line = F.format_string(
        "| %s | %s | %s | %s | %ss |",
        F.date_format(F.col("date"), "yyyy-MM-dd"), F.col("repos").cast("string"), F.col("files").cast("string"),
        F.col("findings").cast("string"), F.col("duration").cast("decimal(18,2)").cast("string"))
    return totals.withColumn("line", line)


FINDING_KEY = ["rule", "filepath", "line_num", "commit_id"]


def with_previous_scan(results: DataFrame) -> DataFrame:
    """Successful scans, each with the one before it of the same repository url.

    Neighbours are found by their place in one global order, so a url with very many scans is no group."""
    ok = results.where(F.col("status") == "ok").select("repo_url", "scanned_at", "run_id", "slot")
    placed = global_index(ok, ["repo_url", "scanned_at", "run_id", "slot"], "place")
    earlier = placed.select((F.col("place") + 1).alias("place"), F.col("repo_url").alias("_url"),
                            F.col("run_id").alias("previous_run_id"), F.col("slot").alias("previous_slot"))
    return placed.join(earlier, (placed["place"] == earlier["place"]) & placed["repo_url"].eqNullSafe(earlier["_url"]), "left").select(
        "run_id", "slot", "repo_url", "scanned_at", "previous_run_id", "previous_slot")


def finding_changes(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """One row per scan and finding of it or of its previous scan: whether each holds it, and the
    finding's masked text and risk. Findings equal in rule, path, line and commit are one."""
    now = findings.join(scans.select("run_id", "slot"), ["run_id", "slot"]).withColumn("_now", F.lit(True))
    following = scans.select(F.col("run_id").alias("_run"), F.col("slot").alias("_slot"),
                             F.col("previous_run_id").alias("run_id"), F.col("previous_slot").alias("slot"))
    before = findings.join(following, ["run_id", "slot"]).drop("run_id", "slot").withColumnsRenamed(
        {"_run": "run_id", "_slot": "slot"}).withColumn("_now", F.lit(False))
    return now.unionByName(before).groupBy("run_id", "slot", *FINDING_KEY).agg(
        F.bool_or("_now").alias("in_scan"), F.bool_or(~F.col("_now")).alias("in_previous"),
        F.max(F.when(F.col("_now"), F.struct("risk", "match"))).alias("_shown")).select(
        "run_id", "slot", *FINDING_KEY, "_shown.*", "in_scan", "in_previous")


def scan_deltas(scans: DataFrame, changes: DataFrame) -> DataFrame:
    """Per scan: how many findings are new, repeated and gone since its previous scan."""
    now, before = F.col("in_scan"), F.col("in_previous")
    counts = changes.groupBy("run_id", "slot").agg(
        F.count_if(now & ~before).alias("new_findings"), F.count_if(now & before).alias("repeated_findings"),
        F.count_if(~now & before).alias("gone_findings"))
    return scans.join(counts, ["run_id", "slot"], "left").na.fill(
        0, ["new_findings", "repeated_findings", "gone_findings"])


def repaired_totals(totals: DataFrame, reports: DataFrame, archived: DataFrame) -> DataFrame:
    """Every date from the first to the last known one, with the totals of its scans, else of its daily
    reports, else of its cumulative ones, and the source's name; nulls for a date that has none."""
    figures = ["repos", "files", "findings", "duration"]
    printed = reports.where(F.col("kind").isin("daily", "cumulative")).select(
        F.col("report_date").alias("date"), "kind").where(F.col("date").isNotNull()).distinct()
    printed = printed.join(archived, ["date", "kind"], "left").na.fill(0, figures)
    known = totals.where(F.col("date").isNotNull()).withColumn("kind", F.lit("scans")).unionByName(printed)
    rank = F.array_position(F.array(*map(F.lit, ("scans", "daily", "cumulative"))), F.col("kind"))
    best = known.groupBy("date").agg(F.min_by(F.struct("kind", *figures), rank).alias("b")).select("date", "b.*")
    span = best.agg(F.min("date").alias("low"), F.max("date").alias("high")).where(F.col("low").isNotNull())
    dates = span.select(F.explode(F.sequence("low", "high")).alias("date"))
    return dates.join(best, "date", "left").select("date", F.coalesce("kind", F.lit("missing")).alias("source"), *figures)
