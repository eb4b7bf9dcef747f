"""Holding what was scanned, reported and stored against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit.functions.timefmt import utc_date

FINDING = ["rule", "filepath", "commit_id", "line_num"]


def reconciled_reports(results: DataFrame, blocks: DataFrame, reports: DataFrame) -> DataFrame:
    """Recorded scans beside published report blocks, by date and repository, with the first problem found.

    A date's cumulative reports count only if it has no daily one. ``blocks`` are parsed with ``clean``.
    """
    daily = reports.where("kind = 'daily'").select("report_date").distinct().withColumn("has_daily", F.lit(True))
    counted = blocks.join(daily, "report_date", "left").where(
        "kind = 'daily' or (kind = 'cumulative' and has_daily is null)")
    recorded = results.select(
        utc_date(F.col("scanned_at")).alias("date"), "repo_name", F.lit(1).alias("scan"), (F.col("status") == "ok").cast("int").alias("ok"),
        F.col("files_scanned").alias("recorded_files"), F.col("findings").alias("recorded_findings"))
    reported = counted.select(
        F.col("report_date").alias("date"), "repo_name", F.lit(1).alias("block"), F.col("clean").cast("int").alias("clean"),
        F.col("files_scanned").alias("reported_files"), F.col("findings").alias("reported_findings"))
    sums = {"scans": "scan", "blocks": "block", "ok_scans": "ok", "clean_blocks": "clean"} | {
        c: c for c in ("recorded_files", "reported_files", "recorded_findings", "reported_findings")}
    both = recorded.unionByName(reported, allowMissingColumns=True).groupBy("date", "repo_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in sums.items()])
    problem = (F.when(F.col("blocks") == 0, "not_reported").when(F.col("scans") == 0, "not_recorded")
               .when((F.col("scans") > F.col("ok_scans")) & (F.col("clean_blocks") > F.col("ok_scans")), "failed_as_clean")
               .when((F.col("scans") != F.col("blocks")) | (F.col("recorded_files") != F.col("reported_files"))
                     | (F.col("recorded_findings") != F.col("reported_findings")), "different"))
    return both.withColumn("problem", problem)


def latest_ok_scans(results: DataFrame, repos: DataFrame) -> DataFrame:
    """The latest successful scan of each repository in ``repos``."""
    figures = F.struct("scanned_at", "run_id", "slot", "files_scanned")
    return results.where("status = 'ok'").join(repos, "repo_name", "left_semi").groupBy("repo_name").agg(
        F.max(figures).alias("s")).select("repo_name", "s.*")


def held_against_history(scans: DataFrame, reported: DataFrame, expected: DataFrame) -> DataFrame:
    """Findings that a scan reported or should have, known by rule, path, commit and line, each once.

    ``expected`` are the history's masked findings; those committed after the scan, or at no known time, do not
    count. A finding reported without a commit cannot be confirmed."""
    due = expected.join(scans.select("repo_name", "scanned_at"), "repo_name").where("commit_date <= scanned_at").select(
        "repo_name", *FINDING, F.struct("commit_date", "match", "context", "risk", "score").alias("shown"), F.lit(True).alias("due"))
    told = reported.join(scans.select("run_id", "slot", F.col("repo_name")), ["run_id", "slot"]).select(
        "repo_name", *FINDING, F.lit(None).cast(due.schema["shown"].dataType).alias("shown"), F.lit(False).alias("due"))
    return due.unionByName(told).groupBy("repo_name", *FINDING).agg(
        F.max("shown").alias("shown"), F.bool_or("due").alias("expected"), F.bool_or(~F.col("due")).alias("reported"))


def missed_counts(scans: DataFrame, versions: DataFrame, held: DataFrame) -> DataFrame:
    """Per scan: the file versions it should have read, and its confirmed, missed and unconfirmed findings."""
    files = versions.join(scans.select("repo_name", "scanned_at"), "repo_name").where("commit_date <= scanned_at").groupBy(
        "repo_name").agg(F.count(F.lit(1)).alias("history_files"))
    expected, reported = F.col("expected"), F.col("reported")
    counts = held.groupBy("repo_name").agg(
        F.count_if(expected & reported).alias("confirmed"), F.count_if(expected & ~reported).alias("missed"),
        F.count_if(reported & ~expected).alias("unconfirmed"))
    return scans.join(files, "repo_name", "left").join(counts, "repo_name", "left").na.fill(
        0, ["history_files", "confirmed", "missed", "unconfirmed"]).select(
        "repo_name", "run_id", "slot", "scanned_at", "history_files", "files_scanned", "confirmed", "missed", "unconfirmed")
