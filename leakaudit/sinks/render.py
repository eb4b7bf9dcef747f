"""Markdown reports of scans and their findings.

A report comes as fragments (date, ordinal, text): ``ordinal`` is built from the keys of the scan and
the finding, so fragments sort into the day's document without being numbered in one place.
``write_documents`` writes them in that order. Values are escaped for Markdown tables (pipes) and
inline code (backticks). ``leakaudit.sources.reports`` reads the blocks of each scan back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakaudit.functions.timefmt import utc_date, utc_wallclock


def _cell(c: Column) -> Column:
    """One table cell; an absent value prints as a dash."""
    text = F.coalesce(c.cast("string"), F.lit("-"))
    return F.replace(F.regexp_replace(text, r"[\r\n]+", " "), F.lit("|"), F.lit("\\|"))


def _code(c: Column) -> Column:
    return F.concat(F.lit("`"), F.replace(F.coalesce(c, F.lit("")), F.lit("`"), F.lit("'")), F.lit("`"))


def _row(*cells: Column) -> Column:
    return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |\n"))


def finding_markdown() -> Column:
    """One masked finding: what and where in the heading, who and when in a table, its line, the next step."""
    context = F.replace(F.coalesce(F.col("context"), F.lit("")), F.lit("```"), F.lit("'''"))
    when = F.date_format(utc_wallclock(F.col("commit_date")), "yyyy-MM-dd HH:mm")
    return F.concat(
        F.lit("#### "), _cell(F.col("risk")), F.lit(" "), _cell(F.col("rule")), F.lit(", "), _code(F.col("filepath")),
        F.lit(" line "), _cell(F.col("line_num")),
        F.lit("\n\n| Masked value | Commit | Author | Committed (UTC) | Score | Confidence |\n|---|---|---|---|---|---|\n"),
        _row(_code(F.col("match")), _cell(F.substring("commit_id", 1, 10)), _cell(F.col("commit_author")), _cell(when),
             _cell(F.col("score")), _cell(F.col("confidence"))),
        F.when(F.length(context) > 0, F.concat(F.lit("\n```\n"), context, F.lit("\n```\n"))).otherwise(F.lit("")),
        F.when(F.length("suggestion") > 0, F.concat(F.lit("\nTo do: "), F.col("suggestion"), F.lit("\n"))).otherwise(F.lit("")))


def render_findings(findings: DataFrame) -> DataFrame:
    """One Markdown block per normalized finding."""
    return findings.select("run_id", "slot", "finding_index", finding_markdown().alias("text"))


OUTCOMES = {"fetch_failed": "Not scanned: the repository could not be fetched.",
            "timeout": "Not scanned: the scanner ran out of time.",
            "scan_failed": "Not scanned: the scanner gave no readable result."}


def _scan_markdown() -> Column:
    """One scan: the metrics, in the form in which archived reports are read, and a line when no finding follows."""
    def metric(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"- **{name}:** "), F.coalesce(value.cast("string"), F.lit("Unknown")), F.lit("\n"))

    outcome = F.when(F.col("findings") == 0, F.lit("\nNothing found.\n")).otherwise(F.lit(""))
    for status, text in OUTCOMES.items():
        outcome = F.when(F.col("status") == status, F.lit(f"\n{text}\n")).otherwise(outcome)
    return F.concat(
        F.lit("### "), F.col("repo_name"), F.lit("\n\n**URL:** "), F.col("repo_url"), F.lit("\n\n"),
        metric("Files Scanned", F.col("files_scanned")), metric("Branches", F.col("branches_count")),
        metric("Size", F.col("size_text")), metric("Duration", F.concat(F.col("scan_duration").cast("string"), F.lit("s"))),
        metric("Findings", F.col("findings")), outcome)


def _ordinal(*keys: Column) -> Column:
    return F.array(*[k.cast("bigint") for k in keys])


def _day_body(results: DataFrame, findings: DataFrame, within_scan: tuple[str, ...]) -> DataFrame:
    """A fragment for each scan, followed by one for each of its findings."""
    scans = results.withColumn("date", utc_date(F.col("scanned_at")))
    key = [F.unix_micros("scanned_at"), F.col("run_id"), F.col("slot")]
    blocks = scans.select("date", _ordinal(*key).alias("ordinal"), _scan_markdown().alias("text"))
    found = findings.drop("scanned_at").join(
        scans.where(F.col("status") == "ok").select("run_id", "slot", "date", "scanned_at"), ["run_id", "slot"])
    order = _ordinal(*key, *[F.col(c) for c in within_scan])
    return blocks.unionByName(found.select("date", order.alias("ordinal"), finding_markdown().alias("text")))


def render_daily_report(results: DataFrame, findings: DataFrame,
                        within_scan: tuple[str, ...] = ("finding_index",)) -> DataFrame:
    """Fragments of one report per UTC day: a title, then each scan with its findings.

    The columns ``within_scan`` order the findings of a scan."""
    title = F.concat(F.lit("# Repository scans of "), F.date_format("date", "yyyy-MM-dd"), F.lit("\n"))
    days = results.select(utc_date(F.col("scanned_at")).alias("date")).distinct()
    header = days.select("date", _ordinal(F.lit(-1)).alias("ordinal"), title.alias("text"))
    return header.unionByName(_day_body(results, findings, within_scan))


def render_cumulative_report(results: DataFrame, findings: DataFrame, totals: DataFrame) -> DataFrame:
    """Fragments of the end-of-day report: the day's totals as a table, then the day's scans."""
    header = F.concat(
        F.lit("# Totals of "), F.date_format("date", "yyyy-MM-dd"), F.lit("\n\n| Of all scans | |\n|---|---|\n"),
        _row(F.lit("Repositories"), _cell(F.col("repos"))), _row(F.lit("Files"), _cell(F.col("files"))),
        _row(F.lit("Findings"), _cell(F.col("findings"))), _row(F.lit("Seconds"), _cell(F.col("duration"))))
    return totals.select("date", _ordinal(F.lit(-1)).alias("ordinal"), header.alias("text")).unionByName(
        _day_body(results, findings, ("finding_index",)))


def write_documents(fragments: DataFrame, path: str) -> None:
    """The reports as text under ``path/date=YYYY-MM-DD``, replacing only the days present.

    A long day is written by several tasks: its files, read in the order of their names, are its report."""
    (fragments.repartitionByRange("date", "ordinal").sortWithinPartitions("date", "ordinal").select("date", "text")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").text(path))
