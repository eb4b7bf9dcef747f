"""Queries that render or read Markdown reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.functions.findings import DEFAULT_SALT, author_key
from leakaudit.operators import scans as sc
from leakaudit.sinks import render
from leakaudit.sources import reports as rp
from leakaudit.sources import scan_outputs as so
from leakaudit.sources.tables import Tables


def _inputs(spark: SparkSession, base: str, pseudonymous: bool = False, salt: str = DEFAULT_SALT):
    outputs = so.dedupe_scan_outputs(Tables(spark, base).scan_outputs)
    results = sc.scan_results(outputs, keep_size_text=True)
    findings = so.normalize_findings(outputs)
    if pseudonymous:
        findings = findings.withColumn(
            "commit_author", F.when(F.col("commit_author").isNotNull(), author_key(F.col("commit_author"), salt)))
    return results, findings


def render_findings(spark: SparkSession, base: str, pseudonymous: bool = False) -> DataFrame:
    """One Markdown block per reported finding (authors as stable pseudonyms on request)."""
    _, findings = _inputs(spark, base, pseudonymous)
    return render.render_findings(findings)


def render_daily_report(spark: SparkSession, base: str, pseudonymous: bool = False) -> DataFrame:
    """Fragments (date, ordinal, text) of one Markdown report per UTC day."""
    results, findings = _inputs(spark, base, pseudonymous)
    return render.render_daily_report(results, findings)


def render_cumulative_report(spark: SparkSession, base: str, pseudonymous: bool = False) -> DataFrame:
    """Fragments (date, ordinal, text) of each day's end-of-day report."""
    results, findings = _inputs(spark, base, pseudonymous)
    return render.render_cumulative_report(results, findings, sc.daily_totals(results))


def parse_daily_reports(spark: SparkSession, base: str) -> DataFrame:
    """Per-repository scan metrics recovered from the archived Markdown reports."""
    return rp.parse_daily_reports(Tables(spark, base).daily_reports).select(*rp.PARSED_COLUMNS)
