"""Queries over scanner outputs: per-slot results and their roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.operators import scans as sc
from leakaudit.sources import scan_outputs as so
from leakaudit.sources.tables import Tables


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).scan_outputs


def _results(spark: SparkSession, base: str) -> DataFrame:
    return sc.results_from_raw(_raw(spark, base))


def dedupe_scan_outputs(spark: SparkSession, base: str) -> DataFrame:
    """One row per run slot with the number of delivered copies."""
    return so.dedupe_scan_outputs(_raw(spark, base))


def read_scan_outputs(spark: SparkSession, base: str) -> DataFrame:
    """File count, duration and finding count unpacked from each envelope, defaults for bad ones."""
    return so.read_scan_outputs(so.dedupe_scan_outputs(_raw(spark, base)))


def scan_results(spark: SparkSession, base: str) -> DataFrame:
    """One result row per run slot with an explicit status."""
    return _results(spark, base)


def normalize_findings(spark: SparkSession, base: str) -> DataFrame:
    """Masked findings unpacked from the envelopes, with field fallbacks filled."""
    return so.normalize_findings(so.dedupe_scan_outputs(_raw(spark, base))).select(*so.NORMALIZED_COLUMNS)


def daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Scans, files, findings and exact duration per UTC day."""
    return sc.daily_totals(_results(spark, base))


def previous_day(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Totals of the UTC day before ``as_of``, by default of the last day with scans."""
    raw = _raw(spark, base)
    return sc.daily_totals(sc.results_from_raw(sc.scanned_on(raw, sc.day_before(raw, as_of))))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: start, targets, successes, failures, findings and overall success."""
    return sc.run_summary(_results(spark, base))


def finding_trends(spark: SparkSession, base: str) -> DataFrame:
    """Reported findings by day, risk and rule with subtotals."""
    return sc.finding_trends(so.normalize_findings(so.dedupe_scan_outputs(_raw(spark, base))))


def scan_throughput_daily(spark: SparkSession, base: str) -> DataFrame:
    """Files per second per day over successful scans that read files."""
    return sc.scan_throughput_daily(_results(spark, base))


def scan_failure_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per day and status: scans and share of the day's scans."""
    return sc.scan_failure_rates(_results(spark, base))


def approx_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily p50, p90 and p99 durations of successful scans."""
    return sc.approx_duration_quantiles(_results(spark, base))


def summary_ledger(spark: SparkSession, base: str) -> DataFrame:
    """One ledger line per day."""
    return sc.ledger_line(sc.daily_totals(_results(spark, base))).select("date", "line")


def stream_finding_counts_batch(spark: SparkSession, base: str) -> DataFrame:
    """Reported findings and HIGH findings per repository (batch form of the running count)."""
    f = so.normalize_findings(so.dedupe_scan_outputs(_raw(spark, base)))
    return f.groupBy("repo_name").agg(F.count(F.lit(1)).alias("findings"),
                                      F.count_if(F.col("risk") == "HIGH").alias("high"))
