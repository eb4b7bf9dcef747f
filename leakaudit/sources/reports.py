"""Reading archived Markdown scan reports back into per-repository metrics.

Each report is exploded into numbered lines; fence state and block membership come from running
counts over one report's lines (a window bounded by that document), and each block's metrics are the
first unfenced lines of the expected forms. Headings inside fenced context and finding headings
(``####``) never start a block, and a missing ``---`` separator never merges two blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_METRICS = {
    "repo_url": r"^\*\*URL:\*\*\s*(.*?)\s*$",
    "files_scanned": r"^- \*\*Files Scanned:\*\*\s*(.*?)\s*$",
    "branches": r"^- \*\*Branches:\*\*\s*(.*?)\s*$",
    "size_label": r"^- \*\*Size:\*\*\s*(.*?)\s*$",
    "duration": r"^- \*\*Duration:\*\*\s*(.*?)\s*$",
    "findings": r"^- \*\*Findings:\*\*\s*(.*?)\s*$",
}

PARSED_COLUMNS = ["report_id", "report_date", "kind", "block", "repo_name", "repo_url", "files_scanned",
                  "branches", "size_label", "duration", "findings"]


def report_lines(reports: DataFrame) -> DataFrame:
    """One row per line of each report with fence state and block number (-1 before the first block)."""
    lines = reports.select("report_id", "report_date", "kind",
                           F.posexplode(F.split(F.col("body"), "\n", -1)).alias("i", "line"))
    line = F.regexp_replace(F.col("line"), "\r$", "")
    lines = lines.withColumn("line", line)
    is_fence = F.col("line").startswith("```")
    before = Window.partitionBy("report_id").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("report_id").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("_fence", is_fence.cast("int"))
    lines = lines.withColumn("fenced", is_fence | (F.pmod(F.coalesce(F.sum("_fence").over(before), F.lit(0)), F.lit(2)) == 1))
    start = ~F.col("fenced") & F.col("line").startswith("### ")
    lines = lines.withColumn("block_start", start)
    return lines.withColumn("block", (F.sum(F.col("block_start").cast("int")).over(upto) - 1).cast("int"))


def _first_in_block(value: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), F.col("i")))


CLEAN_LINE = "*No secrets detected.*"


def parse_daily_reports(reports: DataFrame, clean: bool = False) -> DataFrame:
    """One row per repository block; with ``clean``, also whether the block says that nothing was found."""
    lines = report_lines(reports).where(F.col("block") >= 0)
    unfenced = ~F.col("fenced")
    extracted = {
        name: F.when(unfenced & F.col("line").rlike(rx), F.regexp_extract(F.col("line"), rx, 1))
        for name, rx in BLOCK_METRICS.items()
    }
    heading = F.when(F.col("block_start"), F.trim(F.substring(F.col("line"), 5, 1 << 30)))
    agg = lines.groupBy("report_id", "report_date", "kind", "block").agg(
        _first_in_block(heading).alias("repo_name"),
        *[_first_in_block(v).alias(k) for k, v in extracted.items()],
        F.bool_or(unfenced & (F.col("line") == CLEAN_LINE)).alias("clean"))
    number = r"^([0-9]+(?:\.[0-9]+)?)s?$"
    return agg.select(
        "report_id", "report_date", "kind", "block", "repo_name", "repo_url",
        F.col("files_scanned").try_cast("bigint").alias("files_scanned"),
        F.col("branches").try_cast("bigint").alias("branches"),
        "size_label",
        F.when(F.col("duration").rlike(number), F.regexp_extract("duration", number, 1))
        .try_cast("decimal(12,2)").alias("duration"),
        F.col("findings").try_cast("bigint").alias("findings"),
        *(["clean"] if clean else []),
    )


def archive_daily_totals(parsed: DataFrame) -> DataFrame:
    """Per report date (daily reports only): blocks, files, findings and exact duration, as printed."""
    return archive_totals(parsed).where(F.col("kind") == "daily").drop("kind")


def archive_totals(parsed: DataFrame) -> DataFrame:
    """Per report date and kind: blocks, files, findings and exact duration, as printed."""
    return parsed.groupBy(F.col("report_date").alias("date"), "kind").agg(
        F.count(F.lit(1)).alias("repos"),
        F.coalesce(F.sum("files_scanned"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.sum("findings"), F.lit(0)).cast("bigint").alias("findings"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("decimal(18,2)").alias("duration"))
