"""Parsing exported history (``git log --all --raw`` lines) into commits and changed paths.

Each file line belongs to the nearest commit header above it in its repository; a header with fewer
than three fields is none, so the files below it stay with the last sound one and are still scanned. A plain window
partitioned by repository would send a whole repository to one task, and one repository can hold a
large share of all lines. Instead lines are cut into fixed ``line_no`` buckets and shuffled by (repository,
bucket), once: copies are removed and owners found inside each bucket, and lines before a bucket's first
header take the last header of earlier buckets from a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakaudit.functions.text import unquote_git_path
from leakaudit.functions.timefmt import parse_iso_instant

HEADER_PREFIX = "COMMIT|"
ZERO_ID = "0" * 40
BUCKET_BITS = 16  # 65,536 line numbers per bucket


def dedupe_lines(change_log: DataFrame) -> DataFrame:
    """Lines with their bucket, shuffled by it. Rows equal in (repo_name, line_no) are copies of one line; rows
    without a repository, a line number or a line carry no history and are left out."""
    present = F.col("repo_name").isNotNull() & F.col("line_no").isNotNull() & F.col("line").isNotNull()
    bucketed = change_log.where(present).withColumn("bucket", F.shiftright("line_no", BUCKET_BITS))
    # all later grouping is by these two columns and more, so this shuffle serves it as well
    return bucketed.repartition("repo_name", "bucket").dropDuplicates(["repo_name", "bucket", "line_no"])


def _classified(lines: DataFrame) -> DataFrame:
    """Lines with their kind and, on header lines, the parsed header as one struct."""
    rest = F.substring(F.col("line"), len(HEADER_PREFIX) + 1, 1 << 30)
    fields = F.split(rest, r"\|", -1)
    n = F.size(fields)
    is_header = F.col("line").startswith(HEADER_PREFIX) & (n >= 3)
    header = F.struct(
        F.col("line_no").alias("header_line_no"),
        F.element_at(fields, 1).alias("commit_id"),
        F.array_join(F.slice(fields, 2, F.greatest(n - 2, F.lit(0))), "|").alias("commit_author"),
        F.element_at(fields, -1).alias("date_text"),
    )
    return lines.select(
        "repo_name", "line_no", "line",
        F.col("line").startswith(":").alias("is_file"),
        F.when(is_header, header).alias("_header"), "bucket",
    )


def owned_lines(change_log: DataFrame) -> DataFrame:
    """De-duplicated lines, each with ``owner``: the nearest header at or above it, as a struct
    (header_line_no, commit_id, commit_author, date_text).

    The header travels with the window itself (the max of a struct led by its line number is the
    latest header), so no join back to the headers is needed.
    """
    lines = _classified(dedupe_lines(change_log))
    in_bucket = Window.partitionBy("repo_name", "bucket").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("_own", F.max("_header").over(in_bucket))
    per_bucket = lines.groupBy("repo_name", "bucket").agg(F.max("_header").alias("_bucket_last"))
    earlier = Window.partitionBy("repo_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("repo_name", "bucket", F.max("_bucket_last").over(earlier).alias("_carry"))
    return (
        lines.join(carry, ["repo_name", "bucket"], "left")
        .withColumn("owner", F.coalesce("_own", "_carry"))
        .drop("_own", "_carry")
    )


def _owner_columns() -> list:
    return [
        F.col("owner.commit_id").alias("commit_id"),
        F.col("owner.commit_author").alias("commit_author"),
        parse_iso_instant(F.col("owner.date_text")).alias("commit_date"),
    ]


def parse_change_log(change_log: DataFrame) -> DataFrame:
    """One row per commit header: repo_name, header_line_no, commit_id, commit_author, commit_date, n_files."""
    owned = owned_lines(change_log)
    headers = owned.where(F.col("_header").isNotNull()).select(
        "repo_name", F.col("line_no").alias("header_line_no"), F.col("_header").alias("owner"))
    files = (
        owned.where(F.col("is_file") & F.col("owner").isNotNull())
        .groupBy("repo_name", F.col("owner.header_line_no").alias("header_line_no"))
        .agg(F.count(F.lit(1)).cast("int").alias("n_files"))
    )
    return headers.join(files, ["repo_name", "header_line_no"], "left").select(
        "repo_name", "header_line_no", *_owner_columns(),
        F.coalesce("n_files", F.lit(0)).cast("int").alias("n_files"))


def explode_changes(change_log: DataFrame, lineage: bool = False) -> DataFrame:
    """One row per file line under a valid header, with modes, ids, status and unquoted paths.

    A line with fewer than its five fields names no change and gives no row. With ``lineage`` each row also has
    old_id, the object it replaced (null for none), and header_line_no, the place of its commit.
    """
    files = owned_lines(change_log).where(F.col("is_file") & F.col("owner").isNotNull())
    meta = F.substring(F.substring_index(F.col("line"), "\t", 1), 2, 1 << 30)
    parts = F.split(meta, " ", -1)
    paths = F.split(F.substring(F.col("line"), F.length(F.substring_index(F.col("line"), "\t", 1)) + 2, 1 << 30),
                    "\t", -1)

    def object_id(field: int) -> Column:
        return F.nullif(F.get(parts, F.lit(field)), F.lit(ZERO_ID))

    return files.where(F.size(parts) >= 5).select(
        "repo_name", "line_no", *_owner_columns(),
        F.get(parts, F.lit(4)).alias("status"),
        F.get(parts, F.lit(0)).alias("old_mode"),
        F.get(parts, F.lit(1)).alias("new_mode"),
        unquote_git_path(F.element_at(paths, 1)).alias("old_path"),
        unquote_git_path(F.element_at(paths, -1)).alias("filepath"),
        object_id(3).alias("blob_id"),
        *([object_id(2).alias("old_id"), F.col("owner.header_line_no").alias("header_line_no")] if lineage else []),
    )


SCANNED_STATUS_PREFIXES = ("A", "M", "R", "C")


def filter_changes(changes: DataFrame) -> DataFrame:
    """Adds, modifications, renames and copies; deletions and type changes are dropped."""
    return changes.where(F.substring("status", 1, 1).isin(*SCANNED_STATUS_PREFIXES))
