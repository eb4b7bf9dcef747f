"""History operators: content lookup, quarantine and per-repository history metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit.functions.text import decode_utf8_dropping_invalid, human_size
from leakaudit.operators.objects import one_of_each


def object_index(git_objects: DataFrame) -> DataFrame:
    """One small row per object id: blob_id, obj_type, size, text_empty.

    Only these few columns are de-duplicated (copies share an id), so object content never crosses
    the network for a lookup.
    """
    raw = F.col("content").cast("string")
    # only content with invalid bytes needs decoding to know whether any text is left
    empty = (F.when(F.length(F.col("content")) == 0, F.lit(True))
             .when(F.is_valid_utf8(raw), F.lit(False))
             .otherwise(F.length(decode_utf8_dropping_invalid(F.col("content"))) == 0))
    return (
        git_objects.select(
            "blob_id", "obj_type", "size",
            F.when(F.col("obj_type") == "blob", empty).alias("text_empty"),
        )
        .groupBy("blob_id")
        .agg(F.first("obj_type").alias("obj_type"), F.first("size").alias("size"),
             F.first("text_empty").alias("text_empty"))
    )


def decode_text(git_objects: DataFrame) -> DataFrame:
    """One row per distinct blob id of type blob: text, valid_utf8, n_chars."""
    raw = F.col("content").cast("string")
    text = decode_utf8_dropping_invalid(F.col("content"))
    return (
        one_of_each(git_objects.where(F.col("obj_type") == "blob"))
        .select("blob_id", text.alias("text"), F.is_valid_utf8(raw).alias("valid_utf8"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def resolve_contents(wanted: DataFrame, objects: DataFrame) -> DataFrame:
    """Each wanted version with its object's type and size and why it cannot be scanned, if so."""
    joined = wanted.join(objects, "blob_id", "left")
    reason = (
        F.when(F.col("blob_id").isNull() | F.col("obj_type").isNull(), F.lit("missing"))
        .when(F.col("obj_type") != "blob", F.lit("not_blob"))
        .when(F.col("text_empty"), F.lit("empty"))
    )
    return joined.select(
        "repo_name", "line_no", "commit_id", "filepath", "blob_id", "obj_type", "size",
        reason.alias("skip_reason"), *[c for c in ("commit_author", "commit_date") if c in wanted.columns],
    )


def quarantine(resolved: DataFrame) -> DataFrame:
    """The versions a scan cannot read, each with its reason."""
    return resolved.where(F.col("skip_reason").isNotNull()).select(
        "repo_name", "line_no", "commit_id", "filepath", "blob_id", F.col("skip_reason").alias("reason"))


def files_scanned(repos: DataFrame, wanted: DataFrame) -> DataFrame:
    """Attempted versions per repository (before content lookup); 0 for repositories with none."""
    counts = wanted.groupBy("repo_name").agg(F.count(F.lit(1)).alias("files_scanned"))
    return repos.join(counts, "repo_name", "left").select(
        "repo_name", F.coalesce("files_scanned", F.lit(0)).cast("bigint").alias("files_scanned"))


def repo_names(change_log: DataFrame) -> DataFrame:
    return change_log.select("repo_name").distinct()


def branch_counts(remote_refs: DataFrame) -> DataFrame:
    """Remote branches per repository: non-blank refs that are not alias lines (->)."""
    counted = F.col("ref").rlike(r"\S") & ~F.col("ref").contains("->")
    return remote_refs.dropDuplicates(["repo_name", "line_no"]).groupBy("repo_name").agg(
        F.count_if(counted).cast("bigint").alias("branches_count"))


def repo_sizes(repos: DataFrame, changes: DataFrame, objects: DataFrame) -> DataFrame:
    """Bytes of the distinct blobs a repository's history names, with a human label."""
    blobs = objects.where(F.col("obj_type") == "blob").select("blob_id", "size")
    used = changes.where(F.col("blob_id").isNotNull()).select("repo_name", "blob_id").distinct()
    sizes = used.join(blobs, "blob_id").groupBy("repo_name").agg(F.sum("size").alias("size_bytes"))
    out = repos.join(sizes, "repo_name", "left").select(
        "repo_name", F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"))
    return out.withColumn("size_label", human_size(F.col("size_bytes")))


def commit_activity_by_month(commits: DataFrame) -> DataFrame:
    """Per repository and UTC month: commits, distinct authors, changed paths (from n_files)."""
    from leakaudit.functions.timefmt import utc_month

    return (
        commits.where(F.col("commit_date").isNotNull())
        .withColumn("month", utc_month(F.col("commit_date")))
        .groupBy("repo_name", "month")
        .agg(F.count(F.lit(1)).alias("commits"),
             F.countDistinct("commit_author").alias("authors"),
             F.sum("n_files").cast("bigint").alias("file_changes"))
    )


def blob_reuse_stats(wanted: DataFrame) -> DataFrame:
    """Per repository: versions with an object id, distinct ids, and their ratio."""
    return (
        wanted.where(F.col("blob_id").isNotNull())
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("blob_id").alias("distinct_blobs"))
        .withColumn("reuse_ratio", F.col("versions").cast("double") / F.col("distinct_blobs"))
    )
