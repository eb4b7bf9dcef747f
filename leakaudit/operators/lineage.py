"""Where leaked values came from: file versions linked to the ones they replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakaudit.session import checkpointed


def with_predecessor(versions: DataFrame) -> DataFrame:
    """``versions`` with ``previous``: the line_no of the version that each one replaced, null for none.

    That is the nearest one of an older commit (further down the log) which left the replaced object at the old
    path. Both sides are sorted together by path and object, so no pairs of them are made.
    """
    place = ["repo_name", "path", "object"]
    left = versions.select("repo_name", F.col("filepath").alias("path"), F.col("blob_id").alias("object"), "header_line_no",
                           F.col("line_no").alias("left_by"), F.lit(None).cast("bigint").alias("line_no"))
    sought = versions.select("repo_name", F.col("old_path").alias("path"), F.col("old_id").alias("object"), "header_line_no",
                             F.lit(None).cast("bigint").alias("left_by"), "line_no")
    older = Window.partitionBy(*place).orderBy(F.desc("header_line_no")).rangeBetween(Window.unboundedPreceding, -1)
    both = left.unionByName(sought).where("object is not null").withColumn("previous", F.min("left_by").over(older))
    found = both.where("line_no is not null and previous is not null").select("repo_name", "line_no", "previous")
    return versions.join(found, ["repo_name", "line_no"], "left")


def leak_origins(versions: DataFrame, values: DataFrame) -> DataFrame:
    """One row per repository, value and the version that brought it in, with the versions and paths it reached.

    ``versions`` are changed paths with their lineage, ``values`` the (blob_id, rule, fingerprint) of detections.
    Every version that holds a value points to the one it took the value from. Pointers are then followed in
    doubled steps, so a chain of a million versions takes 20 rounds.
    """
    value = ["repo_name", "rule", "fingerprint"]
    holders = checkpointed(with_predecessor(versions).join(values.distinct(), "blob_id").select(
        *value, "line_no", "previous", "commit_id", "commit_date", "filepath"))
    sources = holders.select(*value, F.col("line_no").alias("previous"), F.lit(True).alias("held"))
    links = checkpointed(holders.join(sources, [*value, "previous"], "left").select(
        *value, "line_no", F.when(F.col("held"), F.col("previous")).otherwise(F.col("line_no")).alias("origin")))
    moved = True
    while moved:
        further = links.select(*value, F.col("line_no").alias("origin"), F.col("origin").alias("next"))
        links = checkpointed(links.join(further, [*value, "origin"]).select(
            *value, "line_no", F.col("next").alias("origin"), (F.col("next") != F.col("origin")).alias("moved")))
        moved = not links.where("moved").isEmpty()
    reached = links.join(holders.select(*value, "line_no", "filepath"), [*value, "line_no"]).groupBy(
        *value, F.col("origin").alias("line_no")).agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("filepath").alias("paths"))
    return reached.join(holders.drop("previous"), [*value, "line_no"]).select(
        "repo_name", "line_no", "rule", "fingerprint", "commit_id", "commit_date", "filepath", "versions", "paths")
