"""Table writes: keyed upserts into partitioned Parquet tables and catalog persistence.

An upsert rewrites only the partitions that new rows touch: existing rows of those partitions are
merged with the new ones (new wins per key), the merge is checkpointed to the session's shared
checkpoint folder so the write never reads the files it replaces, and the touched partitions are
overwritten with dynamic partition overwrite. Re-running with the same rows changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakaudit.session import checkpointed, path_exists


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc("_prio"))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_prio")


def upsert(spark: SparkSession, new_rows: DataFrame, path: str, keys: list[str], partition_by: str) -> None:
    """Insert or replace rows by ``keys`` in a Parquet table partitioned by ``partition_by``.

    New rows are materialized once (checkpoint) so their plan is not run twice; rows of one partition
    value are spread over tasks by key, so a large partition is written in parallel.
    """
    fresh = checkpointed(new_rows)
    if fresh.isEmpty():
        return
    fresh = fresh.withColumn("_prio", F.lit(1))
    if path_exists(spark, path):
        touched = fresh.select(partition_by).distinct()
        existing = spark.read.parquet(path).join(touched, partition_by, "left_semi").select(*new_rows.columns)
        merged = _latest_per_key(existing.withColumn("_prio", F.lit(0)).unionByName(fresh), keys)
        merged = checkpointed(merged)
    else:
        merged = _latest_per_key(fresh, keys)
    (merged.repartition(partition_by, *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path))


def append_new_by_key(spark: SparkSession, rows: DataFrame, path: str, key: str) -> int:
    """Append rows whose ``key`` is not already in the table; returns how many were appended.

    ``rows`` must be small and bounded by the caller (it is counted before writing).
    """
    if path_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti")
    rows = checkpointed(rows)
    n = rows.count()
    if n > 0:
        rows.write.mode("append").parquet(path)
    return n


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or an empty DataFrame shaped like ``like`` when nothing was written yet."""
    if path_exists(spark, path):
        try:
            return spark.read.parquet(path)
        except Exception as err:  # a folder without data files has no schema to read
            if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    return spark.createDataFrame([], like.schema)
