"""Stored objects, each read once, without moving their content."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakaudit.session import checkpointed

MOST_COPIES = 500_000


def one_of_each(git_objects: DataFrame) -> DataFrame:
    """``git_objects`` with one row for each blob_id.

    Copies are told apart by the file and row number they are stored at. Only ids and places are compared;
    the places of further copies, about 100 bytes each, go to all tasks, which skip them while they read.
    With more than ``MOST_COPIES`` of them, or rows that come from no file, copies meet in a shuffle instead.
    """
    try:
        placed = git_objects.withColumn("_place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return git_objects.dropDuplicates(["blob_id"])
    places = placed.select("blob_id", "_place")
    copied = places.groupBy(F.col("blob_id").alias("_copied")).agg(F.min("_place").alias("_first"), F.count("*").alias("_copies")).where("_copies > 1")
    further = copied.agg(F.sum(F.col("_copies") - 1)).first()[0] or 0
    if further > MOST_COPIES:
        return git_objects.dropDuplicates(["blob_id"])
    if not further:
        return git_objects
    others = places.join(copied, F.col("blob_id").eqNullSafe(F.col("_copied"))).where("_place != _first").select(
        "_place", F.xxhash64("blob_id").alias("_id"))
    return placed.withColumn("_id", F.xxhash64("blob_id")).join(F.broadcast(others), ["_place", "_id"], "left_anti").drop("_place", "_id")


def spread(git_objects: DataFrame) -> DataFrame:
    """``git_objects`` over all cores: a table in fewer files than there are cores is dealt out by id."""
    cores = git_objects.sparkSession.sparkContext.defaultParallelism
    return git_objects if len(git_objects.inputFiles()) >= cores else git_objects.repartition(cores, "blob_id")


BITS_PER_ID = 16
MOST_BITS = 1 << 31


def wanted_only(git_objects: DataFrame, ids: DataFrame) -> DataFrame:
    """The objects whose blob_id is in ``ids``, without moving the content of others.

    A bitmap of the wanted ids (two bytes for each, at most 256 MB) goes to all tasks, which drop nearly all
    other objects while they read; the few that pass by chance go in the exact join that follows.
    """
    ids = checkpointed(ids.select("blob_id").where("blob_id is not null").distinct())
    return possibly_wanted(git_objects, ids).join(ids, "blob_id", "left_semi")


def possibly_wanted(git_objects: DataFrame, ids: DataFrame) -> DataFrame:
    bits = min(MOST_BITS, BITS_PER_ID * max(ids.count(), 1))

    def place() -> Column:
        return F.pmod(F.xxhash64("blob_id"), F.lit(bits)) + 1

    segments = ids.select(F.bitmap_bucket_number(place()).alias("_segment"), F.bitmap_bit_position(place()).alias("_bit")).groupBy(
        "_segment").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    marked = git_objects.withColumns({"_segment": F.bitmap_bucket_number(place()), "_bit": F.bitmap_bit_position(place())})
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return marked.join(F.broadcast(segments), "_segment").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).drop(
        "_segment", "_bit", "_bits")
