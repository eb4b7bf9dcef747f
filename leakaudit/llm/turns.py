"""Places of turns in their conversations, found without bringing a conversation into one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.session import checkpointed


def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with their place among the rows of their conversation in this partition."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        lengths = np.diff(starts, append=len(ids))
        place = np.arange(len(ids)) - np.repeat(starts, lengths)
        if ids[0] == last:
            place[:lengths[0]] += seen
        last, seen = ids[-1], place[-1] + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64())], names=[*batch.schema.names, "place"])


def with_places(turns: DataFrame, *order: str) -> DataFrame:
    """``turns`` with ``place``, counted from 0 in each conv_id by the order columns (nulls first).

    Rows are sorted in range partitions, so a very long conversation spreads over many tasks; what the
    partitions before hold of a conversation is added from a table with one row for each partition.
    Rows equal in all order columns follow each other in any order.
    """
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["conv_id", *order, "tie"]
    rows = turns.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(tasks, *keys).sortWithinPartitions(
        *keys).drop("tie").withColumn("part", F.spark_partition_id())
    local = checkpointed(rows.mapInArrow(count_up, T.StructType([*rows.schema, T.StructField("place", T.LongType())])))
    ends = local.groupBy("part").agg(F.min("conv_id").alias("conv_id"), F.max(F.struct("conv_id", "place")).alias("last"))
    so_far = F.sum(F.col("last.place") + 1).over(Window.partitionBy("last.conv_id").orderBy("part"))
    before = F.lag(F.struct(F.col("last.conv_id").alias("conv_id"), F.col("so_far"))).over(Window.orderBy("part"))
    carried = ends.withColumn("so_far", so_far).withColumn("before", before).where("before.conv_id = conv_id").select(
        "part", "conv_id", F.col("before.so_far").alias("carried"))
    return local.join(F.broadcast(carried), ["part", "conv_id"], "left").withColumn(
        "place", F.col("place") + F.coalesce("carried", F.lit(0))).drop("part", "carried")
