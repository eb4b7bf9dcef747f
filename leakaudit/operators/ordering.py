"""Dense numbering and running sums of a large ordered DataFrame without a single-partition window.

Rows are range-partitioned on the ordering columns, sorted within each partition and checkpointed with
their partition number and local place. Offsets per partition (one row per partition, a proven bound)
are derived from those very rows: range boundaries are sampled, so a second partitioning could deal
the rows differently. The ordering columns must make a total order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakaudit.session import checkpointed

_LOCAL_BITS = 33


def _ordered_partitions(df: DataFrame, order: list[Column | str], partitions: int | None) -> DataFrame:
    """``df`` in range partitions with the columns _part and _local, fixed in the checkpoint folder."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_mid", F.monotonically_increasing_id())
    return checkpointed(ordered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)).drop("_mid"))


def _offsets(parted: DataFrame, total: Column) -> DataFrame:
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(parted.groupBy("_part").agg(total.alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))


def global_index(df: DataFrame, order: list[Column | str], name: str = "idx",
                 partitions: int | None = None) -> DataFrame:
    """``df`` with its 0-based rank in ``order``."""
    parted = _ordered_partitions(df, order, partitions)
    return parted.join(_offsets(parted, F.count(F.lit(1))), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_part", "_local", "_offset")


def global_running_sum(df: DataFrame, order: list[Column | str], value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` in ``order``: local sums plus the totals of earlier partitions."""
    parted = _ordered_partitions(df, order, partitions)
    local = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = parted.withColumn("_sum", F.sum(value).over(local))
    return summed.join(_offsets(parted, F.sum(value)), "_part").withColumn(
        name, F.col("_offset") + F.col("_sum")).drop("_part", "_local", "_sum", "_offset")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row (broadcast equi-join on a constant key)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")
