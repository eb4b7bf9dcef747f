"""Catalog files: a JSON array of targets, where list order is the rotation order.

Imported once into a table (with an explicit ``position``) and read as Parquet afterwards; the
array is exploded with its index, so order survives without a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.session import path_exists

TARGET_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
]))

CATALOG_DDL = "position bigint, name string, url string, status string"


def read_catalog_json(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """Targets of a JSON array file in list order (position = index). A missing file is an empty
    catalog when ``missing_ok`` (discovery), else an error (a scan needs its catalog)."""
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], CATALOG_DDL)
        raise FileNotFoundError(path)
    doc = spark.read.text(path, wholetext=True)
    items = doc.select(F.posexplode(F.from_json("value", TARGET_SCHEMA)).alias("position", "t"))
    return items.select(F.col("position").cast("bigint").alias("position"), "t.name", "t.url", "t.status")


def write_catalog_json(catalog: DataFrame, path: str) -> None:
    """The catalog as one JSON array file in position order.

    A single file needs a single writer, but rows are streamed to it one per line in position order
    (the first element without a leading comma), never gathered into one row.
    """
    from leakaudit.operators.ordering import with_scalars

    first = catalog.agg(F.min("position").alias("_first"))
    item = F.to_json(F.struct("name", "url", "status"))
    body = with_scalars(catalog, first).select(
        F.lit(1).alias("part"), "position",
        F.concat(F.when(F.col("position") == F.col("_first"), F.lit("  ")).otherwise(F.lit(", ")), item).alias("value"))
    spark = catalog.sparkSession
    ends = spark.createDataFrame([(0, None, "["), (2, None, "]")], "part int, position bigint, value string")
    (body.unionByName(ends).repartition(1).sortWithinPartitions("part", "position").select("value")
     .write.mode("overwrite").text(path))
