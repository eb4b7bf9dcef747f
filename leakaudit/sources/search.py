"""Saved repository-search responses: one row per returned item.

Bodies are parsed with a declared response schema; a body that is not one complete JSON object
(empty, truncated, an error page) gives no rows and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.functions.timefmt import parse_iso_instant
from leakaudit.sources.scan_outputs import is_json_object

ITEM_SCHEMA = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("clone_url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("fork", T.BooleanType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("total_count", T.LongType()),
    T.StructField("incomplete_results", T.BooleanType()),
    T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
])

ITEM_COLUMNS = ["page_id", "item_index", "full_name", "clone_url", "language", "description", "stars",
                "updated_at", "query", "fetched_at"]


def flatten_search_pages(pages: DataFrame) -> DataFrame:
    parsed = pages.where(is_json_object(F.col("body"))).select(
        "page_id", "query", "fetched_at", F.from_json("body", RESPONSE_SCHEMA).alias("r"))
    items = parsed.select("page_id", "query", "fetched_at", F.posexplode("r.items").alias("item_index", "it"))
    items = items.where(F.col("it.full_name").isNotNull() & F.col("it.clone_url").isNotNull())
    return items.select(
        "page_id", F.col("item_index").cast("int").alias("item_index"),
        F.col("it.full_name").alias("full_name"), F.col("it.clone_url").alias("clone_url"),
        F.lower(F.col("it.language")).alias("language"), F.col("it.description").alias("description"),
        F.col("it.stargazers_count").alias("stars"),
        parse_iso_instant(F.col("it.updated_at")).alias("updated_at"),
        "query", "fetched_at",
    )
