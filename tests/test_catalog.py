import pytest
from pyspark.sql import functions as F

from leakaudit.operators import catalog as cat
from leakaudit.plans import catalog
from leakaudit.plans import catalog_sql
from tests.oracle import diff, spark_rows, sql_rows

CASES = [
    ("flatten_search_pages", catalog.flatten_search_pages, catalog_sql.FLATTEN_SEARCH_PAGES_SQL),
    ("project_targets", catalog.project_targets, catalog_sql.PROJECT_TARGETS_SQL),
    ("top_by_language", catalog.top_by_language, catalog_sql.TOP_BY_LANGUAGE_SQL),
    ("curate_catalog", catalog.curate_catalog, catalog_sql.CURATE_CATALOG_SQL),
    ("search_recent", catalog.search_recent, catalog_sql.SEARCH_RECENT_SQL),
    ("new_targets", catalog.new_targets, catalog_sql.NEW_TARGETS_SQL),
    ("merge_catalog", catalog.merge_catalog, catalog_sql.MERGE_CATALOG_SQL),
    ("read_catalog", catalog.read_catalog, catalog_sql.READ_CATALOG_SQL),
    ("rotate_batch", catalog.rotate_batch, catalog_sql.ROTATE_BATCH_SQL),
    ("advance_cursor", catalog.advance_cursor, catalog_sql.ADVANCE_CURSOR_SQL),
    ("cursor_replay", catalog.cursor_replay, catalog_sql.CURSOR_REPLAY_SQL),
    ("next_scan_forecast", catalog.next_scan_forecast, catalog_sql.NEXT_SCAN_FORECAST_SQL),
    ("catalog_staleness", catalog.catalog_staleness, catalog_sql.CATALOG_STALENESS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    base = request.getfixturevalue(folder)
    df = query(spark, base)
    got = spark_rows(df, df.columns)
    want = sql_rows(base, sql, df.columns)
    assert got == want, diff(got, want)


def test_numbering_of_a_large_unordered_catalog(spark):
    # 300,000 made-up targets whose positions have gaps
    rows = spark.range(300_000).select(
        (F.col("id") * 3 + 5).alias("position"), F.concat(F.lit("o/r"), "id").alias("name"),
        F.concat(F.lit("u"), "id").alias("url"), F.lit(None).cast("string").alias("status")).orderBy(F.xxhash64("id"))
    numbered = cat.read_catalog(rows)
    assert numbered.where(F.col("idx") * 3 + 5 != F.col("position")).count() == 0
    assert numbered.select("idx").distinct().count() == 300_000
    runs = rows.select(((F.col("position") - 5) / 3).cast("bigint").alias("run_id"), F.lit(20).alias("scan_count"))
    runs = runs.withColumn("next_index", F.pmod((F.col("run_id") + 1) * 20, F.lit(7001)))
    replay = cat.cursor_replay(runs, spark.createDataFrame([(7001,)], "_n bigint"))
    assert replay.where("agrees").count() == 300_000
