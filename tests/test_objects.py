"""Stored objects are read once each, and their content stays where it is."""

import pytest
from pyspark.sql import functions as F

from leakaudit.operators import detection, history, objects
from leakaudit.operators.rules import STARTER_RULES, all_rules, load_rules
from leakaudit.sources.tables import read_table


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Objects in many files, every third one in several copies and some without an id. Values are made up."""
    path = str(tmp_path_factory.mktemp("objects")) + "/git_objects.parquet"
    rows = spark.range(400).select(
        F.when(F.col("id") % 97 > 0, F.format_string("%040x", F.col("id"))).alias("blob_id"), F.lit("blob").alias("obj_type"),
        F.lit(30).cast("long").alias("size"), F.concat(F.lit("mail ann"), "id", F.lit("@example.com\n")).cast("binary").alias("content"))
    copied = rows.where("size = 30").unionByName(rows.where(F.col("blob_id").endswith("3"))).unionByName(rows.where(F.col("blob_id").endswith("3")))
    copied.repartition(16, F.rand(1)).write.parquet(path)
    return read_table(spark, path.rsplit("/", 1)[0], "git_objects")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def moves_content(df):
    return any("content" in line for line in plan(df).splitlines() if any(x in line for x in ("Exchange", "Sort ", "SortAggregate")))


@pytest.mark.parametrize("most", [objects.MOST_COPIES, 3])
def test_one_row_for_each_id(stored, monkeypatch, most):
    monkeypatch.setattr(objects, "MOST_COPIES", most)
    got = objects.one_of_each(stored)
    assert moves_content(got) == (most == 3)
    want = stored.select("blob_id").distinct().count()
    assert got.count() == got.select("blob_id").distinct().count() == want
    assert history.decode_text(stored).count() == want


def test_detection_moves_no_content(spark, stored):
    rules = all_rules(load_rules(spark.createDataFrame(STARTER_RULES, read_schema())))
    texts = detection.blob_texts(stored)
    assert not moves_content(texts)
    found = detection.detect(texts, rules)
    assert found.count() == stored.select("blob_id").distinct().count()


def read_schema():
    from leakaudit.operators.rules import RULE_SCHEMA

    return RULE_SCHEMA


def test_single_files_are_dealt_out(spark, tmp_path):
    spark.range(100).selectExpr("cast(id as string) blob_id").coalesce(1).write.parquet(f"{tmp_path}/t")
    assert objects.spread(spark.read.parquet(f"{tmp_path}/t")).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_only_wanted_objects_pass(spark, stored):
    ids = spark.range(20).select(F.format_string("%040x", F.col("id") * 19).alias("blob_id"))
    got = objects.wanted_only(stored, ids)
    assert sorted(r.blob_id for r in got.collect()) == sorted(r.blob_id for r in stored.join(ids, "blob_id", "left_semi").collect())
    assert objects.possibly_wanted(stored, ids).count() < got.count() + 100 < stored.count()
    assert objects.wanted_only(stored, ids.limit(0)).count() == 0
