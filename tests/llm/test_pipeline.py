"""The pipeline's stages on the given tables, and held-out accuracy of the two models."""

import corpus_pipeline
from pyspark.sql import functions as F

from leakaudit.llm import queries


def test_models_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").join(
        spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality"), "doc_id", "left")
    languages = queries.identify_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scores = queries.score_documents(spark, sf001).where("held_out").join(truth.where("quality is not null"), "doc_id")
    assert scores.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_stages_keep_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
