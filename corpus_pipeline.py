"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

``STAGES`` names the steps in order. Each takes (spark, docs, sf_dir), where docs is what the step
before has left and sf_dir the folder with ``labels`` and ``benchmark``, and returns a DataFrame.
``run`` writes each result as Parquet in the session's shared checkpoint folder and reads it again for
the next step, so a lost executor never costs more than the step at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.llm import decontamination, line_dedup, mixing, quality, simhash
from leakaudit.llm.common import spare
from leakaudit.llm.queries import QUALITY_BOUND
from leakaudit.session import require_checkpoint_dir
from leakaudit.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept; the rules learn from the labelled ones."""
    score = spare(docs, "score")
    rules = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, rules, score).where(F.col(score) >= QUALITY_BOUND).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds; n_chars follows the text."""
    out = line_dedup.dedup_lines(docs)
    return out.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.keep_one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: fixed-length blocks of words by shard and slot, with the ids they come from."""
    return mixing.Mix(docs).texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("benchmark", remove_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table; returns the mix."""
    root = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
