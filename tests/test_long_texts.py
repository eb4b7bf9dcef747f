"""Long texts are searched, masked and audited in small batches, so that memory does not grow with them."""

import functools

import pytest
from pyspark.sql import functions as F

from leakaudit.functions.batches import BATCH_BYTES, BATCH_CONF
from leakaudit.operators import detection as det
from leakaudit.operators import masking_audit
from leakaudit.operators.rules import load_rules, starter_rules

TEXT = "a few made-up words\n" * 50_000 + "mail made.up@example.org\n"  # about 1 MB, invented for the test


@pytest.fixture
def small_batches(spark, monkeypatch):
    """Every Python step fails on a batch that is more than a text above the bound."""
    plain, most = F.arrow_udf, BATCH_BYTES + 2 * len(TEXT)

    def checked(function, ddl):
        @functools.wraps(function)
        def step(*columns):
            size = sum(c.nbytes for c in columns)
            if size > most:
                raise MemoryError(f"a batch of {size} bytes")
            return function(*columns)

        return plain(step, ddl)

    spark.conf.unset(BATCH_CONF)
    monkeypatch.setattr(F, "arrow_udf", checked)


def long_texts(spark):
    return spark.range(60).select(F.col("id").cast("string").alias("blob_id"), F.lit(TEXT).alias("text"))


def test_detection_reads_long_texts_in_small_batches(spark, small_batches):
    rows = det.detect(long_texts(spark).coalesce(1), load_rules(starter_rules(spark)), context=True).collect()
    assert len(rows) == 60
    assert {(r.rule, r.start, r.line_num, r.context) for r in rows} == {("email", TEXT.index("made.up"), 50_001, "mail [email]")}


def test_masking_audit_reads_long_texts_in_small_batches(spark, small_batches):
    objects = long_texts(spark).select("blob_id", F.lit("blob").alias("obj_type"), F.col("text").cast("binary").alias("content"))
    shown = F.when(F.col("id") == 7, "mail made.up@example.org").otherwise("mail [email]")
    written = spark.range(60).select(F.col("id").cast("string").alias("blob_id"), F.lit("[email]").alias("match"), shown.alias("context"))
    result = masking_audit.audit(written, objects, load_rules(starter_rules(spark))).first()
    assert tuple(result) == (60, 1)


def test_masking_audit_reads_the_context_of_many_values_once(spark, small_batches):
    line = "made.up@example.org " * 20_000  # one line of invented addresses, 400 KB
    objects = spark.createDataFrame([("a", "blob", line.encode())], "blob_id string, obj_type string, content binary")
    context = F.lit("[email] " * 20_000)
    written = spark.range(200).select(
        F.lit("a").alias("blob_id"), F.concat(F.lit("look-alike "), "id").alias("match"),
        F.when(F.col("id") < 150, context).otherwise("made.up@example.org").alias("context"))
    leaking = spark.createDataFrame([("a", "made.up@example.org", None)] * 3, "blob_id string, match string, context string")
    result = masking_audit.audit(written.unionByName(leaking), objects, load_rules(starter_rules(spark))).first()
    assert tuple(result) == (203, 53)


def test_a_line_with_many_values_is_masked_once():
    text = "made.up@example.org " * 1000  # one line of invented addresses
    found = [{"start": 20 * i, "rule": "email", "length": 19, "value": "made.up@example.org"} for i in range(1000)]
    out = det.masked(text, found, True)
    assert out["contexts"] == ["[email] " * 1000]
    assert [line["context"] for line in out["lines"]] == [0] * 1000
