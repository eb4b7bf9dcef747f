"""Damaged input keeps what is sound in it. All values are made up for the tests."""

from pyspark.sql import functions as F

from leakaudit.functions.findings import synthetic_lookalike
from leakaudit.functions.text import decode_utf8_dropping_invalid
from leakaudit.operators import detection
from leakaudit.operators.history import branch_counts
from leakaudit.operators.rules import Rule
from leakaudit.sources.scan_outputs import is_json_object, normalize_findings


def found(spark, pattern, text):
    rule = Rule(rule="r", kind="secret", region=None, risk="HIGH", validator=None, pattern=pattern, score=1.0, confidence=1.0, suggestion="")
    df = spark.createDataFrame([("b", text)], "blob_id string, text string")
    return detection.detect(df, [rule], context=True, keep_value=True).orderBy("start").collect()


def test_spans_of_repeated_nested_and_optional_groups(spark):
    assert [(r.start, r.value) for r in found(spark, r"id=([0-9]{2};)+", "id=12;34;")] == [(6, "34;")]
    assert [(r.start, r.value) for r in found(spark, r"(?:pwd=([a-z]+))", "pwd pwd=pwd")] == [(8, "pwd")]
    assert [(r.start, r.value) for r in found(spark, r"a(b)?", "a ab")] == [(3, "b")]


def test_a_repeated_value_is_masked_in_every_context(spark):
    rows = found(spark, r"password = (\w+)|mail", "password = hunter22\nhunter22 password = other1\n")
    assert [r.context for r in rows] == ["password = [r]", "[r] password = [r]"]


def test_no_match_holds_a_value_of_its_text(spark):
    rule = Rule(rule="r", kind="secret", region=None, risk="HIGH", validator=None, pattern=r"= (\S+)", score=1.0, confidence=1.0, suggestion="")
    text = "a = очень-тайный-пароль\nb = 7\n" + "".join(f"c = {i:030}\n" for i in range(9)) + "d = abcdefgh\n"
    df = spark.createDataFrame([("b", text)], "blob_id string, text string")
    rows = detection.detect(df, [rule], context=True, synthetic_seed=1, leak_check=True, keep_value=True).orderBy("start").collect()
    assert rows[0].match == "[r]" and len(rows[-1].match) == 8 and not any(r.leaks for r in rows)
    assert not any(r.value in x.match for r in rows for x in rows)


def test_draws_do_not_single_out_the_value(spark):
    rows = spark.range(200).select(synthetic_lookalike(F.lit("7"), F.lit(1), F.col("id")).alias("one"),
                                   synthetic_lookalike(F.lit("123-45-6789"), F.lit(1), F.col("id")).alias("s")).collect()
    assert all(r.one != "7" and r.s != "123-45-6789" for r in rows)
    assert all({r.s[i] for r in rows} == set("0123456789") for i in (0, 1, 2, 4, 5, 7, 8, 9, 10))


def test_text_after_json_is_no_object(spark):
    texts = ['{"a":1}', ' {"a":[1]}\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(is_json_object(F.col("t"))).collect()] == [True, True] + [False] * 6


def test_a_genuine_replacement_character_stays(spark):
    df = spark.createDataFrame([(bytearray("a�b".encode() + b"\xff\xc3c"),)], "b binary")
    assert df.select(decode_utf8_dropping_invalid(F.col("b"))).first()[0] == "a�bc"


def test_blank_refs_are_no_branches(spark):
    df = spark.createDataFrame([("o/r", 0, "\t"), ("o/r", 1, " \r"), ("o/r", 2, "  origin/main")], "repo_name string, line_no int, ref string")
    assert branch_counts(df).first().branches_count == 1


def test_one_odd_finding_costs_no_other(spark):
    body = '{"findings": [3, {"rule": "a", "line_num": 4, "risk": "LOW"}, "x", null, {"rule": "b", "line_num": "5", "risk": "HIGH"}]}'
    df = spark.createDataFrame([(1, 0, "o/r", body)], "run_id long, slot int, repo_name string, stdout string").withColumn(
        "scanned_at", F.current_timestamp())
    assert [(r.finding_index, r.rule, r.line_num) for r in normalize_findings(df).collect()] == [(1, "a", 4), (4, "b", 5)]
