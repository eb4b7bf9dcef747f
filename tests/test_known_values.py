"""Search for known values in texts, against plain substring tests."""

import random

from leakaudit.operators import known_values as kv
from leakaudit.plans import history
from tests import brute
from tests.oracle import duck


def test_values_of_all_lengths_are_found_where_they_stand(spark):
    # made up for the test: short alphabets, so that values share starts, ends and pieces
    draw = random.Random(3)

    def text(n):
        return "".join(draw.choice("ab😀é\n") for _ in range(n))

    texts = [(i, text(draw.randrange(400))) for i in range(60)] + [(60, None), (61, ""), (62, "x" * 300_000 + "ab")]
    values = [("r", text(n)) for n in range(1, 70)] + [("r", None), ("r", ""), ("s", "ab"), ("r", "ab"), ("r", "ab"), ("s", "x" * 1000)]
    values += [("t", t[a:a + n]) for _, t in texts[:30] for a, n in [(draw.randrange(50), draw.randrange(1, 300))]]
    found = kv.known_values_in(spark.createDataFrame(texts, "text_id int, text string"),
                               spark.createDataFrame(values, "rule string, value string"), ["rule"])
    got = {(r.text_id, r.rule): r["count"] for r in found.groupBy("text_id", "rule").count().collect()}
    want = {(i, rule): n for i, t in texts for rule in "rst"
            if (n := len({v for r, v in values if r == rule and v and v in (t or "")}))}
    assert got == want


def test_no_texts_or_values(spark):
    texts = spark.createDataFrame([(1, "abc")], "text_id int, text string")
    values = spark.createDataFrame([("r", "b")], "rule string, value string")
    assert kv.known_values_in(texts, values.limit(0), ["rule"]).count() == 0
    assert kv.known_values_in(texts.limit(0), values, ["rule"]).count() == 0


def test_published_reports(spark, odd, tmp_path):
    """The archived reports as they are, and again with detected values added to their bodies."""
    rules = brute.load_rules(odd)
    risk = {r["rule"]: r["risk"] for r in rules}
    known = {(d.rule, d.value) for d in brute.detections(odd, rules).itertuples()}
    for name in ("git_objects", "scan_rules"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd}/{name}.parquet")
    reports = duck(odd).sql("SELECT * FROM daily_reports").df()
    added = [value for _, value in sorted(known)[::7]]
    reports["body"] = [body + "".join(f"x{v}9" for v in added[i::len(reports) + 1]) for i, body in enumerate(reports.body)]
    reports["report_date"] = reports.report_date.dt.date
    reports.to_parquet(tmp_path / "daily_reports.parquet")
    for base in (odd, str(tmp_path)):
        want = {}
        for report, body in duck(odd).sql(f"SELECT report_id, body FROM '{base}/daily_reports.parquet'").fetchall():
            held = [rule for rule, value in known if value in body]
            want[report] = (len(held), sum(risk[r] == "HIGH" for r in held))
        got = {r.report_id: (r.leaked_values, r.high_values) for r in history.published_leak_audit(spark, base).collect()}
        assert got == want
    assert any(high for _, high in want.values())
