"""Decoding against Python, estimates against exact answers, and the laws of seeded sampling."""

import math

import pytest

from leakaudit.operators import catalog as cat
from leakaudit.plans import catalog, history, scans
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_text_matches_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duck(base).sql("SELECT blob_id, any_value(content) FROM git_objects WHERE obj_type = 'blob' GROUP BY blob_id").fetchall()
    want = {}
    for blob_id, content in rows:
        raw = bytes(content)
        text = raw.decode("utf-8", "ignore")
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        want[blob_id] = (text, valid, len(text))
    got = {r.blob_id: (r.text, r.valid_utf8, r.n_chars) for r in history.decode_text(spark, base).collect()}
    assert got == want


def test_duration_quantiles_are_within_rank_tolerance(spark, sf001):
    results = scans.scan_results(spark, sf001).where("status = 'ok' AND files_scanned > 0").collect()
    by_day = {}
    for r in results:
        if r.scan_duration is not None:
            by_day.setdefault(r.scanned_at.date(), []).append(float(r.scan_duration))
    for row in scans.approx_duration_quantiles(spark, sf001).collect():
        values = sorted(by_day[row.date])
        n = len(values)
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got in allowed


def test_distinct_author_estimates(spark, sf001):
    commits = history.parse_change_log(spark, sf001).collect()
    exact = {}
    for c in commits:
        exact.setdefault(c.repo_name, set()).add(c.commit_author)
    counts = {}
    for c in commits:
        counts[c.repo_name] = counts.get(c.repo_name, 0) + 1
    for r in history.approx_distinct_authors(spark, sf001).collect():
        assert r.commits == counts[r.repo_name]
        assert abs(r.authors - len(exact[r.repo_name])) <= 0.05 * len(exact[r.repo_name])


def test_sampling_laws(spark, sf001):
    rows = catalog.search_recent(spark, sf001, keyword="cli")
    all_rows = {(r.name, r.url) for r in rows.collect()}
    assert len(all_rows) > 20
    a = {(r.name, r.url) for r in cat.sample_targets(rows, 20, 1).collect()}
    b = {(r.name, r.url) for r in cat.sample_targets(rows, 20, 1).collect()}
    c = {(r.name, r.url) for r in cat.sample_targets(rows, 20, 2).collect()}
    assert a == b and len(a) == 20 and a <= all_rows and a != c
    seen = set()
    for seed in range(40):
        seen |= {(r.name, r.url) for r in cat.sample_targets(rows, 20, seed).collect()}
    assert len(seen) > 20
    small = rows.limit(5)
    assert {(r.name, r.url) for r in cat.sample_targets(small, 20, 1).collect()} == \
        {(r.name, r.url) for r in small.collect()}


def test_score_findings_copy_rule_attributes(spark, sf001):
    rules = {r[0]: r[1:] for r in duck(sf001).sql(
        "SELECT rule, risk, score, confidence, suggestion FROM scan_rules").fetchall()}
    rows = history.score_findings(spark, sf001).collect()
    assert rows
    for r in rows:
        assert (r.risk, r.score, r.confidence, r.suggestion) == rules[r.rule]
