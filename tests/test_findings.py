"""History findings compared with a brute-force build from the reference SQL tables and plain-Python detections."""

import hashlib

import pandas as pd
import pytest

from leakaudit.plans import history
from leakaudit.plans import history_sql
from tests import brute
from tests.oracle import duck


def _versions(base):
    con = duck(base)
    resolved = con.sql(history_sql.RESOLVE_CONTENTS_SQL).df()
    changes = con.sql(history_sql.EXPLODE_CHANGES_SQL).df()
    return resolved, changes


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    base = request.getfixturevalue(request.param)
    resolved, changes = _versions(base)
    dets = brute.detections(base)
    rules = pd.DataFrame(brute.load_rules(base))[["rule", "risk"]]
    scanned = resolved[resolved.skip_reason.isna()].merge(
        changes[["repo_name", "line_no", "commit_author", "commit_date"]], on=["repo_name", "line_no"])
    findings = scanned.merge(dets, on="blob_id").merge(rules, on="rule")
    return base, resolved, changes, dets, findings


def _utc(ts):
    if ts is None or pd.isna(ts):
        return None
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def test_scan_history(spark, case):
    base, _, _, _, findings = case
    got = history.scan_history(spark, base).collect()
    key = lambda r: (r[0], int(r[1]), r[2], int(r[3]))
    want = sorted(((f.repo_name, f.line_no, f.rule, f.start), f.line_num, f.context, f.entropy, f.risk)
                  for f in findings.itertuples())
    have = sorted(((r.repo_name, r.line_no, r.rule, r.start), r.line_num, r.context, r.entropy, r.risk) for r in got)
    assert [(key(a[0]),) + a[1:] for a in have] == [(key(a[0]),) + a[1:] for a in want]
    values = set(findings.value)
    assert not any(r.match in values for r in got)


def test_counts_and_exposure(spark, case):
    base, resolved, _, _, findings = case
    got = {r.repo_name: r.findings for r in history.finding_counts(spark, base).collect()}
    repos = set(duck(base).sql("SELECT DISTINCT repo_name FROM change_log").df().repo_name)
    want = findings.groupby("repo_name").size().to_dict()
    assert got == {r: want.get(r, 0) for r in repos}
    got = {(r.repo_name, r.rule): (r.risk, r.findings, r.versions, r.distinct_values, r.first_seen, r.last_seen)
           for r in history.leak_exposure_by_repo(spark, base).collect()}
    want = {}
    for (repo, rule), g in findings.groupby(["repo_name", "rule"]):
        dates = [d for d in map(_utc, g.commit_date) if d is not None]
        want[(repo, rule)] = (g.risk.iloc[0], len(g), g.line_no.nunique(), g.value.nunique(),
                              min(dates) if dates else None, max(dates) if dates else None)
    assert got == want


def test_shared_secret_spread_and_leaky_paths(spark, case):
    base, _, _, _, findings = case
    got = {(r.rule, r.fingerprint): (r.repos, r.paths) for r in history.shared_secret_spread(spark, base).collect()}
    want = {}
    for (rule, value), g in findings.groupby(["rule", "value"]):
        if g.repo_name.nunique() >= 2:
            want[(rule, brute.fingerprint(value))] = (g.repo_name.nunique(), len(set(zip(g.repo_name, g.filepath))))
    assert got == want
    got = sorted((r.repo_name, r.rank, r.filepath, r.findings) for r in history.leaky_paths_top(spark, base).collect())
    want = []
    for repo, g in findings.groupby("repo_name"):
        counts = sorted(g.groupby("filepath").size().items(), key=lambda kv: (-kv[1], kv[0].encode()))
        want += [(repo, i + 1, p, n) for i, (p, n) in enumerate(counts[:10])]
    assert got == sorted(want)


def _previous(changes):
    dated = changes[changes.commit_date.notna()].copy()
    dated["cd"] = dated.commit_date.map(_utc)
    prev = {}
    for (repo, path), g in dated.groupby(["repo_name", "filepath"]):
        keys = sorted(set(zip(g.cd, g.commit_id)))
        blob_of = {}
        for r in g.sort_values("line_no").itertuples():
            blob_of.setdefault((r.cd, r.commit_id), r.blob_id)
        for i, k in enumerate(keys):
            prev[(repo, path, k[0], k[1])] = (i > 0, blob_of[keys[i - 1]] if i > 0 else None)
    return prev


def test_introduced_and_removed(spark, case):
    base, _, changes, dets, findings = case
    prev = _previous(changes)
    have_value = set(zip(dets.blob_id, dets.rule, dets.value))
    want = set()
    for f in findings.itertuples():
        cd = _utc(f.commit_date)
        p = prev.get((f.repo_name, f.filepath, cd, f.commit_id)) if cd is not None else None
        if p is None or not p[0] or p[1] is None or (p[1], f.rule, f.value) not in have_value:
            want.add((f.repo_name, f.line_no, f.rule, f.start))
    got = {(r.repo_name, r.line_no, r.rule, r.start) for r in history.introduced_findings(spark, base).collect()}
    assert got == want

    dated = changes[changes.commit_date.notna()].copy()
    dated["cd"] = dated.commit_date.map(_utc)
    latest = {}
    for (repo, path), g in dated.groupby(["repo_name", "filepath"]):
        top = max(g.itertuples(), key=lambda r: (r.cd, r.commit_id, r.line_no))
        latest[(repo, path)] = top.blob_id
    want = {}
    f2 = dated.merge(dets, on="blob_id")
    for (repo, path, rule, value), g in f2.groupby(["repo_name", "filepath", "rule", "value"]):
        blob = latest.get((repo, path))
        if blob is None or (blob, rule, value) not in have_value:
            dates = [_utc(d) for d in g.commit_date]
            want[(repo, path, rule, brute.fingerprint(value))] = (min(dates), max(dates), len(g))
    got = {(r.repo_name, r.filepath, r.rule, r.fingerprint): (r.first_seen, r.last_seen, r.versions)
           for r in history.removed_findings(spark, base).collect()}
    assert got == want


def test_author_summary_and_estimates(spark, case):
    base, _, _, _, findings = case
    introduced = {(r.repo_name, r.line_no, r.rule, r.start) for r in history.introduced_findings(spark, base).collect()}
    sub = findings[[(a, b, c, d) in introduced for a, b, c, d in
                    zip(findings.repo_name, findings.line_no, findings.rule, findings.start)]]
    want = {}
    for author, g in sub.groupby("commit_author"):
        k = "author-" + hashlib.sha256(b"fp-salt-1\x00" + author.encode()).hexdigest()[:12]
        want[k] = (len(g), g.repo_name.nunique(), int((g.risk == "HIGH").sum()))
    got = {r.author_key: (r.introduced, r.repos, r.high) for r in history.author_leak_summary(spark, base).collect()}
    assert got == want
    for r in history.approx_distinct_fingerprints(spark, base).collect():
        g = findings[findings.rule == r.rule]
        assert r.findings == len(g)
        assert abs(r.distinct_values - g.value.nunique()) <= 0.05 * g.value.nunique()


def test_audit_masking_finds_no_leaks(spark, case):
    base, _, _, _, findings = case
    row = history.audit_masking(spark, base).first()
    assert row.rows_checked == len(findings)
    assert row.leaks == 0


def test_shared_blob_components(spark, case):
    base, resolved, changes, _, _ = case
    con = duck(base)
    wanted = con.sql(history_sql.FILTER_CHANGES_SQL).df()
    repos = sorted(set(con.sql("SELECT DISTINCT repo_name FROM change_log").df().repo_name))
    parent = {r: r for r in repos}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in wanted[wanted.blob_id.notna()].groupby("blob_id"):
        members = sorted(set(g.repo_name))
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {r: find(r) for r in repos}
    groups = {}
    for r, c in comp.items():
        groups.setdefault(c, []).append(r)
    want = {r: (min(groups[c]), len(groups[c])) for r, c in comp.items()}
    got = {r.repo_name: (r.component, r.size) for r in history.shared_blob_components(spark, base).collect()}
    assert got == want


def test_rule_hit_rates(spark, case):
    base, _, _, dets, _ = case
    n_texts = len(brute.texts(base))
    want = {}
    for rule, g in dets.groupby("rule"):
        want[rule] = (len(g), g.blob_id.nunique(), g.value.nunique(), round(g.blob_id.nunique() / n_texts, 9))
    silent = {r for (r,) in duck(base).sql("SELECT rule FROM scan_rules").fetchall()} - set(want)
    want.update({rule: (0, 0, 0, 0.0) for rule in silent})
    got = {r.rule: (r.detections, r.blobs, r.distinct_values, round(r.blob_share, 9))
           for r in history.rule_hit_rates(spark, base).collect()}
    assert got == want


def test_repo_risk_score(spark, case):
    base, _, changes, dets, findings = case
    removed = {(r.repo_name, r.filepath, r.rule, r.fingerprint) for r in history.removed_findings(spark, base).collect()}
    shared = {(r.rule, r.fingerprint) for r in history.shared_secret_spread(spark, base).collect()}
    repos = set(duck(base).sql("SELECT DISTINCT repo_name FROM change_log").df().repo_name)
    want = {}
    for repo in repos:
        g = findings[findings.repo_name == repo]
        values = {(r.rule, brute.fingerprint(r.value)) for r in g.itertuples()}
        live = {(r.rule, brute.fingerprint(r.value), r.risk) for r in g.itertuples()
                if (repo, r.filepath, r.rule, brute.fingerprint(r.value)) not in removed}
        live_values = {(a, b) for a, b, _ in live}
        live_high = {(a, b) for a, b, c in live if c == "HIGH"}
        shared_values = values & shared
        score = 5 * len(live_high) + 3 * len(shared_values) + len(values)
        want[repo] = (len(values), len(live_values), len(live_high), len(shared_values), score)
    got = {r.repo_name: (r.distinct_values, r.live_values, r.live_high, r.shared_values, r.risk_score)
           for r in history.repo_risk_score(spark, base).collect()}
    assert got == want


def test_secret_lifetime(spark, case):
    base, _, changes, dets, _ = case
    dated = changes[changes.commit_date.notna()].copy()
    dated["cd"] = dated.commit_date.map(_utc)
    order = {}
    for (repo, path), g in dated.groupby(["repo_name", "filepath"]):
        order[(repo, path)] = sorted(set(zip(g.cd, g.commit_id)))
    want = {}
    f2 = dated.merge(dets, on="blob_id")
    for (repo, path, rule, value), g in f2.groupby(["repo_name", "filepath", "rule", "value"]):
        keys = sorted(set(zip(g.commit_date.map(_utc), g.commit_id)))
        last = keys[-1]
        seq = order[(repo, path)]
        i = seq.index(last)
        nxt = seq[i + 1] if i + 1 < len(seq) else None
        want[(repo, path, rule, brute.fingerprint(value))] = (
            min(k[0] for k in keys), last[0], nxt[0] if nxt else None, nxt[1] if nxt else None,
            g.line_no.nunique(), nxt is None)
    got = {(r.repo_name, r.filepath, r.rule, r.fingerprint):
           (r.first_seen, r.last_seen, r.removed_at, r.removed_by, r.versions, r.still_present)
           for r in history.secret_lifetime(spark, base).collect()}
    assert got == want


def test_version_exposure(spark, case):
    base, _, _, _, findings = case
    introduced = {(r.repo_name, r.line_no, r.rule, r.start) for r in history.introduced_findings(spark, base).collect()}
    want = {}
    for (repo, line_no), g in findings.groupby(["repo_name", "line_no"]):
        new = sum((repo, line_no, r, s) in introduced for r, s in zip(g.rule, g.start))
        want[(repo, int(line_no))] = (len(g), new, len(g) - new, int((g.risk == "HIGH").sum()))
    got = {(r.repo_name, r.line_no): (r.findings, r.introduced, r.carried, r.high_findings)
           for r in history.version_exposure(spark, base).collect()}
    assert got == want
