"""Archived report parsing compared with a line-by-line Python reading of the same rules."""

import decimal
import re

import pytest

from leakaudit.plans import reports
from tests.oracle import duck

PATTERNS = {
    "repo_url": r"^\*\*URL:\*\*\s*(.*?)\s*$",
    "files_scanned": r"^- \*\*Files Scanned:\*\*\s*(.*?)\s*$",
    "branches": r"^- \*\*Branches:\*\*\s*(.*?)\s*$",
    "size_label": r"^- \*\*Size:\*\*\s*(.*?)\s*$",
    "duration": r"^- \*\*Duration:\*\*\s*(.*?)\s*$",
    "findings": r"^- \*\*Findings:\*\*\s*(.*?)\s*$",
}


def _int(v):
    return int(v) if v is not None and re.fullmatch(r"[0-9]+", v) else None


def _dur(v):
    m = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?)s?", v or "")
    return decimal.Decimal(m.group(1)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP) if m else None


def brute(base):
    out = []
    for report_id, body in duck(base).sql("SELECT report_id, body FROM daily_reports").fetchall():
        fenced, block, current = False, -1, None
        for line in body.split("\n"):
            line = line[:-1] if line.endswith("\r") else line
            if line.startswith("```"):
                fenced = not fenced
                continue
            if fenced:
                continue
            if line.startswith("### "):
                block += 1
                current = {"block": block, "repo_name": line[4:].strip()}
                out.append((report_id, current))
                continue
            if current is not None:
                for k, rx in PATTERNS.items():
                    m = re.match(rx, line)
                    if m and k not in current:
                        current[k] = m.group(1)
    rows = set()
    for report_id, b in out:
        rows.add((report_id, b["block"], b["repo_name"], b.get("repo_url"), _int(b.get("files_scanned")),
                  _int(b.get("branches")), b.get("size_label"), _dur(b.get("duration")), _int(b.get("findings"))))
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_daily_reports_matches_line_reading(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r.report_id, r.block, r.repo_name, r.repo_url, r.files_scanned, r.branches, r.size_label, r.duration,
            r.findings) for r in reports.parse_daily_reports(spark, base).collect()}
    assert got == brute(base)
