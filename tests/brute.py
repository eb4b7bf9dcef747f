"""Plain-Python versions of detection, masking and the findings derived from them, for small inputs.

They follow the stated semantics one value at a time (Python's re gives the same matches as Java for
the rule syntax used here) and serve as the reference the Spark queries are compared with.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd

from tests.oracle import duck

SALT = "fp-salt-1"


def entropy(v: str) -> float:
    n = len(v)
    return -sum(c / n * math.log2(c / n) for c in Counter(v).values()) if n else 0.0


def luhn(v: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(v)):
        d = int(ch)
        if i % 2 == 1:
            d *= 2
            if d > 9:
                d -= 9
        total += d
    return total % 10 == 0


def mod97(v: str) -> bool:
    v = v.upper()
    if len(v) <= 4 or not v.isalnum() or not v.isascii():
        return False
    r = v[4:] + v[:4]
    return int("".join(str(int(c, 36)) for c in r)) % 97 == 1


def passes(validator, v: str) -> bool:
    if validator is None:
        return True
    if validator == "entropy>=3":
        return entropy(v) >= 3
    if validator == "13-19, Luhn":
        return v.isdigit() and 13 <= len(v) <= 19 and luhn(v)
    if validator == "octets<=255":
        parts = v.split(".")
        return len(parts) == 4 and all(p.isdigit() and int(p) <= 255 for p in parts)
    if validator == "mod 97":
        return mod97(v)
    raise ValueError(validator)


def fingerprint(v: str, salt: str = SALT) -> str:
    return hashlib.sha256(salt.encode() + b"\x00" + v.encode()).hexdigest()


def detect_text(blob_id: str, text: str, rules) -> list[dict]:
    out = []
    for r in rules:
        rx = re.compile(r["pattern"])
        for m in rx.finditer(text):
            if rx.groups:
                v, s = m.group(1), m.start(1)
            else:
                v, s = m.group(0), m.start()
            if not v or not passes(r["validator"], v):
                continue
            out.append(dict(blob_id=blob_id, rule=r["rule"], start=s, length=len(v), value=v,
                            line_num=text.count("\n", 0, s) + 1))
    return out


def regions(dets: list[dict]) -> list[tuple[int, int, str]]:
    spans = sorted((d["start"], d["rule"], d["start"] + d["length"]) for d in dets)
    merged: list[list] = []
    for s, rule, e in spans:
        if merged and s <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], e)
        else:
            merged.append([s, e, f"[{rule}]"])
    return [tuple(m) for m in merged]


def mask_range(text: str, regs, lo: int, hi: int) -> str:
    out, cur = [], lo
    for s, e, label in regs:
        if s < hi and e > lo:
            out.append(text[cur:max(s, cur)])
            out.append(label)
            cur = max(cur, e)
    out.append(text[cur:hi] if hi > cur else "")
    return "".join(out)


def hidden(text: str, dets: list[dict]) -> list[tuple[int, int, str]]:
    """The regions with every further place of a detected value added."""
    again = []
    for d in dets:
        at = text.find(d["value"])
        while at >= 0:
            again.append(dict(start=at, rule=d["rule"], length=d["length"]))
            at = text.find(d["value"], at + 1)
    return regions(dets + again)


def context(text: str, regs, start: int) -> str:
    ls = text.rfind("\n", 0, start) + 1
    nl = text.find("\n", start)
    le = len(text) if nl < 0 else nl
    if le > ls and text[le - 1] == "\r":
        le -= 1
    return mask_range(text, regs, ls, le)


def load_rules(base: str, kinds=("secret", "pii"), regions_=("us", "eu")):
    rows = duck(base).sql("SELECT * FROM scan_rules").fetchall()
    cols = ["rule", "kind", "region", "risk", "validator", "pattern", "score", "confidence", "suggestion"]
    rules = [dict(zip(cols, r)) for r in rows]
    return [r for r in rules if r["kind"] in kinds and (r["kind"] == "secret" or r["region"] is None or r["region"] in regions_)]


def texts(base: str) -> dict[str, str]:
    rows = duck(base).sql("SELECT blob_id, any_value(content) FROM git_objects WHERE obj_type = 'blob' GROUP BY blob_id").fetchall()
    out = {}
    for blob_id, content in rows:
        t = bytes(content).decode("utf-8", "ignore")
        if t:
            out[blob_id] = t
    return out


def detections(base: str, rules=None) -> pd.DataFrame:
    rules = rules if rules is not None else load_rules(base)
    rows = []
    for blob_id, text in texts(base).items():
        dets = detect_text(blob_id, text, rules)
        regs = hidden(text, dets)
        for d in dets:
            d["context"] = context(text, regs, d["start"])
            d["entropy"] = round(entropy(d["value"]), 4)
            d["fingerprint"] = fingerprint(d["value"])
        rows.extend(dets)
    cols = ["blob_id", "rule", "start", "length", "value", "line_num", "context", "entropy", "fingerprint"]
    return pd.DataFrame(rows, columns=cols)


def masked_texts(base: str, rules=None) -> pd.DataFrame:
    rules = rules if rules is not None else load_rules(base)
    rows = []
    for blob_id, text in texts(base).items():
        regs = regions(detect_text(blob_id, text, rules))
        rows.append((blob_id, mask_range(text, regs, 0, len(text)), len(regs)))
    return pd.DataFrame(rows, columns=["blob_id", "masked_text", "regions"])
