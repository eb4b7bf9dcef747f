"""Licence notices in texts: exact seeds find candidates, bounded-error matching verifies them.

A notice with at most k edits still holds one of any k + 1 pieces unchanged. Each notice is cut into
k + 1 pieces; a fast exact search for the pieces gives candidate places, and the ``regex`` library
checks a window around each with at most k edits. Short phrases are verified exactly (k = 0) and with
one edit, which spares the first letter: "omit license" is no MIT licence. Texts are compared as lower-cased words with one space between them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from leakaudit.llm.common import per_text

# phrase, label: a place where these words stand consecutively always counts
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
# notice, label, edits allowed (characters)
NOTICES = [
    ("gnu general public license", "gpl", 2),
    ("gnu lesser general public license", "lgpl", 3),
    ("gnu affero general public license", "agpl", 3),
    ("apache license", "apache", 1),
    ("licensed under the apache license", "apache", 3),
    ("mit license", "mit", 1),
    ("released under the mit license", "mit", 3),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("mozilla public license", "mpl", 2),
    ("creative commons attribution", "cc-by", 2),
    ("licensed under cc by nc", "cc-by-nc", 1),
    ("licensed under cc by sa", "cc-by-sa", 1),
    ("all rights reserved", "proprietary", 2),
]
NOT_WORD = re.compile(rb"[^0-9a-z\x80-\xff]+")
SPAN = pa.struct([("label", pa.string()), ("first", pa.int64()), ("words", pa.int64()), ("edits", pa.int64())])
RESULT = pa.struct([("n_words", pa.int64()), ("exact", pa.list_(SPAN)), ("fuzzy", pa.list_(SPAN)), ("score", pa.float64())])
SPANS_DDL = "array<struct<label: string, first: bigint, words: bigint, edits: bigint>>"
RESULT_DDL = f"struct<n_words: bigint, exact: {SPANS_DDL}, fuzzy: {SPANS_DDL}, score: double>"


def pieces(notice: str, edits: int) -> list[tuple[int, bytes]]:
    """The notice cut into ``edits + 1`` pieces of nearly equal length, with their offsets."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]


# a phrase of k = 0 edits is its own only piece, with the word boundaries around it
EXACT = [(f" {phrase} ".encode(), label, len(phrase.split())) for phrase, label in PHRASES]
SHORT = {phrase for phrase, _ in PHRASES}
FUZZY = [(notice, label, edits, pieces(notice, edits), regex.compile(rf"(?b)(?<= ){notice[:kept]}(?:{notice[kept:]}){{e<={edits}}}(?= )"))
         for notice, label, edits in NOTICES for kept in [int(notice in SHORT and edits == 1)]]


def places(text: bytes, seed: bytes) -> list[int]:
    found, at = [], text.find(seed)
    while at >= 0:
        found.append(at)
        at = text.find(seed, at + 1)
    return found


def candidates(text: bytes, seeds: list[tuple[int, bytes]], edits: int) -> list[list[int]]:
    """Where a notice may start if a piece of it stands unchanged; starts that edits can shift into one another are one range."""
    ranges: list[list[int]] = []
    for start in sorted({at - offset for offset, seed in seeds for at in places(text, seed)}):
        if ranges and start <= ranges[-1][0] + 2 * edits:
            ranges[-1][1] = start
        else:
            ranges.append([start, start])
    return ranges


def scan(text: bytes) -> tuple[int, list[dict], list[dict], float]:
    """(words, exact phrase places, other notices within their edits, likeness of the best match).

    An empty text has no words and score 0. Overlapping and repeated places all count.
    """
    line = b" " + NOT_WORD.sub(b" ", text.lower()).strip(b" ") + b" "
    if line == b"  ":
        return 0, [], [], 0.0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))  # one before every word and one at the end
    exact = [{"label": label, "first": int(np.searchsorted(gaps, at)), "words": n, "edits": 0}
             for seed, label, n in EXACT for at in places(line, seed)]
    fuzzy, best = {}, 1.0 if exact else 0.0
    for notice, label, edits, seeds, pattern in FUZZY:
        for low, high in candidates(line, seeds, edits):
            at = max(0, low - edits - 1)
            window = line[at:high + len(notice) + 2 * edits + 1].decode(errors="ignore")
            if m := pattern.search(window):
                first = int(np.searchsorted(gaps, at)) + window.count(" ", 0, m.start()) - 1
                wrong = sum(m.fuzzy_counts)
                best = max(best, 1 - wrong / len(notice))
                fuzzy[notice, first] = {"label": label, "first": first, "words": m.group().count(" ") + 1, "edits": wrong}
    return len(gaps) - 1, sorted(exact, key=lambda s: (s["first"], s["label"])), list(fuzzy.values()), best


def find_licenses(text: Column) -> Column:
    """A struct column: n_words, ``exact`` and ``fuzzy`` notice spans (in words from 0) and a score from 0 to 1."""
    return per_text(scan, RESULT, RESULT_DDL)(text)
