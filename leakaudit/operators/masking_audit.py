"""A second reading of masked findings: do they hold any value of the text they come from?

Written rows meet the source text of their object, whose values are looked up again here, by code that
shares nothing with the masking it checks: a fault there cannot hide itself.
"""

from __future__ import annotations

import math
import sys
from collections import Counter

import ahocorasick
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit.functions.batches import text_udf
from leakaudit.operators.detection import blob_texts
from leakaudit.operators.objects import wanted_only
from leakaudit.operators.ordering import with_scalars
from leakaudit.operators.rules import Rule

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def entropy_of(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def is_card(value: str) -> bool:
    digits = [int(c) for c in value] if regex.fullmatch("[0-9]{13,19}", value) else []
    return bool(digits) and (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def is_account(value: str) -> bool:
    turned = value[4:].upper() + value[:4].upper()
    return bool(regex.fullmatch("[A-Z0-9]{5,}", turned)) and int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


CHECKS = {
    None: lambda value: True,
    "entropy>=3": lambda value: entropy_of(value) > 3 - 1e-9,
    "13-19, Luhn": is_card,
    "octets<=255": lambda value: value.count(".") == 3 and all(len(x) < 4 and int(x) < 256 for x in value.split(".")),
    "mod 97": is_account,
}


def values_of(text: str, rules: list[tuple[str, str | None]]) -> set[str]:
    """Every value that a (pattern, validator) rule finds in the text."""
    found = ((m.group(min(1, m.re.groups)), check) for pattern, check in rules for m in regex.finditer(pattern, text, regex.ASCII))
    return {value for value, check in found if value and CHECKS[check](value)}


def leaking_rows(text: str, written: list[dict], rules: list[tuple[str, str | None]]) -> int:
    """How many of the written rows hold a value of the text.

    Each entry is a context with the matches written beside it; each match stands for ``rows`` equal rows."""
    values = ahocorasick.Automaton()
    for value in values_of(text, rules):
        values.add_word(value, None)
    if not len(values):
        return 0
    values.make_automaton()

    def leaks(shown: str | None) -> bool:
        return bool(shown) and next(values.iter(shown), None) is not None

    return sum(m["rows"] for line in written for whole in [leaks(line["context"])] for m in line["matches"] if whole or leaks(m["match"]))


def audit(written: DataFrame, git_objects: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row: rows_checked, and leaks, the rows whose match or context holds a value of their object's text.

    Equal rows of an object are checked once, and a context goes to its text once, however many values its
    line has. Only objects with findings are moved to meet them.
    """
    patterns = [(r.pattern, r.validator) for r in rules]

    def count(texts: pa.Array, rows: pa.Array) -> pa.Array:
        return pa.array([leaking_rows(t.as_py(), r.as_py(), patterns) for t, r in zip(texts, rows, strict=True)], pa.int64())

    each = written.groupBy("blob_id", "match", "context").agg(F.count("*").alias("rows"))
    by_line = each.groupBy("blob_id", "context").agg(F.collect_list(F.struct("match", "rows")).alias("matches"))
    by_object = by_line.groupBy("blob_id").agg(F.collect_list(F.struct("context", "matches")).alias("written"))
    texts = blob_texts(wanted_only(git_objects, each))
    found = texts.join(by_object, "blob_id").select("blob_id", text_udf(count, "bigint")("text", "written").alias("leaks"))
    leaks = found.groupBy("blob_id").agg(F.max("leaks").alias("leaks")).agg(  # copies of an object count once
        F.coalesce(F.sum("leaks"), F.lit(0)).alias("leaks"))
    return with_scalars(written.agg(F.count("*").alias("rows_checked")), leaks)
