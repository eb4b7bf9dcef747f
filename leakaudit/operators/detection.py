"""Detection and masking inside one scan stage.

Every text is read in Arrow batches, once for all rules and once more for each rule whose fixed text it
holds: this pass returns the exact span of each value
(capture group 1, or the whole match), Spark expressions check it, and a second pass merges the spans
into regions and cuts each detection's line with all detected values masked, also where they stand
again without matching a rule. Both passes take time linear in the text. Text never leaves the stage,
and detections leave it masked.
"""

from __future__ import annotations

import sys
from bisect import bisect_right

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakaudit.functions import findings as fx
from leakaudit.functions.batches import text_udf
from leakaudit.functions.text import decode_utf8_dropping_invalid
from leakaudit.operators.objects import one_of_each, spread
from leakaudit.operators.rule_search import RuleSearch
from leakaudit.operators.rules import Rule

# the functions below run in tasks: they travel with their code, so executors need no copy of this module
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOUND = pa.struct([("start", pa.int32()), ("rule", pa.string()), ("length", pa.int32()), ("value", pa.string())])
FOUND_DDL = "array<struct<start:int,rule:string,length:int,value:string>>"
LINE = pa.struct([("line_num", pa.int32()), ("context", pa.int32()), ("match", pa.string()), ("leaks", pa.bool_())])
MASKED = pa.struct([("lines", pa.list_(LINE)), ("contexts", pa.list_(pa.string())), ("text", pa.string()), ("regions", pa.int32())])
MASKED_DDL = ("struct<lines:array<struct<line_num:int,context:int,match:string,leaks:boolean>>,contexts:array<string>,"
              "text:string,regions:int>")
Region = tuple[int, int, str]


def detections(text: Column, rules: list[Rule]) -> Column:
    """All rules' valid detections of a text, sorted by start then rule name."""
    patterns = [(r.rule, r.pattern) for r in rules]
    ready: list[RuleSearch] = []  # built once in each task

    def search(column: pa.Array) -> pa.Array:
        if not ready:
            ready.append(RuleSearch(patterns))
        return pa.array([[
            {"start": m.start(group), "rule": rule, "length": m.end(group) - m.start(group), "value": m.group(group)}
            for rule, m in ready[0].matches(text) for group in [min(m.re.groups, 1)] if m.group(group)]
            for text in (x.as_py() for x in column)], pa.list_(FOUND))

    def valid(d: Column) -> Column:
        keep = F.lit(True)
        for validator in sorted({r.validator for r in rules if r.validator}):
            checked = [r.rule for r in rules if r.validator == validator]
            keep = keep & (~d["rule"].isin(checked) | fx.validator_passes(validator, d["value"]))
        return keep

    # marked so that Spark keeps this pass in a projection of its own, below the one that masks
    found = text_udf(search, FOUND_DDL).asNondeterministic()
    return F.sort_array(F.filter(found(text), valid))


def merged_regions(spans: list[Region]) -> list[Region]:
    """Sorted spans with overlapping or touching ones merged; the earliest one labels its region."""
    merged: list[Region] = []
    for start, end, label in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end), merged[-1][2])
        else:
            merged.append((start, end, label))
    return merged


def plain_parts(text: str, regions: list[Region], low: int, high: int) -> tuple[list[str], list[str]]:
    """What stands between the regions that meet text[low:high], and their labels."""
    plain, labels, at = [], [], low
    first = max(0, bisect_right(regions, (low, -1, "")) - 1)
    for i in range(first, len(regions)):
        start, end, label = regions[i]
        if start >= high:
            break
        if end > low:
            plain.append(text[at:max(start, at)])
            labels.append(label)
            at = max(at, end)
    return [*plain, text[at:high]], labels


def interleaved(plain: list[str], labels: list[str]) -> str:
    return "".join(x for pair in zip(plain, [*labels, ""], strict=True) for x in pair)


def masked(text: str, found: list[dict], contexts: bool) -> dict:
    """The text with its regions replaced by labels, and for each detection its line number and masked line.

    Each masked line stands once in ``contexts``, however many detections it has; they hold its place there.
    A detection's look-alike, if it has one, becomes its label where it holds any value of the text: a value
    without ASCII letters or digits is its own look-alike, and a short one can be drawn by chance.
    """
    spans = [(d["start"], d["start"] + d["length"], f"[{d['rule']}]") for d in found]
    regions = merged_regions(spans)
    out = {"lines": [], "contexts": [], "text": None, "regions": len(regions)}
    if not contexts:
        return out | {"text": interleaved(*plain_parts(text, regions, 0, len(text)))}
    if not found:
        return out
    values = ahocorasick.Automaton()
    for d in reversed(found):
        values.add_word(d["value"], (d["length"], f"[{d['rule']}]"))
    values.make_automaton()
    again = [(end + 1 - length, end + 1, label) for end, (length, label) in values.iter(text)]
    hidden = merged_regions(sorted(spans + again, key=lambda s: s[0]))

    def holds_value(written: str) -> bool:
        return next(values.iter(written), None) is not None

    number, counted, high, line = 1, 0, -1, None
    for d in found:
        start = d["start"]
        number += text.count("\n", counted, start)
        counted = start
        if line is None or start > high:
            low, high = text.rfind("\n", 0, start) + 1, text.find("\n", start)
            high = len(text) if high < 0 else high
            end = high - 1 if high > low and text[high - 1] == "\r" else high
            plain, labels = plain_parts(text, hidden, low, end)
            line = {"context": len(out["contexts"]), "leaks": any(map(holds_value, plain))}
            out["contexts"].append(interleaved(plain, labels))
        match, label = d.get("match") or "", f"[{d['rule']}]"
        match = label if holds_value(match) else match
        leaks = line["leaks"] or (match != label and holds_value(match))
        out["lines"].append({"line_num": number, **line, "match": match, "leaks": leaks})
    return out


def masking(text: Column, found: Column, contexts: bool) -> Column:
    def apply(texts: pa.Array, rows: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py(), f.as_py(), contexts) for t, f in zip(texts, rows, strict=True)], MASKED)

    return text_udf(apply, MASKED_DDL)(text, found)


def blob_texts(git_objects: DataFrame, once: bool = False) -> DataFrame:
    """(blob_id, text) for every stored blob with non-empty decoded text; with ``once``, one row for each blob_id.

    ``detect`` needs no such care: searching the few copies again costs less than finding them first."""
    blobs = git_objects.where(F.col("obj_type") == "blob")
    blobs = spread((one_of_each(blobs) if once else blobs).select("blob_id", "content"))
    return blobs.select(
        "blob_id", decode_utf8_dropping_invalid(F.col("content")).alias("text")).where(F.length("text") > 0)


def detect(texts: DataFrame, rules: list[Rule], *, context: bool = False, entropy: bool = False,
           synthetic_seed: int | None = None, salt: str = fx.DEFAULT_SALT, keep_value: bool = False,
           leak_check: bool = False) -> DataFrame:
    """One row per kept detection (copies of a text give theirs once): blob_id, rule, start, length, line_num, fingerprint, and on request
    context, entropy, synthetic match and the raw value (only for in-memory checks, never written).

    With ``context`` a match that would hold a value of the text is the rule's label instead; without it,
    a match is always the look-alike. With ``leak_check`` each row also says whether its context or match
    still holds any value detected in the same text; the check runs inside the scan stage.
    """

    def look_alike(d: Column) -> Column:
        return fx.synthetic_lookalike(d["value"], F.lit(int(synthetic_seed)), F.col("blob_id"), d["rule"], d["start"])

    found = detections(F.col("text"), rules)
    if context and synthetic_seed is not None:
        found = F.transform(found, lambda d: d.withField("match", look_alike(d)))
    base = texts.select("blob_id", "text", found.alias("_dets")).where(F.size("_dets") > 0)
    masks = base.select("blob_id", "_dets", masking(F.col("text"), F.col("_dets"), True).alias("_m"))
    lines = F.col("_m.lines")
    if context:
        lines = F.transform(lines, lambda line: line.withField("context", F.get("_m.contexts", line["context"])))
    rows = masks.select("blob_id", F.explode(F.arrays_zip(F.col("_dets").alias("d"), lines.alias("l"))).alias("z"))
    d, line = F.col("z.d"), F.col("z.l")
    columns = {"rule": d["rule"], "start": d["start"], "length": d["length"], "line_num": line["line_num"],
               "fingerprint": fx.fingerprint(d["value"], salt)}
    leaks = F.lit(False)
    if context:
        columns["context"], leaks = line["context"], line["leaks"]
    if entropy:
        columns["entropy"] = fx.shannon_entropy(d["value"])
    if synthetic_seed is not None:
        columns["match"] = line["match"] if context else look_alike(d)
    if keep_value:
        columns["value"] = d["value"]
    if leak_check:
        columns["leaks"] = leaks
    return rows.select("blob_id", *[c.alias(name) for name, c in columns.items()]).dropDuplicates(["blob_id", "rule", "start"])


def obfuscated_texts(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """blob_id, masked_text, regions for every row of ``texts``."""
    found = texts.select("blob_id", "text", detections(F.col("text"), rules).alias("_dets"))
    return found.select("blob_id", masking(F.col("text"), F.col("_dets"), False).alias("m")).select(
        "blob_id", F.col("m.text").alias("masked_text"), "m.regions")
