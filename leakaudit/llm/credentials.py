"""Secret scan that links the parts of a credential, in Spark SQL functions only.

Assigned secrets, access ids and long hex strings are reported wherever they stand. Weaker candidates —
account names, bare key-like strings, service addresses — mean little alone; they are reported only
when the parts that complete them stand within ``SCOPE`` characters. A login inside an address
(``user:password@``) is account and secret at once, so it completes itself and the address. Candidates become rows (places and
kinds, never the values), and an interval join by sorted windows finds the nearest part of each role
before and after every candidate, in time linear in their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 400
# kind, role, pattern, condition on the match
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = [
    ("assign", "secret", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
    ("access", "identifier", r"AKIA[A-Z0-9]+", lambda m: F.length(m) >= 20),
    ("hex", "secret", r"[0-9a-f]{24,}", lambda m: F.lit(True)),
]
WEAK = [
    ("account", "identifier", r"""(?i)(?<![A-Za-z0-9])(?:user|username|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
     lambda m: F.lit(True)),
    ("key", "secret", r"(?<![A-Za-z0-9/+=_-])[A-Za-z0-9/+_-]{32,}={0,2}(?![A-Za-z0-9/+=_-])",
     lambda m: m.rlike("[0-9]") & m.rlike("[a-z]") & m.rlike("[A-Z]")),
    ("endpoint", "endpoint", r"""(?i)\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+""",
     lambda m: F.lit(True)),
    ("login", "identifier secret", r"""(?<=://)[^\s/?#:@"'<>]*:[^\s/?#"'<>]+(?=@)""", lambda m: F.lit(True)),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
# a weak part is reported if all roles named here stand in its scope
COMPLETED_BY = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}


def matches(text: Column, number: int, pattern: str, condition) -> Column:
    """All matches of a pattern as (kind, place, gap before, length, whether it counts)."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g))
    hits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda m: F.struct(F.char_length(m).alias("n"), condition(m).alias("ok")))
    rows = F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda z, i: F.struct(
        F.lit(number).alias("kind"), i.alias("place"), z["gap"].alias("gap"), z["hit"]["n"].alias("n"), z["hit"]["ok"].alias("ok")))
    return F.when(text.rlike(pattern), F.filter(rows, lambda r: r["n"].isNotNull()))


def text_key(text: Column) -> Column:
    return F.md5(text)


def find_credentials(documents: DataFrame) -> DataFrame:
    """(text_key, spans) for every distinct text with a find; spans are (start, kind, end), sorted.

    ``kind`` is a place in ``KINDS``; the first three are reported always. Offsets are code points, ends
    exclusive. Equal texts are scanned where they lie and their candidates counted once.
    """
    text = F.coalesce("text", F.lit(""))
    found = [matches(text, i, pattern, ok) for i, (_, _, pattern, ok) in enumerate(STRONG + WEAK)]
    rows = documents.select(text_key(text).alias("text_key"), F.explode(F.flatten(F.array_compact(F.array(*found)))).alias("m"))
    rows = rows.select("text_key", "m.*").dropDuplicates(["text_key", "kind", "place"])
    so_far = Window.partitionBy("text_key", "kind").orderBy("place")
    spans = rows.withColumn("end", F.sum(F.col("gap") + F.col("n")).over(so_far)).where("ok").select(
        "text_key", "kind", (F.col("end") - F.col("n")).alias("start"), "end")
    return linked(spans).groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))


def linked(spans: DataFrame) -> DataFrame:
    """The strong spans, and the weak ones whose complementary parts are near without overlapping them.

    An account or key that overlaps a strong span is the same find; an address may hold its own login.
    Every span opens and closes once in the order of places, so a part counts only once it has closed.
    """
    kind, strong, opens = F.col("kind"), F.col("kind") < len(STRONG), F.col("opens") == 1
    events = spans.withColumn("opens", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("at", F.when(opens, F.col("start")).otherwise(F.col("end")))
    order = Window.partitionBy("text_key").orderBy("at", "opens", "start", "kind", "end")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    roles = {r: kind.isin([i for i, (_, role, *_) in enumerate(STRONG + WEAK) if r in role.split()]) for r in COMPLETED_BY}
    near = {f"near_{r}": F.when(opens, F.col("start") - F.max(F.when(is_role & ~opens, F.col("end"))).over(before)).otherwise(
        F.min(F.when(is_role & opens, F.col("start"))).over(after) - F.col("end")) <= SCOPE for r, is_role in roles.items()}
    holds_login = F.min(F.when(opens & (kind == KINDS.index("login")), F.col("start"))).over(after) < F.col("end")
    covered = (F.max(F.when(opens & strong, F.col("end"))).over(before) > F.col("start")) | (
        F.min(F.when(opens & strong, F.col("start"))).over(after) < F.col("end"))
    marks = {**near, "holds_login": opens & (kind == KINDS.index("endpoint")) & holds_login, "covered": opens & covered}
    found = events.withColumns(marks).groupBy("text_key", "kind", "start", "end").agg(
        *[F.coalesce(F.bool_or(m), F.lit(False)).alias(m) for m in marks])
    complete = reduce(lambda a, b: a | b, [roles[r] & reduce(lambda a, b: a & b, [F.col(f"near_{x}") for x in needs])
                                           for r, needs in COMPLETED_BY.items()])
    complete = complete | (roles["identifier"] & roles["secret"]) | F.col("holds_login")
    around = kind.isin(KINDS.index("endpoint"), KINDS.index("login"))
    return found.where(strong | ((around | ~F.col("covered")) & complete)).select("text_key", "kind", "start", "end")
