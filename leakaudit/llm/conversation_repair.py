"""Repair of broken conversations by the cheapest edits, found with a parallel Viterbi search.

A conversation should be empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns are kept, given another role or deleted, and empty ones inserted, at least total cost.

A turn takes part in the search as one letter: its role and fault. Letters are cut into chunks of
``CHUNK`` turns, which tasks search backwards at the same time. A chunk needs the cost vector of the one
after it, which is not known yet, so it starts from a speculative one. Fix-up passes then rerun chunks
from the vector that really follows, only until it differs from the earlier one by a constant: from
there on all choices stay as they were. The same passes settle the state in which each chunk is
entered; then every chunk writes down its edits. Few passes are needed unless a conversation of many
chunks has no turn with a usable role for a very long stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakaudit.llm.common import text_udf
from leakaudit.llm.turns import with_places
from leakaudit.session import checkpointed

CHUNK = 1 << 15
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
SPACE = " \t\n\v\f\r"
ROLES = "sua"
# states: nothing yet, after the system turn, after a user turn, after an assistant turn
NEXT = (2, 2, 3, 2)
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
CLOSING = ("", "II", "I", "")
END, UNKNOWN = "0420", "0000"
LETTERS = "abcdefghijkl"  # role (system, user, assistant, other) + 4 * fault (none, truncated, must go)
Policy = tuple[tuple[str, int], ...]


@cache
def step(letter: str, after: str) -> tuple[str, Policy]:
    """The relative costs before a turn, and for each state the edits up to it and the state they lead to.

    Costs are digits, one for each state. Among equally cheap edits the first in the alphabet is taken."""
    code, cost = LETTERS.index(letter), [int(c) for c in after]
    if code >= 8:
        return after, tuple(("D", q) for q in range(4))
    extra = TRUNCATED * (code >= 4)
    choices = []
    for q in range(4):
        ways = [(DELETE + cost[q], "D", q), (extra + REROLE + cost[NEXT[q]], "R", NEXT[q])]
        if code % 4 < 3 and q in KEPT[ROLES[code % 4]]:
            kept = KEPT[ROLES[code % 4]][q]
            ways.append((extra + cost[kept], "K", kept))
        choices.append(ways)
    best = [min(ways)[0] for ways in choices]
    for _ in range(3):
        best = [min(best[q], INSERT + best[NEXT[q]]) for q in range(4)]

    def edits(q: int) -> tuple[str, int]:
        options = [(edit, to) for total, edit, to in choices[q] if total == best[q]]
        if INSERT + best[NEXT[q]] == best[q]:
            options.append(("I", NEXT[q]))
        edit, to = min(options)
        if edit != "I":
            return edit, to
        rest, to = edits(to)
        return edit + rest, to

    return "".join(str(c - min(best)) for c in best), tuple(map(edits, range(4)))


def costs_before(letters: str, after: str, known: tuple[str, str] | None = None) -> str:
    """The cost vector at the head of a chunk, from the one after it.

    ``known`` is an earlier pair (after, before): where both vectors agree, so does all that is left."""
    other = known and known[0]
    for letter in reversed(letters):
        if after == other:
            return known[1]
        after = step(letter, after)[0]
        other = other and step(letter, other)[0]
    return known[1] if known and after == other else after


def policies(letters: str, after: str) -> list[Policy]:
    found = []
    for letter in reversed(letters):
        after, policy = step(letter, after)
        found.append(policy)
    return found[::-1]


def traced(letters: str, after: str, state: int) -> tuple[str, int]:
    """The edits of a chunk and the state it ends in."""
    edits = []
    for policy in policies(letters, after):
        edit, state = policy[state]
        edits.append(edit)
    return "".join(edits), state


def total_cost(letters: str, edits: str) -> int:
    kept = edits.replace("I", "")
    return DELETE * edits.count("D") + INSERT * edits.count("I") + REROLE * edits.count("R") + TRUNCATED * sum(
        4 <= LETTERS.index(x) < 8 and e != "D" for x, e in zip(letters, kept, strict=True))


def illegal_pairs(letters: str, following: str | None) -> int:
    roles = [LETTERS.index(x) % 4 for x in letters + (following or "")]
    return sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:], strict=False))


def per_row(function: Callable, ddl: str, kind: pa.DataType):
    return text_udf(lambda *columns: pa.array([function(*row) for row in zip(*(c.to_pylist() for c in columns), strict=True)], kind), ddl)


def settled(chunks: DataFrame, given: str, worked: str, rerun: Callable[[], Column], neighbour: Column) -> DataFrame:
    """``chunks`` once each was worked with what its neighbour gives; only the others are worked again."""
    while True:
        chunks = checkpointed(chunks.withColumn("new", F.coalesce(neighbour, given)))
        wrong = F.col("new") != F.col(given)
        if chunks.where(wrong).isEmpty():
            return chunks.drop("new")
        chunks = chunks.withColumn(worked, F.when(wrong, rerun()).otherwise(F.col(worked))).withColumn(given, F.col("new"))


def turn_key(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)))


def plain(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, key, role, text) of the turns that belong to a conversation; null roles and texts are empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", turn_key(role, text).alias("key"), role.alias("role"), text.alias("text"))


def find_repairs(conversations: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, in chunks of turns: conv_id, chunk, turn, key, edits, and figures.

    Turns stand in order of turn (nulls first), then of a digest of role and text. One without visible
    characters is blank, one that repeats an earlier turn a duplicate; both must go. One that does not end in
    ``.``, ``!`` or ``?`` is truncated and costs 1 if kept. ``edits`` has a letter for each edit: K(eep), R(erole),
    D(elete), and I(nsert) before the turn it precedes. Figures are blank, duplicate, truncated, illegal
    (neighbouring roles that may not follow each other) and cost. Rows without conv_id have no conversation.
    """
    seen = F.rtrim("text", F.lit(SPACE))
    turns = plain(conversations).select(
        "conv_id", "turn", "key", F.least(F.position(F.substring("role", 1, 1), F.lit(ROLES)), F.length("role")).alias("role"),
        (seen == "").alias("blank"), (~F.substring(seen, -1, 1).isin(".", "!", "?")).alias("open"))
    turns = checkpointed(with_places(turns, "turn", "key"))
    first = turns.groupBy("conv_id", "key").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    blank, duplicate = F.col("blank"), ~F.col("blank") & F.col("first").isNull()
    truncated = F.col("open") & ~blank & ~duplicate
    code = F.when(F.col("role") > 0, F.col("role") - 1).otherwise(3) + F.when(blank | duplicate, 8).when(truncated, 4).otherwise(0)
    row = F.struct("place", F.char(F.lit(ord(LETTERS[0])) + code).alias("letter"))
    chunks = turns.join(first, ["conv_id", "place"], "left").groupBy("conv_id", F.floor(F.col("place") / CHUNK).alias("chunk")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(row)), lambda r: r["letter"]), "").alias("letters"),
        F.min_by(F.struct("turn", "key"), "place").alias("start"), F.count_if(blank).alias("blank"),
        F.count_if(duplicate).alias("duplicate"), F.count_if(truncated).alias("truncated"))
    order = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = chunks.withColumns({"following": F.lead(F.substring("letters", 1, 1)).over(order)})
    chunks = chunks.withColumns({"after": F.when(F.col("following").isNull(), END).otherwise(UNKNOWN), "state": F.lit(0)})
    before = per_row(costs_before, "string", pa.string())
    again = per_row(lambda letters, new, old, head: costs_before(letters, new, (old, head)), "string", pa.string())
    leave = per_row(lambda letters, after, state: traced(letters, after, state)[1], "int", pa.int32())
    chunks = settled(chunks.withColumn("head", before("letters", "after")), "after", "head",
                     lambda: again("letters", "new", "after", "head"), F.lead("head").over(order))
    chunks = settled(chunks.withColumn("left", leave("letters", "after", "state")), "state", "left",
                     lambda: leave("letters", "after", "new"), F.lag("left").over(order))

    def figures(letters: str, after: str, state: int, following: str | None) -> dict:
        edits, state = traced(letters, after, state)
        closing = "" if following else CLOSING[state]
        return {"edits": edits + closing, "cost": total_cost(letters, edits) + INSERT * len(closing), "illegal": illegal_pairs(letters, following)}

    result = pa.struct([("edits", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])
    found = per_row(figures, "struct<edits: string, cost: bigint, illegal: bigint>", result)("letters", "after", "state", "following")
    return checkpointed(chunks.withColumn("found", found).select(
        "conv_id", "chunk", "start.*", "found.*", "blank", "duplicate", "truncated"))


def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns and edits as repaired turns; only the edits that wait for their turns are held."""
    conversation, waiting, at, state = None, "", 0, 0
    out: list[tuple] = []

    def inserted() -> None:
        nonlocal at, state
        while waiting[at:at + 1] == "I":
            state, at = NEXT[state], at + 1
            out.append((conversation, "I", "user" if state == 2 else "assistant", ""))

    for batch in batches:
        for conv, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "role", "text")), strict=True):
            if conv != conversation:
                inserted()
                conversation, waiting, at, state = conv, "", 0, 0
            if edits is not None:
                waiting, at = waiting[at:] + edits, 0
                continue
            inserted()
            edit, at = waiting[at], at + 1
            if edit != "D":
                state = KEPT[role[0]][state] if edit == "K" else NEXT[state]
            out.append((conv, edit, ("user" if state == 2 else "assistant") if edit == "R" else role, text))
        yield repaired_rows(out, batch.schema.field("conv_id").type)
        out.clear()
    inserted()
    if out:
        yield repaired_rows(out, batch.schema.field("conv_id").type)


def repaired_rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([],) * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (id_type, *[pa.string()] * 3), strict=True)],
                                      names=["conv_id", "edit", "role", "text"])


def apply_repairs(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, edit, role, text) for every turn, deleted ones included, and every inserted one.

    A conversation's turns follow each other in one partition, in order. Texts are moved once.
    """
    last = F.lit((1 << 62)).alias("chunk")
    nothing = F.lit(None).cast("string")
    rows = plain(conversations).select("conv_id", "turn", "key", last, nothing.alias("edits"), "role", "text").unionByName(
        repairs.select("conv_id", "turn", "key", "chunk", "edits", nothing.alias("role"), nothing.alias("text")))
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = rows.select("conv_id", F.lit("").alias("edit"), "role", "text").schema
    return rows.repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "turn", "key", "chunk").select(
        "conv_id", "edits", "role", "text").mapInArrow(applied, schema)


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, edits, hashed, first = None, [], None, True
    for batch in batches:
        done = []
        for conv, edit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if hashed is None or conv != conversation:
                if hashed:
                    done.append((conversation, "".join(edits), hashed.hexdigest()))
                conversation, edits, hashed, first = conv, [], hashlib.sha256(), True
            edits.append(edit)
            if edit != "D":
                hashed.update(f"{'' if first else '\n'}{role}:{text}".encode())
                first = False
        yield digest_rows(done, batch.schema.field("conv_id").type)
    if hashed:
        yield digest_rows([(conversation, "".join(edits), hashed.hexdigest())], batch.schema.field("conv_id").type)


def digest_rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([],) * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (id_type, pa.string(), pa.string()), strict=True)],
                                      names=["conv_id", "audit", "repaired_sha256"])


def digest_repaired(repaired: DataFrame) -> DataFrame:
    """(conv_id, audit, repaired_sha256) of ``apply_repairs``' rows: all edits in order, and a hash of the ``role:text`` lines left."""
    schema = repaired.select("conv_id", F.lit("").alias("audit"), F.lit("").alias("repaired_sha256")).schema
    return repaired.mapInArrow(digests, schema)
