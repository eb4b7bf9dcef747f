"""The trie of shared conversation openings, with totals over every subtree.

Every distinct sequence of first turns is a node. A node's key is the XOR of one hash for each of its
turns and places, so keys come from running sums over bounded blocks of turns, and the key of a parent
follows from that of its child.

Subtree totals are rolled up in depth bands. A node gives its figures only to its ancestors in its own
band of ``HEIGHT`` levels. The nodes on the borders of the bands form a smaller trie, which is rolled up in
the same way; its completed totals are then given to the ancestors in the band above. A node is copied
at most ``HEIGHT`` times for each level of this recursion, and the levels grow with the logarithm of the
longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakaudit.llm.turns import with_places
from leakaudit.session import checkpointed

HEIGHT = 32
BLOCK = 4096
IDS_PER_PIECE = 1 << 16
TOTALS = ("n_leaves", "saved_tokens")
ROOT = "named_struct('a', 0L, 'b', 0L)"
NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, digest, n_chars) for every turn, in order of turn, then of the digest of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))).alias("digest"),
        F.char_length(text).cast("long").alias("n_chars"))
    return with_places(turns, "turn", "digest").drop("turn")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), from the textless root on.

    conv_id is the smallest conversation that starts so and parent_conv_id that of the sequence without
    its last turn; n_convs, n_children and n_leaves count conversations, next turns and sequences that
    nothing continues. saved_tokens is what storing each sequence once saves, in code points of text.
    ends_sha256 stands for the ids of the conversations that end here. Null roles and texts count as
    empty, rows without conv_id belong to no conversation, and an empty table has no nodes.
    """
    return trie_nodes(turn_digests(conversations))


def openings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, n_chars): the node that each conversation reaches with each turn."""
    turns = turns.withColumns({"block": F.floor(F.col("place") / BLOCK), "xa": F.xxhash64("place", "digest"),
                               "xb": F.xxhash64("digest", "place")})
    in_block = Window.partitionBy("conv_id", "block").orderBy("place")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.bit_xor("xa").alias("xa"), F.bit_xor("xb").alias("xb")).select(
        "conv_id", "block", F.bit_xor("xa").over(earlier).alias("ca"), F.bit_xor("xb").over(earlier).alias("cb")).where("ca is not null")
    keyed = turns.withColumns({"a": F.bit_xor("xa").over(in_block), "b": F.bit_xor("xb").over(in_block)}).join(
        blocks, ["conv_id", "block"], "left")
    a, b = (F.col(x).bitwiseXOR(F.coalesce(c, F.lit(0))) for x, c in (("a", "ca"), ("b", "cb")))
    return keyed.select("conv_id", (F.col("place") + 1).alias("depth"), F.struct(a.alias("a"), b.alias("b")).alias("node"), F.struct(
        a.bitwiseXOR(F.col("xa")).alias("a"), b.bitwiseXOR(F.col("xb")).alias("b")).alias("parent"), "n_chars")


def summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(*[F.sum(x).alias(x) for x in TOTALS])


def below(chain: DataFrame, own: DataFrame, deepest: int) -> DataFrame:
    """(node, totals) over all nodes strictly below; ``chain`` has a row for each conversation and depth from 1."""
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / HEIGHT)).orderBy("depth")
    steps = chain.withColumn("path", F.collect_list("parent").over(band))
    paths = steps.groupBy("node").agg(F.max("depth").alias("depth"), F.first("path").alias("path"))

    def given(values: DataFrame, to: DataFrame) -> DataFrame:
        return summed(values.join(to, "node").select(F.explode("path").alias("node"), *TOTALS))

    if deepest <= HEIGHT:
        return given(own, paths)
    paths = checkpointed(paths)
    inner = checkpointed(given(own, paths))
    border = steps.where(F.col("depth") % HEIGHT == 0).select(
        "conv_id", (F.col("depth") / HEIGHT).cast("long").alias("depth"), "node", F.col("path")[0].alias("parent"))
    complete = summed(inner.unionByName(below(checkpointed(border), inner, deepest // HEIGHT)))
    return summed(inner.unionByName(given(complete, paths.where(F.col("depth") % HEIGHT == 0))))


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (a, b, conv_id) rows as pieces of comma-joined ids, one or more for each node."""
    for batch in batches:
        rows: list[tuple] = []
        for a, b, i in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not rows or rows[-1][:2] != (a, b):
                rows.append((a, b, i, []))
            rows[-1][3].append(str(i))
        columns = zip(*((a, b, i, ",".join(ids)) for a, b, i, ids in rows), strict=True) if rows else ([],) * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                                         names=["a", "b", "first", "ids"])


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of every node's joined ids; pieces are read one after the other and never held together."""
    def row(key: tuple, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": [key[0]], "b": [key[1]], "ends_sha256": [digest.hexdigest()]})

    key = None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if key == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append(row(key, digest))
            key, digest = (a, b), hashlib.sha256(ids.encode())
        yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else ()
    if key:
        yield row(key, digest)


def ends_of(members: DataFrame, chain: DataFrame) -> DataFrame:
    """(node, ends_sha256) for the nodes at which conversations end.

    Ids are sorted and joined in range partitions, so that only the hash itself, which must read them in
    order, handles all conversations with one end in one task."""
    last = chain.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = members.join(last, "conv_id", "left").select(F.coalesce("node", F.expr(ROOT)).alias("node"), F.col("conv_id").cast("long").alias("id"))
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["a", "b", "id"]
    pieces = ends.select("node.a", "node.b", "id").repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(
        joined_ids, "a long, b long, first long, ids string")
    hashed = pieces.repartition(tasks, "a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        hashed_ids, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("node"), "ends_sha256")


def trie_nodes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The trie over (conv_id, place, digest, n_chars) rows, places counted from 0 without gaps.

    ``members`` names all conversations (conv_id) if some have no turns; those end at the root.
    """
    chain = checkpointed(openings(turns))
    members = checkpointed((chain if members is None else members).select("conv_id").distinct())
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.expr(ROOT).alias("node"), F.lit(None).cast(chain.schema["parent"].dataType).alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("n_chars"), "conv_id", "n_convs")
    nodes = checkpointed(root.unionByName(chain.groupBy("node").agg(
        F.first("parent").alias("parent"), F.max("depth").alias("depth"), F.max("n_chars").alias("n_chars"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = checkpointed(nodes.join(children, "node", "left").na.fill(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars")}))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = summed(nodes.select("node", *TOTALS).unionByName(below(chain, nodes.select("node", *TOTALS), deepest)))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop(*TOTALS).join(totals, "node").join(ends_of(members, chain), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS, F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
