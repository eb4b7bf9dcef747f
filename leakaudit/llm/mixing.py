"""Mixing sources to target weights in fixed-length blocks.

The words of each source's documents, one after another, are cut into blocks of ``BLOCK`` words. The
mix is a row of slots, dealt to output shards. Each shard draws how many of its slots every source gets
(whole expected counts, the rest multinomial). A source's n-th slot takes the n-th block of a
pseudorandom permutation of its blocks, with a new permutation for each pass, so every block is used
once before any is used again. Slots find their blocks by an equi-join on (source, block number).
All draws depend on the seed and the shard only, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakaudit.llm.common import text_udf, texts
from leakaudit.operators.ordering import global_running_sum
from leakaudit.session import checkpointed

BLOCK = 64
SHARD_SLOTS = 1 << 20
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
REPEATS = 2
SEED = 20
WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: list[int], weights: list[float], total: float, repeats: float = REPEATS) -> list[float]:
    """Targets in proportion to the weights, none above ``repeats`` times its size; the excess is shared again."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= repeats * sizes[i]}
        for i in full or open_:
            targets[i] = repeats * sizes[i] if full else weights[i] * unit
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The places of ``index`` in a pseudorandom permutation of range(size): a Feistel cipher, walked until inside."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    low, keys = np.uint64((1 << half) - 1), np.random.default_rng(key).integers(1, 1 << 62, 4, dtype=np.uint64)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)) & low
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def drawn(shard: int, slots: int, shares: np.ndarray, seed: int) -> np.ndarray:
    """How many of a shard's slots each source gets: whole expected counts, then a multinomial draw of the rest."""
    expected = slots * shares
    counts = np.floor(expected).astype(np.int64)
    rest = expected - counts
    if (left := slots - int(counts.sum())) > 0:
        counts += np.random.default_rng([seed, shard]).multinomial(left, rest / rest.sum() if rest.sum() > 1e-9 else shares)
    return counts


class Mix:
    """The plan of a mix: where every document's words lie in its source, and which block each slot takes.

    ``sized`` has one row per document: doc_id, source, size (words), text_key (a hash of the text),
    source_size, target, and first, the place of its first word among the words of its source.
    """

    def __init__(self, documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 block: int = BLOCK, seed: int = SEED):
        self.spark, self.block, self.seed = documents.sparkSession, block, seed
        rows = checkpointed(documents.select(
            "doc_id", "source", F.xxhash64("text").alias("text_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
        totals = rows.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
        sizes = [r.n for r in totals]
        self.targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes))
        self.blocks = [-(-n // block) for n in sizes]
        sources = self.spark.createDataFrame(
            [(i, r.source, r.n, float(t), sum(sizes[:i])) for i, (r, t) in enumerate(zip(totals, self.targets, strict=True))],
            "source_no int, name string, source_size long, target double, before long")
        named = rows.join(sources, rows["source"].eqNullSafe(sources["name"])).drop("name")
        placed = global_running_sum(named, ["source_no", "doc_id", "text_key"], "size", "end")
        self.sized = placed.withColumn("first", F.col("end") - F.col("size") - F.col("before")).drop("end", "before")
        self.wanted = np.array([t / n * b if n else 0.0 for t, n, b in zip(self.targets, sizes, self.blocks, strict=True)])

    def slots(self) -> DataFrame:
        """(shard, slot, source_no, block): the block that each slot takes.

        Spark takes these rows for as few as the shards they come from: joins need a hint not to broadcast them.

        A slot drawn beyond ``REPEATS`` times a source's blocks stays out, so that no text is used more often.
        """
        total, blocks, seed = round(float(self.wanted.sum())), self.blocks, self.seed
        shares = self.wanted / max(self.wanted.sum(), 1e-9)

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.column(0).to_pylist():
                    counts = drawn(shard, min(SHARD_SLOTS, total - shard * SHARD_SLOTS), shares, seed)
                    yield pa.RecordBatch.from_pydict({"shard": np.full(len(counts), shard), "source_no": np.arange(len(counts), dtype=np.int32),
                                                      "taken": counts, "start": np.cumsum(counts) - counts})

        def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    n = blocks[row["source_no"]]
                    for at in range(0, row["taken"], 1 << 16):
                        step = np.arange(at, min(row["taken"], at + (1 << 16)))
                        turn = row["before"] + step
                        step, turn = step[turn < REPEATS * n], turn[turn < REPEATS * n]
                        block = np.zeros(len(turn), np.int64)
                        for lap in np.unique(turn // max(n, 1)):
                            here = turn // n == lap
                            block[here] = permuted(turn[here] % n, n, seed + 1000 * row["source_no"] + int(lap))
                        yield pa.RecordBatch.from_pydict({"shard": np.full(len(turn), row["shard"]), "slot": row["start"] + step,
                                                          "source_no": np.full(len(turn), row["source_no"], np.int32), "block": block})

        earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        counts = self.spark.range(-(-total // SHARD_SLOTS)).mapInArrow(draw, "shard long, source_no int, taken long, start long")
        counts = counts.withColumn("before", F.coalesce(F.sum("taken").over(earlier), F.lit(0)))
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))  # few rows make many: Spark would give them one task
        return counts.repartition(tasks, "shard", "source_no").mapInArrow(take, "shard long, slot long, source_no int, block long")

    def taken(self) -> DataFrame:
        """``sized`` with taken: how many words the mix takes from each document, repeats counted."""
        used = self.slots().groupBy("source_no", "block").agg(F.count("*").alias("times")).hint("merge")
        size = F.lit(self.block)
        end = F.col("first") + F.col("size")
        pieces = self.sized.where("size > 0").select("source_no", "first", "size", F.explode(F.sequence(
            F.floor(F.col("first") / size), F.floor((end - 1) / size))).alias("block"))
        inside = F.least(end, (F.col("block") + 1) * size) - F.greatest(F.col("first"), F.col("block") * size)
        words = pieces.join(used, ["source_no", "block"]).groupBy("source_no", "first", "size").agg(
            F.sum(inside * F.col("times")).alias("taken"))
        return self.sized.join(words, ["source_no", "first", "size"], "left").withColumn(
            "taken", F.coalesce("taken", F.lit(0)).cast("long"))

    def texts(self, documents: DataFrame) -> DataFrame:
        """The mix itself: (shard, slot, source, doc_ids, text), one row for each slot, words with one space between."""
        size = self.block

        def cut(column: pa.Array, firsts: pa.Array) -> pa.Array:
            out = []
            for text, starts in zip(texts(column), firsts.to_pylist(), strict=True):
                tokens, parts = text.split(), []
                for first in starts:
                    edges = [0, *range(size - first % size, len(tokens), size), len(tokens)]
                    parts += [{"block": (first + a) // size, "first": first + a, "text": b" ".join(tokens[a:b]).decode(errors="replace")}
                              for a, b in zip(edges, edges[1:], strict=False) if b > a]
                out.append(parts)
            return pa.array(out, pa.list_(pa.struct([("block", pa.int64()), ("first", pa.int64()), ("text", pa.string())])))

        places = self.sized.where("size > 0").groupBy("doc_id", "source_no", "source", "text_key").agg(F.collect_list("first").alias("firsts"))
        docs = documents.select(F.col("doc_id").alias("id"), F.col("source").alias("from"), "text", F.xxhash64("text").alias("key"))
        matched = docs.join(places, docs["id"].eqNullSafe(places["doc_id"]) & docs["from"].eqNullSafe(places["source"]) & (docs["key"] == places["text_key"]))
        pieces = matched.select("source_no", "source", "doc_id", F.explode(
            text_udf(cut, "array<struct<block: bigint, first: bigint, text: string>>")("text", "firsts")).alias("p"))
        blocks = pieces.groupBy("source_no", "source", F.col("p.block").alias("block")).agg(F.sort_array(F.collect_set(
            F.struct("p.first", "doc_id", "p.text"))).alias("parts"))
        return self.slots().hint("merge").join(blocks, ["source_no", "block"]).select(
            "shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", " ").alias("text"))
