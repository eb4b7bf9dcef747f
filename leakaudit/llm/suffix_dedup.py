"""Removal of long passages that an earlier document holds, with externally sorted suffix arrays.

Every string of ``DEPTH`` bytes has an anchor: the least hash among the shorter strings in it. Equal strings
have equal anchors, so a Bloom filter of the anchors that several documents hold clears most text at
once. What is left is cut into pieces of neighbouring strings with one anchor, and pieces are dealt to
shards by it, so that equal strings meet. Each shard sorts the suffixes of its pieces; a run of suffixes
that share ``DEPTH`` bytes is one repeated string, kept only in the document with the smallest id.

A piece that an earlier document of the same task already gave is not sent again: all its strings are
repeats. Passages in very many documents therefore load no shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit.llm.common import id_key, spare, text_udf, texts
from leakaudit.llm.repeats import repeated_keys, suspected
from leakaudit.llm.suffix_sort import DEPTH, PAD, Sorter, changes, room

ANCHOR = 16  # bytes of the strings whose hashes are compared; a multiple of 8
SPREAD = DEPTH - ANCHOR + 1
WIDTH = 136  # SPREAD + DEPTH - 1 bytes of text, then at least DEPTH of padding
BYTES_PER_ANCHOR = 32
BLOCK = 1 << 20
HELD = 1 << 20
PIECES = "id long, text_key int, start long, size int, shard int, text binary"
SPANS = "id long, text_key int, start long, size int"
RESULT = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def anchored(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All strings of ``DEPTH`` bytes in the texts, in blocks: (bytes, place in them, row, anchor).

    Places count from the first byte of the block; a string that runs over the end of a text is left out."""
    raw = texts(column)
    ends = np.cumsum([len(x) for x in raw])
    flat = np.frombuffer(b"".join(raw) + bytes(DEPTH + ANCHOR), np.uint8)
    for first in range(0, int(ends[-1]) if len(raw) else 0, BLOCK):
        part = flat[first:first + BLOCK + DEPTH + 8]
        count = len(part) - ANCHOR + 1 - 8
        words = np.ndarray((len(part) - 7,), "<u8", part.tobytes(), 0, (1,))
        least = np.zeros(count, np.uint64)
        for i in range(0, ANCHOR, 8):
            least = (least ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            least ^= least >> np.uint64(29)
        span = 1
        while span < SPREAD:
            by = min(span, SPREAD - span)
            least = np.minimum(least[:-by], least[by:])
            span += by
        at = np.arange(min(BLOCK, int(ends[-1]) - first, len(least)))
        row = np.searchsorted(ends, at + first, "right")
        whole = at + first + DEPTH <= ends[row]
        yield part, at[whole], row[whole], least[at[whole]]


def anchors(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct anchors of every text."""
    for _, _, row, anchor in anchored(column):
        new = np.flatnonzero(changes(anchor, row))
        row, anchor = row[new], anchor[new]
        order = np.lexsort((anchor, row))
        row, anchor = row[order], anchor[order]
        yield anchor[changes(anchor, row)]


def cut_pieces(batches: Iterator[pa.RecordBatch], shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pieces of strings with a suspected anchor; neighbouring ones that a smaller id gave before are one span without text."""
    held: dict[bytes, int] = {}
    for batch in batches:
        ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
        starts = np.cumsum([0, *(len(x) for x in texts(batch.column(2)))])
        first = 0
        for part, at, row, anchor in anchored(batch.column(2)):
            new = np.flatnonzero(changes(anchor, row))
            lengths, hit = np.diff(new, append=len(at)), suspected(shared, anchor[new])
            new, lengths = new[hit], lengths[hit]
            # repetitive text can keep one anchor for long: no piece has more than SPREAD strings
            parts = -(-lengths // SPREAD)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            at_head = np.repeat(new, parts) + nth * SPREAD
            size = np.minimum(np.repeat(lengths, parts) - nth * SPREAD, SPREAD) + DEPTH - 1
            raw, low, row = part.tobytes(), at[at_head], row[at_head]
            pieces: list[bytes | None] = []
            for a, b, i in zip(low.tolist(), (low + size).tolist(), ids[row].tolist(), strict=True):
                piece = raw[a:b]
                known = held.get(piece)
                if known is None or known > i:
                    if len(held) >= HELD:
                        held.clear()
                    held[piece] = i
                pieces.append(None if known is not None and known < i else piece)
            start, known = low + first - starts[row], np.array([x is None for x in pieces], bool)
            follows = known[1:] & known[:-1] & (row[1:] == row[:-1]) & (low[1:] <= (low + size)[:-1])
            head = np.flatnonzero(np.append(True, ~follows)[:len(low)])
            last = np.append(head[1:], len(low))[:len(head)] - 1
            span = np.where(known[head], start[last] + size[last] - start[head], 0).astype(np.int32)  # else the length of the text
            shard = (anchor[at_head[head]] >> np.uint64(44)).astype(np.int32)  # a million values
            columns = ids[row[head]], keys[row[head]], start[head], span, shard
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([pieces[i] for i in head.tolist()], pa.binary())],
                                             names=["id", "text_key", "start", "size", "shard", "text"])
            first += BLOCK


def spans(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, ("i8", "i4", "i8", "i4"), strict=True)],
                                      names=["id", "text_key", "start", "size"])


def repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the pieces of a shard hold strings that also start in a document with a smaller id."""
    columns, blocks = [], []
    for batch in batches:
        sent = batch.column("text").is_valid().to_numpy(zero_copy_only=False)
        figures = np.stack([batch.column(i).to_numpy() for i in range(4)])
        if not sent.all():
            yield spans(*figures[:, ~sent])
        pieces = [x for x in batch.column("text").to_pylist() if x is not None]
        if pieces:
            figures = figures[:, sent]
            figures[3] = [len(x) for x in pieces]
            columns.append(figures)
            block = room(len(pieces) * WIDTH)
            block[:] = np.frombuffer(b"".join(x.ljust(WIDTH, b"\xff") for x in pieces), np.uint8)
            blocks.append(block)
    if not blocks:
        return
    ids, keys, start, size = np.concatenate(columns, axis=1)
    everything, filled = room(len(ids) * WIDTH), 0
    while blocks:
        block = blocks.pop(0)
        everything[filled:filled + len(block)] = block
        filled += len(block)
    needed = size - DEPTH + 1
    gone = np.zeros((len(ids), SPREAD), bool)
    waiting: list[np.ndarray] = []

    def settle() -> None:
        """Mark what is repeated among the suffixes that wait, the last run of equal ones included."""
        items = np.concatenate(waiting)
        waiting.clear()
        if not len(items):
            return
        row, column = np.divmod(items["at"], WIDTH)
        heads = np.flatnonzero(items["lcp"] < DEPTH)
        heads = heads if len(heads) and heads[0] == 0 else np.concatenate([[0], heads])
        least = np.repeat(np.minimum.reduceat(ids[row], heads), np.diff(heads, append=len(items)))
        repeated = (ids[row] > least) & (column < needed[row])
        gone[row[repeated], column[repeated]] = True

    for character, items in Sorter(everything, WIDTH, needed).descending():
        if character == PAD:
            continue
        new = np.flatnonzero(items["lcp"] < DEPTH)
        if len(new):
            waiting.append(items[:new[-1]])
            settle()
            items = items[new[-1]:]
        waiting.append(items)
    if waiting:
        settle()
    edge = np.diff(np.pad(gone, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, low), (_, high) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    yield spans(ids[row], keys[row], start[row] + low, high - low + DEPTH - 1)


def cut(column: pa.Array, repeats: pa.Array) -> pa.Array:
    """The texts without the bytes that any of their spans covers."""
    out = []
    for text, found in zip(texts(column), repeats.to_pylist(), strict=True):
        kept, at, runs, removed = [], 0, 0, 0
        for span in sorted(found or (), key=lambda s: s["start"]):
            start, end = span["start"], span["start"] + span["size"]
            if start > at or not runs:
                kept.append(text[at:start])
                runs, at = runs + 1, start
            removed, at = removed + max(0, end - at), max(at, end)
        kept.append(text[at:])
        out.append({"kept": b"".join(kept), "n_bytes": len(text), "n_removed": removed, "n_spans": runs})
    return pa.array(out, RESULT)


def remove_repeats(documents: DataFrame, out: str = "repeats") -> DataFrame:
    """``documents`` with a struct column ``out``: kept, n_bytes, n_removed and n_spans.

    Texts are rows of UTF-8 bytes. ``kept`` is what is left once every byte is removed that lies in a string of
    ``DEPTH`` bytes which also starts in a document with a smaller doc_id; n_spans counts the gaps. Rows with
    one doc_id count as one document and take nothing from each other, as do all rows without an id, which
    come last. A null text is empty. If ``documents`` has a column named ``out``, choose another name.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(repeated_keys(documents, anchors, BYTES_PER_ANCHOR))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.hash("text")
    pieces = documents.select(id_key().alias("id"), key.alias("text_key"), "text").where(F.octet_length("text") >= DEPTH).mapInArrow(
        lambda batches: cut_pieces(batches, shared.value), PIECES)
    found = pieces.repartition(shards, F.col("shard")).mapInArrow(repeated_spans, SPANS)
    id_name, key_name, gone = (spare(documents, x) for x in ("id_key", "text_key", "gone"))
    by_text = found.groupBy(F.col("id").alias(id_name), F.col("text_key").alias(key_name)).agg(
        F.collect_set(F.struct("start", "size")).alias(gone))
    joined = documents.withColumns({id_name: id_key(), key_name: key}).join(by_text, [id_name, key_name], "left")
    ddl = "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>"
    return joined.withColumn(out, text_udf(cut, ddl)("text", gone)).drop(id_name, key_name, gone)
