"""Benchmark decontamination: word-level suffix arrays over the training texts.

Every Arrow batch of documents is one shard. Its texts become one sequence of word numbers (the
vocabulary is the benchmark's; any other word is 0 and ends a match) and its suffixes are sorted by
their first ``window`` words. Every suffix of every benchmark item is then binary-searched in the
shard, which gives all places where the item's next ``window`` words occur. Suffixes that hold a word
unknown to the benchmark within the shortest window cannot match and are left out of the array.

The benchmark is a stated query set: it is sent to the tasks in blocks of at most ``BLOCK_WORDS``
words, and each block is searched in all documents in the same pass over the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakaudit.llm.common import share, spare, text_udf, texts

WINDOW = 10
BLOCK_WORDS = 2_000_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPAN = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())])
RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("longest", pa.list_(SPAN))])
RESULT_DDL = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
              "longest: array<struct<start: bigint, words: bigint, item: string, item_start: bigint>>>")


def words(text: bytes) -> list[bytes]:
    """Words of a text: runs of ASCII letters and digits and of all non-ASCII characters, A-Z lower-cased."""
    return WORD.findall(text.lower())


class QuerySuffixes:
    """The windows that start the suffixes of the benchmark items, as rows of word numbers with their places.

    Items shorter than the window are one window each. Rows of one length are searched together.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        rows: dict[int, list[tuple[list[int], int, int]]] = {}
        self.names = [name for name, _ in items]
        for number, (_, tokens) in enumerate(items):
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in tokens]
            size = min(window, len(codes))
            for start in range(len(codes) - size + 1 if size else 0):
                rows.setdefault(size, []).append((codes[start:start + size], number, start))
        self.by_length = {size: (np.array([r[0] for r in part], np.uint32), np.array([r[1:] for r in part]).T)
                          for size, part in rows.items()}

    def search(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(places, item numbers and places in the item, window length) of all occurrences in the shard ``codes``."""
        if not self.by_length:
            return
        breaks = np.flatnonzero(np.append(codes, 0) == 0)
        run = breaks[np.searchsorted(breaks, np.arange(len(codes)))] - np.arange(len(codes))
        starts = np.flatnonzero(run >= min(self.by_length))
        depth = max(self.by_length)
        padded = np.append(codes, np.zeros(depth, np.uint32)).astype(">u4")
        suffixes = as_keys(padded[starts[:, None] + np.arange(depth)])
        order = np.argsort(suffixes, kind="stable")
        array, suffixes = starts[order], suffixes[order]
        for size, (rows, origins) in self.by_length.items():
            low, high = np.zeros((2, len(rows), depth), np.uint32)
            low[:, :size], high[:, :size], high[:, size:] = rows, rows, 0xFFFFFFFF
            first = np.searchsorted(suffixes, as_keys(low.astype(">u4")), "left")
            count = np.searchsorted(suffixes, as_keys(high.astype(">u4")), "right") - first
            each = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            yield array[each], np.repeat(origins, count, axis=1), size


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian word numbers as byte strings, which sort like the rows."""
    rows = np.ascontiguousarray(rows)
    return rows.view(f"S{rows.shape[1] * 4}").ravel()


def match_shard(column: pa.Array, queries: QuerySuffixes) -> list[dict]:
    """For every text of the shard: its words, the words hit, the items found and the longest matches."""
    known, parts, sizes = queries.vocabulary, [], []
    for text in texts(column):
        tokens = words(text)
        sizes.append(len(tokens))
        parts.append(np.fromiter((known.get(w, 0) for w in tokens), np.uint32, len(tokens)))
        parts.append(np.zeros(1, np.uint32))
    codes = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    offsets = np.cumsum([0, *(n + 1 for n in sizes)])
    covered, found = np.zeros(len(codes) + 1, np.int64), []
    for places, (numbers, inside), size in queries.search(codes):
        np.add.at(covered, places, 1)
        np.add.at(covered, places + size, -1)
        found.append(np.stack([numbers, places, places + size, places - inside]))
    hit = np.append(0, np.cumsum(np.cumsum(covered[:-1]) > 0))
    out = [{"n_words": n, "n_hit": int(hit[a + n] - hit[a]), "items": [], "longest": []}
           for n, a in zip(sizes, offsets, strict=False)]
    if found:
        # windows continue one another if they advance together in the text and in the item: their shift is the same
        number, start, end, shift = np.concatenate(found, axis=1)
        order = np.lexsort((start, shift, number))
        number, start, end, shift = number[order], start[order], end[order], shift[order]
        doc = np.searchsorted(offsets, start, "right") - 1
        new = np.append(True, (number[1:] != number[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] > end[:-1]) | (doc[1:] != doc[:-1]))
        first = np.flatnonzero(new[:len(number)])
        last = np.append(first[1:], len(number)) - 1
        for i, j in zip(first, last, strict=True) if len(number) else ():
            d, name = doc[i], queries.names[number[i]]
            out[d]["longest"].append({"start": int(start[i] - offsets[d]), "words": int(end[j] - start[i]), "item": name,
                                      "item_start": int(start[i] - shift[i])})
        for row in out:
            row["longest"].sort(key=lambda x: (x["start"], x["item"], x["item_start"]))
            row["items"] = sorted({x["item"] for x in row["longest"]})
    return out


def blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark items in blocks of at most ``block_words`` words (one longer item is its own block)."""
    block, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        tokens = words((text or "").encode())
        if block and size + len(tokens) > block_words:
            yield block
            block, size = [], 0
        block.append((name or "", tokens))
        size += len(tokens)
    yield block


def merged(results: list[list[dict]]) -> list[dict]:
    """One result per text from the results of several benchmark blocks."""
    out = []
    for rows in zip(*results, strict=True):
        spans = [s for r in rows for s in r["longest"]]
        hit, end = 0, 0
        for s in sorted(spans, key=lambda s: s["start"]):
            hit += max(0, s["start"] + s["words"] - max(end, s["start"]))
            end = max(end, s["start"] + s["words"])
        out.append({"n_words": rows[0]["n_words"], "n_hit": hit, "items": sorted({s["item"] for s in spans}), "longest": spans})
    return out


def find_contamination(benchmark: DataFrame, text: Column, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Column:
    """A struct column for ``text``: n_words, n_hit (words inside a benchmark window), items, longest.

    ``items`` are the ids found, sorted as strings; ``longest`` are the longest verbatim matches
    of at least a window, with their places in the text and in the item. A null or empty text has no words. An item without words matches
    nothing, an item without id is reported under the empty id, repeated items count once.
    """
    sent = [share(benchmark.sparkSession, QuerySuffixes(block, window)) for block in blocks(benchmark, block_words)]

    def apply(column: pa.Array) -> pa.Array:
        results = [match_shard(column, b()) for b in sent]
        return pa.array(results[0] if len(results) == 1 else merged(results), type=RESULT)

    return text_udf(apply, RESULT_DDL)(text)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    found = spare(documents, "found")
    return documents.withColumn(found, find_contamination(benchmark, F.col("text"), window)).where(
        F.col(found)["n_hit"] == 0).drop(found)
