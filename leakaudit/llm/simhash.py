"""SimHash near-duplicate detection with a hierarchical index in Gray order.

A fingerprint has a bit set where more than half of the text's shingle hashes have it. Distinct
fingerprints are sorted by their rank in the reflected Gray code, in which neighbours differ in few
bits, and cut into blocks. Within an index, the bits that all fingerprints below a node share are
factored out of them into the node; a search goes down from the root, adds up the differences met so
far and leaves out whole groups once they exceed the distance. The upper part of the index (a few
patterns for each block) routes every fingerprint to the blocks that can hold a partner; the lower part
finds the partners there. Blocks return stars, not pairs, and star steps join them to components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakaudit.llm.common import share, spare, text_udf, texts
from leakaudit.operators.graph import component_stars
from leakaudit.session import checkpointed

SHINGLE = 3
DISTANCE = 2
BLOCKS = 64
BLOCK_ROWS = 100_000
PATTERNS = 16
FANOUT = 4
QUERIES = 4096


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(w) + 1 for w in tokens]).tolist()
    starts, size = [0, *ends], min(shingle, len(tokens))
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:], strict=False)], "<u8")
    votes = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: str | Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of every whole text as a (signed) long."""
    return text_udf(lambda column: pa.array([fingerprint(x, shingle) for x in texts(column)], pa.int64()), "long")(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of every code in the reflected Gray order."""
    ranks = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        ranks = ranks ^ (ranks >> np.uint64(shift))
    return ranks


class GrayIndex:
    """A tree over patterns (value, mask of the bits it fixes) that are given in Gray order."""

    def __init__(self, values: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full(len(values), ~np.uint64(0)) if masks is None else masks
        self.levels = [(values, masks)]
        while len(values) > 1:
            first = np.arange(0, len(values), FANOUT)
            every, some = np.bitwise_and.reduceat(values, first), np.bitwise_or.reduceat(values, first)
            shared = np.bitwise_and.reduceat(masks, first) & ~(every ^ some)
            self.levels[-1] = (values, masks & ~np.repeat(shared, FANOUT)[:len(values)])
            values, masks = every, shared
            self.levels.append((values, masks))

    def search(self, codes: np.ndarray, distance: int):
        """Yields (places in ``codes``, places of patterns) of all that differ in at most ``distance`` bits."""
        for at in range(0, len(codes) if len(self.levels[0][0]) else 0, QUERIES):
            query, node = np.arange(at, min(at + QUERIES, len(codes))), None
            for depth, (values, masks) in enumerate(reversed(self.levels)):
                if depth:
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    query, sums = np.repeat(query, FANOUT), np.repeat(sums, FANOUT)
                    real = node < len(values)
                    query, node, sums = query[real], node[real], sums[real]
                else:
                    node, sums = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint8)
                sums = sums + np.bitwise_count((codes[query] ^ values[node]) & masks[node])
                near = sums <= distance
                query, node, sums = query[near], node[near], sums[near]
            yield query, node


def joined_stars(size: int, links) -> np.ndarray:
    """The least node of each node's component, from arrays of links that arrive one after another."""
    label = np.arange(size)
    for a, b in links:
        while True:
            low = np.minimum(label[a], label[b])
            before = label.copy()
            for side in (label[a], label[b]):
                np.minimum.at(label, side, low)
            while (label[label] != label).any():
                label = label[label]
            if (label == before).all():
                break
    return label


def block_links(part: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Stars (src, dst) over the fingerprints routed to one block, by a search in the block's own index."""
    codes = part["code"].to_numpy().view(np.uint64)
    order = np.argsort(gray_rank(codes), kind="stable")
    codes, own = codes[order], np.flatnonzero(part["own"].to_numpy()[order])
    label = joined_stars(len(codes), ((a, own[b]) for a, b in GrayIndex(codes[own]).search(codes, distance)))
    moved = label != np.arange(len(label))
    return pd.DataFrame({"src": codes[moved].view(np.int64), "dst": codes[label[moved]].view(np.int64)})


def links(codes: DataFrame, distance: int) -> DataFrame:
    """Stars (src, dst) that connect all distinct fingerprints in column ``code`` within ``distance`` bits."""
    blocks = max(BLOCKS, codes.count() // BLOCK_ROWS)
    # unsigned ranks as signed longs of the same order
    rank = text_udf(lambda c: pa.array((gray_rank(np.asarray(c).view(np.uint64)) ^ np.uint64(1 << 63)).view(np.int64)), "long")
    cuts = [i / (blocks * PATTERNS) for i in range(1, blocks * PATTERNS)]
    bounds = np.unique(codes.select(rank("code").alias("rank")).agg(
        F.percentile_approx("rank", cuts, 20 * blocks * PATTERNS)).first()[0] or [0])
    group = text_udf(lambda c: pa.array(np.searchsorted(bounds, (gray_rank(np.asarray(c).view(np.uint64)) ^ np.uint64(1 << 63)).view(np.int64))), "long")
    shared = sorted(codes.withColumn("part", group("code")).groupBy("part").agg(F.bit_and("code"), F.bit_or("code")).collect())
    parts, every, some = (np.array([r[i] for r in shared], np.int64) for i in range(3))
    upper = share(codes.sparkSession, (parts, GrayIndex(every.view(np.uint64), ~(every ^ some).view(np.uint64))))

    def route(column: pa.Array) -> pa.Array:
        numbers, index = upper()
        values = np.asarray(column).view(np.uint64)
        pairs = np.unique(np.concatenate([np.stack([q, numbers[n] // PATTERNS]) for q, n in index.search(values, distance)], axis=1), axis=1)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], np.arange(len(values) + 1)), pa.int32()), pa.array(pairs[1], pa.int64()))

    routed = codes.withColumn("home", F.floor(group("code") / PATTERNS)).withColumn(
        "block", F.explode(text_udf(route, "array<bigint>")("code"))).select("block", "code", (F.col("home") == F.col("block")).alias("own"))
    return routed.groupBy("block").applyInPandas(lambda part: block_links(part, distance), "src long, dst long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    Fingerprints at most ``distance`` bits apart are linked; component_id is the smallest doc_id that can
    be reached, and null where no document of the component has an id. Texts without words share the
    fingerprint 0 and are linked like any other.
    """
    prints = checkpointed(documents.select(F.col("doc_id"), fingerprints("text", shingle).alias("fingerprint")))
    least = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    stars = component_stars(links(least.select(F.col("fingerprint").alias("code")), distance))
    rooted = least.join(stars.select(F.col("src").alias("fingerprint"), "dst"), "fingerprint", "left").withColumn(
        "root", F.coalesce("dst", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The document with the smallest doc_id of every component, with all its columns.

    Equal rows count once. Where one doc_id has several texts, all stay if one of them represents its
    component. Rows without an id stay, one for each distinct text.
    """
    gone = near_duplicates(documents, shingle, distance).where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") != F.col("component_id")).alias("gone")).where("gone").select("doc_id")
    place = spare(documents, "place")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    return documents.join(gone, "doc_id", "left_anti").withColumn(place, F.row_number().over(same)).where(
        F.col(place) == 1).drop(place)
