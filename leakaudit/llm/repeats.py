"""A Bloom filter of the keys that several documents hold.

The first pass sets the bits of every distinct key of every document in one filter, and in a second one
the bits that were set before. A key whose bits are not all in the second filter occurs in one document
only. A fuller filter lets more keys pass for an exact check and never loses a repeated one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 16
BITS_PER_KEY = 8
LEAST_BITS, MOST_BITS = 1 << 28, 1 << 32


def places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The two filter places of every key hash: shape (keys, 2)."""
    return np.stack([hashes % size, (hashes >> np.uint64(32)) % size], axis=1)


def as_gaps(sorted_bits: np.ndarray) -> bytes:
    """Increasing numbers as the steps between them, a byte for most: 255 means that the step goes on."""
    steps = np.diff(sorted_bits, prepend=sorted_bits[:1] * 0)
    out = np.full(int((steps // 255 + 1).sum()), 255, np.uint8)
    out[np.cumsum(steps // 255 + 1) - 1] = steps % 255
    return out.tobytes()


def from_gaps(raw: bytes) -> np.ndarray:
    steps = np.frombuffer(raw, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def seen_bits(batches: Iterator[pa.RecordBatch], keys: Callable[[pa.Array], Iterator[np.ndarray]], size: int) -> Iterator[pa.RecordBatch]:
    """Per filter segment, the bits that a task's documents set at least once and at least twice."""
    found = [places(part, size).ravel() for batch in batches for part in keys(batch.column(0)) if len(part)]
    if found:
        bits, counts = np.unique(np.concatenate(found), return_counts=True)
        edges = np.searchsorted(bits, np.arange((size >> SEGMENT_BITS) + 1) << SEGMENT_BITS)
        offset = (bits & ((1 << SEGMENT_BITS) - 1)).astype(np.int64)
        rows = [(s, as_gaps(offset[a:b]), as_gaps(offset[a:b][counts[a:b] > 1]))
                for s, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                                         names=["segment", "once", "twice"])


def merged_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The twice-seen filter of every segment, from what all tasks have seen."""
    state: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, first, second in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            once, twice = state.setdefault(segment, tuple(np.zeros((2, 1 << SEGMENT_BITS), bool)))
            bits = from_gaps(first)
            twice[bits[once[bits]]] = True
            twice[from_gaps(second)] = True
            once[bits] = True
    for segment, (_, twice) in state.items():
        yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "twice": [np.packbits(twice).tobytes()]})


def repeated_keys(documents: DataFrame, keys: Callable[[pa.Array], Iterator[np.ndarray]], bytes_per_key: int) -> np.ndarray:
    """The packed filter of keys in the texts of several rows, sized by the amount of text.

    ``keys`` yields hashes, distinct within a row, for the texts of a batch. The filter has
    ``BITS_PER_KEY`` bits for each expected key, at least 32 and at most 512 MB.
    """
    length = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_KEY * length // bytes_per_key).bit_length()))
    seen = documents.select("text").mapInArrow(lambda it: seen_bits(it, keys, size), "segment int, once binary, twice binary")
    out = np.zeros((size >> SEGMENT_BITS, (1 << SEGMENT_BITS) // 8), np.uint8)
    for segment, twice in seen.repartition(64, "segment").mapInArrow(merged_segments, "segment int, twice binary").toLocalIterator():
        out[segment] = np.frombuffer(twice, np.uint8)
    return out.ravel()


def suspected(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the keys several documents may hold."""
    at = places(hashes, len(filter_bits) * 8)
    return ((filter_bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)
