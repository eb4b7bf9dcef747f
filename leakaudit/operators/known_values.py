"""Which known values stand in which texts, for very many of both.

A value is known by a key: a hash of its length and of its first and last ``2**k`` characters, where
``2**k`` is the largest such size that fits, so that the two pieces cover it. The hashes of all pieces of
a text come from those of half their size, which makes one pass for each size. A bitmap of fixed size,
filled from the values' keys, tells which places of a text may start a value and which keys it may hold;
only those keys are joined with the values. A fuller bitmap sends more keys to the join and never
changes the result.

Keys depend on a seed drawn for each run, so that stored ones cannot be tried out against guesses.
"""

from __future__ import annotations

import secrets
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakaudit.session import checkpointed

# the functions below run in tasks: they travel with their code, so executors need no copy of this module
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITMAP_BITS = 1 << 28
SEGMENT_BITS = 1 << 15  # bits of one bitmap that Spark's bitmap functions build
KEY = pa.struct([("start", pa.int64()), ("key", pa.int64()), ("length", pa.int32())])
KEY_DDL = "struct<start: bigint, key: bigint, length: int>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Every number spread over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray, more: int = 0) -> np.ndarray:
    return mixed(mixed(left + np.uint64(more)) * np.uint64(3) + right)


def pieces(text: str, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """For sizes 1, 2, 4 and so on: the hashes of all pieces of that many characters, by place."""
    size, hashes = 1, mixed(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(seed))
    while len(hashes):
        yield size, hashes
        size, hashes = 2 * size, joined(hashes[:-size], hashes[size:], size)


def value_keys(value: Column, seed: int) -> Column:
    """(start, key, length) of every value: the hash of its first piece, its key and its length."""
    def key_of(text: str) -> dict:
        *_, (size, hashes) = pieces(text, seed)
        key = joined(hashes[:1], hashes[-1:], len(text))
        return {"start": int(hashes[:1].view(np.int64)[0]), "key": int(key.view(np.int64)[0]), "length": len(text)}

    return F.arrow_udf(lambda column: pa.array([key_of(x) if x else None for x in column.to_pylist()], KEY), KEY_DDL)(value)


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for the first piece and for the key of every value: 32 MB at most, however many values."""
    places = F.array(*[F.pmod(c, F.lit(BITMAP_BITS)) + 1 for c in ("start", "key")])
    segments = keys.select(F.explode(places).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("segment")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    out = np.zeros((BITMAP_BITS // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    for segment, bits in segments.toLocalIterator():
        out[segment - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def held_keys(text: Column, keys: DataFrame, seed: int, places: bool = False) -> Column:
    """The distinct keys that every whole text may hold; all that it does hold are among them. With ``places``,
    each place where one may stand, as (start, key, length), instead."""
    lengths = sorted(r.length for r in keys.select("length").distinct().collect())  # one number for each length that occurs
    sent = keys.sparkSession.sparkContext.broadcast(bitmap(keys))

    def marked(hashes: np.ndarray) -> np.ndarray:
        at = hashes % np.uint64(BITMAP_BITS)
        return (sent.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def search(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        for size, hashes in pieces(text, seed):
            fitting = [n for n in lengths if size <= n < 2 * size]
            starts = np.flatnonzero(marked(hashes)) if fitting else ()
            for n in fitting if len(starts) else ():
                at = starts[starts + n <= len(text)]
                whole = joined(hashes[at], hashes[at + n - size], n)
                hit = marked(whole)
                yield at[hit], whole[hit], n

    def keys_in(text: str) -> np.ndarray:
        return np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(k) for _, k, _ in search(text))])).view(np.int64)

    def places_in(text: str) -> list[dict]:
        return [{"start": int(start), "key": int(key), "length": n}
                for at, whole, n in search(text) for start, key in zip(at, whole.view(np.int64), strict=True)]

    look, kind, ddl = (places_in, KEY, f"array<{KEY_DDL}>") if places else (keys_in, pa.int64(), "array<bigint>")
    return F.arrow_udf(lambda column: pa.array([look(x or "") for x in column.to_pylist()], pa.list_(kind)), ddl)(text)


def known_keys(values: DataFrame, labels: list[str], seed: int) -> DataFrame:
    keyed = values.select(*labels, value_keys(F.col("value"), seed).alias("k")).where("k is not null")
    return checkpointed(keyed.select(*labels, "k.*").distinct())


def known_values_in(texts: DataFrame, values: DataFrame, labels: list[str]) -> DataFrame:
    """(text_id, *labels, key): which distinct values stand anywhere in each text of (text_id, text).

    ``values`` has a column ``value`` and the label columns; a value known under two labels counts for
    each, null and empty values for none. Only keys of values leave the tasks that read them.
    """
    seed = secrets.randbits(63)
    keys = known_keys(values, labels, seed)
    held = texts.select("text_id", F.explode(held_keys(F.col("text"), keys, seed)).alias("key"))
    return held.distinct().join(keys.select(*labels, "key"), "key").select("text_id", *labels, "key")


def known_places_in(texts: DataFrame, values: DataFrame, labels: list[str]) -> DataFrame:
    """(text_id, *labels, start, length): every place where a known value stands, overlapping ones included."""
    seed = secrets.randbits(63)
    keys = known_keys(values, labels, seed)
    held = texts.select("text_id", F.inline(held_keys(F.col("text"), keys, seed, places=True)))
    return held.join(keys.select(*labels, "key"), "key").select("text_id", *labels, F.col("start").cast("int").alias("start"), "length")
