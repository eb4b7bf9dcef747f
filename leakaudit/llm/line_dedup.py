"""Line deduplication across documents with two Bloom filters.

The first pass sets the bits of every distinct line of every document in one filter, and in a second
one the bits that were set before. A line whose bits are not all in the second filter occurs in one
document only and never leaves its task; only digests of the suspected repeats are shuffled, to confirm
them exactly and to choose the first document that holds each. The filters grow with the amount of text
up to a bound: a fuller filter sends more lines to the exact check and never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit.llm.common import id_key, spare, text_udf, texts
from leakaudit.llm.repeats import repeated_keys, suspected
from leakaudit.session import checkpointed

MIN_CHARS = 10
BYTES_PER_LINE = 50
SPACE = b" \t\n\v\f\r"
RESULT = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What two equal lines share: ends stripped and A-Z lower-cased; None for a line too short to count."""
    key = line.strip(SPACE).lower()
    return key if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars) else None


def digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def line_keys(text: bytes, min_chars: int) -> set[bytes]:
    return {k for line in text.split(b"\n") if (k := line_key(line, min_chars))}


def dedup_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` without the lines that an earlier document holds, plus n_lines and n_dropped.

    Where ``documents`` has such columns itself, they stay and the new ones get an underscore in front.

    Lines are compared with their ends stripped and A-Z lower-cased. One of at least ``min_chars`` code
    points that occurs in several documents stays only in the one with the smallest doc_id, with all
    its repeats there. All other lines stay as they are. A null or empty text is one empty line. Rows
    with one doc_id count as one document, as do all rows without an id, which come last.
    """
    shared = documents.sparkSession.sparkContext.broadcast(repeated_keys(
        documents, lambda column: (hashes(line_keys(text, min_chars)) for text in texts(column)), BYTES_PER_LINE))

    def suspects(column: pa.Array) -> pa.Array:
        out = []
        for text in texts(column):
            keys = list(line_keys(text, min_chars))
            if keys:
                keys = [keys[i] for i in np.flatnonzero(suspected(shared.value, hashes(keys)))]
            out.append([digest(k) for k in keys])
        return pa.array(out, pa.list_(pa.binary()))

    def keep(column: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts(column), dropped.to_pylist(), strict=True):
            lines, gone = text.split(b"\n"), set(drop or ())
            kept = [x for x in lines if not ((k := line_key(x, min_chars)) and digest(k) in gone)] if gone else lines
            out.append({"text": b"\n".join(kept).decode(errors="replace"), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, RESULT)

    held = checkpointed(documents.select(id_key().alias("id"), F.explode(text_udf(suspects, "array<binary>")("text")).alias("line")))
    # written first, so that Spark can split the join where very many documents hold one line
    first = checkpointed(held.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    drop = held.join(first.select("line", "first"), "line").where("id > first").groupBy("id").agg(F.collect_set("line").alias("lines"))
    key, gone, new = (spare(documents, x) for x in ("id_key", "gone", "kept"))
    joined = documents.withColumn(key, id_key()).join(drop.select(F.col("id").alias(key), F.col("lines").alias(gone)), key, "left")
    out = joined.withColumn(new, text_udf(keep, "struct<text: string, n_lines: bigint, n_dropped: bigint>")("text", gone))
    figures = {spare(documents, x): F.col(new)[x] for x in ("n_lines", "n_dropped")}
    return out.withColumns({"text": F.col(new)["text"], **figures}).drop(key, gone, new)
