"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its character n-grams (within words, with word edges marked),
followed by a linear layer and a softmax. Embeddings and layer are trained together by stochastic
gradient descent in numpy, on whole texts and on short extracts of them, so that a few words are
enough. A temperature fitted on texts kept aside makes the scores probabilities, and the acceptance
threshold is the least score at which the accepted texts kept aside reach the wanted precision.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakaudit.llm.common import share, text_udf

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
DIMENSIONS = 16
PER_LANGUAGE = 1000
SAMPLE_CHARS = 100_000
UNKNOWN = "und"
CHUNK = 1 << 20
LONG_WORD = 1 << 12
SPACE = re.compile(r"\s")
RESULT = pa.struct([("language", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
RESULT_DDL = "struct<language: string, score: double, accepted: boolean>"
# code points to lower-case letters; everything else is a word edge (0)
LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x33480)], np.uint32)


def subwords(text: str) -> np.ndarray:
    """Buckets of all n-grams of the text's letters; one edge stands between words. Empty without letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = LETTERS[np.minimum(codes, len(LETTERS) - 1)]  # the last one and all above it are no letters
    letters = letters[(letters > 0) | np.append(letters[1:] > 0, False)]
    if not letters.any():
        return np.zeros(0, np.uint32)
    letters = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    out, key = [], np.zeros(len(letters), np.uint32)
    for size in range(1, max(SIZES) + 1):
        key = (key[:len(letters) - size + 1] if size > 1 else key) * np.uint32(0x01000193) + letters[size - 1:] + np.uint32(size)
        if size in SIZES:
            out.append((key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return np.concatenate(out)


@dataclass
class Model:
    """Languages and, for each bucket, its embedding already passed through the linear layer."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray | None:
        """The text's logits, summed over pieces of bounded length; None if it has no letter."""
        total, count = np.zeros(len(self.languages)), 0
        for piece in pieces(text):
            buckets = subwords(piece)
            count += len(buckets)
            total += [np.take(row, buckets).sum() for row in self.table]
        return total / count + self.bias if count else None

    def predict(self, text: str | None) -> dict:
        logits = self.logits(text) if text else None
        if logits is None or not self.languages:
            return {"language": UNKNOWN, "score": 0.0, "accepted": False}
        p = softmax(logits / self.temperature)
        best = int(p.argmax())
        return {"language": self.languages[best], "score": float(p[best]), "accepted": bool(p[best] >= self.threshold)}


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of about ``CHUNK`` characters, cut at white space where there is any nearby."""
    at = 0
    while at < len(text):
        gap = SPACE.search(text, at + CHUNK, at + CHUNK + LONG_WORD)
        end = gap.start() if gap else at + CHUNK
        yield text[at:end]
        at = end


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(samples: list[tuple[str, str]], epochs: int = 6, rate: float = 2.0, precision: float = 0.99, seed: int = 7) -> Model:
    """Fit a model on (text, language) pairs; without any pair it answers ``und`` to everything."""
    languages = sorted({language for _, language in samples})
    draw = np.random.default_rng(seed)
    examples: list[tuple[np.ndarray, int]] = []
    origins: list[str] = []
    for text, language in samples:
        tokens = text.split()
        at = int(draw.integers(max(1, len(tokens) - 4)))
        for part in (text, " ".join(tokens[at:at + 1 + int(draw.integers(8))])):
            if len(buckets := subwords(part)):
                examples.append((buckets, languages.index(language)))
                origins.append(text)
    if not examples:
        return Model([], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    # a text's extract and copies stay on its side, so that those kept aside are of unseen texts
    distinct, origin = np.unique(np.array(origins, object), return_inverse=True)
    unseen = (draw.permutation(len(distinct)) < len(distinct) // 5)[origin]
    aside, kept = np.flatnonzero(unseen), np.flatnonzero(~unseen)
    vectors = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    counted = {i: np.unique(examples[i][0], return_counts=True) for i in kept}
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(kept):
            buckets, counts = counted[i]
            share = counts / counts.sum()
            mean = share @ vectors[buckets]
            wrong = softmax(mean @ layer + bias)
            wrong[examples[i][1]] -= 1
            back = layer @ wrong
            layer -= step * np.outer(mean, wrong)
            bias -= 0.01 * step * wrong
            vectors[buckets] -= step * np.outer(share, back)
    model = Model(languages, np.ascontiguousarray((vectors @ layer).T, np.float32), bias)
    if len(aside):
        calibrate(model, [examples[i] for i in aside], precision)
    return model


def calibrate(model: Model, examples: list[tuple[np.ndarray, int]], precision: float) -> None:
    """Choose the temperature of least log loss, then the least score that reaches the precision."""
    logits = np.array([model.table[:, b].mean(axis=1) + model.bias for b, _ in examples])
    truth = np.array([t for _, t in examples])
    rows = np.arange(len(truth))
    model.temperature = min(np.geomspace(0.05, 10, 40), key=lambda t: -np.log(softmax(logits / t)[rows, truth] + 1e-12).sum())
    p = softmax(logits / model.temperature)
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum((p.argmax(axis=1) == truth)[order]) / (rows + 1)
    good = np.flatnonzero(right >= precision)
    model.threshold = float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, most_chars: int = SAMPLE_CHARS) -> Model:
    """Train on about ``per_language`` distinct labelled texts of each language, drawn by a hash of the text.

    ``labelled`` has text and lang; rows with a null in either are left out, and copies of a text count once.
    The sample is that large whatever the size of the table; of a longer text it holds ``most_chars``
    characters. Only the count of each language is broadcast; texts stay where they are.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("key"))
    counts = rows.select("lang", "key").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod("key", F.lit(1 << 30)) / (1 << 30)
    sample = rows.join(F.broadcast(counts), "lang").where(share * F.col("n") < per_language).groupBy("lang", "key").agg(
        F.min(F.left("text", F.lit(most_chars))).alias("text")).select("text", "lang").collect()
    return train(sorted((r.text, r.lang) for r in sample))


def identify(model: Model, spark) -> Column:
    """A UDF from a text column to its language, score and whether the score is high enough to accept."""
    sent = share(spark, model)

    def apply(column: pa.Array) -> pa.Array:
        model = sent()
        return pa.array([model.predict(x.as_py()) for x in column], type=RESULT)

    return text_udf(apply, RESULT_DDL)
