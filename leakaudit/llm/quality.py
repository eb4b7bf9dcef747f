"""Quality classifier: a sparse ensemble of rules over text statistics.

Small regression trees are boosted on a labelled sample; every path from a root to a node is a rule, a
conjunction of comparisons of statistics. A logistic regression with an L1 penalty keeps few of them.
The fitted rules become Spark column expressions over the statistics, so scoring is readable SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakaudit.llm.common import per_text, spare

SAMPLE = 12_000
STATISTICS = ("chars", "words", "word_length", "upper", "digits", "marks", "symbols", "bars", "symbol_ends", "distinct",
              "repeats", "common_word", "line_words", "short_lines", "sentence_ends", "distinct_lines")
RESULT = pa.struct([(name, pa.float64()) for name in STATISTICS])
RESULT_DDL = "struct<" + ", ".join(f"{name}: double" for name in STATISTICS) + ">"
BYTES = np.arange(256)
CLASSES = np.zeros(256, np.uint8)
CLASSES[[b for b in BYTES if chr(b).isupper() and b < 128]] = 1
CLASSES[list(b"0123456789")] = 2
CLASSES[list(b".,;:!?'\"()-")] = 3
CLASSES[list(b"#$%&*+/<=>@[\\]^_`{}~")] = 4
CLASSES[list(b"|")] = 5
CLASSES[list(b" \t\n\r\v\f")] = 6
SYMBOL_ENDS = tuple(b"#$%&*+/<=>@\\^_`|~")


def statistics(text: bytes) -> tuple[float, ...]:
    """Shape, punctuation and repetition of a whole text; all zero for an empty one."""
    tokens = text.split()
    if not tokens:
        return (0.0,) * len(STATISTICS)
    share = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=7) / len(text)
    lines = text.split(b"\n")
    n, counts = len(tokens), {}
    for w in tokens:
        counts[w] = counts.get(w, 0) + 1
    return (float(np.log1p(len(text))), float(np.log1p(n)), (len(text) * (1 - share[6])) / n, *map(float, share[1:6]),
            sum(w[-1] in SYMBOL_ENDS for w in tokens) / n, len(counts) / n,
            sum(map(bytes.__eq__, tokens, tokens[1:])) / n, max(counts.values()) / n,
            float(np.log1p(n / len(lines))), sum(len(x) < 20 for x in lines) / len(lines),
            sum(w.endswith((b".", b"!", b"?")) for w in tokens) / n, len(set(lines)) / len(lines))


def describe(text: str | Column) -> Column:
    """The statistics of a text column as a struct."""
    return per_text(statistics, RESULT, RESULT_DDL)(text)


Rule = tuple[tuple[int, bool, float], ...]


@dataclass
class Rules:
    """Rules (statistic, above, bound) with their logistic weights."""

    rules: list[Rule]
    weights: list[float]
    bias: float

    def score(self, stats: Column) -> Column:
        """The probability of good quality as a Spark expression over a column of statistics."""

        def holds(rule: Rule) -> Column:
            return reduce(and_, [stats[STATISTICS[i]] > b if above else stats[STATISTICS[i]] <= b for i, above, b in rule])

        total = sum((F.when(holds(r), w).otherwise(0.0) for r, w in zip(self.rules, self.weights, strict=True)), F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def grow(x: np.ndarray, target: np.ndarray, rows: np.ndarray, depth: int, path: Rule, found: list[Rule], draw) -> np.ndarray:
    """A regression tree on ``rows``; adds the path of each of its nodes to ``found``, returns its fit for all rows."""
    fit = np.zeros(len(x))
    fit[rows] = target[rows].mean()
    if path:
        found.append(path)
    if depth == 0 or len(rows) < 40:
        return fit
    best = (1e-9, 0, 0.0)
    for i in draw.permutation(x.shape[1])[:x.shape[1] // 2]:
        for bound in np.unique(np.quantile(x[rows, i], np.linspace(0.03, 0.97, 24))):
            left = x[rows, i] <= bound
            k = left.sum()
            if 10 <= k <= len(rows) - 10:
                a, b = target[rows][left].mean(), target[rows][~left].mean()
                best = max(best, (k * (len(rows) - k) / len(rows) * (a - b) ** 2, int(i), float(bound)))
    gain, i, bound = best
    if gain <= 1e-9:
        return fit
    for above in (False, True):
        part = rows[(x[rows, i] > bound) == above]
        fit[part] = grow(x, target, part, depth - 1, (*path, (i, above, bound)), found, draw)[part]
    return fit


def train(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 2e-3, seed: int = 5) -> Rules:
    """Boost trees on the log loss, then fit lasso logistic weights of their rules by proximal gradient steps."""
    if len(y) == 0 or y.min() == y.max():
        return Rules([], [], float(y[0] * 8 - 4) if len(y) else 0.0)
    draw, margin, found = np.random.default_rng(seed), np.zeros(len(y)), []
    for _ in range(trees):
        rows = draw.choice(len(y), min(len(y), 3000), replace=False)
        target = y - 1 / (1 + np.exp(-margin))
        fresh: list[Rule] = []
        grow(x, target, rows, depth, (), fresh, draw)
        leaves = [r for r in fresh if not any(o[:len(r)] == r and len(o) > len(r) for o in fresh)]
        for rule in leaves:
            inside = matches(rule, x)
            margin[inside] += 2 * target[inside].mean() if inside.any() else 0
        found += fresh
    found = list(dict.fromkeys(found))
    z = np.stack([matches(r, x) for r in found], axis=1).astype(np.float64)
    weights, ahead, bias, momentum = np.zeros(len(found)), np.zeros(len(found)), float(np.log(y.mean() / (1 - y.mean()))), 1.0
    step = 4 / max(np.linalg.norm(z, 2) ** 2 / len(y), 1e-9)
    for _ in range(400):
        wrong = 1 / (1 + np.exp(-(z @ ahead + bias))) - y
        new = ahead - step * (z.T @ wrong) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        bias -= wrong.mean()
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / following * (new - weights), new, following
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    return Rules([found[i] for i in kept], [float(weights[i]) for i in kept], bias)


def matches(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(and_, [(x[:, i] > b) == above for i, above, b in rule])


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Rules:
    """Rules learned from at most ``sample`` labelled documents, drawn by a hash of the id.

    ``labels`` has doc_id and quality (0 or 1); null and contradictory labels are left out. Statistics
    are taken of the sampled texts only.
    """
    clear = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most")
    drawn = clear.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "doc_id", "quality", describe("text").alias("s")).collect()
    rows.sort(key=lambda r: (r.doc_id, tuple(r.s)))
    return train(np.array([tuple(r.s) for r in rows]).reshape(len(rows), len(STATISTICS)), np.array([float(r.quality) for r in rows]))


def score_quality(documents: DataFrame, rules: Rules, name: str = "score") -> DataFrame:
    """``documents`` with the probability that each whole text is of good quality; null texts count as empty."""
    stats = spare(documents, "stats")
    return documents.withColumn(stats, describe("text")).withColumn(name, rules.score(F.col(stats))).drop(stats)
