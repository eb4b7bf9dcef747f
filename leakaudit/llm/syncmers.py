"""Document fingerprints from closed syncmers, in Spark SQL functions only.

A text is a row of words between two edges. A k-mer of words is a closed syncmer if the least hash among
its words is the first or the last one. That depends on the k-mer alone, not on what stands around it, so
an edit changes only the anchors it touches and the others keep their distances. The fingerprint is the
list of all anchors with their places; every word is in at least one of them. Two texts are compared by
the anchors that stand in both at the same distance from the anchor before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 3
EDGE = (1 << 63) - 1
WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once for each row."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """(word, hash) of the text's closed syncmers, in order; ``word`` is the place of the middle word, from 0.

    A text of fewer than two words is one anchor.
    """
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")

    def chosen(hashes: Column) -> Column:
        def anchor(_: Column, i: Column) -> Column:
            kmer = [F.get(hashes, i + j) for j in range(K)]
            return F.when((i + K <= F.size(hashes)) & (F.least(kmer[0], kmer[-1]) <= F.least(*kmer[1:])),
                          F.struct(i.alias("word"), F.xxhash64(*kmer).alias("hash")))

        return F.filter(F.transform(hashes, anchor), lambda x: x.isNotNull())

    edge = F.array(F.lit(EDGE))
    return let(F.concat(edge, F.transform(words, lambda w: F.xxhash64(w)), edge), lambda h: F.when(
        F.size(h) < 4, F.array(F.struct(F.lit(0).alias("word"), F.xxhash64(h).alias("hash")))).otherwise(chosen(h)))


def steps(found: Column) -> Column:
    """A hash of each anchor with the one before it and the words between them; the first counts from the start."""
    def step(x: Column, i: Column) -> Column:
        before = F.get(found, i - 1)
        return F.xxhash64(before["hash"], x["hash"], x["word"] - F.coalesce(before["word"], F.lit(0)))

    return F.transform(found, step)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct steps of two texts that both have: 1 for equal texts, 0 without any in common."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def digest(found: Column) -> Column:
    """32 hex characters that stand for the whole list of anchors."""
    return as_text(F.array(F.xxhash64(found), F.xxhash64(F.lit(1), found)))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_next(documents: DataFrame, rows_per_bucket: int = 2000, most_buckets: int = 4096) -> DataFrame:
    """(doc_id, text, following): the text of each row and of the next row by doc_id; the first follows the last.

    Rows without an id come first; rows with equal ids are ordered by text. Rows are dealt by ranges of
    the id, so their texts move once; each range hands its first text to the range before it.
    """
    buckets = int(min(most_buckets, documents.count() // rows_per_bucket + 1))
    cuts = documents.agg(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets + 1)], 100 * buckets)).first()[0] or []
    bounds = F.array(*[F.lit(x) for x in sorted(set(cuts))]).cast("array<long>")
    at = F.coalesce(F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))), F.lit(0))
    rows = documents.select("doc_id", "text", at.alias("bucket"))
    heads = rows.groupBy("bucket").agg(F.min(F.struct("doc_id", "text")).alias("head")).select("bucket", "head.text")
    order = Window.orderBy("bucket")
    around = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("bucket", F.coalesce(F.lead("text").over(order), F.first("text").over(around)).alias("after"))
    inside = Window.partitionBy("bucket").orderBy("doc_id", "text")
    return rows.withColumn("following", F.lead("text").over(inside)).join(heads, "bucket").select(
        "doc_id", "text", F.coalesce("following", "after").alias("following"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """The anchors and steps of each document and of an edited form, and the steps of the next document.

    The edited text is the text with its second half replaced by as many characters from the start of
    the next document. Null texts count as empty; empty texts have one anchor of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = with_next(documents.select("doc_id", text.alias("text")))
    n = F.char_length("text")
    cut = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("following", F.lit(1), cut))
    found = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), anchors(F.col("text")).alias("anchors"),
                        anchors(edited).alias("edited_anchors"), let(anchors(F.col("following")), steps).alias("next_steps"))
    return found.withColumns({"steps": steps(F.col("anchors")), "edited_steps": steps(F.col("edited_anchors"))})
