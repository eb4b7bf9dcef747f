"""The corpus operators applied to whole tables: one digest row for each document.

Every function takes (spark, folder) and reads ``documents`` and, where it needs them, ``labels`` and
``benchmark`` from the folder. The digests (counts, hashes, joined spans) let two runs be compared
without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.llm import credentials, decontamination, language, licenses, line_dedup, mixing, personal_data, quality, simhash, suffix_dedup, syncmers
from leakaudit.session import checkpointed
from leakaudit.sources.tables import read_table

QUALITY_BOUND = 0.3


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def remainder(divisor: int) -> Column:
    """A fixed split of the documents into folds by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def count_kind(spans: str | Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined_spans(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses as repeats of earlier documents, and a hash of what stays."""
    out = line_dedup.dedup_lines(read_documents(spark, folder).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; held_out marks the rest."""
    documents = read_documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.coalesce(remainder(4) == 2, F.lit(False))
    predict = language.identify(language.fit(documents.where(~held_out)), spark)
    return documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.accepted")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest doc_id among its near-duplicates."""
    return simhash.near_duplicates(read_documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words they cover."""
    found = decontamination.find_contamination(read_table(spark, folder, "benchmark"), F.col("text"))
    items = F.col("f.items")
    return read_documents(spark, folder).select("doc_id", found.alias("f")).select(
        "doc_id", "f.n_words", "f.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("f.n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("f.longest", lambda s: s["words"])), F.lit(0)).alias("longest_match"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from four fifths of the labels; held_out marks the rest."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(remainder(5) == 0, F.lit(False))
    rules = quality.fit(documents, read_table(spark, folder, "labels").where(remainder(5) != 0))
    return quality.score_quality(documents, rules).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_BOUND).cast("int").alias("predicted"))


def find_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document: how many, where, and under which labels."""

    def labels(*spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(F.concat(*spans), lambda s: s["label"]))), ",")

    exact, fuzzy = F.col("f.exact"), F.col("f.fuzzy")
    starts = F.transform(exact, lambda s: s["first"])
    return read_documents(spark, folder).select("doc_id", licenses.find_licenses(F.col("text")).alias("f")).select(
        "doc_id", "f.n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels(exact, fuzzy).alias("labels"), "f.score")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Anchor fingerprints of each document and of an edited form, and how like they and the next document are."""
    out = syncmers.compare_with_edits(read_documents(spark, folder))
    return out.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), syncmers.digest(F.col("anchors")).alias("fingerprint"),
        syncmers.digest(F.col("edited_anchors")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("steps"), F.col("edited_steps")).alias("near_edited"),
        syncmers.likeness(F.col("steps"), F.col("next_steps")).alias("near_next"), "anchors", "edited_anchors")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: plain finds by kind, and all spans with the disguised ones."""
    plain, every = F.col("f.plain"), F.concat("f.plain", "f.disguised")
    counts = [count_kind(plain, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    rank = F.array(*map(F.lit, personal_data.KINDS))
    ordered = F.sort_array(F.transform(every, lambda s: F.struct(
        F.array_position(rank, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return read_documents(spark, folder).select("doc_id", personal_data.find_personal_data(F.col("text")).alias("f")).select(
        "doc_id", *counts, F.sha2(joined_spans(plain), 256).alias("base_sha256"), joined_spans(ordered).alias("spans"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    return mixing.Mix(read_documents(spark, folder)).taken().select("doc_id", "size", "source_size", "target", "taken")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: certain finds by kind, and all spans with the linked parts of credentials."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    found = checkpointed(credentials.find_credentials(documents))
    names = F.array(*map(F.lit, credentials.KINDS))
    every = F.transform(F.coalesce("spans", F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    strong = [kind for kind, *_ in credentials.STRONG]
    base = F.filter(F.col("every"), lambda s: s["kind"].isin(strong))
    counts = [count_kind("every", kind).alias(f"n_{kind}") for kind in strong]
    return documents.select("doc_id", credentials.text_key(F.coalesce("text", F.lit(""))).alias("text_key")).join(
        found, "text_key", "left").select("doc_id", every.alias("every")).select(
        "doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("every")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a hash of what stays."""
    out = suffix_dedup.remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
    return out.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
