"""Queries over the catalog of scan targets and the saved search responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.operators import catalog as cat
from leakaudit.operators import scans as sc
from leakaudit.session import checkpointed
from leakaudit.sources import search
from leakaudit.sources.tables import Tables

log = logging.getLogger(__name__)


def _items(spark: SparkSession, base: str) -> DataFrame:
    return search.flatten_search_pages(Tables(spark, base).search_pages)


def flatten_search_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per repository item of every readable search response."""
    return _items(spark, base).select(*search.ITEM_COLUMNS)


def project_targets(spark: SparkSession, base: str, status: str | None = cat.DISCOVERED) -> DataFrame:
    """Search items as catalog targets (name, url) with the given status."""
    return cat.project_targets(_items(spark, base), status)


def top_by_language(spark: SparkSession, base: str, languages=cat.DEFAULT_LANGUAGES, k: int = 100) -> DataFrame:
    """The k most-starred candidates per language."""
    return cat.top_by_language(cat.candidates(_items(spark, base)), languages, k)


def curate_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The per-language top lists concatenated in language order as a positioned catalog."""
    return cat.curate_catalog(top_by_language(spark, base))


def search_recent(spark: SparkSession, base: str, keyword: str = "cli", k: int = 100) -> DataFrame:
    """The k most recently updated candidates matching a keyword."""
    return cat.search_recent(cat.candidates(_items(spark, base)), keyword, k)


def sample_targets(spark: SparkSession, base: str, n: int = 20, seed: int = 0) -> DataFrame:
    """An exact-size seeded sample of the recent keyword matches."""
    return cat.sample_targets(search_recent(spark, base), n, seed)


def _incoming(spark: SparkSession, base: str) -> DataFrame:
    items = _items(spark, base)
    return cat.arrival_order(cat.project_targets(items), items)


def new_targets(spark: SparkSession, base: str) -> DataFrame:
    """Incoming urls not yet in the catalog, first arrival kept, numbered by arrival."""
    return cat.new_targets(_incoming(spark, base), Tables(spark, base).watchlist)


def merge_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalog with new targets appended in arrival order; how many were added is logged."""
    watchlist = Tables(spark, base).watchlist
    added = checkpointed(cat.new_targets(_incoming(spark, base), watchlist))
    log.info("catalog merge adds %d targets", added.count())
    return cat.merge_catalog(watchlist, added)


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalog in rotation order with a dense index."""
    return cat.read_catalog(Tables(spark, base).watchlist)


def rotate_batch(spark: SparkSession, base: str, count: int = 20, cursor: int | None = None) -> DataFrame:
    """The next batch of targets by cyclic rotation from the saved (or given) cursor."""
    t = Tables(spark, base)
    cur = cat.saved_cursor(t.cursor_history)
    if cursor is not None:
        cur = cur.select(F.lit(int(cursor)).cast("bigint").alias("cursor"), "last_run")
    return cat.rotate_batch(cat.read_catalog(t.watchlist), cur, count)


def advance_cursor(spark: SparkSession, base: str, count: int = 20) -> DataFrame:
    """The cursor to save after a run of ``count`` targets."""
    t = Tables(spark, base)
    return cat.advance_cursor(cat.saved_cursor(t.cursor_history), cat.catalog_size(t.watchlist), count)


def cursor_replay(spark: SparkSession, base: str) -> DataFrame:
    """Saved cursors checked against a replay of the rotation."""
    t = Tables(spark, base)
    return cat.cursor_replay(t.cursor_history, cat.catalog_size(t.watchlist))


def next_scan_forecast(spark: SparkSession, base: str, count: int = 20) -> DataFrame:
    """Runs remaining before the rotation reaches each target."""
    t = Tables(spark, base)
    return cat.next_scan_forecast(cat.read_catalog(t.watchlist), cat.saved_cursor(t.cursor_history), count)


def catalog_staleness(spark: SparkSession, base: str, as_of: str = "2026-09-01T00:00:00Z") -> DataFrame:
    """Per target: last scan, number of scans and successful scans, days since the last scan."""
    t = Tables(spark, base)
    results = sc.results_from_raw(t.scan_outputs)
    per_url = results.groupBy(F.col("repo_url").alias("url")).agg(
        F.max("scanned_at").alias("last_scanned_at"), F.count(F.lit(1)).alias("scans"),
        F.count_if(F.col("status") == "ok").alias("ok_scans"))
    as_of_ts = F.try_to_timestamp(F.lit(as_of), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    days = F.floor((F.unix_micros(as_of_ts) - F.unix_micros("last_scanned_at")) / F.lit(86_400_000_000))
    return t.watchlist.join(per_url, "url", "left").select(
        "position", "name", "url", "last_scanned_at",
        F.coalesce("scans", F.lit(0)).cast("bigint").alias("scans"),
        F.coalesce("ok_scans", F.lit(0)).cast("bigint").alias("ok_scans"),
        days.cast("bigint").alias("days_since"))


