"""The catalog of scan targets: discovery, curation, merging and rotation.

List order is data here, so every ordering names a total order and numbering goes through
``global_index`` rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakaudit.operators.ordering import global_index, global_running_sum, with_scalars

DISCOVERED = "Hasn't yet validated"
DEFAULT_LANGUAGES = ("python", "javascript", "go", "java", "ruby")
CATALOG_COLUMNS = ["position", "name", "url", "status"]


def project_targets(items: DataFrame, status: str | None = DISCOVERED) -> DataFrame:
    return items.select("page_id", "item_index", F.col("full_name").alias("name"), F.col("clone_url").alias("url"),
                        F.lit(status).cast("string").alias("status"))


def candidates(items: DataFrame) -> DataFrame:
    """One item per clone_url: from the latest-fetched page, then greater page_id, then lower index;
    ``queries`` holds every search that returned it."""
    pick = F.struct("fetched_at", "page_id", (-F.col("item_index")).alias("_neg_index"))
    cols = [c for c in items.columns if c != "clone_url"]
    best = items.groupBy("clone_url").agg(F.max_by(F.struct(*cols), pick).alias("c"), F.collect_set("query").alias("queries"))
    return best.select("clone_url", "c.*", "queries")


def top_by_language(cands: DataFrame, languages=DEFAULT_LANGUAGES, k: int = 100) -> DataFrame:
    wanted = [lang.lower() for lang in languages]
    lang_order = F.array(*[F.lit(x) for x in wanted])
    picked = cands.where(F.col("language").isin(*wanted))
    w = Window.partitionBy("language").orderBy(F.desc("stars"), F.asc("clone_url"))
    ranked = picked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = {lang.lower(): lang for lang in languages}
    label = F.element_at(F.array(*[F.lit(names[x]) for x in wanted]), F.array_position(lang_order, F.col("language")).cast("int"))
    return ranked.select(label.alias("language"), F.col("rank").cast("int").alias("rank"),
                         F.col("full_name").alias("name"), F.col("clone_url").alias("url"), "stars")


def curate_catalog(top: DataFrame, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """Top lists concatenated in language order, then rank order, as a fresh positioned catalog."""
    order = F.array(*[F.lit(x) for x in languages])
    ordered = top.withColumn("_lang_pos", F.array_position(order, F.col("language")))
    sizes = ordered.groupBy("_lang_pos").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_lang_pos", F.coalesce(
        F.sum("_n").over(Window.orderBy("_lang_pos").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("_offset"))
    return ordered.join(F.broadcast(offsets), "_lang_pos").select(
        (F.col("_offset") + F.col("rank") - 1).cast("bigint").alias("position"), "name", "url",
        F.lit(None).cast("string").alias("status"))


def search_recent(cands: DataFrame, keyword: str = "cli", k: int = 100) -> DataFrame:
    """The k most recently updated candidates that a search for the keyword returned, or whose name or
    description holds it in any case."""
    kw = keyword.lower()
    hit = (F.array_contains("queries", keyword) | F.lower(F.col("full_name")).contains(kw)
           | F.coalesce(F.lower(F.col("description")).contains(kw), F.lit(False)))
    top = cands.where(hit).orderBy(F.desc("updated_at"), F.asc("clone_url")).limit(k)
    w = Window.orderBy(F.desc("updated_at"), F.asc("clone_url"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("full_name").alias("name"),
                      F.col("clone_url").alias("url"), "description", "stars", "updated_at")


def sample_targets(rows: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by a seeded hash order (same seed, same rows)."""
    key = F.xxhash64(F.lit(int(seed)), F.col("url"), F.col("name"))
    return rows.orderBy(key, F.col("url"), F.col("name")).limit(n).select("name", "url")


def arrival_order(targets: DataFrame, items: DataFrame) -> DataFrame:
    """Targets with the arrival keys of their page (fetched_at, page_id, item_index)."""
    pages = items.select("page_id", "item_index", "fetched_at")
    return targets.join(pages, ["page_id", "item_index"])


def new_targets(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """Incoming rows whose url is not in the catalog; first arrival per url wins; numbered 1.. by arrival.

    ``incoming`` carries name, url, status and arrival keys fetched_at, page_id, item_index.
    """
    fresh = incoming.join(catalog.select("url").distinct(), "url", "left_anti")
    key = F.struct("fetched_at", "page_id", "item_index")
    first = fresh.groupBy("url").agg(F.min_by(F.struct("name", "status", "fetched_at", "page_id", "item_index"), key).alias("t"))
    first = first.select("url", "t.*")
    numbered = global_index(first, ["fetched_at", "page_id", "item_index"], "arrival")
    return numbered.select((F.col("arrival") + 1).alias("arrival"), "name", "url", F.col("status").cast("string"))


def merge_catalog(catalog: DataFrame, additions: DataFrame) -> DataFrame:
    """The catalog unchanged plus additions at max position + arrival (first at 0 when empty)."""
    top = catalog.agg(F.coalesce(F.max("position"), F.lit(-1)).alias("_max"))
    added = with_scalars(additions, top).select(
        (F.col("_max") + F.col("arrival")).cast("bigint").alias("position"), "name", "url", "status")
    return catalog.select(*CATALOG_COLUMNS).unionByName(added)


def read_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with idx, their 0-based rank by position."""
    numbered = global_index(catalog, ["position"], "idx")
    return numbered.select("idx", *CATALOG_COLUMNS)


def saved_cursor(cursor_history: DataFrame) -> DataFrame:
    """One row: the saved next_index of the latest run (0 when none) and the latest run_id (-1 when none)."""
    return cursor_history.agg(
        F.coalesce(F.max_by("next_index", "run_id"), F.lit(0)).cast("bigint").alias("cursor"),
        F.coalesce(F.max("run_id"), F.lit(-1)).cast("bigint").alias("last_run"))


def rotate_batch(indexed: DataFrame, cursor: DataFrame, count: int = 20) -> DataFrame:
    """Slot i takes the catalog row with idx (cursor + i) mod n; empty when n or count is 0."""
    spark = indexed.sparkSession
    n = indexed.agg(F.count(F.lit(1)).alias("_n"))
    slots = spark.range(int(count)).select(F.col("id").cast("int").alias("slot"))
    params = with_scalars(cursor, n)
    want = with_scalars(slots, params).where(F.col("_n") > 0).select(
        "slot", F.pmod(F.col("cursor") + F.col("slot"), F.col("_n")).alias("idx"))
    return want.join(indexed, "idx").select("slot", "idx", "position", "name", "url")


def advance_cursor(cursor: DataFrame, n_targets: DataFrame, count: int = 20) -> DataFrame:
    """The cursor to save after a run of ``count`` targets: (cursor + count) mod n, unchanged if n = 0."""
    return with_scalars(cursor, n_targets).select(
        (F.col("last_run") + 1).alias("run_id"), F.col("cursor").alias("previous_index"),
        F.lit(int(count)).cast("int").alias("scan_count"),
        F.when(F.col("_n") == 0, F.col("cursor")).otherwise(
            F.pmod(F.col("cursor") + F.lit(int(count)), F.col("_n"))).cast("bigint").alias("next_index"))


def catalog_size(catalog: DataFrame) -> DataFrame:
    return catalog.agg(F.count(F.lit(1)).cast("bigint").alias("_n"))


def next_scan_forecast(indexed: DataFrame, cursor: DataFrame, count: int = 20) -> DataFrame:
    if count <= 0:
        return indexed.where(F.lit(False)).select("position", "name", "url", F.lit(0).cast("bigint").alias("runs_until"))
    n = catalog_size(indexed)
    return with_scalars(indexed, with_scalars(cursor, n)).select(
        "position", "name", "url",
        F.floor(F.pmod(F.col("idx") - F.col("cursor"), F.col("_n")) / F.lit(int(count))).cast("bigint").alias("runs_until"))


def cursor_replay(cursor_history: DataFrame, n_targets: DataFrame) -> DataFrame:
    """Replays the rotation from cursor 0 in run order; flags runs whose saved cursor disagrees.

    Chained (cursor + count) mod n equals the running sum of counts mod n, so a distributed
    running sum replaces a sequential replay.
    """
    runs = global_running_sum(cursor_history.select("run_id", "scan_count", "next_index"), ["run_id"],
                              "scan_count", "_total")
    runs = with_scalars(runs, n_targets)
    expected = F.when(F.col("_n") == 0, F.lit(0)).otherwise(F.pmod(F.col("_total"), F.col("_n"))).cast("bigint")
    return runs.select("run_id", "scan_count", expected.alias("expected_next"), "next_index",
                       (expected == F.col("next_index")).alias("agrees"))


def sweep_slots(indexed: DataFrame, cursor: int, last_run: int, count: int = 20) -> DataFrame:
    """The slots of the successive runs that take every catalog row at least once, from the cursor on:
    run_id, slot, position, name and the cursor that the run saves. The last run stays full."""
    n = indexed.count()
    if n == 0 or count <= 0:
        return indexed.select(F.lit(0).cast("bigint").alias("run_id"), F.lit(0).alias("slot"), "position", "name",
                              F.lit(0).cast("bigint").alias("next_index")).where(F.lit(False))
    runs = -(-n // count)
    run = F.floor(F.col("id") / count)
    slots = indexed.sparkSession.range(runs * count).select(
        (run + last_run + 1).alias("run_id"), F.pmod("id", F.lit(count)).cast("int").alias("slot"),
        F.pmod(F.col("id") + cursor, F.lit(n)).alias("idx"), F.pmod((run + 1) * count + cursor, F.lit(n)).alias("next_index"))
    return slots.join(indexed, "idx").select("run_id", "slot", "position", "name", "next_index")


VALIDATED = "validated"


def tidied_catalog(indexed: DataFrame, cursor: int, results: DataFrame) -> DataFrame:
    """The catalog without repeated urls, freshly ranked, with scanned discoveries marked as validated.

    ``is_next`` marks the target that rotation takes next: the first kept one at or after the cursor's old
    rank, else the first of all, so that no kept target loses its turn."""
    first = indexed.groupBy("url").agg(F.min_by(F.struct("idx", "position", "name", "status"), "idx").alias("t"))
    kept = global_index(first.select("url", "t.position", "t.name", "t.status", F.col("t.idx").alias("old")), ["old"], "idx")
    scanned = results.where("status = 'ok'").select(F.col("repo_url").alias("url"), F.lit(True).alias("scanned")).distinct()
    size = indexed.agg(F.count(F.lit(1)).alias("n"))
    after = with_scalars(kept, size).where(F.col("old") >= F.pmod(F.lit(cursor), F.col("n"))).agg(
        F.coalesce(F.min("idx"), F.lit(0)).alias("next"))
    status = F.when(F.col("scanned") & (F.col("status") == DISCOVERED), VALIDATED).otherwise(F.col("status"))
    return with_scalars(kept.join(scanned, "url", "left"), after).select(
        "idx", "position", "name", "url", status.alias("status"), (F.col("idx") == F.col("next")).alias("is_next"))


def timetable(slots: DataFrame, workers: int) -> DataFrame:
    """When each slot of a run starts and ends if ``workers`` take the slots in order, each as soon as it is free.

    A run's slots, as many as its stated count, are placed together in one row."""
    time = "decimal(18,2)"
    plan = f"struct<free: array<{time}>, placed: array<struct<slot: int, starts_at: {time}, ends_at: {time}>>>"

    def place(done: Column, s: Column) -> Column:
        start = F.array_min(done["free"])
        end = (start + s["duration"]).cast(time)
        worker = F.array_position(done["free"], start) - 1
        free = F.transform(done["free"], lambda at, i: F.when(i == worker, end).otherwise(at))
        placed = F.struct(s["slot"].alias("slot"), start.alias("starts_at"), end.alias("ends_at"))
        return F.struct(free.alias("free"), F.concat(done["placed"], F.array(placed)).alias("placed")).cast(plan)

    idle = F.struct(F.array_repeat(F.lit(0).cast(time), workers).alias("free"), F.array().alias("placed")).cast(plan)
    runs = slots.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("slot", "duration"))).alias("s"))
    placed = runs.select("run_id", F.aggregate("s", idle, place)["placed"].alias("p"))
    times = placed.select("run_id", F.array_max(F.transform("p", lambda x: x["ends_at"])).alias("run_seconds"), F.inline("p"))
    return slots.join(times, ["run_id", "slot"])
