"""Streaming jobs over tables that grow by new files.

Each job reads its inputs with ``readStream`` (declared schemas), keeps progress in a checkpoint
under the session's shared checkpoint folder, and writes to keyed tables: appends keyed by the
output key or upserts keyed by date, slot or repository. A re-executed micro-batch therefore never
duplicates rows, and a restart resumes where the last committed batch ended. De-duplication of
re-delivered scanner outputs is held in Spark state keyed by (run_id, slot): exact, and growing
with the number of scan slots only.

The ``*_stream`` functions return the started query; the functions named after each job run the
stream over everything available (``availableNow``), wait, and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leakaudit.functions.timefmt import utc_date
from leakaudit.operators import catalog as cat
from leakaudit.operators import detection as det
from leakaudit.operators import findings as fnd
from leakaudit.operators import history as hist
from leakaudit.operators import scans as sc
from leakaudit.operators.rules import all_rules, load_rules
from leakaudit.session import checkpoint_root, checkpointed, dataset_dir, path_exists
from leakaudit.sinks.tables import append_new_by_key, upsert
from leakaudit.sources import changelog as cl
from leakaudit.sources import scan_outputs as so
from leakaudit.sources import search
from leakaudit.sources.tables import Tables, stream_table


def stream_checkpoint(spark: SparkSession, sink: str, name: str) -> str:
    """Checkpoint folder of one streaming job, inside spark.checkpoint.dir.

    It is keyed by the job's output location, so progress and output always belong together: a job
    pointed at a new output starts from the beginning, one pointed at its old output resumes.
    """
    import hashlib

    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("streaming jobs need spark.checkpoint.dir (a shared folder) to be set")
    tag = hashlib.sha1(sink.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{root.rstrip('/')}/leakaudit-streams/{tag}/{name}"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The job's output table, or an empty one when no batch has produced rows yet."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def _start(df: DataFrame, name: str, checkpoint: str, each, available_now: bool = True,
           output_mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- discovery ----------------------------------------------------------------------------------

def new_targets_stream(spark: SparkSession, base: str, sink: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    pages = stream_table(spark, base, "search_pages", max_files_per_trigger)
    known = Tables(spark, base).watchlist.select("url").distinct()

    def each(batch: DataFrame, batch_id: int) -> None:
        items = search.flatten_search_pages(batch)
        incoming = cat.arrival_order(cat.project_targets(items), items).join(known, "url", "left_anti")
        key = F.struct("fetched_at", "page_id", "item_index")
        first = incoming.groupBy("url").agg(
            F.min_by(F.struct("name", "status", "fetched_at", "page_id", "item_index"), key).alias("t")).select("url", "t.*")
        append_new_by_key(batch.sparkSession, first.withColumn("batch_id", F.lit(batch_id).cast("bigint")), sink, "url")

    return _start(pages, "stream_new_targets", checkpoint, each, available_now)


def stream_new_targets(spark: SparkSession, base: str) -> DataFrame:
    """Each incoming url that is not in the catalog, emitted once across all batches and restarts."""
    sink = dataset_dir(spark, base, "streams", "new_targets")
    _finish(new_targets_stream(spark, base, sink, stream_checkpoint(spark, sink, "new_targets")))
    return _read_or_empty(spark, sink, "name string, url string, status string").select("name", "url", "status")


# --- scanner outputs ----------------------------------------------------------------------------

def _deduped_outputs(spark: SparkSession, base: str, max_files_per_trigger: int | None) -> DataFrame:
    raw = stream_table(spark, base, "scan_outputs", max_files_per_trigger)
    return raw.dropDuplicates(["run_id", "slot"])


def _daily_totals_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None) -> DataFrame:
    results = sc.scan_results(_deduped_outputs(spark, base, max_files_per_trigger))
    return sc.daily_totals(results)


def daily_totals_stream(spark: SparkSession, base: str, sink: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, ledger: bool = False) -> StreamingQuery:
    totals = _daily_totals_stream(spark, base, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = sc.ledger_line(batch).select("date", "line") if ledger else batch
        upsert(batch.sparkSession, rows, sink, ["date"], "date")

    return _start(totals, "stream_ledger_upsert" if ledger else "stream_daily_totals", checkpoint, each,
                  available_now, output_mode="update")


def stream_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals maintained from a stream of scanner outputs and upserted by date."""
    sink = dataset_dir(spark, base, "streams", "daily_totals")
    _finish(daily_totals_stream(spark, base, sink, stream_checkpoint(spark, sink, "daily_totals")))
    return _read_or_empty(spark, sink, TOTALS_SCHEMA).select("date", "repos", "files", "findings", "duration")


def closed_day_totals_stream(spark: SparkSession, base: str, out: str, checkpoint: str, lateness_days: int = 9,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily totals for readers that must never see a day revised.

    A day closes ``lateness_days`` after its end, by the arrival times of the rows. Scans that arrive in
    time are kept by day, later ones set aside in their own table; a batch that brings a row from after
    a day's closing appends that day's totals. What counts depends on the rows' times alone, so batches
    and restarts change nothing."""
    raw = stream_table(spark, base, "scan_outputs", max_files_per_trigger)
    closing = F.timestamp_seconds((F.unix_date("day") + 1 + lateness_days) * 86400)

    def each(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = batch.dropDuplicates(["run_id", "slot"])
        scans = sc.scan_results(rows).join(rows.select("run_id", "slot", "recorded_at"), ["run_id", "slot"])
        scans = checkpointed(scans.withColumn("day", utc_date(F.col("scanned_at"))).withColumn(
            "in_time", F.coalesce(F.col("recorded_at") < closing, F.lit(False))))
        upsert(s, scans.where("in_time"), f"{out}/in_time", ["run_id", "slot"], "day")
        upsert(s, scans.where("not in_time"), f"{out}/too_late", ["run_id", "slot"], "day")
        upsert(s, scans.agg(F.max("recorded_at").alias("latest")).withColumn("batch", F.lit(batch_id)),
               f"{out}/arrivals", ["batch"], "batch")
        if path_exists(s, f"{out}/in_time") and path_exists(s, f"{out}/arrivals"):
            latest = s.read.parquet(f"{out}/arrivals").agg(F.max("latest")).first()[0]
            known = _read_or_empty(s, f"{out}/totals", TOTALS_SCHEMA).agg(F.max("date")).first()[0]
            closed = s.read.parquet(f"{out}/in_time").where(closing <= F.lit(latest))
            if known:
                closed = closed.where(F.col("day") > F.lit(known))
            append_new_by_key(s, sc.daily_totals(closed), f"{out}/totals", "date")

    return _start(raw, "closed_day_totals", checkpoint, each, available_now)


def closed_day_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals of each day whose lateness bound has passed, emitted once and never revised."""
    out = dataset_dir(spark, base, "streams", "closed_days")
    _finish(closed_day_totals_stream(spark, base, out, stream_checkpoint(spark, out, "closed_days")))
    return _read_or_empty(spark, f"{out}/totals", TOTALS_SCHEMA).select("date", "repos", "files", "findings", "duration")


def stream_ledger_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The one-line-per-day ledger maintained from a stream and upserted by date."""
    sink = dataset_dir(spark, base, "streams", "ledger")
    _finish(daily_totals_stream(spark, base, sink, stream_checkpoint(spark, sink, "ledger"), ledger=True))
    return _read_or_empty(spark, sink, "date date, line string").select("date", "line")


TOTALS_SCHEMA = "date date, repos bigint, files bigint, findings bigint, duration decimal(18,2)"
SCANS_STREAM_SCHEMA = ("run_id bigint, slot int, repo_name string, scanned_at timestamp, status string, "
                       "files_scanned bigint, scan_duration decimal(12,2), findings bigint")
SCANS_STREAM_COLUMNS = ["run_id", "slot", "repo_name", "scanned_at", "status", "files_scanned", "scan_duration", "findings"]


def scan_output_ingest_stream(spark: SparkSession, base: str, scans_path: str, quarantine_path: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    outputs = _deduped_outputs(spark, base, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        parsed = so.with_envelope(batch)
        bad = parsed.where(F.col("stdout").isNotNull() & ~F.col("_parsed")).select(
            "run_id", "slot", "repo_name", "scanned_at", F.lit("unparseable_envelope").alias("reason"),
            utc_date(F.col("scanned_at")).alias("day"))
        upsert(s, bad, quarantine_path, ["run_id", "slot"], "day")
        scans = sc.scan_results(batch).withColumn("day", utc_date(F.col("scanned_at")))
        upsert(s, scans, scans_path, ["run_id", "slot"], "day")

    return _start(outputs, "stream_scan_output_ingest", checkpoint, each, available_now)


def stream_scan_output_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The scans table kept by a stream of scanner outputs: one row per run slot."""
    scans = dataset_dir(spark, base, "streams", "scans")
    quarantine = dataset_dir(spark, base, "streams", "scans_quarantine")
    _finish(scan_output_ingest_stream(spark, base, scans, quarantine, stream_checkpoint(spark, scans, "scans")))
    return _read_or_empty(spark, scans, SCANS_STREAM_SCHEMA).select(*SCANS_STREAM_COLUMNS)


def finding_counts_stream(spark: SparkSession, base: str, sink: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    found = so.normalize_findings(_deduped_outputs(spark, base, max_files_per_trigger))
    counts = found.groupBy("repo_name").agg(F.count(F.lit(1)).alias("findings"),
                                           F.count_if(F.col("risk") == "HIGH").alias("high"))

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, batch.withColumn("bucket", F.pmod(F.xxhash64("repo_name"), F.lit(64))),
               sink, ["repo_name"], "bucket")

    return _start(counts, "stream_finding_counts", checkpoint, each, available_now, output_mode="update")


def stream_finding_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running count of reported findings (and HIGH ones) per repository."""
    sink = dataset_dir(spark, base, "streams", "finding_counts")
    _finish(finding_counts_stream(spark, base, sink, stream_checkpoint(spark, sink, "finding_counts")))
    return _read_or_empty(spark, sink, "repo_name string, findings bigint, high bigint").select(
        "repo_name", "findings", "high")


# --- history ------------------------------------------------------------------------------------

INCREMENTAL_COLUMNS = ["repo_name", "line_no", "commit_id", "filepath", "blob_id", "rule", "start", "line_num",
                       "match", "context", "risk"]

INCREMENTAL_SCHEMA = ("repo_name string, line_no bigint, commit_id string, filepath string, blob_id string, "
                      "rule string, start int, line_num int, match string, context string, risk string")

def _as_union(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for c, t in (("repo_name", "string"), ("line_no", "bigint"), ("line", "string"), ("blob_id", "string"),
                 ("obj_type", "string"), ("size", "bigint"), ("content", "binary")):
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c))
    return df.select(F.lit(kind).alias("kind"), *cols)


def history_scan_stream(spark: SparkSession, base: str, out: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, seed: int = fnd.DEFAULT_SEED,
                        buckets: int = 64) -> StreamingQuery:
    """Incremental history scan.

    Log lines, changed paths and findings are kept in ``buckets`` of repositories; objects, detections and
    the places that name each object in as many buckets of object ids. A batch reads and writes only the
    buckets it touches: choose as many as keep one small, and keep the number for the life of the output.

    Each micro-batch: new objects are scanned once and only their masked detections are kept; the changed
    paths of repositories that received lines are derived again, and those that are new or differ, together
    with the stored ones that name new objects, are joined with the detections of their objects. Findings
    are upserted by (repo_name, line_no, rule, start). Changed paths are stored last, so a batch that
    stopped half-way finds them changed again. Work per batch follows what arrived, not the whole history,
    and a line, header or object arriving late still yields its findings exactly once.
    """
    rules = all_rules(load_rules(Tables(spark, base).scan_rules))
    lines = _as_union(stream_table(spark, base, "change_log", max_files_per_trigger), "line")
    objects = _as_union(stream_table(spark, base, "git_objects", max_files_per_trigger), "object")
    both = lines.unionByName(objects)
    key = ["repo_name", "line_no"]

    def bucketed(rows: DataFrame, by: str) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(by), F.lit(buckets)))

    def append(rows: DataFrame, by: str, name: str) -> None:
        bucketed(rows, by).write.mode("append").partitionBy("bucket").parquet(f"{out}/{name}")

    def stored(s: SparkSession, name: str, like: DataFrame) -> DataFrame:
        """The stored rows in the buckets of ``like``, whose numbers are collected: ``buckets`` at most."""
        wanted = [r["bucket"] for r in like.select("bucket").distinct().collect()]
        return s.read.parquet(f"{out}/{name}").where(F.col("bucket").isin(wanted))

    def each(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new_lines = batch.where(F.col("kind") == "line").select("repo_name", "line_no", "line")
        new_objects = batch.where(F.col("kind") == "object").select("blob_id", "obj_type", "size", "content")
        append(new_lines, "repo_name", "lines")
        append(hist.object_index(new_objects), "blob_id", "objects")
        dets = fnd.scored(s, det.detect(det.blob_texts(new_objects), rules, context=True, synthetic_seed=seed), rules)
        append(dets.select("blob_id", "rule", "start", "line_num", "match", "context", "risk"), "blob_id", "detections")
        repos = checkpointed(bucketed(new_lines.select("repo_name").distinct(), "repo_name"))
        ids = checkpointed(bucketed(new_objects.select("blob_id").distinct(), "blob_id"))
        changed = None
        if not repos.isEmpty():
            repo_lines = stored(s, "lines", repos).drop("bucket").join(repos, "repo_name", "left_semi")
            changed = bucketed(cl.explode_changes(repo_lines), "repo_name")
            if path_exists(s, f"{out}/changes"):
                same = F.xxhash64(*changed.columns).alias("same")
                known = stored(s, "changes", repos).select(*changed.columns).select(*key, same)
                changed = changed.withColumn("same", F.xxhash64(*changed.columns)).join(known, [*key, "same"], "left_anti").drop("same")
            changed = checkpointed(changed)
        candidates = changed
        if not ids.isEmpty() and path_exists(s, f"{out}/names"):
            # the repositories that name the new objects, then only their buckets of changed paths
            places = checkpointed(bucketed(stored(s, "names", ids).drop("bucket").join(ids, "blob_id", "left_semi").select(
                "repo_name").distinct(), "repo_name"))
            named = stored(s, "changes", places).join(ids.select("blob_id"), "blob_id", "left_semi")
            candidates = named if changed is None else changed.unionByName(
                named.join(changed, key, "left_anti").select(*changed.columns))
        if candidates is None:
            return
        wanted = checkpointed(bucketed(cl.filter_changes(candidates).where("blob_id is not null"), "blob_id"))
        if not wanted.isEmpty() and path_exists(s, f"{out}/objects") and path_exists(s, f"{out}/detections"):
            index = stored(s, "objects", wanted).drop("bucket").dropDuplicates(["blob_id"])
            known = stored(s, "detections", wanted).drop("bucket").dropDuplicates(["blob_id", "rule", "start"])
            scanned = hist.resolve_contents(wanted, index).where(F.col("skip_reason").isNull())
            found = scanned.select("repo_name", "line_no", "commit_id", "filepath", "blob_id").join(known, "blob_id")
            upsert_changed_rows(s, found.select(*INCREMENTAL_COLUMNS), f"{out}/findings", ["repo_name", "line_no", "rule", "start"], buckets)
        if changed is not None:
            append(changed.where("blob_id is not null").select("blob_id", "repo_name").distinct(), "blob_id", "names")
            upsert(s, changed, f"{out}/changes", key, "bucket")

    return _start(both, "incremental_history_scan", checkpoint, each, available_now)


def upsert_changed_rows(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], buckets: int) -> None:
    """Write rows that are new or differ from the stored row of their key (a header that arrives after
    its file lines corrects their attribution); unchanged rows are not rewritten. Only the stored
    buckets the new rows fall in are read."""
    bucketed = checkpointed(rows.withColumn("bucket", F.pmod(F.xxhash64(F.col(keys[0])), F.lit(buckets))))
    if path_exists(spark, path):
        touched = [r["bucket"] for r in bucketed.select("bucket").distinct().collect()]
        stored = spark.read.parquet(path).where(F.col("bucket").isin(touched)).select(*bucketed.columns)
        bucketed = bucketed.join(stored, bucketed.columns, "left_anti")
    upsert(spark, bucketed, path, keys, "bucket")


def incremental_history_scan(spark: SparkSession, base: str) -> DataFrame:
    """Masked findings of a history scan kept up to date from streams of log lines and objects."""
    out = dataset_dir(spark, base, "streams", "history")
    _finish(history_scan_stream(spark, base, out, stream_checkpoint(spark, out, "history")))
    return _read_or_empty(spark, f"{out}/findings", INCREMENTAL_SCHEMA).select(*INCREMENTAL_COLUMNS)
