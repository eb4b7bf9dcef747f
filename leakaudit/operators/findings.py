"""Findings over history: the masked history scan and what is derived from it.

A finding is (file version x detection of its blob). Detections are computed once per stored object
and joined to every version that names it, so identical content is never rescanned. Raw values are
never carried past the detection stage: comparisons between versions and repositories use a salted
SHA-256 fingerprint of the value instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakaudit.functions import findings as fx
from leakaudit.operators import detection as det
from leakaudit.operators import history as hist
from leakaudit.operators.objects import wanted_only
from leakaudit.operators.ordering import global_running_sum, with_scalars
from leakaudit.operators.rules import Rule
from leakaudit.session import checkpointed
from leakaudit.sources import changelog as cl

DEFAULT_SEED = 20260301

SCAN_HISTORY_COLUMNS = [
    "repo_name", "line_no", "commit_id", "commit_author", "commit_date", "filepath", "blob_id", "rule",
    "start", "line_num", "match", "context", "entropy", "score", "risk", "confidence", "suggestion",
]


def rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """The validated rules as a DataFrame: one short row for each rule that the scan's tasks already carry."""
    rows = [(r.rule, r.risk, r.score, r.confidence, r.suggestion) for r in rules]
    return spark.createDataFrame(rows, "rule string, risk string, score double, confidence double, suggestion string")


def scored(spark: SparkSession, detections: DataFrame, rules: list[Rule]) -> DataFrame:
    """Attach risk, score, confidence and suggestion of each detection's rule."""
    return detections.join(F.broadcast(rule_table(spark, rules)), "rule")


class HistoryScan:
    """The pieces of one history scan, built lazily from the raw tables."""

    def __init__(self, spark: SparkSession, change_log: DataFrame, git_objects: DataFrame,
                 rules: list[Rule], seed: int = DEFAULT_SEED, salt: str = fx.DEFAULT_SALT):
        self.spark = spark
        self.change_log = change_log
        self.git_objects = git_objects
        self.rules = rules
        self.seed = seed
        self.salt = salt
        self.changes = cl.explode_changes(change_log)
        self.wanted = cl.filter_changes(self.changes)
        self.objects = hist.object_index(git_objects)
        self.resolved = hist.resolve_contents(self.wanted, self.objects)
        self.repos = hist.repo_names(change_log)
        self._detections: dict[tuple[bool, bool], DataFrame] = {}

    def materialize(self, only_named_objects: bool = False, leak_check: bool = False) -> "HistoryScan":
        """Checkpoint the changed paths, the object index and the masked detections, so queries and
        jobs that use them in several places run the log windows and the detection stage once.
        Raw values are never stored; with ``leak_check`` each detection carries its in-stage leak flag.

        With ``only_named_objects`` the object table is first cut to the ids this history names, while it
        is read, so a scan of a few repositories moves only their objects' content.
        """
        self.changes = checkpointed(self.changes)
        if only_named_objects:
            self.git_objects = wanted_only(self.git_objects, self.changes)
            self.objects = hist.object_index(self.git_objects)
        self.wanted = cl.filter_changes(self.changes)
        self.objects = checkpointed(self.objects)
        self.resolved = hist.resolve_contents(self.wanted, self.objects)
        key = (False, leak_check)
        self._detections[key] = checkpointed(self.detections(leak_check=leak_check))
        return self

    def leaking_detections(self) -> int:
        """Detections whose context or match would still hold a raw value of their text."""
        return self.detections(leak_check=True).where(F.col("leaks")).count()

    def detections(self, keep_value: bool = False, leak_check: bool = False) -> DataFrame:
        """Detections of every stored blob with context, entropy, look-alike and fingerprint.

        Built once per scan and reused by every derived table.
        """
        key = (keep_value, leak_check)
        if key not in self._detections:
            if not keep_value and not leak_check and (False, True) in self._detections:
                return self._detections[(False, True)].drop("leaks")
            self._detections[key] = det.detect(
                det.blob_texts(self.git_objects), self.rules, context=True, entropy=True,
                synthetic_seed=self.seed, salt=self.salt, keep_value=keep_value, leak_check=leak_check)
        return self._detections[key]

    def sightings(self) -> DataFrame:
        """Every version of a path that holds a value, type changes included."""
        values = self.detections().select("blob_id", "rule", "fingerprint")
        return self.changes.join(values, "blob_id")

    def findings(self, keep_value: bool = False, leak_check: bool = False) -> DataFrame:
        """scan_history rows plus the internal ``fingerprint`` column (and the raw value or the leak
        flag on request, for in-memory checks only)."""
        dets = scored(self.spark, self.detections(keep_value, leak_check), self.rules)
        # a detection proves that its object is a blob with text, so the object index is not needed here
        versions = self.wanted.select(
            "repo_name", "line_no", "commit_id", "commit_author", "commit_date", "filepath", "blob_id")
        extra = (["value"] if keep_value else []) + (["leaks"] if leak_check else [])
        return versions.join(dets, "blob_id").select(*SCAN_HISTORY_COLUMNS, "fingerprint", *extra)

    def scan_history(self) -> DataFrame:
        return self.findings().select(*SCAN_HISTORY_COLUMNS)


def finding_counts(repos: DataFrame, findings: DataFrame) -> DataFrame:
    counts = findings.groupBy("repo_name").agg(F.count(F.lit(1)).alias("findings"))
    return repos.join(counts, "repo_name", "left").select(
        "repo_name", F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"))


def leak_exposure_by_repo(findings: DataFrame) -> DataFrame:
    return findings.groupBy("repo_name", "rule").agg(
        F.first("risk").alias("risk"),
        F.count(F.lit(1)).alias("findings"),
        F.countDistinct("line_no").alias("versions"),
        F.countDistinct("fingerprint").alias("distinct_values"),
        F.min("commit_date").alias("first_seen"),
        F.max("commit_date").alias("last_seen"),
    )


def shared_secret_spread(findings: DataFrame) -> DataFrame:
    return (
        findings.groupBy("rule", "fingerprint")
        .agg(F.countDistinct("repo_name").alias("repos"),
             F.countDistinct("repo_name", "filepath").alias("paths"),
             F.min("commit_date").alias("first_seen"), F.max("commit_date").alias("last_seen"))
        .where(F.col("repos") >= 2)
    )


def leaky_paths_top(findings: DataFrame, k: int = 10) -> DataFrame:
    counts = findings.groupBy("repo_name", "filepath").agg(F.count(F.lit(1)).alias("findings"))
    w = Window.partitionBy("repo_name").orderBy(F.desc("findings"), F.asc("filepath"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "repo_name", F.col("rank").cast("int").alias("rank"), "filepath", "findings")


def pseudonymize_authors(commits: DataFrame, salt: str = fx.DEFAULT_SALT) -> DataFrame:
    return commits.groupBy("commit_author").agg(
        F.count(F.lit(1)).alias("commits"), F.countDistinct("repo_name").alias("repos")
    ).select("commit_author", fx.author_key(F.col("commit_author"), salt).alias("author_key"), "commits", "repos")


MONTH_SECONDS = 30 * 86400


def neighbour_versions(changes: DataFrame) -> DataFrame:
    """For each dated (repo, path, commit) key: the previous key's object id, and the next key.

    Versions of a path are ordered by (commit_date, commit_id). Keys are cut into month buckets so no
    window spans a whole path's history: inside a bucket ``lag``/``lead`` find the neighbours; the
    first and last keys of a bucket take them from the nearest earlier or later bucket through a
    small per-bucket table.
    """
    keyed = (
        changes.where(F.col("commit_date").isNotNull())
        .groupBy("repo_name", "filepath", "commit_date", "commit_id")
        .agg(F.min_by("blob_id", "line_no").alias("blob_id"))
        .withColumn("bucket", F.floor(F.unix_seconds("commit_date") / MONTH_SECONDS))
        .withColumn("_key", F.struct("commit_date", "commit_id"))
    )
    in_bucket = Window.partitionBy("repo_name", "filepath", "bucket").orderBy("_key")
    keyed = (keyed.withColumn("_has_prev", F.row_number().over(in_bucket) > 1)
             .withColumn("_prev_blob", F.lag("blob_id").over(in_bucket))
             .withColumn("_next_key", F.lead("_key").over(in_bucket)))
    ends = keyed.groupBy("repo_name", "filepath", "bucket").agg(
        F.max_by("blob_id", "_key").alias("_last_blob"), F.min("_key").alias("_first_key"))
    by_bucket = Window.partitionBy("repo_name", "filepath").orderBy("bucket")
    carry = ends.select(
        "repo_name", "filepath", "bucket",
        F.lag("_last_blob").over(by_bucket).alias("_carry_blob"),
        F.lead("_first_key").over(by_bucket).alias("_carry_next"),
    )
    nxt = F.coalesce(F.col("_next_key"), F.col("_carry_next"))
    return keyed.join(carry, ["repo_name", "filepath", "bucket"], "left").select(
        "repo_name", "filepath", "commit_date", "commit_id",
        F.when(F.col("_has_prev"), F.col("_prev_blob")).otherwise(F.col("_carry_blob")).alias("previous_blob"),
        nxt["commit_date"].alias("next_date"), nxt["commit_id"].alias("next_commit"),
    )


def previous_versions(changes: DataFrame) -> DataFrame:
    """For each dated (repo, path, commit) key, the previous key's object id, if any."""
    return neighbour_versions(changes).select("repo_name", "filepath", "commit_date", "commit_id", "previous_blob")


def secret_lifetime(sightings: DataFrame, changes: DataFrame, as_of: str) -> DataFrame:
    """How long each value stayed in each path: first sighting, the version that dropped it after its
    last sighting (null while it is still present), and the days exposed up to that version or as_of."""
    dated = sightings.where(F.col("commit_date").isNotNull())
    groups = dated.groupBy("repo_name", "filepath", "rule", "fingerprint").agg(
        F.min("commit_date").alias("first_seen"),
        F.max(F.struct("commit_date", "commit_id")).alias("_last"),
        F.countDistinct("line_no").alias("versions"))
    groups = groups.select("repo_name", "filepath", "rule", "fingerprint", "first_seen", "versions",
                           F.col("_last.commit_date").alias("commit_date"), F.col("_last.commit_id").alias("commit_id"))
    following = neighbour_versions(changes).select("repo_name", "filepath", "commit_date", "commit_id",
                                                    "next_date", "next_commit")
    out = groups.join(following, ["repo_name", "filepath", "commit_date", "commit_id"], "left")
    end = F.coalesce(F.col("next_date"), F.try_to_timestamp(F.lit(as_of), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    days = (F.unix_micros(end) - F.unix_micros("first_seen")) / F.lit(86_400_000_000.0)
    return out.select(
        "repo_name", "filepath", "rule", "fingerprint", "first_seen",
        F.col("commit_date").alias("last_seen"), F.col("next_date").alias("removed_at"),
        F.col("next_commit").alias("removed_by"), "versions",
        F.col("next_date").isNull().alias("still_present"), F.round(days, 3).alias("exposed_days"))


def introduced_findings(findings: DataFrame, changes: DataFrame, detections: DataFrame) -> DataFrame:
    """Findings whose (rule, value) was not in the previous version of the same path."""
    prev = previous_versions(changes)
    rows = findings.join(prev, ["repo_name", "filepath", "commit_date", "commit_id"], "left")
    seen_before = detections.select(F.col("blob_id").alias("previous_blob"), "rule", "fingerprint")
    return rows.join(seen_before, ["previous_blob", "rule", "fingerprint"], "left_anti")


def removed_findings(findings: DataFrame, changes: DataFrame, detections: DataFrame) -> DataFrame:
    """Values once committed to a path but absent from the path's latest version."""
    latest = (
        changes.where(F.col("commit_date").isNotNull())
        .groupBy("repo_name", "filepath")
        .agg(F.max_by("blob_id", F.struct("commit_date", "commit_id", "line_no")).alias("latest_blob"))
    )
    groups = (
        findings.where(F.col("commit_date").isNotNull())
        .groupBy("repo_name", "filepath", "rule", "fingerprint")
        .agg(F.min("commit_date").alias("first_seen"), F.max("commit_date").alias("last_seen"),
             F.count(F.lit(1)).alias("versions"))
        .join(latest, ["repo_name", "filepath"], "left")
    )
    present = detections.select(F.col("blob_id").alias("latest_blob"), "rule", "fingerprint")
    return groups.join(present, ["latest_blob", "rule", "fingerprint"], "left_anti").select(
        "repo_name", "filepath", "rule", "fingerprint", "first_seen", "last_seen", "versions")


def author_leak_summary(introduced: DataFrame, salt: str = fx.DEFAULT_SALT) -> DataFrame:
    return (
        introduced.withColumn("author_key", fx.author_key(F.col("commit_author"), salt))
        .groupBy("author_key")
        .agg(F.count(F.lit(1)).alias("introduced"), F.countDistinct("repo_name").alias("repos"),
             F.count_if(F.col("risk") == "HIGH").alias("high"))
    )


def history_summary(scan: HistoryScan, findings: DataFrame) -> DataFrame:
    """Per repository: attempted, scanned and skipped versions, findings, distinct values, HIGH findings."""
    attempted = hist.files_scanned(scan.repos, scan.wanted)
    versions = scan.resolved.groupBy("repo_name").agg(
        F.count_if(F.col("skip_reason").isNull()).alias("versions_scanned"),
        F.count_if(F.col("skip_reason").isNotNull()).alias("skipped"))
    found = findings.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("findings"),
        F.countDistinct("rule", "fingerprint").alias("distinct_values"),
        F.count_if(F.col("risk") == "HIGH").alias("high_findings"))
    out = attempted.join(versions, "repo_name", "left").join(found, "repo_name", "left")
    return out.select(
        "repo_name", "files_scanned",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("versions_scanned", "skipped", "findings", "distinct_values", "high_findings")])


def rule_hit_rates(rules: DataFrame, detections: DataFrame, texts: DataFrame) -> DataFrame:
    """Per rule, silent ones included: detections, blobs hit, distinct values, and the share of scanned
    blobs it hits."""
    scanned = texts.select("blob_id").distinct().agg(F.count(F.lit(1)).alias("_texts"))
    per_rule = detections.groupBy("rule").agg(
        F.count(F.lit(1)).alias("detections"),
        F.countDistinct("blob_id").alias("blobs"),
        F.countDistinct("fingerprint").alias("distinct_values"))
    every = rules.select("rule").join(per_rule, "rule", "left").na.fill(0)
    return with_scalars(every, scanned).select(
        "rule", "detections", "blobs", "distinct_values",
        F.coalesce(F.try_divide("blobs", "_texts"), F.lit(0.0)).alias("blob_share"))


# Weights of the repository risk score: each live HIGH value, each value shared with another
# repository, and each distinct value at all (a value can count under several weights).
RISK_WEIGHTS = {"live_high": 5, "shared": 3, "distinct": 1}


def repo_risk_score(repos: DataFrame, findings: DataFrame, removed: DataFrame, shared: DataFrame) -> DataFrame:
    """Per repository: distinct values, those still present at the latest version of their path,
    live HIGH ones, those also found in other repositories, and a weighted score."""
    values = findings.select("repo_name", "filepath", "rule", "fingerprint", "risk").distinct()
    gone = removed.select("repo_name", "filepath", "rule", "fingerprint")
    live = values.join(gone, ["repo_name", "filepath", "rule", "fingerprint"], "left_anti")
    per_repo = values.groupBy("repo_name").agg(F.countDistinct("rule", "fingerprint").alias("distinct_values"))
    live_repo = live.groupBy("repo_name").agg(
        F.countDistinct("rule", "fingerprint").alias("live_values"),
        F.countDistinct(F.when(F.col("risk") == "HIGH", F.struct("rule", "fingerprint"))).alias("live_high"))
    shared_repo = (values.select("repo_name", "rule", "fingerprint").distinct()
                   .join(shared.select("rule", "fingerprint"), ["rule", "fingerprint"], "left_semi")
                   .groupBy("repo_name").agg(F.count(F.lit(1)).alias("shared_values")))
    out = repos.join(per_repo, "repo_name", "left").join(live_repo, "repo_name", "left").join(
        shared_repo, "repo_name", "left")
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
            ("distinct_values", "live_values", "live_high", "shared_values")}
    score = (F.lit(RISK_WEIGHTS["live_high"]) * cols["live_high"]
             + F.lit(RISK_WEIGHTS["shared"]) * cols["shared_values"]
             + F.lit(RISK_WEIGHTS["distinct"]) * cols["distinct_values"])
    return out.select("repo_name", *[v.alias(k) for k, v in cols.items()], score.cast("bigint").alias("risk_score"))


def version_exposure(findings: DataFrame, introduced: DataFrame) -> DataFrame:
    """Per scanned file version with findings: its findings, how many it introduced, how many it
    carried over from the path's previous version, and its HIGH findings."""
    keys = ["repo_name", "line_no", "rule", "start"]
    marked = findings.join(introduced.select(*keys).withColumn("_new", F.lit(True)), keys, "left")
    return marked.groupBy("repo_name", "line_no", "commit_id", "commit_date", "filepath").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_if(F.coalesce(F.col("_new"), F.lit(False))).alias("introduced"),
        F.count_if(~F.coalesce(F.col("_new"), F.lit(False))).alias("carried"),
        F.count_if(F.col("risk") == "HIGH").alias("high_findings"))


def purge_plan(changes: DataFrame, commits: DataFrame, detections: DataFrame) -> DataFrame:
    """Per repository and stored object with detections: distinct values, paths, the oldest commit that
    names the object, and the commits from the top of the log down to that one.

    Commits are counted by a running sum over the whole log order, less what earlier repositories add."""
    values = detections.groupBy("blob_id").agg(F.countDistinct("rule", "fingerprint").alias("high_values"))
    pairs = checkpointed(changes.join(values, "blob_id").groupBy("repo_name", "blob_id").agg(
        F.max("high_values").alias("high_values"), F.countDistinct("filepath").alias("paths"),
        F.max_by("commit_id", "line_no").alias("oldest_commit_id"), F.max("line_no").alias("line_no")))
    marks = commits.select("repo_name", F.col("header_line_no").alias("line_no"), F.lit(1).alias("commit")).unionByName(
        pairs.select("repo_name", "line_no", F.lit(0).alias("commit")).distinct())
    counted = global_running_sum(marks, ["repo_name", "line_no"], "commit", "down_to")
    first = counted.groupBy("repo_name").agg(F.min("down_to").alias("first"))
    return pairs.join(counted.where("commit = 0"), ["repo_name", "line_no"]).join(first, "repo_name").select(
        "repo_name", "blob_id", "high_values", "paths", "oldest_commit_id",
        (F.col("down_to") - F.col("first") + 1).alias("commits_to_rewrite"))


def text_leaks(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per store, origin and rule: risk, detections, texts that hold one, and distinct values."""
    found = texts.withColumn("id", F.monotonically_increasing_id()).where(F.length("text") > 0).select(
        "store", "origin", "id", F.explode(det.detections(F.col("text"), rules)).alias("d"))
    per_rule = found.select("store", "origin", "id", "d.rule", fx.fingerprint(F.col("d.value")).alias("value")).groupBy(
        "store", "origin", "rule").agg(
        F.count(F.lit(1)).alias("findings"), F.countDistinct("id").alias("texts"), F.countDistinct("value").alias("distinct_values"))
    return scored(texts.sparkSession, per_rule, rules).select(
        "store", "origin", "rule", "risk", "findings", "texts", "distinct_values")
