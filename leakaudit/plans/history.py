"""Queries over exported history: commits, changed paths, contents and findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.session import checkpointed, dataset_dir
from leakaudit.functions.findings import DEFAULT_SALT
from leakaudit.operators import detection as det
from leakaudit.operators import findings as fnd
from leakaudit.operators import graph
from leakaudit.operators import history as hist
from leakaudit.operators import masking_audit
from leakaudit.operators.known_values import known_values_in
from leakaudit.operators.rules import all_rules, load_rules, pii_rules, secret_rules, validate_rules as _validate
from leakaudit.sources import changelog as cl
from leakaudit.sources.tables import Tables

DETECTION_COLUMNS = ["blob_id", "rule", "start", "length", "line_num"]


class MaskingLeakError(RuntimeError):
    """Raised when a masked output still holds a raw detected value."""


def _rules(spark: SparkSession, base: str):
    return load_rules(Tables(spark, base).scan_rules)


def _scan(spark: SparkSession, base: str, seed: int = fnd.DEFAULT_SEED, salt: str = DEFAULT_SALT,
          regions=("us", "eu")) -> fnd.HistoryScan:
    t = Tables(spark, base)
    rules = all_rules(load_rules(t.scan_rules), regions)
    return fnd.HistoryScan(spark, t.change_log, t.git_objects, rules, seed=seed, salt=salt)


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return det.blob_texts(Tables(spark, base).git_objects)


# --- rules and detection ------------------------------------------------------------------------

def validate_rules(spark: SparkSession, base: str) -> DataFrame:
    """Each rule row with valid and the first problem found (null when valid)."""
    return _validate(Tables(spark, base).scan_rules)


def detect_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credential detections (rules of kind secret) in every stored text."""
    rules = secret_rules(_rules(spark, base))
    return det.detect(_texts(spark, base), rules).select(*DETECTION_COLUMNS)


def detect_pii(spark: SparkSession, base: str, regions=("us", "eu")) -> DataFrame:
    """Personal-data detections (rules of kind pii, for the given regions) in every stored text."""
    rules = pii_rules(_rules(spark, base), regions)
    return det.detect(_texts(spark, base), rules).select(*DETECTION_COLUMNS)


def _all_detections(spark: SparkSession, base: str, **kw) -> DataFrame:
    return det.detect(_texts(spark, base), all_rules(_rules(spark, base)), **kw)


def locate_findings(spark: SparkSession, base: str) -> DataFrame:
    """Each detection with its line number and its line, every detected value masked."""
    return _all_detections(spark, base, context=True).select("blob_id", "rule", "start", "line_num", "context")


def finding_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Shannon entropy (bits per code point, 4 decimals) of each detected value."""
    return _all_detections(spark, base, entropy=True).select("blob_id", "rule", "start", "entropy")


def score_findings(spark: SparkSession, base: str) -> DataFrame:
    """Each detection with its rule's risk, score, confidence and suggestion."""
    rules = all_rules(_rules(spark, base))
    dets = det.detect(_texts(spark, base), rules)
    return fnd.scored(spark, dets, rules).select(
        "blob_id", "rule", "start", "risk", "score", "confidence", "suggestion")


def obfuscate_matches(spark: SparkSession, base: str, seed: int = fnd.DEFAULT_SEED) -> DataFrame:
    """Each detection's redaction label and seeded synthetic look-alike."""
    dets = _all_detections(spark, base, synthetic_seed=seed)
    return dets.select("blob_id", "rule", "start",
                       F.concat(F.lit("["), F.col("rule"), F.lit("]")).alias("label"),
                       F.col("match").alias("synthetic"))


def obfuscate_text(spark: SparkSession, base: str) -> DataFrame:
    """Every text with all detected values masked (merged regions) and the number of regions."""
    return det.obfuscated_texts(det.blob_texts(Tables(spark, base).git_objects, once=True), all_rules(_rules(spark, base)))


# --- history ------------------------------------------------------------------------------------

def parse_change_log(spark: SparkSession, base: str) -> DataFrame:
    """One row per commit header with its file-line count."""
    return cl.parse_change_log(Tables(spark, base).change_log)


def explode_changes(spark: SparkSession, base: str) -> DataFrame:
    """One row per changed path with status, modes, ids, unquoted paths and commit attribution."""
    return cl.explode_changes(Tables(spark, base).change_log)


def filter_changes(spark: SparkSession, base: str) -> DataFrame:
    """Changed paths that are adds, modifications, renames or copies."""
    return cl.filter_changes(cl.explode_changes(Tables(spark, base).change_log))


def decode_text(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct blob: decoded text, whether it was valid UTF-8, and its length."""
    return hist.decode_text(Tables(spark, base).git_objects).select("blob_id", "text", "valid_utf8", "n_chars")


def resolve_contents(spark: SparkSession, base: str) -> DataFrame:
    """Each wanted version with its object's type and size and a skip reason when it cannot be read."""
    t = Tables(spark, base)
    wanted = cl.filter_changes(cl.explode_changes(t.change_log))
    return hist.resolve_contents(wanted, hist.object_index(t.git_objects)).select(
        "repo_name", "line_no", "commit_id", "filepath", "blob_id", "obj_type", "size", "skip_reason")


def quarantine_inputs(spark: SparkSession, base: str) -> DataFrame:
    """The versions a history scan cannot read, with the reason, written to their own table."""
    path = dataset_dir(spark, base, "quarantine")
    hist.quarantine(resolve_contents(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def files_scanned(spark: SparkSession, base: str) -> DataFrame:
    """Attempted file versions per repository."""
    t = Tables(spark, base)
    wanted = cl.filter_changes(cl.explode_changes(t.change_log))
    return hist.files_scanned(hist.repo_names(t.change_log), wanted)


def branch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Remote branches per repository, alias lines ignored."""
    return hist.branch_counts(Tables(spark, base).remote_refs)


def repo_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Stored size of the distinct blobs each repository's history names, with a label."""
    t = Tables(spark, base)
    return hist.repo_sizes(hist.repo_names(t.change_log), cl.explode_changes(t.change_log),
                           hist.object_index(t.git_objects))


def commit_activity_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Commits, authors and changed paths per repository and UTC month."""
    return hist.commit_activity_by_month(cl.parse_change_log(Tables(spark, base).change_log))


def blob_reuse_stats(spark: SparkSession, base: str) -> DataFrame:
    """How often identical content recurs across a repository's file versions."""
    return hist.blob_reuse_stats(cl.filter_changes(cl.explode_changes(Tables(spark, base).change_log)))


def shared_blob_components(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of repositories linked by identical file content."""
    t = Tables(spark, base)
    wanted = cl.filter_changes(cl.explode_changes(t.change_log)).where(F.col("blob_id").isNotNull())
    members = wanted.select(F.col("repo_name").alias("node"), "blob_id").distinct()
    edges = checkpointed(graph.star_edges(members, "node", "blob_id"))
    nodes = checkpointed(hist.repo_names(t.change_log).select(F.col("repo_name").alias("node")))
    comps = graph.connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("repo_name"), "component", "size")


def pseudonymize_authors(spark: SparkSession, base: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """A stable salted pseudonym per commit author, with commit and repository counts."""
    return fnd.pseudonymize_authors(cl.parse_change_log(Tables(spark, base).change_log), salt)


def approx_distinct_authors(spark: SparkSession, base: str) -> DataFrame:
    """Commits (exact) and an estimate of distinct authors per repository."""
    commits = cl.parse_change_log(Tables(spark, base).change_log)
    return commits.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("commits"),
        F.approx_count_distinct("commit_author", 0.01).cast("double").alias("authors"))


# --- findings -----------------------------------------------------------------------------------

def scan_history(spark: SparkSession, base: str, seed: int = fnd.DEFAULT_SEED) -> DataFrame:
    """Masked findings of every scanned version with commit attribution."""
    return _scan(spark, base, seed=seed).scan_history()


def finding_counts(spark: SparkSession, base: str) -> DataFrame:
    """Findings per repository, repeats included."""
    scan = _scan(spark, base)
    return fnd.finding_counts(scan.repos, scan.findings())


def leak_exposure_by_repo(spark: SparkSession, base: str) -> DataFrame:
    """Which repositories leak what, and how badly: findings by repository, rule and risk."""
    return fnd.leak_exposure_by_repo(_scan(spark, base).findings())


def shared_secret_spread(spark: SparkSession, base: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Values found in more than one repository, shown only as salted fingerprints."""
    return fnd.shared_secret_spread(_scan(spark, base, salt=salt).findings())


def leaky_paths_top(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k paths with most findings in each repository."""
    return fnd.leaky_paths_top(_scan(spark, base).findings(), k)


def _introduced(scan: fnd.HistoryScan) -> DataFrame:
    return fnd.introduced_findings(scan.findings(), scan.changes, scan.detections())


def introduced_findings(spark: SparkSession, base: str) -> DataFrame:
    """Findings whose value was not in the previous version of the same path."""
    return _introduced(_scan(spark, base).materialize()).select(
        "repo_name", "line_no", "commit_id", "commit_date", "filepath", "rule", "start", "line_num")


def removed_findings(spark: SparkSession, base: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Values committed to a path and absent from its latest version, with first and last sighting."""
    scan = _scan(spark, base, salt=salt).materialize()
    return fnd.removed_findings(scan.findings(), scan.changes, scan.detections())


def author_leak_summary(spark: SparkSession, base: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Introduced findings per pseudonymous author."""
    return fnd.author_leak_summary(_introduced(_scan(spark, base, salt=salt).materialize()), salt)


def approx_distinct_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Findings (exact) and an estimate of distinct values per rule."""
    return _scan(spark, base).findings().groupBy("rule").agg(
        F.count(F.lit(1)).alias("findings"),
        F.approx_count_distinct("fingerprint", 0.01).cast("double").alias("distinct_values"))


def audit_masking(spark: SparkSession, base: str) -> DataFrame:
    """rows_checked and leaks: history-scan rows whose match or context still holds a raw value detected
    in the same blob. The rows are written first and then held against the texts, in which separate code
    looks for values again; any leak fails the job."""
    scan = _scan(spark, base)
    written = checkpointed(scan.findings().select("blob_id", "match", "context"))
    result = masking_audit.audit(written, scan.git_objects, scan.rules).first()
    if result["leaks"]:
        raise MaskingLeakError(f"{result['leaks']} of {result['rows_checked']} history-scan rows hold a raw value")
    return spark.createDataFrame([tuple(result)], "rows_checked bigint, leaks bigint")


def full_history_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-repository summary of a whole-history scan (no tables written)."""
    scan = _scan(spark, base).materialize()
    return fnd.history_summary(scan, scan.findings())


def rule_hit_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each rule fires: detections, blobs hit, distinct values and the share of blobs hit,
    to find noisy or silent rules."""
    scan = _scan(spark, base)
    return fnd.rule_hit_rates(fnd.rule_table(spark, scan.rules), scan.detections(), det.blob_texts(scan.git_objects))


def repo_risk_score(spark: SparkSession, base: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """One risk figure per repository from its distinct values, those still live at the latest version
    of their path, live HIGH values and values shared with other repositories."""
    scan = _scan(spark, base, salt=salt).materialize()
    findings = scan.findings()
    removed = fnd.removed_findings(findings, scan.changes, scan.detections())
    shared = fnd.shared_secret_spread(findings)
    return fnd.repo_risk_score(scan.repos, findings, removed, shared)


def secret_lifetime(spark: SparkSession, base: str, as_of: str = "2026-09-01T00:00:00Z",
                    salt: str = DEFAULT_SALT) -> DataFrame:
    """Per repository, path, rule and value fingerprint: first and last sighting, the commit that
    dropped the value after its last sighting (null while still present) and the days it was exposed."""
    scan = _scan(spark, base, salt=salt).materialize()
    return fnd.secret_lifetime(scan.sightings(), scan.changes, as_of)


def version_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per scanned file version: findings, how many it introduced and how many it carried over from
    the path's previous version, to find the versions most dangerous to publish."""
    scan = _scan(spark, base).materialize()
    return fnd.version_exposure(scan.findings(), _introduced(scan))


def history_purge_plan(spark: SparkSession, base: str) -> DataFrame:
    """The stored objects to purge from each repository's history because they hold high-risk values,
    and how many commits each purge rewrites."""
    t = Tables(spark, base)
    high = [r for r in all_rules(load_rules(t.scan_rules)) if r.risk == "HIGH"]
    return fnd.purge_plan(cl.explode_changes(t.change_log), cl.parse_change_log(t.change_log),
                          det.detect(det.blob_texts(t.git_objects), high))


def text_leak_audit(spark: SparkSession, base: str) -> DataFrame:
    """Secrets and personal data in stored documents, by source, and in chat turns, by role."""
    t = Tables(spark, base)
    documents = t.documents.select(F.lit("documents").alias("store"), F.col("source").alias("origin"), "text")
    turns = t.conversations.select(F.lit("conversations").alias("store"), F.col("role").alias("origin"), "text")
    return fnd.text_leaks(documents.unionByName(turns), all_rules(load_rules(t.scan_rules)))


def published_leak_audit(spark: SparkSession, base: str) -> DataFrame:
    """How many values known from repository contents each archived report holds; a published one must hold none.

    Every report has a row. Values count once for each rule that finds them, wherever they stand in the body."""
    t = Tables(spark, base)
    rules = all_rules(load_rules(t.scan_rules))
    high = F.col("rule").isin([r.rule for r in rules if r.risk == "HIGH"])
    known = det.detect(_texts(spark, base), rules, keep_value=True).select("rule", "value")
    reports = t.daily_reports.select("report_id", "report_date", "kind", "body")
    found = known_values_in(reports.select(F.col("report_id").alias("text_id"), F.col("body").alias("text")), known, ["rule"])
    counts = found.groupBy(F.col("text_id").alias("report_id")).agg(
        F.count(F.lit(1)).alias("leaked_values"), F.count_if(high).alias("high_values"))
    return reports.drop("body").join(counts, "report_id", "left").fillna(0, ["leaked_values", "high_values"])
