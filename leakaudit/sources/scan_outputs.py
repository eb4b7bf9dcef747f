"""Scanner outputs: de-duplication of re-delivered rows and unpacking of the JSON envelopes.

Envelopes are parsed with a declared schema. A body that is not a JSON object (null, truncated,
an array, plain text) parses to defaults and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.functions.timefmt import parse_iso_instant

SCAN_OUTPUT_COLUMNS = ["run_id", "slot", "repo_name", "repo_url", "scanned_at", "recorded_at", "clone_status",
                       "scanner_status", "branches", "size_label", "stdout"]

# Every finding field is read as text first, so numbers, numeric strings and words such as
# "Unknown" all survive parsing and are converted afterwards.
FINDING_FIELDS = ["rule", "type", "filepath", "line_num", "match", "secret", "entropy", "score", "risk_score",
                  "risk", "confidence", "suggestion", "context", "commit_id", "commit_author", "commit_date"]

FINDING_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FINDING_FIELDS])

# findings are taken as JSON texts first: one that is no object then costs no other
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("findings", T.ArrayType(T.StringType())),
    T.StructField("files_scanned", T.StringType()),
    T.StructField("scan_duration_seconds", T.StringType()),
])

NO_SUGGESTION = "No suggestion provided."


def dedupe_scan_outputs(scan_outputs: DataFrame) -> DataFrame:
    """One row per (run_id, slot) with all columns and the number of copies delivered."""
    others = [c for c in SCAN_OUTPUT_COLUMNS if c not in ("run_id", "slot")]
    return scan_outputs.groupBy("run_id", "slot").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).cast("int").alias("copies")
    ).select(*SCAN_OUTPUT_COLUMNS, "copies")


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object."""
    # the keys alone would also accept an object that other text follows
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def envelope(stdout: Column) -> Column:
    """The parsed envelope, or null when the text is not a complete JSON object."""
    return F.when(is_json_object(stdout), F.from_json(stdout, ENVELOPE_SCHEMA))


def with_envelope(outputs: DataFrame) -> DataFrame:
    return outputs.withColumn("_parsed", is_json_object(F.col("stdout"))).withColumn(
        "_env", F.when(F.col("_parsed"), F.from_json(F.col("stdout"), ENVELOPE_SCHEMA)))


def read_scan_outputs(outputs: DataFrame) -> DataFrame:
    """File count, duration and finding count per (run_id, slot); 0 for anything missing."""
    e = with_envelope(outputs)
    files = F.coalesce(F.col("_env.files_scanned").try_cast("bigint"), F.lit(0)).cast("bigint")
    dur = F.coalesce(F.col("_env.scan_duration_seconds").try_cast("decimal(12,2)"), F.lit(0).cast("decimal(12,2)"))
    n = F.coalesce(F.size(F.col("_env.findings")).cast("bigint"), F.lit(0)).cast("bigint")
    n = F.when(n < 0, F.lit(0)).otherwise(n).cast("bigint")
    return e.select("run_id", "slot", "repo_name", "repo_url", "scanned_at", F.col("_parsed").alias("parsed"),
                    files.alias("files_scanned"), dur.alias("scan_duration"), n.alias("findings"))


def normalize_findings(outputs: DataFrame) -> DataFrame:
    """One row per scanner finding that has line_num and risk, with field fallbacks filled."""
    e = with_envelope(outputs).where(F.col("_env.findings").isNotNull())
    rows = e.select("run_id", "slot", "repo_name", "scanned_at",
                    F.posexplode(F.col("_env.findings")).alias("finding_index", "f")).withColumn(
        "f", F.from_json("f", FINDING_SCHEMA))

    def f(name: str) -> Column:
        return F.col(f"f.{name}")

    rows = rows.where(f("line_num").isNotNull() & f("risk").isNotNull())
    return rows.select(
        "run_id", "slot", "repo_name", "scanned_at",
        F.col("finding_index").cast("int").alias("finding_index"),
        F.coalesce(f("rule"), f("type"), F.lit("Unknown")).alias("rule"),
        f("filepath").alias("filepath"),
        f("line_num").try_cast("int").alias("line_num"),
        F.coalesce(f("match"), f("secret")).alias("match"),
        F.coalesce(f("entropy").try_cast("double"), F.lit(0.0)).alias("entropy"),
        F.coalesce(f("score").try_cast("double"), f("risk_score").try_cast("double"), F.lit(0.0)).alias("score"),
        f("risk").alias("risk"),
        f("confidence").try_cast("double").alias("confidence"),
        F.coalesce(f("suggestion"), F.lit(NO_SUGGESTION)).alias("suggestion"),
        F.coalesce(f("context"), F.lit("")).alias("context"),
        f("commit_id").alias("commit_id"),
        f("commit_author").alias("commit_author"),
        parse_iso_instant(f("commit_date")).alias("commit_date"),
    )


NORMALIZED_COLUMNS = ["run_id", "slot", "finding_index", "rule", "filepath", "line_num", "match", "entropy",
                      "score", "risk", "confidence", "suggestion", "context", "commit_id", "commit_author",
                      "commit_date"]
