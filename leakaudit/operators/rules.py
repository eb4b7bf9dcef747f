"""The rule table: loading, validation and the starter rule set.

Rules are configuration, not data: every detection task needs them as literals so each pattern
compiles once per task. They are checked in Spark, and no scan starts while one of them is invalid.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.functions.findings import KNOWN_VALIDATORS

RULE_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("risk", T.StringType()),
    T.StructField("validator", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("suggestion", T.StringType()),
])

KINDS = ("secret", "pii")
RISKS = ("HIGH", "MEDIUM", "LOW")
REGIONS = ("us", "eu")


@dataclass(frozen=True)
class Rule:
    rule: str
    kind: str
    region: str | None
    risk: str
    validator: str | None
    pattern: str
    score: float
    confidence: float
    suggestion: str


class InvalidRulesError(ValueError):
    """Raised when a scan is asked to run with a rule table that fails validation."""


def pattern_problem(pattern: Column) -> Column:
    """'bad_pattern' if the engine that scans texts cannot compile it, 'empty_match' if it matches the
    empty string, else null."""
    def check(patterns: pa.Array) -> pa.Array:
        return pa.array([problem_of(p) for p in patterns.to_pylist()], pa.string())

    def problem_of(text: str | None) -> str | None:
        try:
            return "empty_match" if regex.search(text, "", regex.ASCII) else None
        except (regex.error, TypeError):
            return "bad_pattern"

    return F.arrow_udf(check, "string")(pattern)


def with_problems(rules: DataFrame) -> DataFrame:
    """Rule rows with ``problem``: the first failing check in a fixed order, null for a valid rule."""
    same_name = F.count(F.lit(1)).over(Window.partitionBy("rule"))
    checks = [
        ("empty_name", F.coalesce(F.col("rule"), F.lit("")).rlike(r"^\s*$")),
        ("duplicate_name", F.col("_same_name") > 1),
        ("bad_kind", ~known("kind", KINDS)),
        ("bad_risk", ~known("risk", RISKS)),
        ("bad_region", F.col("region").isNotNull() & ~known("region", REGIONS)),
        ("bad_validator", F.col("validator").isNotNull() & ~known("validator", KNOWN_VALIDATORS)),
    ]
    first = F.coalesce(*[F.when(fails, F.lit(name)) for name, fails in checks], F.col("_pattern_problem"))
    checked = rules.withColumn("_same_name", same_name).withColumn("_pattern_problem", pattern_problem(F.col("pattern")))
    return checked.withColumn("problem", first).drop("_same_name", "_pattern_problem")


def known(column: str, values: Iterable[str]) -> Column:
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def validate_rules(rules: DataFrame) -> DataFrame:
    """One row per rule row: rule, valid, problem (null when valid)."""
    return with_problems(rules).select("rule", F.col("problem").isNull().alias("valid"), "problem")


def load_rules(rules: DataFrame) -> list[Rule]:
    """Validated rules, in name order, as literals for a scan; raises InvalidRulesError naming every bad rule."""
    rows = with_problems(rules).select(*[f.name for f in RULE_SCHEMA.fields], "problem").collect()
    bad = sorted(f"{r['rule']}: {r['problem']}" for r in rows if r["problem"])
    if bad:
        raise InvalidRulesError(f"invalid rules, scan not started ({', '.join(bad)})")
    return sorted((Rule(*r[:-1]) for r in rows), key=lambda r: r.rule)


def secret_rules(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.kind == "secret"]


def pii_rules(rules: list[Rule], regions=("us", "eu")) -> list[Rule]:
    wanted = set(regions or ())
    return [r for r in rules if r.kind == "pii" and (r.region is None or r.region in wanted)]


def all_rules(rules: list[Rule], regions=("us", "eu")) -> list[Rule]:
    return secret_rules(rules) + pii_rules(rules, regions)


# Starter rule set (name, kind, region, risk, validator, pattern, score, confidence, suggestion),
# for users without a rule table of their own. The value is group 1 where a pattern has one.
STARTER_RULES = [
    ("aws_access_key", "secret", None, "HIGH", None, "AKIA[0-9A-Z]{16}", 9.0, 0.95,
     "Revoke the access key and move it to a secrets manager."),
    ("github_token", "secret", None, "HIGH", None, "gh[pousr]_[A-Za-z0-9]{36}", 9.0, 0.95,
     "Revoke the token and use a repository secret instead."),
    ("private_key", "secret", None, "HIGH", None,
     "(?s)-----BEGIN [A-Z ]*PRIVATE KEY-----.*?-----END [A-Z ]*PRIVATE KEY-----", 9.0, 0.95,
     "Rotate the key pair and remove the file from history."),
    ("assigned_token", "secret", None, "HIGH", "entropy>=3",
     '(?i)(?:token|secret|password|api_?key)[^ =]{0,8} ?=[^ "]{0,8} ?"([^" ]{16,200})"', 9.0, 0.95,
     "Load the value from the environment at run time."),
    ("payment_card", "pii", None, "HIGH", "13-19, Luhn", "[0-9]{13,}", 9.0, 0.95,
     "Remove card numbers; use a tokenized reference."),
    ("email", "pii", None, "MEDIUM", None,
     r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]{1,200}\.[A-Za-z]{2,24}", 5.0, 0.70,
     "Replace personal addresses with a role address."),
    ("ipv4", "pii", None, "LOW", "octets<=255", r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}", 2.0, 0.95,
     "Check whether the address identifies a private host."),
    ("us_phone", "pii", "us", "MEDIUM", None, r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}", 5.0, 0.70,
     "Remove personal phone numbers."),
    ("us_ssn", "pii", "us", "HIGH", None, "[0-9]{3}-[0-9]{2}-[0-9]{4}", 9.0, 0.70,
     "Delete the identifier and purge it from history."),
    ("iban", "pii", "eu", "HIGH", "mod 97", "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", 9.0, 0.95,
     "Remove account numbers from the repository."),
]


def starter_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STARTER_RULES, RULE_SCHEMA)
