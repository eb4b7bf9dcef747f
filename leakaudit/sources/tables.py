"""Reading the input tables with declared schemas.

Every table is Parquet, one folder or file per table under a base path. Schemas are declared so a
missing or drifting column fails at read time rather than deep inside a job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.operators.rules import RULE_SCHEMA

S, L, I, D, B, TS, DT, BIN = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                               T.BooleanType(), T.TimestampType(), T.DateType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "change_log": _schema(("repo_name", S), ("line_no", L), ("line", S)),
    "git_objects": _schema(("blob_id", S), ("obj_type", S), ("size", L), ("content", BIN)),
    "remote_refs": _schema(("repo_name", S), ("line_no", I), ("ref", S)),
    "watchlist": _schema(("position", L), ("name", S), ("url", S), ("status", S)),
    "search_pages": _schema(("page_id", L), ("query", S), ("sort", S), ("fetched_at", TS),
                            ("http_status", I), ("body", S)),
    "scan_outputs": _schema(("run_id", L), ("slot", I), ("repo_name", S), ("repo_url", S),
                            ("scanned_at", TS), ("recorded_at", TS), ("clone_status", S),
                            ("scanner_status", S), ("branches", S), ("size_label", S), ("stdout", S)),
    "cursor_history": _schema(("run_id", L), ("saved_at", TS), ("scan_count", I), ("next_index", L)),
    "daily_reports": _schema(("report_id", L), ("report_date", DT), ("kind", S), ("file_name", S),
                             ("body", S)),
    "scan_rules": RULE_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table under ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def state_of(*tables: DataFrame) -> str:
    """A name for what the tables hold now: it changes with any of their files."""
    files = [t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct() for t in tables]
    marks = [f.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0] for f in files]
    return hashlib.sha1(repr(marks).encode()).hexdigest()[:12]


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream: new files under its folder are new input.

    A table stored as a single file is streamed from its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
    return reader.parquet(path)


class Tables:
    """Lazy access to the input tables of one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
