"""Session helpers: building a session for tools and tests, and locating where jobs write.

Jobs never write next to their inputs. Output goes under a root taken from the session:
``spark.leakaudit.output.dir`` when set, otherwise a ``leakaudit`` folder inside ``spark.checkpoint.dir``
(the shared folder a cluster names for checkpoints); with neither, a job stops before it writes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.leakaudit.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "leakaudit", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library is tuned for (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is configured."""
    root = checkpoint_root(spark)
    if not root:
        root = fallback
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder for ``DataFrame.checkpoint``, taken from the session.

    A ``spark.checkpoint.dir`` set on the session after start-up is handed to the context; when none
    is configured the job stops with a clear message instead of writing to local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs cut lineage with checkpoints there")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def checkpointed(df):
    """``df`` materialized in the session's reliable checkpoint folder, with its lineage cut."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return require_checkpoint_dir(spark).rstrip("/") + "/leakaudit"


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's table under the output root."""
    return "/".join([output_root(spark), *[p.strip("/") for p in parts]])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, checked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p))


def dataset_dir(spark: SparkSession, base: str, *parts: str) -> str:
    """Output folder for tables derived from the inputs under ``base`` (one namespace per input folder)."""
    import hashlib

    tag = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return job_path(spark, tag, *parts)
