"""Python functions over texts, in batches that fit an executor."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARK_DEFAULT = "67108864b"
BATCH_BYTES = 4 << 20


def text_udf(function: Callable[..., pa.Array], ddl: str):
    """An Arrow UDF over texts, which reach it in batches of at most ``BATCH_BYTES``.

    Spark's own bound is far higher and counts for each core and each Python step, so long texts would
    fill an executor. A bound that the session sets itself stays.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_CONF) == SPARK_DEFAULT:
        conf.set(BATCH_CONF, f"{BATCH_BYTES}b")
    return F.arrow_udf(function, ddl)
