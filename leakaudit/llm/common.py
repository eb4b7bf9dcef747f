"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.functions.batches import text_udf

NO_ID = (1 << 63) - 1


def spare(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not use yet, so callers' own columns never clash."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def id_key(column: str = "doc_id") -> Column:
    """The document id as a join key: rows without an id share the largest value."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value`` together with the code of its classes; the result gives it back inside a task."""
    sent, loaded = spark.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def get() -> Any:
        if not loaded:
            loaded.append(cloudpickle.loads(sent.value))
        return loaded[0]

    return get


def per_text(row: Callable[[bytes], tuple], schema: pa.StructType, ddl: str):
    """An Arrow UDF that applies ``row`` to every whole text (UTF-8 bytes) and returns a struct."""

    def apply(column: pa.Array) -> pa.Array:
        rows = [row(x) for x in texts(column)]
        names = [f.name for f in schema]
        return pa.array([dict(zip(names, r, strict=True)) for r in rows], type=schema)

    return text_udf(apply, ddl)
