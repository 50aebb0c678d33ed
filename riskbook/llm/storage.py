"""Intermediate tables of the corpus jobs.

Results that several later steps read are written as Parquet under the
session's shared scratch folder, so a lost executor costs no recomputation
and the plans of the later steps stay short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.session import run_folder

BROADCAST_ROWS = 200_000
NARROW_ROWS = 2_000_000
HOT_SHARE = 1000
_on_the_way: ContextVar[list[str] | None] = ContextVar("folders written by the current job", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back."""
    path = run_folder(df.sparkSession, label)
    if (folders := _on_the_way.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def finished(spark: SparkSession, job: Callable[[], DataFrame], label: str) -> DataFrame:
    """The result of a whole job, :func:`stored`. The tables that the job stored on its way go afterwards."""
    folders: list[str] = []
    outer = _on_the_way.set(folders)
    try:
        result = job()
    finally:
        _on_the_way.reset(outer)
    table = stored(result, label)
    for folder in folders:
        _remove(spark, folder)
    return table


@contextmanager
def scratch(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a wide table that nothing reads after the ``with`` block: its folder goes then."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        _remove(spark, path)


def narrow(table: DataFrame) -> DataFrame:
    """A :func:`stored` table of two or three numbers per row, broadcast in joins up to ``NARROW_ROWS`` rows.

    That is about 100 MB in memory. Beyond it, Spark shuffles both sides.
    """
    return F.broadcast(table) if table.count() <= NARROW_ROWS else table


def lookup_join(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left",
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` to ``table``, which holds at most one narrow row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A table of
    at most ``broadcast_rows`` rows is broadcast. Beyond that, keys that hold
    over one row in ``HOT_SHARE`` -- fewer than ``HOT_SHARE`` keys can -- are
    joined by broadcasting their part of the table, and only the other rows,
    which no key dominates, are shuffled. ``table`` should be cheap to read
    again (:func:`stored`).
    """
    if table.count() <= broadcast_rows:
        return rows.join(F.broadcast(table), keys, how)
    counts = stored(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "key-counts")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    hot = counts.filter(F.col("_n") * HOT_SHARE > F.lit(total)).select(*keys, F.lit(True).alias("_hot"))
    tagged = rows.join(F.broadcast(hot), keys, "left")
    hot_table = table.join(F.broadcast(hot.drop("_hot")), keys, "left_semi")
    spread = tagged.filter(F.col("_hot")).drop("_hot").join(F.broadcast(hot_table), keys, how)
    dealt = tagged.filter(F.col("_hot").isNull()).drop("_hot").join(table, keys, how)
    return spread.unionByName(dealt)


def fingerprint(text: Column) -> list[Column]:
    """Two independent 64-bit hashes of a text, which name it in joins."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("fp1"), F.xxhash64(F.lit(1), text).alias("fp2")]
