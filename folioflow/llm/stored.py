"""Tables that a job writes for its own later steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _tidy_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let the shuffle files of a write go as soon as it has ended, not when the driver next collects garbage."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to ``path``, a new folder, and return it as read from there.

    Its shuffle files do not outlast the write, so a job of many steps needs
    the disk of its largest one.
    """
    with _tidy_shuffles(frame.sparkSession):
        frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.parquet(path)


def store_by(frame: DataFrame, key: str, path: str) -> DataFrame:
    """Like ``store``, in buckets of ``key``: later joins on it leave the rows where they are.

    Spark knows the buckets of catalog tables only, so the table is listed
    there until it has been opened.  Its files stay.
    """
    spark, name = frame.sparkSession, f"folioflow_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _tidy_shuffles(spark):
        dealt = frame.repartition(buckets, key).write.bucketBy(buckets, key)
        dealt.option("compression", "zstd").option("path", path).format("parquet").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
