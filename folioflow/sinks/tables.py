"""Table writers.

Working tables are Parquet.  Outbox-style tables are partitioned and written
with dynamic partition overwrite, so a run replaces only the partitions it
produces and leaves the others untouched.

Tables that each run writes anew are published: a run writes them to a folder
of its own inside a fixed target, and adds its name to the target's list once
all are complete.  Readers take the latest run on the list, so they see all of
a run or nothing, and no run deletes another's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Parquet at ``path``, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` into the partitioned table at ``path``, replacing only its partitions."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def merge_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], key: Sequence[str], backup: str | None = None, batch: int = 0
) -> None:
    """Write ``df`` into the partitioned table at ``path``; rows there whose ``key`` it lacks stay.

    Nothing is written if the table already holds all of ``df``.  Streams name
    a ``backup`` folder and their ``batch``: the merged partitions are written
    there first, so a batch that runs again after a stop in the middle of
    replacing them finds the rows that it has to keep.
    """
    spark, on = df.sparkSession, [*partition_by, *key]
    df = df.checkpoint()  # the rows to keep are read from the partitions that are then replaced
    stored = read_if_written(spark, path)
    if stored is not None:
        stored = stored.select(df.columns)
    saved = read_if_written(spark, backup) if backup else None
    again = saved is not None and not saved.where(F.col("_batch") == batch).isEmpty()
    if again:
        saved = saved.select(df.columns)
        stored = saved if stored is None else stored.unionByName(saved.join(stored, on, "left_anti"))
    if stored is not None:
        if not again and df.exceptAll(stored).isEmpty():
            return
        touched = df.select(*partition_by).distinct()
        kept = stored.join(touched, list(partition_by), "left_semi").join(df, on, "left_anti")
        df = df.unionByName(kept).checkpoint()
    if backup:
        write_table(df.withColumn("_batch", F.lit(batch)), backup, mode="overwrite")
    replace_partitions(df, path, partition_by)


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def publish_files(spark: SparkSession, target: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new folder inside ``target``, make that the current content, and return its path.

    If ``write`` fails, the earlier content stays current.
    """
    run = uuid.uuid4().hex
    write(f"{target}/runs/{run}")
    done = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at"))
    write_table(done, f"{target}/published", mode="append")
    return f"{target}/runs/{run}"


def published_files(spark: SparkSession, target: str) -> str | None:
    """The folder of the latest complete run into ``target``, or None before the first."""
    runs = read_if_written(spark, f"{target}/published", "run string, finished_at timestamp")
    last = runs and runs.orderBy(F.desc("finished_at"), "run").first()
    return f"{target}/runs/{last['run']}" if last else None


def publish(spark: SparkSession, target: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``tables`` as the new content of ``target`` and return them as written."""

    def write(folder: str) -> None:
        for name, table in tables.items():
            write_table(table, f"{folder}/{name}")

    folder = publish_files(spark, target, write)
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """A table of the latest complete run into ``target``, or None before the first."""
    folder = published_files(spark, target)
    return spark.read.parquet(f"{folder}/{name}") if folder else None
