"""Stored tables that streaming jobs keep current.

Structured Streaming's ``foreachBatch`` may run a micro-batch again after a
failure, so every write here lands in the batch's own partition
(``batch=<id>``) with dynamic partition overwrite: a replay replaces what
the first attempt wrote, and rows are never lost or repeated.

Changes are merged on read (an upsert log): each batch writes the new
version of the rows of the keys it touched together with a version entry
per key, and readers keep, per key, the rows of its latest version.  A key
whose latest version has no rows (a capture replaced by one without a table)
reads as empty.  Untouched keys keep their rows.

Once the batches hold more rows than the last snapshot, the current rows become
the next snapshot and a new generation of batches starts.  Snapshots and
generations take turns in two places, so what is stored stays within a small
multiple of the current rows, however many batches there have been.  A list of
finished snapshots tells readers where to look.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.sinks.tables import read_if_written, replace_partitions, write_table
from folioflow.sources.tables import table_path


@dataclass(frozen=True)
class UpsertLog:
    """A table of rows keyed by ``keys`` whose versions are ordered by ``version``.

    ``version`` names columns that order versions (compared as a struct, in
    order); a later version of a key replaces all earlier rows of that key.
    What ``read`` returns stays readable until the second snapshot after it.
    """

    path: str
    keys: Sequence[str]
    version: Sequence[str]

    def _generation(self, spark: SparkSession) -> tuple[int, int]:
        """The current generation, and the last batch that its snapshot holds."""
        done = read_if_written(spark, f"{self.path}/snapshots", "generation bigint, last_batch bigint")
        last = done and done.orderBy(F.desc("generation")).first()
        return tuple(last) if last else (0, -1)

    def _place(self, kind: str, name: str, generation: int) -> str:
        return f"{self.path}/{kind}-{generation % 2}/{name}"

    def write_batch(self, batch_id: int, rows: DataFrame, versions: DataFrame) -> None:
        """Store one micro-batch: ``versions`` holds one row per touched key."""
        spark = rows.sparkSession
        generation, last_batch = self._generation(spark)
        tags = [F.lit(n).cast("bigint").alias(name) for name, n in (("generation", generation), ("batch", int(batch_id)))]
        for name, part in (("rows", rows), ("versions", versions.select(*self.keys, *self.version))):
            place = self._place("batches", name, generation)
            if batch_id <= last_batch + 1:  # the first of its generation takes the place of the last but one
                write_table(part.select("*", *tags), place, ["generation", "batch"], "overwrite")
            else:
                replace_partitions(part.select("*", *tags), place, ["generation", "batch"])
        snapshot, batches = (self._stored(spark, "rows", generation, kind) for kind in ("snapshot", "batches"))
        if batches is not None and batches.count() > (snapshot.count() if snapshot is not None else 0):
            self._write_snapshot(spark, generation + 1, int(batch_id))

    def _write_snapshot(self, spark: SparkSession, generation: int, batch_id: int) -> None:
        rows, versions = self._current(spark, generation - 1)
        write_table(rows, self._place("snapshot", "rows", generation), mode="overwrite")
        write_table(versions, self._place("snapshot", "versions", generation), mode="overwrite")
        done = spark.createDataFrame([(generation, batch_id)], "generation bigint, last_batch bigint")
        write_table(done, f"{self.path}/snapshots", mode="append")

    def _stored(self, spark: SparkSession, name: str, generation: int, kind: str) -> DataFrame | None:
        stored = read_if_written(spark, self._place(kind, name, generation))
        if stored is None or kind == "snapshot":
            return stored
        return stored.where(F.col("generation") == generation).drop("generation")

    def _both(self, spark: SparkSession, name: str, generation: int) -> DataFrame | None:
        """Snapshot and later batches; a batch that ran again counts before its copy in the snapshot."""
        parts = [(self._stored(spark, name, generation, kind), kind == "batches") for kind in ("snapshot", "batches")]
        parts = [part.withColumn("later", F.lit(later)) for part, later in parts if part is not None]
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None

    def _order(self) -> Column:
        return F.struct(*self.version, "batch", "later")

    def _current(self, spark: SparkSession, generation: int) -> tuple[DataFrame | None, DataFrame | None]:
        """Current rows and the latest version of every key, both with their ``batch``."""
        rows, versions = (self._both(spark, name, generation) for name in ("rows", "versions"))
        if rows is None or versions is None:  # no rows while every stored version is empty
            return None, None
        latest = versions.groupBy(*self.keys).agg(F.max(self._order()).alias("v")).select(*self.keys, "v.*")
        on = [*self.keys, *self.version, "batch", "later"]
        return rows.join(latest, on, "left_semi").select(*[c for c in rows.columns if c != "later"]), latest.drop("later")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Current rows: for every key, the rows written with its latest version (None before any batch)."""
        rows, _ = self._current(spark, self._generation(spark)[0])
        return None if rows is None else rows.drop("batch")


def stream_table(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a table: one Parquet file, or a folder that gains part files.

    Files are taken in modification order, at most ``files_per_batch`` (1,000
    by default) in one micro-batch; the rest follow in later ones.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or 1000)
    # As a pattern (that matches this name only), the path may be a file as well as a folder.
    return reader.parquet(f"{table_path(folder, name)[:-1]}[t]")


def run_available(stream: DataFrame, process, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``: a later run continues after the last
    committed batch, and a run with no new input processes nothing.
    """
    query = (
        stream.writeStream.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .start()
    )
    query.awaitTermination()
