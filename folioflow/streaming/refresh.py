"""Keep per-portfolio results current as capture rows stream in.

The capture tables are read as file streams and unioned into one stream of
their columns side by side.  Each micro-batch

1. appends its rows to a stored history per table, partitioned by a
   portfolio bucket and the batch (replays overwrite their own partition);
2. recomputes the result for the portfolios the batch touched, from their
   whole stored history (reading only the touched buckets), because a late
   capture changes the changes of up to 21 later rows;
3. hands the new result of those portfolios to the caller, who merges it into
   a stored table in which untouched portfolios keep their rows.

No streaming state store or watermark is needed: the history is the state.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow.session import run_dir, shared_dir
from folioflow.sinks.tables import read_if_written, replace_partitions, write_table
from folioflow.sources.tables import table_path
from folioflow.streaming.state import run_available, stream_table

BUCKETS = 64


def bucket_of(portfolio_id) -> F.Column:
    return F.pmod(F.xxhash64(portfolio_id), F.lit(BUCKETS)).cast("int")


def refresh_by_portfolio(
    spark: SparkSession,
    source_folder: str,
    state_path: str,
    tables: list[str],
    compute: Callable[[dict[str, DataFrame], DataFrame], DataFrame],
    save: Callable[[int, DataFrame, DataFrame], None],
    seed_portfolios: DataFrame | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream ``tables`` from ``source_folder`` and keep ``compute``'s result per portfolio.

    ``compute(history, touched)`` gets each table's stored rows of the touched
    portfolios and the touched ``portfolio_id`` values, and returns rows keyed
    by ``portfolio_id``.  ``save(batch, result, touched)`` stores them; it may
    get the same batch again after a failure.  ``seed_portfolios`` are treated as touched by the
    first batch, so portfolios without any rows still get a result.
    """
    shared_dir(spark)
    schemas = {t: spark.read.parquet(table_path(source_folder, t)).schema for t in tables}
    streams = []
    for t in tables:
        streams.append(stream_table(spark, source_folder, t, schemas[t], files_per_batch).withColumn("table", F.lit(t)))
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s, allowMissingColumns=True)

    def history_path(t: str) -> str:
        return f"{state_path}/history/{t}"

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch is read once per table and never kept in memory: a task's share of it unpacked is far larger than its files.
        batch = batch.withColumn("bucket", bucket_of("portfolio_id"))
        stored = {}
        for t in tables:
            rows = batch.filter(F.col("table") == t).select(
                *schemas[t].fieldNames(), "bucket", F.lit(int(batch_id)).cast("bigint").alias("batch")
            )
            replace_partitions(rows, history_path(t), ["bucket", "batch"])
            stored[t] = read_if_written(spark, history_path(t), _stored_schema(schemas[t]))
            if stored[t] is None:  # no batch has carried rows of this table yet
                stored[t] = spark.createDataFrame([], _stored_schema(schemas[t]))
        arrived = [df.filter(F.col("batch") == int(batch_id)).select("portfolio_id") for df in stored.values()]
        if batch_id == 0 and seed_portfolios is not None:
            arrived.append(seed_portfolios.select("portfolio_id"))
        # As a stored table its size is known, so it is broadcast to the history; as a query it would pass for as
        # large as the tables it comes from, and all history would be dealt by portfolio to meet it.
        path = f"{run_dir(spark, 'refresh')}/touched"
        write_table(reduce(DataFrame.unionByName, arrived).distinct(), path)
        touched = spark.read.schema("portfolio_id bigint").parquet(path)
        # At most BUCKETS values: a bounded list used to prune the history scan.
        buckets = [r.bucket for r in touched.select(bucket_of("portfolio_id").alias("bucket")).distinct().collect()]
        history = {}
        for t in tables:
            mine = stored[t].filter(F.col("bucket").isin(buckets)).join(touched, "portfolio_id", "left_semi")
            history[t] = mine.select(*schemas[t].fieldNames())
        save(batch_id, compute(history, touched), touched)

    run_available(unioned, process, f"{state_path}/checkpoint")


def _stored_schema(schema: T.StructType) -> T.StructType:
    """The stored history's schema: the table's columns plus the bucket and batch partitions."""
    return T.StructType(
        list(schema.fields)
        + [T.StructField("bucket", T.IntegerType()), T.StructField("batch", T.LongType())]
    )
