"""Incremental curation of landed documents as they arrive.

A file stream over the landed-document table feeds ``foreachBatch``.  Each
micro-batch keeps the latest copy of every key it carries, curates those
documents and stores their rows under the key's version (``landed_at``,
``doc_id``) in an upsert log, so a later copy of a key replaces its rows, an
identical copy changes nothing, and a late document simply adds its key.
Documents without a table, and those that cannot be read, are quarantined in
the same run with the reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow.operators import curate_docs
from folioflow.sinks.tables import replace_partitions
from folioflow.sources import documents
from folioflow.streaming.state import UpsertLog, run_available, stream_table

DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

KEYS = ["portfolio_id", "object_key"]
VERSION = ["landed_at", "doc_id"]


def _marketdata_rows(docs: DataFrame) -> DataFrame:
    return curate_docs.curate_marketdata_html(curate_docs.parsed_documents(docs, datasets=("marketdata",)))


def _broker_rows(docs: DataFrame) -> DataFrame:
    return curate_docs.read_broker_csv(docs)


ROW_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "marketdata": _marketdata_rows,
    "cmc_holdings": _broker_rows,
}


def ingest_documents(
    spark: SparkSession,
    source_folder: str,
    state_path: str,
    dataset: str,
    files_per_batch: int | None = None,
    table_name: str = "snapshot_docs",
) -> UpsertLog:
    """Curate newly landed documents of ``dataset`` into the upsert log at ``state_path``.

    Runs every micro-batch available now and stops; progress is kept in the
    stream checkpoint under ``state_path``, so a later call continues where
    this one ended.
    """
    log = UpsertLog(f"{state_path}/curated", KEYS, VERSION)
    build = ROW_BUILDERS[dataset]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            scanned = documents.scan_snapshot_files(batch).filter(F.col("dataset") == dataset)
            versions = scanned.select(*KEYS, *VERSION)
            rows = build(scanned).join(versions, KEYS)
            log.write_batch(batch_id, rows, versions)
            if dataset != "cmc_holdings":
                parsed = curate_docs.parsed_documents(scanned, datasets=(dataset,))
                rejected = curate_docs.reject_unparseable_docs(parsed).unionByName(curate_docs.failed_documents(parsed))
                tag = F.lit(int(batch_id)).cast("bigint").alias("batch")
                replace_partitions(rejected.select("*", tag), f"{state_path}/quarantine", ["batch"])
        finally:
            batch.unpersist()

    stream = stream_table(spark, source_folder, table_name, DOCS_SCHEMA, files_per_batch)
    run_available(stream, process, f"{state_path}/checkpoint")
    return log


MARKETDATA_COLUMNS = [
    "portfolio_id",
    "object_key",
    "file_date",
    "row_no",
    "code",
    "security_name",
    "units",
    "price",
    "market_value",
    "security_ratio",
    "security_value",
]
BROKER_COLUMNS = [
    "portfolio_id",
    "object_key",
    "file_date",
    "row_no",
    "code",
    "last",
    "currency",
    "fx_rate",
    "chess_holdings",
    "value_aud",
]
