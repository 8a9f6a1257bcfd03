"""Landed snapshot files on disk (or an object store) as a document table.

Objects are stored as ``<root>/portfolio_id=<n>/<prefix>/<capture key>``, one
object per capture and dataset.  ``read_snapshot_tree`` reads every object
whole (one row per file, ``wholetext``) in a single parallel scan and gives
the same columns as the landed-document table, so every document job runs
unchanged on files.  A tree without the portfolio level reads as portfolio 0.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.sources.documents import DATASET_PREFIXES


def read_snapshot_tree(spark: SparkSession, root: str, prefixes=tuple(DATASET_PREFIXES)) -> DataFrame:
    """``(doc_id, portfolio_id, object_key, landed_at, body)`` for every object under ``root``.

    ``landed_at`` is the object's modification time and ``doc_id`` a stable
    hash of its path.
    """
    root = root.rstrip("/")
    frames = []
    for prefix in prefixes:
        for pattern in (f"{root}/portfolio_id=*/{prefix}", f"{root}/{prefix}"):
            try:
                raw = spark.read.text(pattern, wholetext=True)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue  # nothing stored under this pattern
            frames.append(
                raw.select(
                    F.col("value").alias("body"),
                    F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("landed_at"),
                )
            )
    if not frames:
        return spark.createDataFrame(
            [], "doc_id bigint, portfolio_id bigint, object_key string, landed_at timestamp, body string"
        )
    files = frames[0]
    for f in frames[1:]:
        files = files.unionByName(f)
    pid = F.regexp_extract("path", r"/portfolio_id=([0-9]+)/", 1)
    key = F.regexp_extract("path", r"([^/]+/[^/]+)$", 1)
    return files.select(
        F.xxhash64("path").alias("doc_id"),
        F.when(pid == "", F.lit(0)).otherwise(pid).cast("bigint").alias("portfolio_id"),
        key.alias("object_key"),
        "landed_at",
        "body",
    )

