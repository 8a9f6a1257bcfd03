"""Readers for the captured tables.

Each capture table is one row per table row of a capture, cells kept as text:
``market_rows``, ``summary_rows``, ``loan_rows``, ``interest_rows``,
``txn_rows`` and ``broker_rows``.  ``snapshot_docs`` holds landed documents
(HTML elements and CSV files), ``saved_pages`` whole account pages and
``download_manifest`` listings of broker download folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.functions.parsing import date_upper_bound_name

CELL_TABLES = (
    "market_rows",
    "summary_rows",
    "loan_rows",
    "interest_rows",
    "txn_rows",
    "broker_rows",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; later projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def read_cells(spark: SparkSession, root: str, name: str, as_of=None) -> DataFrame:
    """Read a capture table, optionally cut to captures dated on or before ``as_of``.

    The cut is expressed on ``file_name`` text so Parquet can skip row groups.
    """
    df = read_table(spark, root, name)
    if as_of is not None:
        df = df.filter(F.col("file_name") < F.lit(date_upper_bound_name(as_of)))
    return df
