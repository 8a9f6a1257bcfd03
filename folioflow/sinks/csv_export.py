"""Curated tables as CSV text, the layout downstream spreadsheet users read.

Each table gets a header row, an unnamed leading index column numbering the
rows 0, 1, 2, ... in (portfolio, date, capture, row) order, and ``File Date``
as its last column.  The table is written by all tasks in parallel as one
CSV folder (a part file per task, each with the header), never funnelled
through a single task.

The index is consecutive across parts without a global sort into one task:
rows are range-partitioned (by the curation, in the shuffle that it needs
anyway) and sorted, the lineage is cut with
``checkpoint()`` so partition contents are fixed, each partition's row count
is taken (one row per partition, a bounded table), and a partition's first
index is the sum of the counts before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header names of the curated CSV files, per table, in column order.
CSV_HEADERS = {
    "marketdata": [
        ("code", "Code"),
        ("security_name", "Security Name"),
        ("units", "Units"),
        ("price", "Price"),
        ("market_value", "Market Value"),
        ("security_ratio", "Security Ratio"),
        ("security_value", "Security Value"),
    ],
    "interest": [("interest_charged", "Interest Charged"), ("interest_earned", "Interest Earned")],
    "loandetails": [
        ("repayment_style", "Account Repayment Style"),
        ("loan_type", "Type"),
        ("interest_rate", "Interest Rate"),
        ("repayments_remaining", "# of Repayments Remaining"),
        ("estimated_expiry_date", "Estimated Expiry Date"),
    ],
    "summarydata": [("measure", "Measure"), ("value", "Value")],
    "transactions": [
        ("txn_date", "Date"),
        ("details", "Transaction Details"),
        ("debit", "Debit"),
        ("credit", "Credit"),
        ("balance", "Balance"),
    ],
}
ORDER = ["portfolio_id", "file_date", "file_name", "row_no"]
INDEX = ""


def with_row_index(df: DataFrame, order: Sequence[str] = ORDER, name: str = "row_index", dealt: bool = False) -> DataFrame:
    """Add a consecutive 0-based index in ``order`` without gathering rows in one task.

    ``dealt`` says that the partitions of ``df`` already follow each other in ``order``.
    """
    ranged = (df if dealt else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, ["_start"])
    # One row per partition: a table whose size is bounded by the partition count.
    joined = tagged.join(F.broadcast(starts), "_part")
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return joined.withColumn(name, F.col("_start") + position).drop("_part", "_mono", "_start")


def csv_layout(curated: DataFrame, table: str) -> DataFrame:
    """A table curated ``in_order`` in CSV layout: index, portfolio, the table's columns, File Date last."""
    indexed = with_row_index(curated, dealt=True)
    cols = [F.col(c).cast("string").alias(h) for c, h in CSV_HEADERS[table]]
    return indexed.select(
        F.col("row_index").alias(INDEX),
        F.col("portfolio_id").alias("Portfolio ID"),
        *cols,
        F.date_format("file_date", "yyyy-MM-dd").alias("File Date"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header row, quoting cells that hold commas or quotes."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a written curated CSV back with its columns as text and the index as a number."""
    fields = [T.StructField(INDEX, T.LongType()), T.StructField("Portfolio ID", T.LongType())]
    fields += [T.StructField(h, T.StringType()) for _, h in CSV_HEADERS[table]]
    fields.append(T.StructField("File Date", T.StringType()))
    return spark.read.option("header", True).option("escape", '"').schema(T.StructType(fields)).csv(path)
