"""Data-quality reports over captured cell rows.

Capture gaps are found without a calendar join: each portfolio's distinct
capture dates are ordered once, every date learns the next one (``lead``),
and the weekdays strictly between the two are the missed ones.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.parsing import bad_number_cell, snapshot_date
from folioflow.operators.curate import NO_TRANSACTIONS_NOTICE


def _weekdays_between(lo: Column, hi: Column) -> Column:
    """Array of Monday-to-Friday dates strictly between ``lo`` and ``hi``."""
    first = F.date_add(lo, 1)
    last = F.date_sub(hi, 1)
    days = F.when(
        hi.isNotNull() & (first <= last), F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))
    return F.filter(days, lambda d: F.weekday(d) < 5)


def capture_days(cells: DataFrame) -> DataFrame:
    """One row per portfolio and capture date: number of distinct captures and the next capture date."""
    per_day = (
        cells.select("portfolio_id", "file_name")
        .withColumn("file_date", snapshot_date("file_name"))
        .filter(F.col("file_date").isNotNull())
        .groupBy("portfolio_id", "file_date")
        .agg(F.count_distinct("file_name").alias("captures"), F.max("file_name").alias("kept_file"))
    )
    w = Window.partitionBy("portfolio_id").orderBy("file_date")
    return per_day.withColumn("next_date", F.lead("file_date").over(w))


def missed_captures(market_rows: DataFrame) -> DataFrame:
    """Weekdays strictly between a portfolio's first and last capture date with no capture."""
    days = capture_days(market_rows)
    return days.select(
        "portfolio_id",
        F.explode(_weekdays_between(F.col("file_date"), F.col("next_date"))).alias("missing_date"),
    )


def capture_coverage(market_rows: DataFrame) -> DataFrame:
    """Per portfolio: capture span, captured days, captures, missed weekdays and double-capture days."""
    days = capture_days(market_rows)
    return days.groupBy("portfolio_id").agg(
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
        F.count(F.lit(1)).alias("capture_days"),
        F.sum("captures").cast("bigint").alias("captures"),
        F.sum(F.size(_weekdays_between(F.col("file_date"), F.col("next_date")))).cast("bigint").alias("missed_weekdays"),
        F.count(F.when(F.col("captures") >= 2, F.lit(1))).alias("double_days"),
    )


def double_captures(tables: dict[str, DataFrame]) -> DataFrame:
    """Dates on which a portfolio has two or more captures of a dataset, with the capture kept."""
    parts = []
    for name, cells in tables.items():
        per_day = (
            cells.select("portfolio_id", "file_name")
            .withColumn("file_date", snapshot_date("file_name"))
            .groupBy("portfolio_id", "file_date")
            .agg(F.count_distinct("file_name").alias("captures"), F.max("file_name").alias("kept_file"))
            .filter(F.col("captures") >= 2)
        )
        parts.append(per_day.select(F.lit(name).alias("dataset"), "portfolio_id", "file_date", "captures", "kept_file"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Numeric cells checked per table, and the characters removed before checking.
CHECKED_CELLS = {
    "market_rows": (["units", "price", "market_value", "security_value"], "$,"),
    "interest_rows": (["interest_charged", "interest_earned"], "$,"),
    "txn_rows": (["credit", "balance"], "$,"),
    "summary_rows": (["value"], "$,"),
    "broker_rows": (["last", "fx_rate", "chess_holdings", "value_aud"], ""),
}


def bad_cells(table_name: str, cells: DataFrame) -> DataFrame:
    """Present number cells of one table that cannot be parsed, one row per cell.

    Bad cells are rare, so the cells are checked where they are read and only
    the bad ones are de-duplicated; the whole table is never shuffled.  For
    holdings, each capture's last row number comes from a small partial
    aggregation that the few bad cells are joined to.
    """
    columns, strip = CHECKED_CELLS[table_name]
    rows = cells
    if table_name == "summary_rows":
        rows = rows.filter(F.col("measure") == "Loan Value")

    def is_bad(cell: Column) -> Column:
        bad = bad_number_cell(cell, strip)
        return bad & (cell != F.lit(NO_TRANSACTIONS_NOTICE)) if table_name == "txn_rows" else bad

    # Most rows have no bad cell and go before cells become rows.
    stacked = rows.filter(reduce(or_, [is_bad(F.col(c)) for c in columns])).select(
        "portfolio_id",
        "file_name",
        "row_no",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns])
        ).alias("c"),
    ).select("portfolio_id", "file_name", "row_no", "c.column_name", "c.cell")
    found = stacked.filter(is_bad(F.col("cell"))).distinct()
    if table_name == "market_rows":
        last = cells.groupBy("portfolio_id", "file_name").agg(F.max("row_no").alias("last_row"))
        found = found.join(last, ["portfolio_id", "file_name"]).filter(F.col("row_no") < F.col("last_row"))
    return found.select(
        F.lit(table_name).alias("table_name"), "column_name", "portfolio_id", "file_name", "row_no", "cell"
    )


def quarantine_bad_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Every unparseable money or number cell of the capture tables."""
    parts = [bad_cells(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
