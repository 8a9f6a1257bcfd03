"""Curation of captured cell rows into typed, dated tables.

Input tables carry one row per table row of a capture with every cell as text,
keyed by ``(portfolio_id, file_name, row_no)``.  A capture that landed twice
repeats its rows exactly, so rows equal in that key are copies and count once.

Every curation is narrow apart from the de-duplication; the loan-account
holdings additionally drop each capture's last (totals) row by position,
a window over the rows of one capture.  Rows are dealt by portfolio and date
once, for both steps.  A portfolio's rows spread over its capture dates, so no
window partition grows with the number of portfolios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.parsing import (
    FX_RATE,
    MONEY,
    PRICE,
    UNITS,
    parse_decimal,
    parse_money,
    parse_whole_number,
    snapshot_date,
)

KEY = ["portfolio_id", "file_name", "row_no"]

# Cell columns the curated tables keep.
MARKET_COLUMNS = ["code", "security_name", "units", "price", "market_value", "security_ratio", "security_value"]
LOAN_COLUMNS = ["repayment_style", "loan_type", "interest_rate", "repayments_remaining", "estimated_expiry_date"]

# Exact text of the notice a transaction listing shows when it is empty.
NO_TRANSACTIONS_NOTICE = "No transaction data found for this facility ID."

# Broker CSV numeric columns and their types.
BROKER_NUMERIC = {
    "last": PRICE,
    "fx_rate": FX_RATE,
    "chess_holdings": UNITS,
    "collateral": UNITS,
    "recent_buys": UNITS,
    "recent_sells": UNITS,
    "open_sells": UNITS,
    "cond_sells": UNITS,
    "available_to_sell": UNITS,
    "value_aud": MONEY,
}
BROKER_COLUMNS = [
    "account_number",
    "account_name",
    "code",
    "last",
    "currency",
    "fx_rate",
    "chess_holdings",
    "collateral",
    "recent_buys",
    "recent_sells",
    "open_sells",
    "cond_sells",
    "available_to_sell",
    "value_aud",
]


def dated(cells: DataFrame) -> DataFrame:
    """Add ``file_date`` from the capture key."""
    return cells.withColumn("file_date", snapshot_date("file_name"))


def distinct_cells(cells: DataFrame, columns: list[str] | None = None, in_order: bool = False) -> DataFrame:
    """One row per ``(portfolio_id, file_name, row_no)``, dated, keeping ``columns``.

    Copies of a capture are equal in every cell.  Rows are dealt by portfolio
    and date and sorted there, so copies stand side by side, and steps per
    capture or date that follow need no further shuffle or sort.  Tasks that
    read the table hold none of it in memory.  With ``in_order`` the partitions
    also follow each other by portfolio and date.
    """
    if columns is not None:
        cells = cells.select(*KEY, *[c for c in columns if c not in KEY])
    deal = DataFrame.repartitionByRange if in_order else DataFrame.repartition
    first = ["portfolio_id", "file_date", "file_name", "row_no"]
    copies = Window.partitionBy(*first, *[c for c in cells.columns if c not in first]).orderBy("row_no")
    dealt = deal(dated(cells), "portfolio_id", "file_date")
    return dealt.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")


def without_last_row(cells: DataFrame) -> DataFrame:
    """Drop the row with the greatest ``row_no`` of every capture (its totals row)."""
    per_capture = Window.partitionBy("portfolio_id", "file_date", "file_name")
    return (
        cells.withColumn("_last_row", F.max("row_no").over(per_capture))
        .filter(F.col("row_no") < F.col("_last_row"))
        .drop("_last_row")
    )


def latest_capture_per_date(df: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep only rows of the capture with the greatest ``file_name`` per portfolio and date."""
    per_date = Window.partitionBy("portfolio_id", *extra_keys, "file_date")
    return (
        df.withColumn("_latest", F.max("file_name").over(per_date))
        .filter(F.col("file_name") == F.col("_latest"))
        .drop("_latest")
    )


def without_last_row_of_latest(cells: DataFrame) -> DataFrame:
    """``latest_capture_per_date``, then ``without_last_row``, in one pass over each date's rows."""
    per_date = Window.partitionBy("portfolio_id", "file_date")
    return (
        cells.withColumn("_last", F.max(F.struct("file_name", "row_no")).over(per_date))
        .filter((F.col("file_name") == F.col("_last.file_name")) & (F.col("row_no") < F.col("_last.row_no")))
        .drop("_last")
    )


def typed_marketdata(cells: DataFrame) -> DataFrame:
    """Type loan-account holding cells; code, name and ratio stay as read."""
    return cells.select(
        "portfolio_id",
        "file_name",
        "file_date",
        "row_no",
        "code",
        "security_name",
        parse_decimal("units", UNITS).alias("units"),
        parse_decimal("price", PRICE).alias("price"),
        parse_money("market_value").alias("market_value"),
        "security_ratio",
        parse_money("security_value").alias("security_value"),
    )


def curate_marketdata(market_rows: DataFrame, in_order: bool = False) -> DataFrame:
    """Typed, dated loan-account holdings without each capture's totals row.

    Zero-unit rows stay; the guarantor column is dropped.
    """
    return typed_marketdata(without_last_row(distinct_cells(market_rows, MARKET_COLUMNS, in_order)))


def curate_summarydata(summary_rows: DataFrame, in_order: bool = False) -> DataFrame:
    """Dated account-summary measure/value pairs, values kept as text."""
    return distinct_cells(summary_rows, ["measure", "value"], in_order).select(
        "portfolio_id", "file_name", "file_date", "row_no", "measure", "value"
    )


def curate_loandetails(loan_rows: DataFrame, in_order: bool = False) -> DataFrame:
    """Dated loan rows; rate and expiry date stay text.  Split loans keep every row."""
    return distinct_cells(loan_rows, LOAN_COLUMNS, in_order).select(
        "portfolio_id",
        "file_name",
        "file_date",
        "row_no",
        "repayment_style",
        "loan_type",
        "interest_rate",
        parse_whole_number("repayments_remaining").alias("repayments_remaining"),
        "estimated_expiry_date",
    )


def curate_interest(interest_rows: DataFrame, in_order: bool = False) -> DataFrame:
    """Dated month-to-date interest charged and earned amounts."""
    return distinct_cells(interest_rows, ["interest_charged", "interest_earned"], in_order).select(
        "portfolio_id",
        "file_name",
        "file_date",
        "row_no",
        parse_money("interest_charged").alias("interest_charged"),
        parse_money("interest_earned").alias("interest_earned"),
    )


def blank_notice(c: str):
    """NULL where a cell holds the empty-listing notice; the row itself stays."""
    return F.nullif(F.col(c), F.lit(NO_TRANSACTIONS_NOTICE))


def typed_transactions(rows: DataFrame) -> DataFrame:
    """Blank notice cells of dated transaction rows, and parse credit and balance."""
    return rows.select(
        "portfolio_id",
        "file_name",
        "file_date",
        "row_no",
        blank_notice("txn_date").alias("txn_date"),
        blank_notice("details").alias("details"),
        blank_notice("debit").alias("debit"),
        parse_money(blank_notice("credit")).alias("credit"),
        parse_money(blank_notice("balance")).alias("balance"),
    )


def curate_transactions(txn_rows: DataFrame, in_order: bool = False) -> DataFrame:
    """Dated, typed transaction listings.

    A transaction listed by several captures appears once per listing.
    """
    return typed_transactions(distinct_cells(txn_rows, ["txn_date", "details", "debit", "credit", "balance"], in_order))


def typed_broker(rows: DataFrame) -> DataFrame:
    """Type broker CSV cells: plain numbers after trimming; text columns as read."""
    cols = []
    for c in BROKER_COLUMNS:
        if c in BROKER_NUMERIC:
            cols.append(parse_decimal(c, BROKER_NUMERIC[c], strip="").alias(c))
        else:
            cols.append(F.col(c))
    return rows.select("portfolio_id", "file_name", "file_date", "row_no", *cols)


def curate_broker_holdings(broker_rows: DataFrame) -> DataFrame:
    """Typed, dated broker holdings rows; zero holdings stay."""
    return typed_broker(distinct_cells(broker_rows, BROKER_COLUMNS))
