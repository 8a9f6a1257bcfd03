"""Holdings, platform and portfolio series with their changes.

* ``open_positions``: both platforms' holdings per date (loan account ``NAB``,
  broker ``CMC``), latest capture per platform and date, zero units dropped.
* ``unit_holdings``: those positions with each code's value and unit changes.
* ``bank_holdings``: market value, loan, equity and rate per platform and date.
* ``total_holdings``: portfolio totals per date.

``portfolio_id`` leads every partitioning key, so no window is global and
portfolios never affect each other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.functions.parsing import (
    MONEY,
    PRICE,
    RATE,
    UNITS,
    parse_decimal,
    parse_money,
    parse_percent,
    snapshot_date,
)
from folioflow.operators.changes import DEFAULT_LAGS, with_changes
from folioflow.operators.curate import (
    distinct_cells,
    latest_capture_per_date,
    without_last_row,
    without_last_row_of_latest,
)

LOAN_PLATFORM = "NAB"
BROKER_PLATFORM = "CMC"
LOAN_VALUE_MEASURE = "Loan Value"

POSITION_COLUMNS = [
    "portfolio_id",
    "platform",
    "file_name",
    "row_no",
    "file_date",
    "code",
    "units",
    "price",
    "market_value",
]


def loan_positions(market_rows: DataFrame, latest_only: bool = True) -> DataFrame:
    """Loan-account positions: curated holdings of the latest capture of each date."""
    cells = distinct_cells(_typed_positions(market_rows, LOAN_PLATFORM))
    rows = without_last_row_of_latest(cells) if latest_only else without_last_row(cells)
    return rows.select(POSITION_COLUMNS)


def broker_positions(broker_rows: DataFrame, latest_only: bool = True) -> DataFrame:
    """Broker positions conformed to holdings: units, price and market value."""
    cells = distinct_cells(_typed_positions(broker_rows, BROKER_PLATFORM))
    return (latest_capture_per_date(cells) if latest_only else cells).select(POSITION_COLUMNS)


def _typed_positions(cells: DataFrame, platform: str) -> DataFrame:
    """Cell rows as positions; numbers are parsed before rows are shuffled, as they take less room than text."""
    units, price, value = (
        (parse_decimal("units", UNITS), parse_decimal("price", PRICE), parse_money("market_value"))
        if platform == LOAN_PLATFORM
        else (parse_decimal(c, t, strip="") for c, t in (("chess_holdings", UNITS), ("last", PRICE), ("value_aud", MONEY)))
    )
    return cells.select(
        "portfolio_id",
        F.lit(platform).alias("platform"),
        "file_name",
        "row_no",
        "code",
        units.alias("units"),
        price.alias("price"),
        value.alias("market_value"),
    )


def drop_closed(positions: DataFrame) -> DataFrame:
    """Drop rows whose units equal 0; rows with NULL units stay."""
    return positions.filter(~F.col("units").eqNullSafe(F.lit(0)))


def open_positions(market_rows: DataFrame, broker_rows: DataFrame, latest_only: bool = True) -> DataFrame:
    """Both platforms' open positions, one row per holding row of the kept captures."""
    return drop_closed(loan_positions(market_rows, latest_only)).unionByName(
        drop_closed(broker_positions(broker_rows, latest_only))
    )


HOLDING_MEASURES = [("market_value", "mv", MONEY), ("units", "units", UNITS)]


def unit_holdings(
    market_rows: DataFrame,
    broker_rows: DataFrame,
    lags: Iterable[int] = DEFAULT_LAGS,
    per_platform: bool = False,
) -> DataFrame:
    """Open positions with market value and unit changes per code.

    By default a code is one series across both platforms (a code held on both
    is compared across them within a day, the broker's row first on ties);
    ``per_platform=True`` gives each platform its own series.  Rows without a
    code get NULL changes.
    """
    return holding_changes(open_positions(market_rows, broker_rows), lags, per_platform)


def holding_changes(positions: DataFrame, lags: Iterable[int] = DEFAULT_LAGS, per_platform: bool = False) -> DataFrame:
    """Market value and unit changes of open positions (see ``unit_holdings``)."""
    if per_platform:
        keys = ["portfolio_id", "platform", "code"]
        order = ["file_date", F.asc_nulls_last("market_value"), "row_no"]
    else:
        keys = ["portfolio_id", "code"]
        order = ["file_date", F.asc_nulls_last("market_value"), "platform", "row_no"]
    out = with_changes(
        positions, keys, order, HOLDING_MEASURES, lags, blank_when=F.col("code").isNull()
    )
    if per_platform:
        out = out.drop("price")
    return out


def positions_from_curated(marketdata: DataFrame, broker: DataFrame | None = None) -> DataFrame:
    """Open positions from curated holdings, of both platforms or the loan account alone, with ``file_name`` and ``file_date``."""
    platforms = [(marketdata, LOAN_PLATFORM)]
    if broker is not None:
        renamed = {"units": F.col("chess_holdings"), "price": F.col("last"), "market_value": F.col("value_aud")}
        platforms.append((broker.withColumns(renamed), BROKER_PLATFORM))
    held = [latest_capture_per_date(rows).withColumn("platform", F.lit(name)).select(POSITION_COLUMNS) for rows, name in platforms]
    return drop_closed(held[0] if broker is None else held[0].unionByName(held[1]))


def summary_measure(summary_rows: DataFrame, measure: str, keep_missing: bool = False) -> DataFrame:
    """Text of one summary measure per portfolio and date, from the date's latest capture.

    The latest capture's row for ``measure`` (lowest ``row_no`` if repeated).
    A date whose latest capture lacks it gives no row, or with
    ``keep_missing`` a row with ``has_measure`` false (so the result also lists
    every capture date).  Rows are dealt by portfolio and date before they are
    aggregated, so tasks that read the table hold none of it in memory; copies
    of a capture do not change the result.
    """
    is_measure = F.col("measure") == F.lit(measure)
    cells = summary_rows.select(
        "portfolio_id",
        snapshot_date("file_name").alias("file_date"),
        "file_name",
        "row_no",
        is_measure.alias("is_measure"),
        F.when(is_measure, F.col("value")).alias("value"),
    ).filter(F.col("file_date").isNotNull())
    rank = F.struct(F.col("file_name"), (-F.col("row_no")).alias("neg_row"))
    agg = (
        cells.repartition("portfolio_id", "file_date")
        .groupBy("portfolio_id", "file_date")
        .agg(
            F.max("file_name").alias("latest_file"),
            F.max_by(F.struct("file_name", "value"), F.when(F.col("is_measure"), rank)).alias("m"),
        )
    )
    has = F.coalesce(F.col("m.file_name") == F.col("latest_file"), F.lit(False))
    out = agg.select("portfolio_id", "file_date", has.alias("has_measure"), F.col("m.value").alias("value"))
    return out if keep_missing else out.filter("has_measure").drop("has_measure")


def loan_values_from(summary_days: DataFrame) -> DataFrame:
    """Parsed loan values from ``summary_measure(..., keep_missing=True)`` rows."""
    return summary_days.filter("has_measure").select(
        "portfolio_id", "file_date", parse_money("value", all_space=True).alias("loan_value")
    )


def loan_values(summary_rows: DataFrame) -> DataFrame:
    """Loan value per portfolio and date from the date's latest summary capture.

    Parsed with ``$``, ``,`` and white space removed; blank or malformed text is NULL.
    """
    return loan_values_from(summary_measure(summary_rows, LOAN_VALUE_MEASURE, keep_missing=True))


def interest_rates(loan_rows: DataFrame) -> DataFrame:
    """Interest rate per portfolio and date: latest capture, lowest ``row_no``.

    Every capture date of the loan details gets a row, with a NULL rate when
    the row is blank, so the result also lists the dates the table covers.
    """
    rank = F.struct(F.col("file_name"), (-F.col("row_no")).alias("neg_row"))
    return (
        loan_rows.withColumn("file_date", snapshot_date("file_name"))
        .filter(F.col("file_date").isNotNull())
        .repartition("portfolio_id", "file_date")  # so that no task sorts all that it reads
        .groupBy("portfolio_id", "file_date")
        .agg(F.max_by("interest_rate", rank).alias("rate_text"))
        .select("portfolio_id", "file_date", parse_percent("rate_text").alias("interest_rate"))
    )


BANK_COLUMNS = [
    "portfolio_id",
    "file_date",
    "platform",
    "market_value",
    "loan_value",
    "equity",
    "interest_rate",
]


def platform_values(positions: DataFrame) -> DataFrame:
    """Market value per portfolio, date and platform; NULLs skipped, all-NULL gives 0."""
    return positions.groupBy("portfolio_id", "file_date", "platform").agg(
        F.coalesce(F.sum("market_value"), F.lit(0)).cast(MONEY).alias("market_value")
    )


def bank_rows(positions: DataFrame, loans: DataFrame, rates: DataFrame) -> DataFrame:
    """Join platform values with loan values and rates (no changes yet).

    Dates without a loan value vanish for both platforms.  The broker platform
    is unleveraged: its loan value and rate are 0.
    """
    values = platform_values(positions)
    joined = values.join(loans, ["portfolio_id", "file_date"], "inner").join(
        rates, ["portfolio_id", "file_date"], "left"
    )
    unleveraged = F.col("platform") == F.lit(BROKER_PLATFORM)
    loan = F.when(unleveraged, F.lit(0).cast(MONEY)).otherwise(F.col("loan_value"))
    rate = F.when(unleveraged, F.lit(0).cast(RATE)).otherwise(F.col("interest_rate"))
    return joined.select(
        "portfolio_id",
        "file_date",
        "platform",
        "market_value",
        loan.cast(MONEY).alias("loan_value"),
        (F.col("market_value") - loan).cast(MONEY).alias("equity"),
        rate.cast(RATE).alias("interest_rate"),
    )


BANK_MEASURES = [("market_value", "mv", MONEY), ("equity", "equity", MONEY)]


def with_bank_changes(bank: DataFrame, lags: Iterable[int] = DEFAULT_LAGS, order_extra=()) -> DataFrame:
    keys = ["portfolio_id", "platform"]
    order = ["file_date", *order_extra]
    out = with_changes(bank, keys, order, [("interest_rate", "rate", RATE)], lags=(1,), pct=False)
    return with_changes(out, keys, order, BANK_MEASURES, lags)


def bank_holdings(
    market_rows: DataFrame,
    broker_rows: DataFrame,
    summary_rows: DataFrame,
    loan_rows: DataFrame,
    lags: Iterable[int] = DEFAULT_LAGS,
) -> DataFrame:
    """Market value, loan, equity and rate per portfolio, platform and date, with changes."""
    return bank_from_positions(open_positions(market_rows, broker_rows), summary_rows, loan_rows, lags)


def bank_from_positions(
    positions: DataFrame, summary_rows: DataFrame, loan_rows: DataFrame, lags: Iterable[int] = DEFAULT_LAGS
) -> DataFrame:
    """Bank holdings from already computed open positions."""
    return bank_from_parts(positions, loan_values(summary_rows), interest_rates(loan_rows), lags)


def bank_from_parts(
    positions: DataFrame, loans: DataFrame, rates: DataFrame, lags: Iterable[int] = DEFAULT_LAGS
) -> DataFrame:
    """Bank holdings from open positions, loan values and rates per portfolio and date."""
    return with_bank_changes(bank_rows(positions, loans, rates), lags)


def bank_holdings_all_captures(
    market_rows: DataFrame,
    broker_rows: DataFrame,
    summary_rows: DataFrame,
    loan_rows: DataFrame,
    lags: Iterable[int] = DEFAULT_LAGS,
) -> DataFrame:
    """Bank holdings with every capture of a date kept.

    Two captures on one day double that day's market value, and every loan
    value and rate row of the day joins, multiplying rows.  Window order is
    broken by the row values so the result is deterministic.
    """
    positions = drop_closed(loan_positions(market_rows, latest_only=False)).unionByName(
        drop_closed(broker_positions(broker_rows, latest_only=False))
    )
    summary = distinct_cells(summary_rows, ["measure", "value"])
    loans = summary.filter(F.col("measure") == LOAN_VALUE_MEASURE).select(
        "portfolio_id", "file_date", parse_money("value", all_space=True).alias("loan_value")
    )
    rates = distinct_cells(loan_rows, ["interest_rate"]).select(
        "portfolio_id", "file_date", parse_percent("interest_rate").alias("interest_rate")
    )
    bank = bank_rows(positions, loans, rates)
    order_extra = [F.asc_nulls_last("loan_value"), F.asc_nulls_last("interest_rate")]
    return with_bank_changes(bank, lags, order_extra)


def total_holdings(bank: DataFrame, lags: Iterable[int] = DEFAULT_LAGS) -> DataFrame:
    """Portfolio totals per date over the platforms present, with changes.

    Sums skip NULLs and give 0 when all are NULL.
    """
    totals = bank.groupBy("portfolio_id", "file_date").agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c)
            for c in ("market_value", "loan_value", "equity")
        ]
    )
    keys = ["portfolio_id"]
    out = with_changes(totals, keys, ["file_date"], [("loan_value", "loan", MONEY)], lags=(1,), pct=False)
    return with_changes(out, keys, ["file_date"], BANK_MEASURES, lags)
