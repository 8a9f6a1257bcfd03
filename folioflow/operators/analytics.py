"""Analytics over the curated tables and holdings series.

Everything here is a grouped aggregation with partial (map-side)
aggregation, or a filter over an already computed series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.functions.parsing import MONEY, parse_money, parse_percent, snapshot_date, trim_space
from folioflow.operators.holdings import LOAN_PLATFORM, holding_changes, summary_measure

EXPOSURE_UNITS = "decimal(24,4)"
EXPOSURE_MONEY = "decimal(24,2)"


def distinct_transactions(curated_transactions: DataFrame) -> DataFrame:
    """The loan ledger with each transaction once, with when it was first and last listed.

    A transaction is identified by portfolio, date, trimmed details and the
    parsed debit, credit and balance; NULLs group together.
    """
    listed = curated_transactions.filter(F.col("txn_date").isNotNull()).select(
        "portfolio_id",
        "file_name",
        "file_date",
        F.try_to_date("txn_date", "dd/MM/yyyy").alias("txn_date"),
        trim_space("details").alias("details"),
        parse_money("debit").alias("debit"),
        "credit",
        "balance",
    )
    return listed.groupBy("portfolio_id", "txn_date", "details", "debit", "credit", "balance").agg(
        F.min("file_date").alias("first_seen"),
        F.max("file_date").alias("last_seen"),
        F.count_distinct("file_name").alias("listings"),
    )


def monthly_interest_charged(interest_rows: DataFrame) -> DataFrame:
    """Month-to-date interest of each month's last capture per portfolio.

    Copies of a capture do not change the pick, so no de-duplication is needed.
    """
    rank = F.struct(F.col("file_name"), (-F.col("row_no")).alias("neg_row"))
    row = F.struct(
        F.col("file_date"),
        parse_money("interest_charged").alias("interest_charged"),
        parse_money("interest_earned").alias("interest_earned"),
    )
    dated = interest_rows.withColumn("file_date", snapshot_date("file_name")).filter(
        F.col("file_date").isNotNull()
    )
    months = dated.withColumn("month_start", F.trunc("file_date", "month"))
    months = months.repartition("portfolio_id", "month_start")  # so that no task sorts all that it reads
    picked = months.groupBy("portfolio_id", "month_start").agg(F.max_by(row, rank).alias("r"))
    return picked.select(
        "portfolio_id",
        "month_start",
        F.col("r.file_date").alias("last_capture_date"),
        F.col("r.interest_charged").alias("interest_charged"),
        F.col("r.interest_earned").alias("interest_earned"),
    )


def code_exposure(positions: DataFrame) -> DataFrame:
    """Per date and code, how much all portfolios hold together across both platforms."""
    return (
        positions.filter(F.col("code").isNotNull())
        .groupBy("file_date", "code")
        .agg(
            F.count_distinct("portfolio_id").alias("holders"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum("units"), F.lit(0)).cast(EXPOSURE_UNITS).alias("total_units"),
            F.coalesce(F.sum("market_value"), F.lit(0)).cast(EXPOSURE_MONEY).alias("total_market_value"),
        )
    )


def equity_change_percentiles(total: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily total equity changes per date.

    ``percentile_approx`` keeps a bounded sketch per group, so a date with
    many portfolios never gathers their values in one place.
    """
    changes = total.filter(F.col("equity_pct_1").isNotNull())
    q = F.percentile_approx("equity_pct_1", [0.05, 0.5, 0.95], accuracy)
    return changes.groupBy("file_date").agg(F.count(F.lit(1)).alias("portfolios"), q.alias("q")).select(
        "file_date",
        "portfolios",
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def change_history(series: DataFrame, change: str) -> DataFrame:
    """Rows whose ``change`` is not 0; a NULL change (first row, missing value) counts as a change."""
    return series.filter(~F.col(change).eqNullSafe(F.lit(0)))


def rate_change_history(bank: DataFrame) -> DataFrame:
    """Every date on which a portfolio's NAB interest rate moved."""
    nab = bank.filter(F.col("platform") == "NAB")
    return change_history(nab, "rate_diff_1").select("portfolio_id", "file_date", "interest_rate", "rate_diff_1")


def loan_change_history(total: DataFrame) -> DataFrame:
    """Every date on which a portfolio's total loan changed, with the amount repaid."""
    return change_history(total, "loan_diff_1").select(
        "portfolio_id",
        "file_date",
        "loan_value",
        "loan_diff_1",
        (-F.col("loan_diff_1")).cast(MONEY).alias("repaid"),
    )


def unit_change_history(units: DataFrame) -> DataFrame:
    """Every holding row whose units changed from the code's previous row."""
    return change_history(units, "units_diff_1").select(
        "portfolio_id", "platform", "file_name", "row_no", "file_date", "code", "units", "units_diff_1"
    )


def holdings_as_of(positions: DataFrame, as_of) -> DataFrame:
    """Open positions of each platform's last capture date on or before ``as_of``, with changes from the row before.

    The last date per portfolio and platform comes from a partial aggregation
    (two rows per portfolio) joined back on its keys.  ``positions`` is read
    twice, so it should be a stored table.
    """
    last = positions.filter(F.col("file_date") <= F.lit(as_of)).groupBy("portfolio_id", "platform").agg(F.max("file_date").alias("file_date"))
    upto = holding_changes(positions, lags=(1,)).filter(F.col("file_date") <= F.lit(as_of))
    return upto.join(last, ["portfolio_id", "platform", "file_date"], "inner").select(
        "portfolio_id",
        "platform",
        "file_name",
        "row_no",
        "file_date",
        "code",
        "units",
        "price",
        "market_value",
        "mv_diff_1",
        "units_diff_1",
    )


LVR_MEASURE = "Loan to Value Ratio"


def lvr_reconciliation(bank: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Loan-to-value ratio recomputed from loan and loan-account market value, beside the reported one.

    One row per loan-account bank row.  ``computed_lvr`` is loan value over
    market value in percent (NULL for a NULL operand or zero market value);
    ``reported_lvr`` is the summary's ratio from the same latest capture;
    ``lvr_gap`` is their difference, which flags captures that disagree.
    """
    nab = bank.filter(F.col("platform") == LOAN_PLATFORM).select(
        "portfolio_id", "file_date", "market_value", "loan_value"
    )
    reported = summary_measure(summary_rows, LVR_MEASURE).select(
        "portfolio_id", "file_date", parse_percent("value").alias("reported_lvr")
    )
    computed = F.try_divide(F.col("loan_value").cast("double") * F.lit(100.0), F.col("market_value").cast("double"))
    return (
        nab.join(reported, ["portfolio_id", "file_date"], "left")
        .withColumn("computed_lvr", F.bround(computed, 2))
        .select(
            "portfolio_id",
            "file_date",
            "market_value",
            "loan_value",
            "computed_lvr",
            "reported_lvr",
            F.bround(F.col("computed_lvr") - F.col("reported_lvr").cast("double"), 2).alias("lvr_gap"),
        )
    )
