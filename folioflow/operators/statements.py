"""Statements for a portfolio's owner: what a month brought, and what a tax return needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.parsing import MONEY
from folioflow.operators.holdings import BROKER_PLATFORM
from folioflow.operators.performance import ACCOUNT


def monthly_statement(bank: DataFrame, attribution: DataFrame, interest: DataFrame) -> DataFrame:
    """Opening and closing equity, investment gain and money paid in per account and calendar month.

    Only dates with known equity open or close a month.  A month opens with
    the last such date before it, and an account's first month with its own
    first one.  ``attribution`` gives the price effects and ``interest`` the
    monthly loan interest, which broker accounts don't have.  Price effects
    are running totals along the series, so a month's gain is the difference
    between its two ends, however long the gap before it.
    """
    nothing = F.lit(0).cast(MONEY)
    so_far = Window.partitionBy(*ACCOUNT).orderBy("file_date").rowsBetween(Window.unboundedPreceding, 0)
    series = bank.select(*ACCOUNT, "file_date", "equity").join(
        attribution.select(*ACCOUNT, "file_date", "price_effect"), [*ACCOUNT, "file_date"], "left"
    )
    gained = F.coalesce(F.sum("price_effect").over(so_far), F.lit(0)).alias("gained")
    ends = series.select(*ACCOUNT, "file_date", "equity", gained).where("equity is not null")
    end = F.struct("file_date", "equity", "gained")  # the date comes first, so the least struct is the first row
    months = ends.groupBy(*ACCOUNT, F.trunc("file_date", "month").alias("month_start")).agg(F.min(end).alias("first"), F.max(end).alias("closing"))
    in_order = Window.partitionBy(*ACCOUNT).orderBy("month_start")
    months = months.withColumn("opening", F.coalesce(F.lag("closing").over(in_order), "first"))
    charged = interest.select("portfolio_id", "month_start", F.col("interest_charged").alias("charged"))
    months = months.join(charged, ["portfolio_id", "month_start"], "left").select(
        *ACCOUNT,
        "month_start",
        F.col("opening.equity").alias("opening_equity"),
        (F.col("closing.gained") - F.col("opening.gained")).cast(MONEY).alias("price_gain"),
        F.col("closing.equity").alias("closing_equity"),
        F.when(F.col("platform") == BROKER_PLATFORM, nothing).otherwise(F.col("charged")).alias("interest_charged"),
    )
    return months.select(
        *ACCOUNT,
        "month_start",
        "opening_equity",
        "price_gain",
        (F.col("closing_equity") - F.col("opening_equity") - F.col("price_gain")).cast(MONEY).alias("net_deposits"),
        "closing_equity",
        "interest_charged",
        (F.col("price_gain") - F.col("interest_charged")).cast(MONEY).alias("net_result"),
    )


def tax_year(date: str) -> Column:
    """The year in which the tax year of a date ends, on 30 June."""
    return F.year(date) + (F.month(date) > 6).cast("int")


def tax_year_statement(interest: DataFrame, gains: DataFrame) -> DataFrame:
    """Loan interest and realised gains per portfolio and tax year, from monthly interest and ``realised_gains``.

    Gains on shares held for more than twelve months are long.  Sales of
    parcels without a known cost count with their proceeds alone.  Losses are
    not set off against gains.
    """
    nothing = F.lit(0).cast(MONEY)
    uncosted = F.col("opening") | F.col("gain").isNull()
    held_long = F.col("sale_date") > F.add_months("bought_date", 12)
    amounts = {
        "short_gains": F.when(~uncosted & ~held_long, F.greatest("gain", nothing)),
        "long_gains": F.when(~uncosted & held_long, F.greatest("gain", nothing)),
        "losses": F.when(~uncosted, F.least("gain", nothing)),
        "uncosted_proceeds": F.when(uncosted, F.col("proceeds")),
    }
    sales = gains.select("portfolio_id", tax_year("sale_date").alias("tax_year"), *[a.alias(n) for n, a in amounts.items()])
    months = interest.select("portfolio_id", tax_year("month_start").alias("tax_year"), "interest_charged")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name)

    return months.unionByName(sales, allowMissingColumns=True).groupBy("portfolio_id", "tax_year").agg(
        total("interest_charged"), F.count("interest_charged").alias("interest_months"), *[total(name) for name in amounts]
    )
