"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs from ``root`` (``<root>/<table>.parquet``),
builds one lazy plan and returns the resulting DataFrame.  Jobs whose purpose
includes writing a table (curated tables, quarantine, outbox) write it under
a fresh run folder in the session's shared checkpoint folder and return the
table read back, which also cuts the lineage for later steps.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.functions.parsing import snapshot_date
from folioflow.operators import analytics, curate, holdings, parcels, performance, quality, statements
from folioflow.plans import report
from folioflow.plans.report import ReportDates
from folioflow.session import run_dir, shared_dir
from folioflow.sinks import csv_export
from folioflow.sinks.tables import publish_files, replace_partitions, write_table
from folioflow.sources.tables import CELL_TABLES, read_cells, read_table

DEFAULT_AS_OF = dt.date(2024, 12, 31)
DEFAULT_INCEPTION = dt.date(2022, 9, 12)


def _cells(spark: SparkSession, root: str, name: str, as_of=None) -> DataFrame:
    return read_cells(spark, root, name, as_of)


def _written(spark: SparkSession, df: DataFrame, job: str, table: str, **kw) -> DataFrame:
    path = f"{run_dir(spark, job)}/{table}"
    write_table(df, path, **kw)
    return spark.read.parquet(path)


# --- curation of captured cell rows -------------------------------------------------


def curate_marketdata(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the curated loan-account holdings table."""
    df = curate.curate_marketdata(_cells(spark, root, "market_rows"))
    return _written(spark, df, "curate_marketdata", "marketdata")


def curate_summarydata(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the curated account-summary table."""
    df = curate.curate_summarydata(_cells(spark, root, "summary_rows"))
    return _written(spark, df, "curate_summarydata", "summarydata")


def curate_loandetails(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the curated loan-details table."""
    df = curate.curate_loandetails(_cells(spark, root, "loan_rows"))
    return _written(spark, df, "curate_loandetails", "loandetails")


def curate_interest(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the curated interest table."""
    df = curate.curate_interest(_cells(spark, root, "interest_rows"))
    return _written(spark, df, "curate_interest", "interest")


def curate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the curated transactions table."""
    df = curate.curate_transactions(_cells(spark, root, "txn_rows"))
    return _written(spark, df, "curate_transactions", "transactions")


def curate_broker_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the curated broker holdings table."""
    df = curate.curate_broker_holdings(_cells(spark, root, "broker_rows"))
    return _written(spark, df, "curate_broker_holdings", "broker_holdings")


# --- holdings series -----------------------------------------------------------------


def unit_holdings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Both platforms' open positions with value and unit changes per code."""
    return holdings.unit_holdings(
        _cells(spark, root, "market_rows", as_of), _cells(spark, root, "broker_rows", as_of)
    )


def unit_holdings_per_platform(spark: SparkSession, root: str) -> DataFrame:
    """Open positions with changes where a code is compared within its platform only."""
    return holdings.unit_holdings(
        _cells(spark, root, "market_rows"), _cells(spark, root, "broker_rows"), per_platform=True
    )


def bank_holdings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Market value, loan, equity and rate per portfolio, platform and date."""
    return holdings.bank_holdings(
        _cells(spark, root, "market_rows", as_of),
        _cells(spark, root, "broker_rows", as_of),
        _cells(spark, root, "summary_rows", as_of),
        _cells(spark, root, "loan_rows", as_of),
    )


def bank_holdings_all_captures(spark: SparkSession, root: str) -> DataFrame:
    """Bank holdings keeping every capture of a date, sums doubling on such days."""
    return holdings.bank_holdings_all_captures(
        _cells(spark, root, "market_rows"),
        _cells(spark, root, "broker_rows"),
        _cells(spark, root, "summary_rows"),
        _cells(spark, root, "loan_rows"),
    )


def total_holdings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Portfolio totals of market value, loan and equity per date, with changes."""
    return holdings.total_holdings(bank_holdings(spark, root, as_of))


# --- report parts --------------------------------------------------------------------


def _source_dates(spark: SparkSession, root: str, as_of) -> dict[str, DataFrame]:
    return {
        "marketdata": report.marketdata_dates(_cells(spark, root, "market_rows", as_of)),
        "summarydata": report.capture_dates(_cells(spark, root, "summary_rows", as_of)),
        "loandetails": report.capture_dates(_cells(spark, root, "loan_rows", as_of)),
    }


def _portfolios(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "portfolios")


def latest_platform_figures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each platform's last bank-holdings row up to the report date."""
    bank = bank_holdings(spark, root, as_of)
    df = report.latest_platform_figures(bank, ReportDates.single(as_of))
    return df.select("portfolio_id", "platform", *report.PLATFORM_FIGURES)


def latest_total_figures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each portfolio's last total-holdings row up to the report date."""
    total = total_holdings(spark, root, as_of)
    df = report.latest_total_figures(total, ReportDates.single(as_of))
    return df.select("portfolio_id", *report.TOTAL_FIGURES)


def freshness_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each portfolio's loan-account data is up to date on the report date."""
    df = report.freshness_status(
        _portfolios(spark, root), _source_dates(spark, root, as_of), ReportDates.single(as_of)
    )
    return df.select("portfolio_id", "as_of", "data_updated", "is_fresh", "line")


def annualised_growth(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, inception=DEFAULT_INCEPTION
) -> DataFrame:
    """Simple annualised NAB equity growth between inception and the report date."""
    bank = bank_holdings(spark, root, as_of)
    df = report.annualised_growth(bank, ReportDates.single(as_of), inception)
    return df.select("portfolio_id", "start_equity", "end_equity", "growth", "years", "growth_pct")


def rate_change_alert(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report's interest-rate line from the NAB platform's latest rate change."""
    figures = latest_platform_figures(spark, root, as_of).filter(F.col("platform") == holdings.LOAN_PLATFORM)
    return figures.select(
        "portfolio_id",
        F.col("rate_diff_1").alias("change"),
        report.rate_line(F.col("rate_diff_1")).alias("line"),
    )


def loan_change_alert(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report's loan line from the latest total loan change."""
    figures = latest_total_figures(spark, root, as_of)
    return figures.select(
        "portfolio_id",
        F.col("loan_diff_1").alias("change"),
        report.loan_line(F.col("loan_diff_1")).alias("line"),
    )


def unit_change_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report's unit lines per portfolio with any open position."""
    units = unit_holdings(spark, root)
    alerts = report.unit_change_alerts(units, ReportDates.single(as_of))
    holders = units.select("portfolio_id").distinct()
    return holders.join(alerts.drop("as_of"), "portfolio_id", "left").select(
        "portfolio_id",
        F.coalesce("alert_count", F.lit(0)).alias("alert_count"),
        F.coalesce("lines", F.lit("")).alias("lines"),
    )


def report_equity_lines(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four equity lines of the NAB, CMC and Total report blocks."""
    bank = bank_holdings(spark, root, as_of)
    df = report.report_equity_lines(bank, holdings.total_holdings(bank), ReportDates.single(as_of))
    return df.drop("as_of")


def reports_from_tables(
    portfolios: DataFrame, cells: dict[str, DataFrame], dates: ReportDates, inception, subject: str
) -> DataFrame:
    """Report messages from the capture tables (``market_rows``, ``broker_rows``,
    ``summary_rows``, ``loan_rows``), already cut at the last report date."""
    market = cells["market_rows"]
    return reports_from_positions(
        portfolios,
        holdings.open_positions(market, cells["broker_rows"]),
        report.marketdata_dates(market),
        cells["summary_rows"],
        cells["loan_rows"],
        dates,
        inception,
        subject,
    )


def reports_from_positions(
    portfolios: DataFrame,
    positions: DataFrame,
    market_dates: DataFrame,
    summary: DataFrame,
    loans: DataFrame,
    dates: ReportDates,
    inception,
    subject: str,
    feed: str = "rows",
) -> DataFrame:
    """Report messages from open positions, the dates of loan-account captures, and summary and loan rows.

    Open positions are computed once, into a table, and feed both the holding
    changes and the bank series; the bank series (one row per portfolio, platform and
    date) is checkpointed, as every block of the report reads it.  The
    per-date summary and rate aggregations also give the freshness dates of
    those tables, so each table is scanned and aggregated once.
    """
    positions = _written(positions.sparkSession, positions, "report", "positions")
    summary_days = holdings.summary_measure(summary, holdings.LOAN_VALUE_MEASURE, keep_missing=True)
    rates = holdings.interest_rates(loans)
    bank = holdings.bank_from_parts(positions, holdings.loan_values_from(summary_days), rates).checkpoint()
    sources = {
        "marketdata": market_dates,
        "summarydata": summary_days.select("portfolio_id", "file_date"),
        "loandetails": rates.select("portfolio_id", "file_date"),
    }
    parts = report.report_parts(
        portfolios,
        sources,
        bank,
        holdings.total_holdings(bank),
        holdings.holding_changes(positions),
        dates,
        inception,
        feed,
    )
    return report.render_message(parts, report.FRESHNESS_SOURCES, inception, subject)


REPORT_TABLES = ["market_rows", "broker_rows", "summary_rows", "loan_rows"]


def _reports(spark: SparkSession, root: str, dates: ReportDates, inception, subject: str) -> DataFrame:
    shared_dir(spark)
    cells = {t: _cells(spark, root, t, dates.end) for t in REPORT_TABLES}
    return reports_from_tables(_portfolios(spark, root), cells, dates, inception, subject)


def daily_report(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    inception=DEFAULT_INCEPTION,
    subject: str = report.DEFAULT_SUBJECT,
    outbox: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """One report message per portfolio for ``as_of``, written to the outbox.

    The outbox is partitioned by ``as_of``; a run replaces only its own date.
    ``log`` names a table to which every run adds its messages.
    """
    dates = ReportDates.single(as_of)
    messages = _reports(spark, root, dates, inception, subject)
    sent = _to_outbox(spark, messages, dates, outbox, "daily_report")
    if log:
        write_table(report.log_entries(sent), log, mode="append")
    return sent


def report_outbox_history(spark: SparkSession, root: str) -> DataFrame:
    """Every message ever written to the outbox, numbered per portfolio and report date, to audit what was sent."""
    return report.outbox_history(read_table(spark, root, "outbox_log"))


def report_backfill(
    spark: SparkSession,
    root: str,
    start=dt.date(2024, 12, 2),
    end=dt.date(2024, 12, 31),
    inception=DEFAULT_INCEPTION,
    subject: str = report.DEFAULT_SUBJECT,
    outbox: str | None = None,
) -> DataFrame:
    """Past daily reports for every weekday from ``start`` to ``end``, each as of its own day."""
    dates = ReportDates.weekdays(start, end)
    messages = _reports(spark, root, dates, inception, subject)
    return _to_outbox(spark, messages, dates, outbox, "report_backfill")


def _to_outbox(
    spark: SparkSession, messages: DataFrame, dates: ReportDates, outbox: str | None, job: str
) -> DataFrame:
    """Write messages into the outbox, replacing only their ``as_of`` partitions, and read them back."""
    path = outbox or f"{run_dir(spark, job)}/outbox"
    replace_partitions(messages, path, ["as_of"])
    written = spark.read.parquet(path).filter(
        F.col("as_of").between(F.lit(dates.start), F.lit(dates.end))
    )
    if dates.weekdays_only:
        written = written.filter(F.weekday("as_of") < 5)
    return written.select("portfolio_id", "as_of", "subject", "message")


# --- histories, quality and analytics ------------------------------------------------


def rate_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every date on which a portfolio's loan interest rate moved."""
    return analytics.rate_change_history(bank_holdings(spark, root))


def loan_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every date on which a portfolio's total loan balance changed."""
    return analytics.loan_change_history(total_holdings(spark, root))


def unit_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every holding row whose units changed from the code's previous row."""
    return analytics.unit_change_history(unit_holdings(spark, root))


def holdings_as_of(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each portfolio's open positions per platform as of its last capture up to ``as_of``."""
    positions = holdings.open_positions(_cells(spark, root, "market_rows", as_of), _cells(spark, root, "broker_rows", as_of))
    return analytics.holdings_as_of(_written(spark, positions, "holdings_as_of", "positions"), as_of)


def lvr_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed loan-to-value ratio per portfolio and date beside the reported one."""
    bank = bank_holdings(spark, root)
    return analytics.lvr_reconciliation(bank, _cells(spark, root, "summary_rows"))


def code_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How much of each security all portfolios hold together per date."""
    positions = holdings.open_positions(_cells(spark, root, "market_rows"), _cells(spark, root, "broker_rows"))
    return analytics.code_exposure(positions)


def equity_change_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Spread of daily total equity changes across portfolios per date."""
    return analytics.equity_change_percentiles(total_holdings(spark, root))


def distinct_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The loan transaction ledger with each transaction once; copies of a capture change nothing in it."""
    return analytics.distinct_transactions(curate.typed_transactions(curate.dated(_cells(spark, root, "txn_rows"))))


def monthly_interest_charged(spark: SparkSession, root: str) -> DataFrame:
    """Interest charged per portfolio and calendar month from the month's last capture."""
    return analytics.monthly_interest_charged(_cells(spark, root, "interest_rows"))


def missed_captures(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays without a loan-account capture between a portfolio's first and last capture."""
    return quality.missed_captures(_cells(spark, root, "market_rows"))


def capture_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How complete each portfolio's loan-account capture history is."""
    return quality.capture_coverage(_cells(spark, root, "market_rows"))


def double_captures(spark: SparkSession, root: str) -> DataFrame:
    """Dates with more than one capture of a dataset, per portfolio."""
    tables = {name: _cells(spark, root, name) for name in CELL_TABLES}
    return quality.double_captures(tables)


def quarantine_bad_cells(spark: SparkSession, root: str) -> DataFrame:
    """Write and return every present number cell that cannot be parsed."""
    tables = {name: _cells(spark, root, name) for name in quality.CHECKED_CELLS}
    return _written(spark, quality.quarantine_bad_cells(tables), "quarantine_bad_cells", "bad_cells")


SOURCE_TABLES = {
    "marketdata": "market_rows",
    "summarydata": "summary_rows",
    "loandetails": "loan_rows",
    "interest": "interest_rows",
    "transactions": "txn_rows",
    "cmc_holdings": "broker_rows",
}


def source_latest_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each portfolio's newest snapshot date per source up to the report date."""
    dates = ReportDates.single(as_of)
    sources = []
    for source, table in SOURCE_TABLES.items():
        cells = _cells(spark, root, table, as_of)
        rows = report.captures_with_holdings(cells) if source == "marketdata" else cells
        file_date = snapshot_date("file_name")
        latest = rows.groupBy("portfolio_id").agg(F.max(F.when(file_date <= F.lit(dates.end), file_date)).alias("latest_date"))
        sources.append(latest.withColumn("source", F.lit(source)))
    base = report.report_portfolios(_portfolios(spark, root), dates).select(
        "portfolio_id", "as_of", F.explode(F.array(*[F.lit(s) for s in SOURCE_TABLES])).alias("source")
    )
    joined = base.join(reduce(DataFrame.unionByName, sources), ["portfolio_id", "source"], "left")
    return joined.select(
        "portfolio_id",
        "source",
        "latest_date",
        F.datediff("as_of", "latest_date").alias("days_behind"),
        F.col("source").isin(*report.FRESHNESS_SOURCES).alias("used_for_freshness"),
    )


CURATED_FROM_CELLS = {
    "marketdata": ("market_rows", curate.curate_marketdata),
    "summarydata": ("summary_rows", curate.curate_summarydata),
    "loandetails": ("loan_rows", curate.curate_loandetails),
    "interest": ("interest_rows", curate.curate_interest),
    "transactions": ("txn_rows", curate.curate_transactions),
}


def export_curated_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the five curated tables as CSV and read them back.

    A second run into the same ``folder`` replaces the tables, all together:
    ``sinks.tables.published_files`` names the folder that holds the current
    ones.  Returns every table read back, stacked with a ``table_name`` column
    and the cells of each row as a map from header to text.
    """
    shared_dir(spark)

    def write(path: str) -> None:
        for table, (cells, curate_fn) in CURATED_FROM_CELLS.items():
            csv_export.write_csv(csv_export.csv_layout(curate_fn(_cells(spark, root, cells), in_order=True), table), f"{path}/{table}.csv")

    current = publish_files(spark, folder or run_dir(spark, "export_curated_csv"), write)
    parts = []
    for table in CURATED_FROM_CELLS:
        back = csv_export.read_csv(spark, f"{current}/{table}.csv", table)
        names = [h for _, h in csv_export.CSV_HEADERS[table]] + ["File Date"]
        parts.append(
            back.select(
                F.lit(table).alias("table_name"),
                F.col(csv_export.INDEX).alias("row_index"),
                F.col("Portfolio ID").alias("portfolio_id"),
                F.create_map(*[x for n in names for x in (F.lit(n), F.col(f"`{n}`"))]).alias("cells"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- performance, tax and risk -------------------------------------------------------


def realised_gains(spark: SparkSession, root: str) -> DataFrame:
    """Gains and losses of every sale of shares, matched to the oldest parcels still held."""
    return parcels.realised_gains(parcels.captured_units(_cells(spark, root, "market_rows"), _cells(spark, root, "broker_rows")))


def interest_vs_rate_check(spark: SparkSession, root: str, tolerance: float = 0.05) -> DataFrame:
    """Interest charged per capture beside what the loan and its rate give, to flag captures that do not fit."""
    return performance.interest_check(
        curate.curate_interest(_cells(spark, root, "interest_rows")),
        holdings.loan_values(_cells(spark, root, "summary_rows")),
        holdings.interest_rates(_cells(spark, root, "loan_rows")),
        tolerance,
    )


def _attribution(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Attribution of equity changes; open positions are computed once, into a table."""
    cells = {t: _cells(spark, root, t, as_of) for t in REPORT_TABLES}
    positions = _written(spark, holdings.open_positions(cells["market_rows"], cells["broker_rows"]), "equity_changes", "positions")
    bank = holdings.bank_from_positions(positions, cells["summary_rows"], cells["loan_rows"], lags=(1,))
    return performance.equity_change_attribution(positions, bank)


def equity_change_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each change in a platform's equity split into price moves, trades and loan changes."""
    return _attribution(spark, root).drop("previous_date", "previous_equity")


def time_weighted_return(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each platform's investment return free of deposits and withdrawals, with its deepest fall."""
    return performance.time_weighted_return(_attribution(spark, root, as_of), as_of)


def market_shock_test(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Likely losses and margin shortfalls if past days' price moves came again."""
    shared_dir(spark)
    marketdata = curate.curate_marketdata(_cells(spark, root, "market_rows", as_of))
    marketdata = _written(spark, marketdata.drop("security_name", "security_ratio"), "market_shock_test", "marketdata")
    return performance.market_shock_test(marketdata, holdings.loan_values(_cells(spark, root, "summary_rows", as_of)))


# --- statements ----------------------------------------------------------------------


def monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month: equity at both ends, investment gain, money paid in, and the gain after loan interest."""
    cells = {t: _cells(spark, root, t) for t in REPORT_TABLES}
    positions = _written(spark, holdings.open_positions(cells["market_rows"], cells["broker_rows"]), "monthly_statement", "positions")
    bank = holdings.bank_from_positions(positions, cells["summary_rows"], cells["loan_rows"], lags=(1,))
    bank = _written(spark, bank, "monthly_statement", "bank")
    return statements.monthly_statement(bank, performance.equity_change_attribution(positions, bank), monthly_interest_charged(spark, root))


def tax_year_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per portfolio and tax year: loan interest charged and realised gains, short and long."""
    return statements.tax_year_statement(monthly_interest_charged(spark, root), realised_gains(spark, root))
