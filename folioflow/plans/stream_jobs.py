"""Runnable incremental jobs: each streams the tables in a folder and keeps a stored result.

Every call processes what is available now and stops (``availableNow``),
keeping its progress under a state folder; the default state folder is a
new run folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.functions.parsing import snapshot_date
from folioflow.operators import holdings
from folioflow.plans import jobs, report
from folioflow.plans.report import ReportDates
from folioflow.session import run_dir, shared_dir
from folioflow.sinks.tables import merge_partitions, read_if_written
from folioflow.sources.tables import read_table
from folioflow.streaming import ingest, refresh
from folioflow.streaming.state import UpsertLog

# Schemas of the stored results, used before any micro-batch has been stored.
EMPTY_SCHEMAS = {
    "marketdata": (
        "portfolio_id bigint, object_key string, file_date date, row_no int, code string, security_name string, "
        "units decimal(18,4), price decimal(18,4), market_value decimal(18,2), security_ratio string, "
        "security_value decimal(18,2)"
    ),
    "cmc_holdings": (
        "portfolio_id bigint, object_key string, file_date date, row_no int, code string, last decimal(18,4), "
        "currency string, fx_rate decimal(18,6), chess_holdings decimal(18,4), value_aud decimal(18,2)"
    ),
    "bank": (
        "portfolio_id bigint, file_date date, platform string, market_value decimal(18,2), "
        "loan_value decimal(18,2), equity decimal(18,2), interest_rate decimal(9,4), rate_diff_1 decimal(9,4), "
        "equity_diff_1 decimal(18,2), equity_diff_5 decimal(18,2), equity_diff_21 decimal(18,2), "
        "equity_pct_1 double, equity_pct_5 double, equity_pct_21 double"
    ),
    "report": "portfolio_id bigint, as_of date, subject string, message string",
}


def _current(spark: SparkSession, log, kind: str, columns) -> DataFrame:
    rows = log.read(spark)
    if rows is None:
        return spark.createDataFrame([], EMPTY_SCHEMAS[kind])
    return rows.select(*columns)


BANK_STREAM_COLUMNS = [
    "portfolio_id",
    "file_date",
    "platform",
    "market_value",
    "loan_value",
    "equity",
    "interest_rate",
    "rate_diff_1",
    "equity_diff_1",
    "equity_diff_5",
    "equity_diff_21",
    "equity_pct_1",
    "equity_pct_5",
    "equity_pct_21",
]


def incremental_ingest(spark: SparkSession, root: str, state: str | None = None, files_per_batch=None) -> DataFrame:
    """Curate market-data documents as they land; returns the current curated rows."""
    state = state or run_dir(spark, "incremental_ingest")
    log = ingest.ingest_documents(spark, root, state, "marketdata", files_per_batch)
    return _current(spark, log, "marketdata", ingest.MARKETDATA_COLUMNS)


def incremental_broker_ingest(
    spark: SparkSession, root: str, state: str | None = None, files_per_batch=None
) -> DataFrame:
    """Load broker holdings CSVs as they land; returns the current rows."""
    state = state or run_dir(spark, "incremental_broker_ingest")
    log = ingest.ingest_documents(spark, root, state, "cmc_holdings", files_per_batch)
    return _current(spark, log, "cmc_holdings", ingest.BROKER_COLUMNS)


def _bank_for(history: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
    return holdings.bank_holdings(
        history["market_rows"], history["broker_rows"], history["summary_rows"], history["loan_rows"]
    ).select(*BANK_STREAM_COLUMNS)


def incremental_bank_holdings(
    spark: SparkSession, root: str, state: str | None = None, files_per_batch=None
) -> DataFrame:
    """Keep bank holdings current as capture rows stream in; returns the stored result."""
    state = state or run_dir(spark, "incremental_bank_holdings")
    log = UpsertLog(f"{state}/result", ["portfolio_id"], [])
    refresh.refresh_by_portfolio(spark, root, state, jobs.REPORT_TABLES, _bank_for, log.write_batch, files_per_batch=files_per_batch)
    return _current(spark, log, "bank", BANK_STREAM_COLUMNS)


def incremental_report(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    files_per_batch=None,
    as_of=jobs.DEFAULT_AS_OF,
    inception=jobs.DEFAULT_INCEPTION,
    subject: str = report.DEFAULT_SUBJECT,
    outbox: str | None = None,
) -> DataFrame:
    """Refresh the report outbox for portfolios with new rows; returns their messages as the outbox holds them.

    ``outbox`` is the table that ``daily_report`` writes and a mailer reads (by
    default one inside ``state``).  It keeps one message per portfolio and
    report date: a changed message takes the place of the earlier one, and all
    others stay as they are.
    """
    state = state or run_dir(spark, "incremental_report")
    outbox = outbox or f"{state}/outbox"
    shared_dir(spark)
    portfolios = read_table(spark, root, "portfolios")
    dates = ReportDates.single(as_of)

    def compute(history: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
        bound = F.lit(dates.end.isoformat()).cast("date")
        cut = {t: df.filter(snapshot_date("file_name") <= bound) for t, df in history.items()}
        mine = portfolios.join(touched, "portfolio_id", "left_semi")
        return jobs.reports_from_tables(mine, cut, dates, inception, subject)

    def send(batch: int, messages: DataFrame, touched: DataFrame) -> None:
        merge_partitions(messages, outbox, ["as_of"], ["portfolio_id"], f"{state}/outbox-backup", batch)

    mine = portfolios.filter(F.col("feed") == "rows")
    refresh.refresh_by_portfolio(
        spark, root, state, jobs.REPORT_TABLES, compute, send, seed_portfolios=mine, files_per_batch=files_per_batch
    )
    sent = read_if_written(spark, outbox)
    if sent is None:
        return spark.createDataFrame([], EMPTY_SCHEMAS["report"])
    sent = sent.where(F.col("as_of") == F.lit(dates.end)).join(mine, "portfolio_id", "left_semi")
    return sent.select("portfolio_id", "as_of", "subject", "message")
