"""Runnable jobs over landed documents, saved pages and download listings.

Each takes a session and the folder holding the tables.  Jobs that write
tables (curated tables, quarantine, landing table) write under a fresh run
folder in the session's shared checkpoint folder.  The HTML of a run is
parsed once and kept as a table, so the five curated tables and the
quarantine are all derived from one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.functions.parsing import key_name
from folioflow.operators import curate_docs, holdings
from folioflow.plans import jobs, report
from folioflow.plans.report import ReportDates
from folioflow.session import run_dir, shared_dir
from folioflow.sinks.tables import merge_partitions, publish, write_table
from folioflow.sources import capture, documents, html
from folioflow.sources.html import PARSED_SCHEMA
from folioflow.sources.tables import read_table, table_path


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_docs")


def scan_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed snapshot document once per key, ready for curation."""
    return documents.scan_snapshot_files(_docs(spark, root))


def landing_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Keys that landed more than once."""
    return documents.landing_duplicates(_docs(spark, root))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Documents that landed more than a day after their capture."""
    return documents.late_landings(_docs(spark, root))


def latest_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Each day's latest landed document per portfolio and dataset."""
    return documents.latest_snapshot_files(scan_snapshot_files(spark, root))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    """Parsed HTML documents."""
    return curate_docs.parsed_documents(scan_snapshot_files(spark, root))


def parse_html_tables(spark: SparkSession, root: str) -> DataFrame:
    """Cells of each landed element's first table, named by its header row."""
    return curate_docs.parse_html_tables(_parsed(spark, root))


def parse_html_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Measure and value pairs of landed summary elements."""
    return curate_docs.parse_html_pairs(_parsed(spark, root))


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents whose header differs from the expected column set."""
    scanned = scan_snapshot_files(spark, root)
    return curate_docs.header_drift(scanned, curate_docs.parsed_documents(scanned))


CURATED_HTML = {
    "marketdata": lambda parsed: curate_docs.curate_marketdata_html(parsed),
    "interest": lambda parsed: curate_docs.curate_interest_html(parsed),
    "loandetails": lambda parsed: curate_docs.curate_loandetails_html(parsed),
    "summarydata": lambda parsed: curate_docs.curate_summarydata_html(curate_docs.parse_html_pairs(parsed)),
    "transactions": lambda parsed: curate_docs.curate_transactions_html(parsed),
}


def transform_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> dict[str, DataFrame]:
    """The scheduled transform: all landed HTML into the five curated tables plus quarantine.

    Documents are parsed once, into a table partitioned by dataset.  Those
    without a table are quarantined and do not stop the run; neither do those
    that cannot be read, which ``failed_documents`` lists with the error.  All tables are
    published in ``folder`` together (a new one by default): a second run there
    replaces them whole, and ``sinks.tables.read_published`` reads the latest.
    Returns the written tables.
    """
    work = f"{run_dir(spark, 'transform_snapshots')}/parsed_documents"
    write_table(_parsed(spark, root), work, partition_by=["dataset"])
    parsed = spark.read.schema(PARSED_SCHEMA).parquet(work)
    tables = {
        "quarantine_documents": curate_docs.reject_unparseable_docs(parsed),
        "failed_documents": curate_docs.failed_documents(parsed),
    }
    tables |= {name: build(parsed) for name, build in CURATED_HTML.items()}
    return publish(spark, folder or run_dir(spark, "curated"), tables)


def transform_snapshots_marketdata(spark: SparkSession, root: str) -> DataFrame:
    """Run the scheduled transform and return its curated market-data rows."""
    return transform_snapshots(spark, root)["marketdata"]


def reject_unparseable_docs(spark: SparkSession, root: str) -> DataFrame:
    """Run the transform, which quarantines tableless documents, and return the quarantine."""
    return transform_snapshots(spark, root)["quarantine_documents"]


def _curated_html(spark: SparkSession, root: str, table: str, dataset: str) -> DataFrame:
    scanned = scan_snapshot_files(spark, root)
    parsed = curate_docs.parsed_documents(scanned, datasets=(dataset,))
    path = f"{run_dir(spark, 'curate_' + table + '_html')}/{table}"
    write_table(CURATED_HTML[table](parsed), path)
    return spark.read.parquet(path)


def curate_marketdata_html(spark: SparkSession, root: str) -> DataFrame:
    """Write and return curated holdings from landed market-data documents."""
    return _curated_html(spark, root, "marketdata", "marketdata")


def curate_interest_html(spark: SparkSession, root: str) -> DataFrame:
    """Write and return curated interest amounts from landed documents."""
    return _curated_html(spark, root, "interest", "interest")


def curate_loandetails_html(spark: SparkSession, root: str) -> DataFrame:
    """Write and return curated loan rows from landed documents."""
    return _curated_html(spark, root, "loandetails", "loandetails")


def curate_summarydata_html(spark: SparkSession, root: str) -> DataFrame:
    """Write and return curated summary pairs from landed documents."""
    return _curated_html(spark, root, "summarydata", "summarydata")


def curate_transactions_html(spark: SparkSession, root: str) -> DataFrame:
    """Write and return curated transaction listings from landed documents."""
    return _curated_html(spark, root, "transactions", "transactions")


def read_broker_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed broker holdings from landed CSV files, matched by header name."""
    return curate_docs.read_broker_csv(scan_snapshot_files(spark, root))


def report_from_documents(
    spark: SparkSession,
    root: str,
    as_of=jobs.DEFAULT_AS_OF,
    inception=jobs.DEFAULT_INCEPTION,
    subject: str = report.DEFAULT_SUBJECT,
    curated: str | None = None,
    outbox: str | None = None,
) -> DataFrame:
    """One report message per portfolio whose captures arrive as documents (feed ``html``).

    Landed HTML goes through the scheduled transform into the tables published
    in ``curated``, and the report is built from those and the landed broker
    files.  A document that gives no rows does not count as a capture.  The
    messages join those that the outbox holds for other portfolios and dates.
    """
    shared_dir(spark)
    dates = ReportDates.single(as_of)
    tables = transform_snapshots(spark, root, curated) | {"broker": read_broker_csv(spark, root)}
    market, broker, summary, loans = (
        tables[name].withColumn("file_name", key_name("object_key")).where(F.col("file_date") <= F.lit(dates.end))
        for name in ("marketdata", "broker", "summarydata", "loandetails")
    )
    portfolios = read_table(spark, root, "portfolios").where("feed = 'html'")
    positions = holdings.positions_from_curated(market, broker)
    messages = jobs.reports_from_positions(
        portfolios, positions, report.capture_dates(market), summary, loans, dates, inception, subject, "html"
    )
    path = outbox or f"{run_dir(spark, 'report_from_documents')}/outbox"
    merge_partitions(messages, path, ["as_of"], ["portfolio_id"])
    sent = spark.read.parquet(path).where(F.col("as_of") == F.lit(dates.end))
    return sent.join(portfolios, "portfolio_id", "left_semi").select("portfolio_id", "as_of", "subject", "message")


def extract_page_elements(spark: SparkSession, root: str) -> DataFrame:
    """The five account elements of every saved page."""
    return html.extract_page_elements(read_table(spark, root, "saved_pages"))


def land_page_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land saved pages' elements as snapshot documents, partitioned by dataset and date.

    They become the ``snapshot_docs`` of ``folder``, so every job on landed
    documents can take that as its folder of tables.  Small partitions get one
    file each and large ones several.
    """
    landed = capture.land_page_snapshots(extract_page_elements(spark, root))
    path = table_path(folder or run_dir(spark, "land_page_snapshots"), "snapshot_docs")
    write_table(landed.hint("rebalance", "dataset", "file_date"), path, partition_by=["dataset", "file_date"])
    return spark.read.parquet(path).select("portfolio_id", "dataset", "object_key", "file_date", "body")


def holdings_from_saved_pages(spark: SparkSession, root: str) -> DataFrame:
    """Equity of every portfolio and date from saved account pages alone.

    The pages' elements are landed, curated by the scheduled transform, and
    valued like any loan account.
    """
    landing = run_dir(spark, "holdings_from_saved_pages")
    land_page_snapshots(spark, root, landing)
    tables = transform_snapshots(spark, landing)
    market, summary, loans = (
        tables[name].withColumn("file_name", key_name("object_key")) for name in ("marketdata", "summarydata", "loandetails")
    )
    bank = holdings.bank_from_positions(holdings.positions_from_curated(market), summary, loans)
    return bank.select(
        "portfolio_id", "file_date", "market_value", "loan_value", "equity", "interest_rate",
        "equity_diff_1", "equity_diff_5", "equity_diff_21",
    )


def select_broker_download(spark: SparkSession, root: str) -> DataFrame:
    """The holdings export chosen per portfolio and local day, landed with its text under its key."""
    chosen = capture.select_broker_download(read_table(spark, root, "download_manifest"))
    files = read_table(spark, root, "download_files").select("entry_id", F.col("content").alias("body"))
    path = f"{run_dir(spark, 'select_broker_download')}/landing"
    write_table(chosen.join(files, "entry_id", "left").select(*chosen.columns, "body"), path)
    return spark.read.parquet(path)
