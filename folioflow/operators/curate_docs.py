"""Curation of landed documents into the curated tables.

HTML elements are parsed once per document (``sources.html.parse_tables``);
from there everything is Spark expressions: rows are exploded with their
position, columns are found by header name, and cells are typed with the
same parsers as the captured cell rows.  Broker CSV files are split into
records by their own header line, so files with reordered or extra columns
are still matched by name.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.functions.parsing import PRICE, UNITS, parse_decimal, parse_money, parse_whole_number
from folioflow.operators.curate import BROKER_COLUMNS, BROKER_NUMERIC, NO_TRANSACTIONS_NOTICE
from folioflow.session import pickle_by_value
from folioflow.sources.html import few_at_once, parse_tables

# Python tasks receive this module's code with the task, so executors need
# no installed copy of the package.
pickle_by_value(__name__)

# Page header of each curated column, per dataset.
HEADERS = {
    "marketdata": {
        "code": "Code",
        "security_name": "Security Name",
        "units": "Units",
        "price": "Price",
        "market_value": "Market Value",
        "security_ratio": "Security Ratio",
        "security_value": "Security Value",
    },
    "transactions": {
        "txn_date": "Date",
        "details": "Transaction Details",
        "debit": "Debit",
        "credit": "Credit",
        "balance": "Balance",
    },
    "interest": {"interest_charged": "Interest Charged", "interest_earned": "Interest Earned"},
    "loandetails": {
        "repayment_style": "Account Repayment Style",
        "loan_type": "Type",
        "interest_rate": "Interest Rate",
        "repayments_remaining": "# of Repayments Remaining",
        "estimated_expiry_date": "Estimated Expiry Date",
    },
}

# Column names each landed document is expected to carry, per dataset.
EXPECTED_HEADERS = {
    "marketdata": [
        "Code",
        "Security Name",
        "Units",
        "Price",
        "Market Value",
        "Security Ratio",
        "Security Value",
        "Guarantor",
    ],
    "transactions": ["Date", "Transaction Details", "Debit", "Credit", "Balance"],
    "interest": ["Interest Charged", "Interest Earned"],
    "loandetails": [
        "Account Repayment Style",
        "Type",
        "Interest Rate",
        "# of Repayments Remaining",
        "Estimated Expiry Date",
    ],
    "cmc_holdings": [
        "Account Number",
        "Account Name",
        "Code",
        "Last",
        "Currency",
        "FX Rate",
        "CHESS holdings",
        "Collateral",
        "Recent buys",
        "Recent sells",
        "Open sells",
        "Cond. sells",
        "Available to sell",
        "Value AUD",
    ],
}
TABLE_DATASETS = ("marketdata", "transactions", "interest", "loandetails")
HTML_DATASETS = (*TABLE_DATASETS, "summarydata")


def parsed_documents(scanned: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """Scanned documents of ``datasets`` with their first table parsed.

    Adds ``has_table``, ``header``, ``rows`` and ``error`` to the document's keys,
    ``dataset``, ``doc_id`` and ``file_date``.  Summary documents have no
    header row.
    """
    docs = scanned.filter(F.col("dataset").isin(*datasets))
    return parse_tables(docs, headerless=("summarydata",))


def reject_unparseable_docs(parsed: DataFrame) -> DataFrame:
    """Parsed HTML documents without any table element; reason ``no table``."""
    return parsed.filter(~F.col("has_table") & F.col("error").isNull()).select(
        "portfolio_id", "object_key", "doc_id", "dataset", "file_date", F.lit("no table").alias("reason")
    )


def failed_documents(parsed: DataFrame) -> DataFrame:
    """HTML documents that could not be read, with the error as ``reason``."""
    return parsed.filter(F.col("error").isNotNull()).select(
        "portfolio_id", "object_key", "doc_id", "dataset", "file_date", F.col("error").alias("reason")
    )


def data_rows(parsed: DataFrame) -> DataFrame:
    """One row per data row of each table: ``row_no``, its ``cells`` and the document's ``n_rows``."""
    return parsed.filter("has_table").select(
        "portfolio_id",
        "object_key",
        "dataset",
        "file_date",
        "header",
        F.size("rows").alias("n_rows"),
        F.posexplode("rows").alias("row_no", "cells"),
    ).withColumn("row_no", F.col("row_no").cast("int"))


def cell(header_name: str) -> Column:
    """The cell under the header ``header_name`` (first match), NULL when absent."""
    pos = F.array_position(F.col("header"), F.lit(header_name))
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))


def parse_html_tables(parsed: DataFrame) -> DataFrame:
    """One row per data row and header column of each document's first table."""
    rows = data_rows(parsed.filter(F.col("dataset").isin(*TABLE_DATASETS)))
    return rows.select(
        "portfolio_id",
        "object_key",
        "row_no",
        F.posexplode("header").alias("col_pos", "column_name"),
        "cells",
    ).select(
        "portfolio_id",
        "object_key",
        "row_no",
        "column_name",
        F.get(F.col("cells"), F.col("col_pos")).alias("cell"),
    )


def parse_html_pairs(parsed_pairs: DataFrame) -> DataFrame:
    """Measure and value pairs of each summary document's headerless table."""
    rows = data_rows(parsed_pairs.filter(F.col("dataset") == "summarydata"))
    return rows.select(
        "portfolio_id",
        "object_key",
        "file_date",
        "row_no",
        F.get(F.col("cells"), 0).alias("measure"),
        F.get(F.col("cells"), 1).alias("value"),
    )


def _rows_of(parsed: DataFrame, dataset: str) -> DataFrame:
    return data_rows(parsed.filter(F.col("dataset") == dataset))


KEY_COLUMNS = ["portfolio_id", "object_key", "file_date", "row_no"]


def curate_marketdata_html(parsed: DataFrame) -> DataFrame:
    """Typed holding rows of market-data documents, each document's last data row dropped."""
    h = HEADERS["marketdata"]
    # Each document's rows are one array, so its last data row is known without a shuffle.
    rows = _rows_of(parsed, "marketdata").filter(F.col("row_no") < F.col("n_rows") - 1)
    return rows.select(
        *KEY_COLUMNS,
        cell(h["code"]).alias("code"),
        cell(h["security_name"]).alias("security_name"),
        parse_decimal(cell(h["units"]), UNITS).alias("units"),
        parse_decimal(cell(h["price"]), PRICE).alias("price"),
        parse_money(cell(h["market_value"])).alias("market_value"),
        cell(h["security_ratio"]).alias("security_ratio"),
        parse_money(cell(h["security_value"])).alias("security_value"),
    )


def _notice_blank(c: Column) -> Column:
    return F.nullif(c, F.lit(NO_TRANSACTIONS_NOTICE))


def curate_transactions_html(parsed: DataFrame) -> DataFrame:
    """Transaction listings: notice cells blanked, credit and balance parsed."""
    h = HEADERS["transactions"]
    rows = _rows_of(parsed, "transactions")
    return rows.select(
        *KEY_COLUMNS,
        _notice_blank(cell(h["txn_date"])).alias("txn_date"),
        _notice_blank(cell(h["details"])).alias("details"),
        _notice_blank(cell(h["debit"])).alias("debit"),
        parse_money(_notice_blank(cell(h["credit"]))).alias("credit"),
        parse_money(_notice_blank(cell(h["balance"]))).alias("balance"),
    )


def curate_interest_html(parsed: DataFrame) -> DataFrame:
    """Month-to-date interest charged and earned of interest documents."""
    h = HEADERS["interest"]
    rows = _rows_of(parsed, "interest")
    return rows.select(
        *KEY_COLUMNS,
        parse_money(cell(h["interest_charged"])).alias("interest_charged"),
        parse_money(cell(h["interest_earned"])).alias("interest_earned"),
    )


def curate_loandetails_html(parsed: DataFrame) -> DataFrame:
    """Loan rows of loan-detail documents; rate and expiry date stay text."""
    h = HEADERS["loandetails"]
    rows = _rows_of(parsed, "loandetails")
    return rows.select(
        *KEY_COLUMNS,
        cell(h["repayment_style"]).alias("repayment_style"),
        cell(h["loan_type"]).alias("loan_type"),
        cell(h["interest_rate"]).alias("interest_rate"),
        parse_whole_number(cell(h["repayments_remaining"]), all_space=True).alias("repayments_remaining"),
        cell(h["estimated_expiry_date"]).alias("estimated_expiry_date"),
    )


def curate_summarydata_html(pairs: DataFrame) -> DataFrame:
    """Summary measure and value pairs, values kept as text."""
    return pairs.select(*KEY_COLUMNS, "measure", "value")


# --- broker CSV ----------------------------------------------------------------------

# Broker CSV header of each curated column.
BROKER_HEADERS = dict(zip(BROKER_COLUMNS, EXPECTED_HEADERS["cmc_holdings"]))

CSV_SCHEMA = "portfolio_id bigint, object_key string, file_date date, row_no int, " + ", ".join(
    f"{c} string" for c in BROKER_COLUMNS
)


def split_csv(body: str) -> tuple[list[str], list[list[str]]]:
    """Header names (trimmed, byte-order mark removed) and the records of a CSV text's non-blank lines.

    A line of commas only is a record with empty fields.
    """
    text = (body or "").lstrip("﻿")
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    records = [r for r in csv.reader(io.StringIO(text, newline=""))]
    if not records:
        return [], []
    header = [h.strip() for h in records[0]]
    data = [r for r in records[1:] if len(r) > 1 or (r and r[0].strip())]
    return header, data


def _csv_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in few_at_once(batches):
        out = {k: [] for k in ["portfolio_id", "object_key", "file_date", "row_no", *BROKER_COLUMNS]}
        for pid, key, date, body in zip(pdf["portfolio_id"], pdf["object_key"], pdf["file_date"], pdf["body"]):
            header, data = split_csv(body)
            where = {}
            for i, name in enumerate(header):
                where.setdefault(name, i)
            for n, rec in enumerate(data):
                out["portfolio_id"].append(pid)
                out["object_key"].append(key)
                out["file_date"].append(date)
                out["row_no"].append(n)
                for col, name in BROKER_HEADERS.items():
                    i = where.get(name)
                    out[col].append(rec[i] if i is not None and i < len(rec) else None)
        frame = pd.DataFrame(out, columns=list(out))
        yield frame.astype({"portfolio_id": "int64", "row_no": "int32"})


def read_broker_csv(scanned: DataFrame) -> DataFrame:
    """Typed broker holdings rows of every landed holdings CSV, matched by header name."""
    docs = scanned.filter(F.col("dataset") == "cmc_holdings")
    records = docs.select("portfolio_id", "object_key", "file_date", "body").mapInPandas(_csv_partition, CSV_SCHEMA)
    typed = [
        parse_decimal(c, BROKER_NUMERIC[c], strip="").alias(c) if c in BROKER_NUMERIC else F.col(c)
        for c in BROKER_COLUMNS
    ]
    return records.select(*KEY_COLUMNS, *typed)


# --- header drift --------------------------------------------------------------------


def _csv_header(body: Column) -> Column:
    first = F.substring_index(F.regexp_replace(body, "^﻿", ""), "\n", 1)
    names = F.split(F.regexp_replace(first, "\r$", ""), ",")
    return F.transform(names, lambda x: F.trim(x))


def header_drift(scanned: DataFrame, parsed: DataFrame) -> DataFrame:
    """Documents whose header misses an expected name or carries an extra one."""
    expected = F.create_map(
        *[x for k, v in EXPECTED_HEADERS.items() for x in (F.lit(k), F.array(*[F.lit(n) for n in v]))]
    )
    html = parsed.filter(F.col("has_table") & F.col("dataset").isin(*TABLE_DATASETS)).select("portfolio_id", "object_key", "dataset", F.col("header").alias("found"))
    csvs = scanned.filter(F.col("dataset") == "cmc_holdings").select(
        "portfolio_id", "object_key", "dataset", _csv_header(F.col("body")).alias("found")
    )
    both = html.unionByName(csvs).withColumn("expected", expected[F.col("dataset")])
    out = both.select(
        "portfolio_id",
        "object_key",
        "dataset",
        F.array_sort(F.array_distinct(F.array_except("expected", "found"))).alias("missing"),
        F.array_sort(F.array_distinct(F.array_except("found", "expected"))).alias("extra"),
    )
    return out.filter((F.size("missing") > 0) | (F.size("extra") > 0))
