"""Each job with reference SQL returns exactly the rows that SQL computes in DuckDB."""

import pytest

from compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from folioflow.plans import docs_jobs, jobs
from folioflow.plans.reference_sql import ORACLE_SQL

TABLES = [
    "portfolios",
    "market_rows",
    "summary_rows",
    "loan_rows",
    "interest_rows",
    "txn_rows",
    "broker_rows",
    "snapshot_docs",
    "download_manifest",
    "download_files",
    "outbox_log",
]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name, None) or getattr(docs_jobs, name)
    df = job(spark, sf001)
    got = rows_of_spark(df)
    want = rows_of_duckdb(ORACLE_SQL[name], sf001, TABLES, df.columns)
    assert_same_rows(got, want, df.columns)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    job = getattr(jobs, name, None) or getattr(docs_jobs, name)
    df = job(spark, odd)
    got = rows_of_spark(df)
    want = rows_of_duckdb(ORACLE_SQL[name], odd, TABLES, df.columns)
    assert_same_rows(got, want, df.columns)
