"""Plan checks: the holdings and report plans stay on the JVM and never use a global window."""

import contextlib
import io
import re

import pytest

from folioflow.operators import analytics, curate, holdings, performance
from folioflow.plans import jobs
from folioflow.sources.tables import read_table

PYTHON_NODES = ("MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["unit_holdings", "bank_holdings", "total_holdings", "freshness_status"])
def test_no_python_and_no_global_window(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows, "expected windows in the plan"
    assert all("portfolio_id" in spec for spec in windows), windows


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.bank_holdings(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    assert all("guarantor" not in s and "security_name" not in s for s in schemas), schemas


def _shuffles(df) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", _plan(df)))


@pytest.mark.parametrize("in_order", [False, True])
def test_curation_shuffles_rows_once(spark, sf0001, in_order):
    curated = curate.curate_marketdata(read_table(spark, sf0001, "market_rows"), in_order=in_order)
    assert _shuffles(curated) == 1
    assert "HashAggregate" not in _plan(curated)


def test_partitions_curated_in_order_follow_each_other(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    curated = curate.curate_marketdata(read_table(spark, sf0001, "market_rows"), in_order=True)
    parts = curated.rdd.mapPartitions(lambda rows: [[(r.portfolio_id, r.file_date) for r in rows]]).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ends = [(min(p), max(p)) for p in parts if p]
    assert len(ends) > 1
    assert all(a[1] < b[0] for a, b in zip(ends, ends[1:]))


def test_attribution_shuffles_holdings_by_date_only(spark):
    positions = spark.createDataFrame([], "portfolio_id long, platform string, file_date date, code string, units decimal(18,4), market_value decimal(18,2)")
    bank = spark.createDataFrame([], "portfolio_id long, platform string, file_date date, equity_diff_1 decimal(18,2), loan_value decimal(18,2), equity decimal(18,2)")
    dealt = re.findall(r"Exchange hashpartitioning\((.*?)\)", _plan(performance.equity_change_attribution(positions, bank)))
    assert dealt and not any("code" in keys for keys in dealt), dealt


def test_attribution_shuffles_holdings_once(spark):
    positions = spark.createDataFrame([], "portfolio_id long, platform string, file_date date, code string, units decimal(18,4), market_value decimal(18,2)")
    bank = spark.createDataFrame([], "portfolio_id long, platform string, file_date date, equity_diff_1 decimal(18,2), loan_value decimal(18,2), equity decimal(18,2)")
    assert _shuffles(performance.equity_change_attribution(positions, bank)) == 1


@pytest.mark.parametrize("pick, table", [(holdings.loan_values, "summary_rows"), (holdings.interest_rates, "loan_rows")])
def test_picks_per_date_sort_nothing_before_rows_are_dealt(spark, sf0001, pick, table):
    plan = _plan(pick(read_table(spark, sf0001, table)))
    assert "Sort" not in plan[plan.rindex("Exchange"):], plan


def test_monthly_interest_sorts_nothing_before_rows_are_dealt(spark, sf0001):
    plan = _plan(analytics.monthly_interest_charged(read_table(spark, sf0001, "interest_rows")))
    assert "Sort" not in plan[plan.rindex("Exchange"):], plan


def test_holdings_as_of_reads_stored_positions(spark, sf0001):
    assert "market_rows" not in _plan(jobs.holdings_as_of(spark, sf0001))


def test_latest_dates_need_no_window(spark, sf0001):
    assert "Window" not in _plan(jobs.source_latest_dates(spark, sf0001))
