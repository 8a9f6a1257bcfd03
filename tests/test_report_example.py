"""A hand-worked three-day portfolio and the exact report it must produce.

All holdings, codes and amounts below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from folioflow.operators import holdings

PID = 7
DAYS = ["2022-09-12", "2022-09-13", "2022-09-14"]


def _key(day, ext=".txt"):
    return f"{day}--16-30-PM{ext}"


def _tables(spark):
    market = []
    nab = {"AAA": [("100", "$10,000.00"), ("100", "$10,100.00"), ("110", "$11,220.00")],
           "BBB": [("200", "$10,000.00"), ("200", "$9,900.00"), ("200", "$10,100.00")]}
    for i, day in enumerate(DAYS):
        rows = [(c, u, v) for c, vals in nab.items() for (u, v) in [vals[i]]]
        for n, (code, units, value) in enumerate(rows):
            market.append((PID, _key(day), n, code, f"{code} Fund", units, "$1.00", value, "75%", "$1.00", None))
        # the capture's totals row, dropped by position
        market.append((PID, _key(day), len(rows), None, "Total", None, None, "$99,999.00", None, "$1.00", None))
    market.append(market[0])  # a landed copy of one row must count once
    broker = []
    cmc = {DAYS[0]: [("CCC", "50", "1000"), ("DDD", "0", "0")], DAYS[1]: [("CCC", "50", "1050")],
           DAYS[2]: [("CCC", "50", "950"), ("DDD", "10", "300")]}
    for day, rows in cmc.items():
        for n, (code, units, value) in enumerate(rows):
            broker.append((PID, _key(day, ".csv"), n, "1", "Acct", code, "1", "AUD", "1", units,
                           "0", "0", "0", "0", "0", units, value))
    loans = {DAYS[0]: "$12,000.00", DAYS[1]: "$12,000.00", DAYS[2]: "$11,400.00"}
    summary = []
    for day, value in loans.items():
        summary.append((PID, _key(day), 0, "Loan Value", value))
        summary.append((PID, _key(day), 1, "Loan Limit", "$50,000.00"))
    rates = {DAYS[0]: "5.75%", DAYS[1]: "5.75%", DAYS[2]: "6.00%"}
    loan_rows = [(PID, _key(day), 0, "Interest Only", "Variable", r, "100", "01/01/2040") for day, r in rates.items()]
    market_schema = ("portfolio_id bigint, file_name string, row_no int, code string, security_name string, "
                     "units string, price string, market_value string, security_ratio string, "
                     "security_value string, guarantor string")
    broker_schema = ("portfolio_id bigint, file_name string, row_no int, account_number string, account_name string, "
                     "code string, last string, currency string, fx_rate string, chess_holdings string, "
                     "collateral string, recent_buys string, recent_sells string, open_sells string, "
                     "cond_sells string, available_to_sell string, value_aud string")
    return {
        "market_rows": spark.createDataFrame(market, market_schema),
        "broker_rows": spark.createDataFrame(broker, broker_schema),
        "summary_rows": spark.createDataFrame(
            summary, "portfolio_id bigint, file_name string, row_no int, measure string, value string"),
        "loan_rows": spark.createDataFrame(
            loan_rows, "portfolio_id bigint, file_name string, row_no int, repayment_style string, loan_type string, "
                       "interest_rate string, repayments_remaining string, estimated_expiry_date string"),
    }


EXPECTED = """
Data up to date for today: 2022-09-14

NAB Equity:  $9,920
- daily diff:  $1,920 (24.0%)
- 5 bus day diff:  n/a (n/a)
- 21 bus day diff:  n/a (n/a)
Annualised equity growth since inception 2022-09-12:  4380.0%
Interest rate has increased by:  0.25%
Loan amount reduced by:  $600

Units added today  DDD:  10 (+n/a)
Units added today  AAA:  110 (+10)

CMC Equity:  $1,250
- daily diff:  $200 (19.05%)
- 5 bus day diff:  n/a (n/a)
- 21 bus day diff:  n/a (n/a)

Total Equity:  $11,170
- daily diff:  $2,120 (23.43%)
- 5 bus day diff:  n/a (n/a)
- 21 bus day diff:  n/a (n/a)

"""


def test_equity_series(spark):
    t = _tables(spark)
    bank = holdings.bank_holdings(t["market_rows"], t["broker_rows"], t["summary_rows"], t["loan_rows"])
    got = {(r.platform, r.file_date.isoformat()): r.equity for r in bank.collect()}
    assert got == {
        ("NAB", "2022-09-12"): Decimal("8000.00"), ("NAB", "2022-09-13"): Decimal("8000.00"),
        ("NAB", "2022-09-14"): Decimal("9920.00"), ("CMC", "2022-09-12"): Decimal("1000.00"),
        ("CMC", "2022-09-13"): Decimal("1050.00"), ("CMC", "2022-09-14"): Decimal("1250.00"),
    }
    total = holdings.total_holdings(bank)
    assert [r.equity for r in total.orderBy("file_date").collect()] == [
        Decimal("9000.00"), Decimal("9050.00"), Decimal("11170.00")]


def test_all_captures_variant_equals_latest_when_one_capture_per_day(spark):
    t = _tables(spark)
    args = (t["market_rows"], t["broker_rows"], t["summary_rows"], t["loan_rows"])
    latest = sorted(tuple(r) for r in holdings.bank_holdings(*args).collect())
    every = sorted(tuple(r) for r in holdings.bank_holdings_all_captures(*args).collect())
    assert every == latest


def test_second_capture_of_a_day_doubles_only_in_all_captures_variant(spark):
    t = _tables(spark)
    market = t["market_rows"]
    later = market.filter("file_name LIKE '2022-09-14%'").selectExpr(
        "portfolio_id", "replace(file_name, '16-30-PM', '17-45-PM') AS file_name", "row_no", "code",
        "security_name", "units", "price", "market_value", "security_ratio", "security_value", "guarantor")
    args = (market.unionByName(later), t["broker_rows"], t["summary_rows"], t["loan_rows"])
    latest = {(r.platform, r.file_date.isoformat()): r.market_value for r in holdings.bank_holdings(*args).collect()}
    every = {(r.platform, r.file_date.isoformat()): r.market_value
             for r in holdings.bank_holdings_all_captures(*args).collect()}
    assert latest[("NAB", "2022-09-14")] == Decimal("21320.00")
    assert every[("NAB", "2022-09-14")] == Decimal("42640.00")
