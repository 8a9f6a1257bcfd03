"""Monthly and tax-year statements against plain loops over the rows they are made from."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from folioflow.operators import statements
from folioflow.plans import jobs


def plain_months(bank, effects, interest):
    """``bank``: {account: [(date, equity)]}, ``effects``: {account: {date: price effect}}, walked row by row."""
    out = {}
    for account, rows in bank.items():
        opening = None
        for date, equity in sorted(rows, key=lambda r: r[0]):
            if equity is None:
                continue
            month = date.replace(day=1)
            opening = opening or (date, equity)
            if (*account, month) in out:
                start = out[(*account, month)][0]
            else:
                start = opening
            gain = sum((e for d, e in effects.get(account, {}).items() if start[0] < d <= date), Decimal(0))
            charged = Decimal(0) if account[1] == "CMC" else interest.get((account[0], month))
            out[(*account, month)] = (start, gain, equity - start[1] - gain, equity, charged, None if charged is None else gain - charged)
            opening = (date, equity)
    return {k: (v[0][1], *v[1:]) for k, v in out.items()}


def months_of(rows):
    out = {(r.portfolio_id, r.platform, r.month_start): tuple(r)[3:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_months_equal_a_loop(spark, odd):
    bank, effects = defaultdict(list), defaultdict(dict)
    for r in jobs.bank_holdings(spark, odd).collect():
        bank[r.portfolio_id, r.platform].append((r.file_date, r.equity))
    for r in jobs.equity_change_attribution(spark, odd).collect():
        effects[r.portfolio_id, r.platform][r.file_date] = r.price_effect
    interest = {(r.portfolio_id, r.month_start): r.interest_charged for r in jobs.monthly_interest_charged(spark, odd).collect()}
    found = months_of(jobs.monthly_statement(spark, odd).collect())
    assert found == plain_months(bank, effects, interest)
    assert len({month for _, _, month in found}) > 1 and {p for _, p, _ in found} == {"NAB", "CMC"}


def test_months_with_gaps_and_unknown_equity(spark):
    """A made-up account: equity missing at a month's end, a month without any, and one without rows."""
    day = dt.date
    rows = [(day(2024, 1, 30), None, None), (day(2024, 1, 31), 100, 7), (day(2024, 2, 1), 110, 4), (day(2024, 2, 29), None, 5)]
    rows += [(day(2024, 3, 5), None, 6), (day(2024, 5, 2), 150, 8), (day(2024, 5, 3), 140, -9)]
    money = "decimal(18,2)"
    bank = [(1, "NAB", d, e and Decimal(e)) for d, e, _ in rows]
    effects = [(1, "NAB", d, Decimal(p)) for d, _, p in rows if p is not None]
    interest = [(1, day(2024, 2, 1), Decimal(3)), (1, day(2024, 5, 1), None)]
    found = statements.monthly_statement(
        spark.createDataFrame(bank, f"portfolio_id long, platform string, file_date date, equity {money}"),
        spark.createDataFrame(effects, f"portfolio_id long, platform string, file_date date, price_effect {money}"),
        spark.createDataFrame(interest, f"portfolio_id long, month_start date, interest_charged {money}"),
    ).collect()
    assert months_of(found) == {
        (1, "NAB", day(2024, 1, 1)): (100, 0, 0, 100, None, None),
        (1, "NAB", day(2024, 2, 1)): (100, 4, 6, 110, 3, 1),
        (1, "NAB", day(2024, 5, 1)): (110, 10, 20, 140, None, None),
    }


def year_end(date):
    return date.year + (date >= dt.date(date.year, 7, 1))


def a_year_after(date):
    leap = (date.month, date.day) == (2, 29)
    return date.replace(year=date.year + 1, day=28 if leap else date.day)


def plain_years(interest, gains):
    out = defaultdict(lambda: [Decimal(0), 0, *[Decimal(0)] * 4])
    for portfolio, month, charged in interest:
        row = out[portfolio, year_end(month)]
        if charged is not None:
            row[0] += charged
            row[1] += 1
    for portfolio, bought, sold, proceeds, gain, opening in gains:
        row = out[portfolio, year_end(sold)]
        if opening or gain is None:
            row[5] += proceeds or 0
        elif gain < 0:
            row[4] += gain
        else:
            row[3 if sold > a_year_after(bought) else 2] += gain
    return {k: tuple(v) for k, v in out.items()}


def years_of(rows):
    out = {(r.portfolio_id, r.tax_year): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_tax_years_equal_a_loop(spark, odd):
    interest = [(r.portfolio_id, r.month_start, r.interest_charged) for r in jobs.monthly_interest_charged(spark, odd).collect()]
    gains = [(r.portfolio_id, r.bought_date, r.sale_date, r.proceeds, r.gain, r.opening) for r in jobs.realised_gains(spark, odd).collect()]
    found = years_of(jobs.tax_year_statement(spark, odd).collect())
    assert found == plain_years(interest, gains)
    assert any(v[2] for v in found.values()) and any(v[4] for v in found.values()) and any(v[5] for v in found.values())


def test_tax_years_at_their_edges(spark):
    """Made-up sales on the first and last day of a tax year, and held for exactly a year or a day more."""
    day, ten = dt.date, Decimal(10)
    gains = [
        (1, day(2023, 6, 30), day(2024, 6, 30), ten, Decimal(1), False),
        (1, day(2023, 6, 30), day(2024, 7, 1), ten, Decimal(2), False),
        (1, day(2024, 2, 29), day(2025, 2, 28), ten, Decimal(4), False),
        (1, day(2024, 2, 29), day(2025, 3, 1), ten, Decimal(8), False),
        (1, day(2020, 1, 1), day(2025, 3, 1), ten, Decimal(-5), False),
        (1, day(2020, 1, 1), day(2025, 3, 1), ten, Decimal(9), True),
        (2, day(2020, 1, 1), day(2025, 3, 1), None, None, False),
    ]
    interest = [(1, day(2024, 6, 1), Decimal(3)), (1, day(2024, 7, 1), None), (3, day(2024, 7, 1), None)]
    money = "decimal(18,2)"
    found = years_of(statements.tax_year_statement(
        spark.createDataFrame(interest, f"portfolio_id long, month_start date, interest_charged {money}"),
        spark.createDataFrame(gains, f"portfolio_id long, bought_date date, sale_date date, proceeds {money}, gain {money}, opening boolean"),
    ).collect())
    assert found == plain_years(interest, gains)
    assert found[1, 2025] == (0, 0, 4, 10, -5, 10) and found[1, 2024] == (3, 1, 1, 0, 0, 0)
