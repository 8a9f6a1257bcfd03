"""Gains, equity attribution, returns, interest and shock tests against plain loops over the same rows."""

import datetime as dt
import math
from collections import Counter, defaultdict, deque
from decimal import Decimal
from fractions import Fraction

import pytest

from folioflow.operators import holdings, parcels, performance
from folioflow.plans import jobs
from folioflow.sources.tables import read_table

AS_OF = jobs.DEFAULT_AS_OF


def cents(value):
    """Half-up to cents; null stays null."""
    if value is None:
        return None
    whole = math.floor(abs(Fraction(value)) * 100 + Fraction(1, 2))
    return Decimal(whole if value >= 0 else -whole) / 100


@pytest.fixture(scope="module")
def collected(spark, odd):
    """Rows of a job on the small tables with odd rows, collected once."""
    kept = {}

    def collect(name):
        if name not in kept:
            kept[name] = getattr(jobs, name)(spark, odd).collect()
        return kept[name]

    return collect


def by_key(rows, *keys):
    out = {tuple(r[k] for k in keys): r for r in rows}
    assert len(out) == len(rows)
    return out


# --- parcels -----------------------------------------------------------------------------------


def plain_gains(captures):
    """``captures``: {(portfolio, platform): {date: {code: [(units, price), ...]}}}, sales matched one parcel at a time."""
    out = {}
    for account, days in captures.items():
        dates = sorted(days)
        for code in {c for listed in days.values() for c in listed if c is not None}:
            held, price, queue = Fraction(0), None, deque()
            for date in dates:
                rows = days[date].get(code, [])
                prices = [p for _, p in rows if p is not None]
                price = max(prices) if prices else price
                if any(u is None for u, _ in rows):
                    continue
                units = max(Fraction(0), sum((Fraction(u) for u, _ in rows), Fraction(0)))
                if units > held:
                    queue.append([date, units - held, price])
                sold, held = max(held - units, Fraction(0)), units
                while sold:
                    parcel = queue[0]
                    part = min(sold, parcel[1])
                    cost, proceeds = (None if p is None else cents(part * Fraction(p)) for p in (parcel[2], price))
                    gain = None if cost is None or proceeds is None else proceeds - cost
                    out[(*account, code, date, parcel[0])] = (part, cost, proceeds, gain, parcel[0] == dates[0])
                    sold -= part
                    parcel[1] -= part
                    if not parcel[1]:
                        queue.popleft()
    return out


def gains_of(rows):
    rows = by_key(rows, "portfolio_id", "platform", "code", "sale_date", "bought_date")
    return {k: (Fraction(r.units), r.cost, r.proceeds, r.gain, r.opening) for k, r in rows.items()}


def test_gains_equal_matching_parcel_by_parcel(spark, odd, collected):
    captures = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for platform, table, raw in (("NAB", "curate_marketdata", "market_rows"), ("CMC", "curate_broker_holdings", "broker_rows")):
        latest = {}
        for r in read_table(spark, odd, raw).select("portfolio_id", "file_name").distinct().collect():
            day = (r.portfolio_id, r.file_name[:10])
            latest[day] = max(latest.get(day, ""), r.file_name)
            captures[r.portfolio_id, platform][dt.date.fromisoformat(day[1])]
        for r in collected(table):
            if r.file_name == latest[r.portfolio_id, r.file_name[:10]]:
                if platform == "NAB":
                    units, price = r.units, r.price
                else:
                    units = r.chess_holdings
                    price = None if r.last is None or r.fx_rate is None else Fraction(r.last) * Fraction(r.fx_rate)
                captures[r.portfolio_id, platform][r.file_date][r.code].append((units, price))
    want = plain_gains(captures)
    assert len(want) > 50
    assert gains_of(collected("realised_gains")) == want


def test_gains_of_one_account(spark):
    """A made-up account: three parcels, sales across them, an unlisted day, unknown units and prices."""
    day = [dt.date(2024, 1, n) for n in range(1, 12)]
    units = [("10", "1.005"), ("10", None), ("25.5", "2"), (None, "9"), ("5", "3"), None, ("8", None), ("-4", "1"), None]
    rows = [(7, f"{d}--16-30-PM.csv", 0, "ABC", u[0], u[1], "1.5") for d, u in zip(day, units) if u]
    rows += [(7, f"{d}--16-30-PM.csv", 1, "OTHER", "1", "1", "1") for d in day[: len(units)]]
    broker = spark.createDataFrame(rows, "portfolio_id long, file_name string, row_no int, code string, chess_holdings string, last string, fx_rate string")
    market = spark.createDataFrame([], "portfolio_id long, file_name string, row_no int, code string, units string, price string, market_value string")
    found = gains_of(parcels.realised_gains(parcels.captured_units(market, broker)).collect())
    captures = {(7, "CMC"): {d: {"ABC": [] if u is None else [(u[0] and Decimal(u[0]), u[1] and Fraction(u[1]) * Fraction(3, 2))]} for d, u in zip(day, units)}}
    want = plain_gains(captures)
    assert found == want
    assert [k[3:] for k in sorted(found)] == [(day[4], day[0]), (day[4], day[2]), (day[5], day[2]), (day[7], day[6])]
    assert found[7, "CMC", "ABC", day[4], day[0]] == (10, Decimal("15.08"), Decimal("45.00"), Decimal("29.92"), True)


# --- equity ------------------------------------------------------------------------------------


def test_attribution_equals_a_loop_over_codes(collected):
    held = defaultdict(lambda: defaultdict(list))
    for r in collected("unit_holdings"):
        held[r.portfolio_id, r.platform, r.file_date][r.code].append(r)
    series = defaultdict(list)
    for r in sorted(collected("bank_holdings"), key=lambda r: r.file_date):
        series[r.portfolio_id, r.platform].append(r)
    want = {}
    for account, rows in series.items():
        for old, new in zip(rows, rows[1:]):
            before, now = held[(*account, old.file_date)], held[(*account, new.file_date)]
            price = trade = unexplained = Fraction(0)
            for code in before.keys() | now.keys():
                own = before.get(code, []) + now.get(code, [])
                v0, v1 = (sum(Fraction(r.market_value or 0) for r in side.get(code, [])) for side in (before, now))
                if code is None or any(r.units is None or r.market_value is None for r in own):
                    unexplained += v1 - v0
                    continue
                u0, u1 = (sum(Fraction(r.units) for r in side.get(code, [])) for side in (before, now))
                if code in before and code in now and u1:
                    price += v1 * u0 / u1 - v0
                    trade += v1 * (u1 - u0) / u1
                else:
                    trade += v1 - v0
            loan = None if old.loan_value is None or new.loan_value is None else old.loan_value - new.loan_value
            want[(*account, new.file_date)] = (new.equity_diff_1, *map(cents, (price, trade)), loan, cents(unexplained))
    rows = by_key(collected("equity_change_attribution"), "portfolio_id", "platform", "file_date")
    found = {k: (r.equity_change, r.price_effect, r.trade_effect, r.loan_effect, r.unexplained) for k, r in rows.items()}
    assert found == want
    known = [f for f in found.values() if None not in f]
    assert known and all(abs(f[0] - sum(f[1:])) <= Decimal("0.02") for f in known)
    assert any(f[4] for f in known)


def plain_return(rows):
    """``rows``: (date, previous date, previous equity, price effect) in date order."""
    index, high, fall, skipped = 1.0, 1.0, 0.0, 0
    for _, _, equity, effect in rows:
        if equity is None or equity <= 0:
            skipped += 1
            continue
        index *= 1 + max(-1.0, float(effect) / float(equity))
        high = max(high, index)
        fall = max(fall, 1 - index / high)
    first, last = rows[0][1], rows[-1][0]
    return first, last, skipped, index, index ** (365 / (last - first).days) - 1, fall


def assert_returns(found, want):
    assert found.keys() == want.keys()
    for key, values in want.items():
        got = tuple(found[key])[2:]
        assert got[:3] == values[:3]
        assert got[3:] == pytest.approx(values[3:], rel=1e-9, abs=1e-12)


def test_returns_equal_a_loop(collected):
    bank = defaultdict(list)
    for r in sorted(collected("bank_holdings"), key=lambda r: r.file_date):
        bank[r.portfolio_id, r.platform].append(r)
    effects = by_key(collected("equity_change_attribution"), "portfolio_id", "platform", "file_date")
    want = {}
    for account, rows in bank.items():
        steps = [(new.file_date, old.file_date, old.equity, effects[(*account, new.file_date)].price_effect) for old, new in zip(rows, rows[1:]) if new.file_date <= AS_OF]
        if steps:
            want[account] = plain_return(steps)
    assert_returns(by_key(collected("time_weighted_return"), "portfolio_id", "platform"), want)


def test_returns_of_odd_series(spark):
    """Made-up series: a fall of more than everything, and equity that is missing, zero or negative."""
    day = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(9)]
    series = {
        (1, "NAB"): [(100, 10), (110, -22), (88, 4), (None, 50), (0, 50), (-5, 50), (92, 9)],
        (2, "NAB"): [(100, -150), (10, 5)],
        (3, "CMC"): [(None, 1)],
    }
    rows = [(*account, day[i + 1], day[i], equity, effect) for account, steps in series.items() for i, (equity, effect) in enumerate(steps)]
    rows += [(3, "CMC", AS_OF + dt.timedelta(1), day[1], 10, 5)]  # after the report date
    frame = spark.createDataFrame(rows, "portfolio_id long, platform string, file_date date, previous_date date, previous_equity int, price_effect int")
    found = by_key(performance.time_weighted_return(frame, AS_OF).collect(), "portfolio_id", "platform")
    want = {a: plain_return([(day[i + 1], day[i], *step) for i, step in enumerate(steps)]) for a, steps in series.items()}
    assert_returns(found, want)
    assert found[2, "NAB"].growth_index == 0 and found[2, "NAB"].max_drawdown == 1
    assert found[1, "NAB"].skipped == 3


# --- interest ----------------------------------------------------------------------------------


def plain_interest(interest, loans, rates):
    """``loans`` and ``rates``: {(portfolio, date): value}; each day of the month looked up on its own."""
    out, known = {}, []
    for table in (loans, rates):
        series = defaultdict(list)
        for (portfolio, date), value in sorted(table.items()):
            if value is not None:
                series[portfolio].append((date, value))
        known.append(series)
    for r in interest:
        total, day = Fraction(0), r.file_date.replace(day=1)
        while day <= r.file_date and total is not None:
            loan, rate = (next((v for d, v in reversed(s[r.portfolio_id]) if d <= day), None) for s in known)
            total = None if loan is None or rate is None else total + Fraction(loan) * Fraction(rate) / 36500
            day += dt.timedelta(1)
        expected = cents(total)
        difference = None if expected is None or r.interest_charged is None else r.interest_charged - expected
        mismatch = None if difference is None else abs(difference) > Decimal("0.05") * abs(expected)
        out[r.portfolio_id, r.file_name, r.row_no] = (r.file_date, r.interest_charged, expected, difference, mismatch)
    return out


def checks_of(rows):
    rows = by_key(rows, "portfolio_id", "file_name", "row_no")
    return {k: (r.file_date, r.interest_charged, r.expected_interest, r.difference, r.mismatch) for k, r in rows.items()}


def test_interest_equals_a_loop_over_days(spark, odd, collected):
    loans = {(r.portfolio_id, r.file_date): r.loan_value for r in holdings.loan_values(read_table(spark, odd, "summary_rows")).collect()}
    rates = {(r.portfolio_id, r.file_date): r.interest_rate for r in holdings.interest_rates(read_table(spark, odd, "loan_rows")).collect()}
    want = plain_interest(collected("curate_interest"), loans, rates)
    assert checks_of(collected("interest_vs_rate_check")) == want
    assert len({w[4] for w in want.values()}) == 3


def test_interest_with_late_loans_and_missing_rates(spark):
    """Made-up captures: the loan starts within a month, rates are missing and change, and months are skipped."""
    day = lambda month, n: dt.date(2024, month, n)
    loans = {(1, day(1, 10)): Decimal("36500.00"), (1, day(2, 20)): None, (1, day(5, 3)): Decimal("73000.00"), (2, day(1, 1)): Decimal("100.00")}
    rates = {(1, day(1, 2)): Decimal("5.5000"), (1, day(2, 15)): Decimal("6.0000"), (1, day(3, 1)): None}
    asked = [(1, d, Decimal("10.00")) for d in (day(1, 5), day(1, 31), day(2, 1), day(2, 29), day(5, 31), day(6, 1))]
    asked += [(2, day(1, 9), Decimal("1.00")), (3, day(1, 9), None), (1, day(2, 29), Decimal("162.00"))]
    rows = [(p, f"{d}-{i}", 0, d, charged) for i, (p, d, charged) in enumerate(asked)]
    interest = spark.createDataFrame(rows, "portfolio_id long, file_name string, row_no int, file_date date, interest_charged decimal(18,2)")
    frames = [
        spark.createDataFrame([(*k, v) for k, v in table.items()], f"portfolio_id long, file_date date, {name} {kind}")
        for table, name, kind in ((loans, "loan_value", "decimal(18,2)"), (rates, "interest_rate", "decimal(9,4)"))
    ]
    found = checks_of(performance.interest_check(interest, *frames).collect())
    assert found == plain_interest(interest.collect(), loans, rates)
    assert found[1, f"{day(1, 31)}-1", 0][2] is None  # no loan yet on the first
    assert found[1, f"{day(2, 29)}-3", 0][2] == Decimal("167.00")  # 14 days at 5.5 and 15 at 6 per cent


# --- shocks ------------------------------------------------------------------------------------


def plain_shocks(market, held, loans):
    shown = defaultdict(Counter)
    for r in market:
        if r.code is not None and r.price is not None and r.price > 0 and r.file_date <= AS_OF:
            shown[r.code, r.file_date][r.price] += 1
    moves, last = defaultdict(dict), {}
    for (code, date), prices in sorted(shown.items()):
        price = float(min(prices, key=lambda p: (-prices[p], p)))
        if code in last:
            moves[date][code] = price / last[code] - 1
        last[code] = price
    out = {}
    for portfolio in {r.portfolio_id for r in held}:
        own = [r for r in held if r.portfolio_id == portfolio]
        changes = sorted(sum(float(r.market_value or 0) * m.get(r.code, 0) for r in own) for m in moves.values())
        security = [sum(float(r.security_value or 0) * (1 + m.get(r.code, 0)) for r in own) for m in moves.values()]
        loan = loans.get((portfolio, own[0].file_date))
        short = None if loan is None else sum(s < float(loan) for s in security)
        worst = (changes[0], changes[math.ceil(len(moves) / 20) - 1]) if changes else (None, None)
        out[portfolio] = (own[0].file_date, len(moves), *worst, loan, short)
    return out


def test_shocks_equal_a_loop(spark, odd, collected):
    market = by_key(collected("curate_marketdata"), "portfolio_id", "file_name", "row_no")
    held = [market[r.portfolio_id, r.file_name, r.row_no] for r in collected("holdings_as_of") if r.platform == "NAB"]
    loans = {(r.portfolio_id, r.file_date): r.loan_value for r in holdings.loan_values(read_table(spark, odd, "summary_rows")).collect()}
    want = plain_shocks(market.values(), held, loans)
    found = by_key(collected("market_shock_test"), "portfolio_id")
    assert {portfolio for portfolio, in found} == want.keys()
    for portfolio, values in want.items():
        got = tuple(found[portfolio,])[1:]
        assert got[:2] + got[4:] == values[:2] + values[4:]
        assert got[2:4] == pytest.approx(values[2:4], rel=1e-9, abs=1e-6)


def test_shocks_without_any_move(spark):
    row = (1, "2024-01-05--16-30-PM.txt", dt.date(2024, 1, 5), 0, "AAA", Decimal(5), Decimal(2), Decimal(10), Decimal(7))
    schema = "portfolio_id long, file_name string, file_date date, row_no int, code string, units decimal(18,4), price decimal(18,4), market_value decimal(18,2), security_value decimal(18,2)"
    loans = spark.createDataFrame([(1, row[2], Decimal(8))], "portfolio_id long, file_date date, loan_value decimal(18,2)")
    found = performance.market_shock_test(spark.createDataFrame([row], schema), loans).collect()
    assert [tuple(r) for r in found] == [(1, row[2], 0, None, None, Decimal(8), 0)]
