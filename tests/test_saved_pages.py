"""From saved account pages to equity, against a loop over the pages."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal
from zoneinfo import ZoneInfo

from folioflow.plans import docs_jobs
from folioflow.sources.html import PAGE_ELEMENTS, find_elements, read_first_table
from folioflow.sources.tables import read_table


def number(text, strip="$,"):
    text = re.sub(rf"[{strip}\s]", "", text or "")
    return Decimal(text) if re.fullmatch(r"[+-]?\d+(\.\d+)?", text) else None


def plain_holdings(pages):
    """{(portfolio, date): (market value, loan, rate)} by reading each day's pages from the last to the first."""
    days = defaultdict(list)
    for page in pages:
        local = page.captured_at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Australia/Melbourne"))
        days[page.portfolio_id, local.date()].append((local.replace(second=0, microsecond=0), page.captured_at, page.page_id, page.html))
    out = {}
    for key, captures in days.items():
        found = {}
        for *_, page in sorted(captures, reverse=True):
            for element, body in find_elements(page, PAGE_ELEMENTS).items():
                dataset = PAGE_ELEMENTS[element]
                has_table, rows = read_first_table(body)
                cells = [[text for _, text, _ in row] for row in rows]
                data = cells if dataset == "summarydata" else cells[1:-1] if dataset == "marketdata" else cells[1:]
                if has_table and data:
                    found.setdefault(dataset, (cells[0], data))
        head, held = found.get("marketdata", ([], []))
        held = [dict(zip(head, row)) for row in held]
        held = [row for row in held if number(row["Units"]) != 0]
        loan = [row[1] for row in found.get("summarydata", ([], []))[1] if row[0] == "Loan Value"]
        if held and loan:
            value = sum(number(row["Market Value"]) or 0 for row in held)
            head, rates = found.get("loandetails", ([], []))
            rate = number(dict(zip(head, rates[0]))["Interest Rate"], "%,") if rates else None
            out[key] = (value, number(loan[0]), rate)
    return out


def test_equity_from_pages(spark, sf001, odd):
    for root in (sf001, odd):
        want = plain_holdings(read_table(spark, root, "saved_pages").collect())
        rows = docs_jobs.holdings_from_saved_pages(spark, root).collect()
        assert {(r.portfolio_id, r.file_date): (r.market_value, r.loan_value, r.interest_rate) for r in rows} == want
        series = defaultdict(list)
        for r in sorted(rows, key=lambda r: r.file_date):
            assert r.equity == (None if r.loan_value is None else r.market_value - r.loan_value)
            before = series[r.portfolio_id][-1:]
            if before and None not in (r.equity, before[0]):
                assert r.equity_diff_1 == r.equity - before[0]
            series[r.portfolio_id].append(r.equity)


def test_landed_pages_are_documents(spark, sf001, tmp_path):
    landed = docs_jobs.land_page_snapshots(spark, sf001, str(tmp_path))
    docs = read_table(spark, str(tmp_path), "snapshot_docs")
    assert docs.select("doc_id").distinct().count() == docs.count() == landed.count() > 0
    assert docs.where("landed_at is null or body is null").isEmpty()
    partitions = docs.select("dataset", "file_date").distinct().count()
    assert len(docs.inputFiles()) == partitions
    assert docs_jobs.scan_snapshot_files(spark, str(tmp_path)).count() == landed.count()
