"""The worked example's captures, landed as documents, give the same report.

The documents are made up for the test from the example's cell rows.
"""

import datetime as dt
import html

from folioflow.operators.curate_docs import BROKER_HEADERS, HEADERS
from folioflow.plans import docs_jobs
from folioflow.sinks.tables import replace_partitions
from test_report_example import EXPECTED, PID, _tables


def _page(rows, headers):
    def line(cells, tag):
        return "<tr>" + "".join(f"<{tag}>{html.escape(c or '')}</{tag}>" for c in cells) + "</tr>"

    head = [line(headers.values(), "th")] if headers else []
    fields = headers or ("measure", "value")
    return "<div><table>" + "".join(head + [line([r[f] for f in fields], "td") for r in rows]) + "</table></div>"


def _csv(rows, headers):
    return "\n".join([",".join(headers.values())] + [",".join(r[f] for f in headers) for r in rows])


def test_documents_give_the_report_of_their_cell_rows(spark, tmp_path):
    tables = _tables(spark)
    kinds = [
        ("market_rows", "market-data-html-raw", _page, HEADERS["marketdata"]),
        ("summary_rows", "summary-data-html-raw", _page, None),
        ("loan_rows", "loan-details-html-raw", _page, HEADERS["loandetails"]),
        ("broker_rows", "cmc-holdings", _csv, BROKER_HEADERS),
    ]
    docs, landed = [], dt.datetime(2022, 9, 20)
    for table, prefix, render, headers in kinds:
        captures = {}
        for row in sorted(tables[table].distinct().collect(), key=lambda r: (r.file_name, r.row_no)):
            captures.setdefault(row.file_name, []).append(row)
        for name, rows in captures.items():
            docs.append((len(docs), PID, f"{prefix}/{name}", landed, render(rows, headers)))
    docs.append((899, *docs[0][1:]))  # landed again, as a document of its own
    # A later capture without a table, and one dated after the report, change nothing.
    docs.append((900, PID, "market-data-html-raw/2022-09-14--23-00-PM.txt", landed, "<div>no table</div>"))
    docs.append((901, PID, "summary-data-html-raw/2022-09-15--16-30-PM.txt", landed, _page([{"measure": "Loan Value", "value": "$1"}], None)))
    schema = "doc_id bigint, portfolio_id bigint, object_key string, landed_at timestamp, body string"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/snapshot_docs.parquet")
    portfolios = [(PID, "html"), (8, "html"), (9, "rows")]
    spark.createDataFrame(portfolios, "portfolio_id bigint, feed string").selectExpr(
        "*", "'x' display_name", "date'2022-01-01' opened_on", "cast(null as date) closed_on", "'active' status"
    ).write.parquet(f"{tmp_path}/portfolios.parquet")

    outbox = f"{tmp_path}/outbox"
    earlier = [(7, "2022-09-14", "old"), (9, "2022-09-14", "kept"), (7, "2022-09-13", "kept too")]
    earlier = spark.createDataFrame(earlier, "portfolio_id bigint, as_of string, message string")
    earlier = earlier.selectExpr("portfolio_id", "date(as_of) as_of", "'s' subject", "message")
    replace_partitions(earlier, outbox, ["as_of"])

    sent = docs_jobs.report_from_documents(spark, str(tmp_path), "2022-09-14", "2022-09-12", outbox=outbox).collect()
    messages = {r.portfolio_id: r.message for r in sent}
    assert set(messages) == {PID, 8}
    assert messages[PID].strip() == EXPECTED.strip()
    stored = {(r.portfolio_id, str(r.as_of)): r.message for r in spark.read.parquet(outbox).collect()}
    assert len(stored) == 4
    assert stored[9, "2022-09-14"] == "kept" and stored[7, "2022-09-13"] == "kept too"
