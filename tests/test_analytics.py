"""Approximate percentiles against exact ranks, and the consecutive CSV index."""

import math
import random

from folioflow.operators import analytics
from folioflow.sinks.csv_export import with_row_index


def test_percentiles_within_allowed_rank_error(spark, sf001):
    from folioflow.plans import jobs

    total = jobs.total_holdings(spark, sf001)
    got = {r.file_date: r for r in analytics.equity_change_percentiles(total).collect()}
    values = {}
    for r in total.filter("equity_pct_1 IS NOT NULL").select("file_date", "equity_pct_1").collect():
        values.setdefault(r.file_date, []).append(r.equity_pct_1)
    assert set(got) == set(values)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[day].portfolios == n
        for q, v in ((0.05, got[day].p05), (0.5, got[day].p50), (0.95, got[day].p95)):
            target = math.ceil(q * n)
            allowed = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (day, q)
            assert min(abs(p - target) for p in positions) <= allowed, (day, q, positions, target)


def test_row_index_is_consecutive_in_key_order(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(50), f"2022-09-{rng.randrange(1, 29):02d}", rng.randrange(1000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "portfolio_id bigint, day string, row_no int").repartition(13)
    indexed = with_row_index(df, ["portfolio_id", "day", "row_no"]).collect()
    ordered = sorted(indexed, key=lambda r: r.row_index)
    assert [r.row_index for r in ordered] == list(range(len(rows)))
    keys = [(r.portfolio_id, r.day, r.row_no) for r in ordered]
    assert keys == sorted(keys)


def test_curated_csv_round_trip(spark, sf0001, tmp_path):
    from folioflow.operators import curate
    from folioflow.plans import jobs
    from folioflow.sources.tables import read_table

    out = jobs.export_curated_csv(spark, sf0001, str(tmp_path / "csv"))
    back = out.filter("table_name = 'marketdata'").orderBy("row_index").collect()
    curated = curate.curate_marketdata(read_table(spark, sf0001, "market_rows"))
    want = curated.orderBy("portfolio_id", "file_date", "file_name", "row_no").collect()
    assert [r.row_index for r in back] == list(range(len(want)))
    for got, row in zip(back, want):
        assert got.portfolio_id == row.portfolio_id
        assert got.cells["File Date"] == row.file_date.isoformat()
        assert got.cells["Code"] == row.code
        assert got.cells["Security Name"] == row.security_name
        assert got.cells["Market Value"] == (None if row.market_value is None else str(row.market_value))
    tables = {r.table_name for r in out.select("table_name").distinct().collect()}
    assert tables == {"marketdata", "summarydata", "loandetails", "interest", "transactions"}


def test_second_csv_export_replaces_the_first(spark, sf0001, odd, tmp_path):
    from folioflow.plans import jobs
    from folioflow.sinks.csv_export import read_csv
    from folioflow.sinks.tables import published_files

    target = str(tmp_path / "csv")
    jobs.export_curated_csv(spark, odd, target)
    first = published_files(spark, target)
    out = jobs.export_curated_csv(spark, sf0001, target)
    current = published_files(spark, target)
    assert current != first
    assert read_csv(spark, f"{current}/interest.csv", "interest").count() == out.where("table_name = 'interest'").count() > 0
