"""Cell parsing and report formatting on small hand-made values."""

import datetime as dt
from decimal import Decimal
from folioflow.functions.parsing import bad_number_cell, parse_money, parse_percent, parse_whole_number, snapshot_date


def test_money_cells(spark):
    cells = ["-$1,234.50", "", None, "(12)", "--", " $2,610.00 ", "$125,000.00", "1e5", "  7 "]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_money("c")).collect()]
    assert got == [Decimal("-1234.50"), None, None, None, None, Decimal("2610.00"), Decimal("125000.00"), None, Decimal("7.00")]
    bad = [r[0] for r in df.select(bad_number_cell("c")).collect()]
    assert bad == [False, False, False, True, True, False, False, True, False]


def test_percent_and_counts(spark):
    df = spark.createDataFrame([("5.75%", "1,118"), (" 6.00 % ", "x"), ("", None)], "r string, n string")
    got = [tuple(r) for r in df.select(parse_percent("r"), parse_whole_number("n")).collect()]
    assert got == [(Decimal("5.7500"), 1118), (Decimal("6.0000"), None), (None, None)]


def test_snapshot_date_from_key(spark):
    df = spark.createDataFrame([("2022-09-12--16-30-PM.txt",), ("2031-01-02--09-00-AM.csv",), ("",), ("notadate",)], "k string")
    got = [r[0] for r in df.select(snapshot_date("k")).collect()]
    assert got == [dt.date(2022, 9, 12), dt.date(2031, 1, 2), None, None]


def test_impossible_and_padded_dates_are_null(spark):
    df = spark.createDataFrame([("2022-02-30--10-00-AM.txt",), ("2022-9-1 --x",), (" 2022-09-12",)], "k string")
    assert [r[0] for r in df.select(snapshot_date("k")).collect()] == [None, None, None]
