"""Results do not depend on input order, partitioning or other portfolios."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from folioflow.operators import holdings

TABLES = ["market_rows", "broker_rows", "summary_rows", "loan_rows"]


def _read(spark, root):
    return {t: spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in TABLES}


def _bank(cells):
    return holdings.bank_holdings(cells["market_rows"], cells["broker_rows"], cells["summary_rows"], cells["loan_rows"])


def test_order_and_partitioning_do_not_matter(spark, sf0001):
    cells = _read(spark, sf0001)
    base = _bank(cells)
    shuffled = {t: df.orderBy(F.rand(11)).repartition(7) for t, df in cells.items()}
    assert_same_rows(rows_of_spark(_bank(shuffled)), rows_of_spark(base), base.columns)


def test_portfolios_do_not_affect_each_other(spark, sf0001):
    cells = _read(spark, sf0001)
    ids = sorted(r.portfolio_id for r in cells["market_rows"].select("portfolio_id").distinct().collect())
    some = ids[: max(1, len(ids) // 2)]
    subset = {t: df.filter(F.col("portfolio_id").isin(some)) for t, df in cells.items()}
    full = _bank(cells).filter(F.col("portfolio_id").isin(some))
    assert_same_rows(rows_of_spark(_bank(subset)), rows_of_spark(full), full.columns)


def test_total_equity_is_sum_of_platform_equity(spark, sf0001):
    cells = _read(spark, sf0001)
    bank = _bank(cells)
    total = holdings.total_holdings(bank)
    summed = bank.groupBy("portfolio_id", "file_date").agg(F.sum("equity").alias("s"))
    bad = total.join(summed, ["portfolio_id", "file_date"]).filter(
        F.col("s").isNotNull() & (F.col("equity") != F.col("s"))
    )
    assert bad.count() == 0
