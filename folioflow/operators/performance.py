"""What a portfolio's equity changes consist of, and what its loan and its holdings could cost.

* ``equity_change_attribution`` splits each change of equity into price moves,
  trades and loan changes, code by code.
* ``time_weighted_return`` chains the returns that price moves gave.
* ``interest_check`` compares the interest charged with the loan and its rate.
* ``market_shock_test`` replays past price moves on present holdings.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.parsing import MONEY, UNITS
from folioflow.operators.curate import latest_capture_per_date
from folioflow.operators.holdings import drop_closed

ACCOUNT = ["portfolio_id", "platform"]


def _by_code(book: Column) -> Column:
    """A date's holdings as a map from code to units, value and whether any of them is unknown.

    Rows of the same code count together, as do rows without one.
    """
    def entry(row: Column) -> Column:
        return F.struct(
            F.coalesce(F.concat(F.lit("="), row["code"]), F.lit("")).alias("key"),  # a map takes no null as a key
            F.coalesce(row["units"], F.lit(0)).cast("decimal(28,4)").alias("units"),
            F.coalesce(row["market_value"], F.lit(0)).cast("decimal(28,2)").alias("value"),
            (row["code"].isNull() | row["units"].isNull() | row["market_value"].isNull()).alias("unknown"),
        )

    def add(a: Column, b: Column) -> Column:
        return F.struct(
            b["key"].alias("key"),
            (a["units"] + b["units"]).cast("decimal(28,4)").alias("units"),
            (a["value"] + b["value"]).cast("decimal(28,2)").alias("value"),
            (a["unknown"] | b["unknown"]).alias("unknown"),
        )

    rows = F.transform(book, entry)
    keys = F.array_distinct(rows["key"])
    nothing = F.struct(
        F.lit("").alias("key"), F.lit(0).cast("decimal(28,4)").alias("units"), F.lit(0).cast("decimal(28,2)").alias("value"), F.lit(False).alias("unknown")
    )
    summed = F.transform(keys, lambda key: F.aggregate(F.filter(rows, lambda row: row["key"] == key), nothing, add))
    return F.map_from_arrays(keys, F.when(F.size(keys) == F.size(book), rows).otherwise(summed))


def equity_change_attribution(positions: DataFrame, bank: DataFrame) -> DataFrame:
    """The parts of every change in a platform's equity, from open positions and the bank series.

    A code held on both dates of a change has a price effect, on the units held
    before, and a trade effect; a code held on one of them is a trade.  Codes
    with missing units or values, and rows without a code, are unexplained.
    Adds ``previous_date`` and ``previous_equity`` for later steps.
    """
    # Holdings and the bank series are dealt by account together, once; a date's holdings are one row, and each
    # change finds those before it in the row before.
    series = bank.select(*ACCOUNT, "file_date", F.struct("equity_diff_1", "loan_value", "equity").alias("bank"))
    held = positions.select(*ACCOUNT, "file_date", F.struct("code", "units", "market_value").alias("held"))
    days = series.unionByName(held, allowMissingColumns=True).repartition(*ACCOUNT).groupBy(*ACCOUNT, "file_date")
    days = days.agg(F.max("bank").alias("bank"), F.collect_list("held").alias("book")).where("bank is not null")
    days = days.select(*ACCOUNT, "file_date", "bank", _by_code(F.col("book")).alias("book"))

    in_order = Window.partitionBy(*ACCOUNT).orderBy("file_date")
    days = days.withColumn("previous", F.lag(F.struct("file_date", "bank", "book")).over(in_order)).where("previous is not null")

    def both(_, before: Column, now: Column) -> Column:
        none = F.lit(0).cast("decimal(28,2)")
        unknown = F.coalesce(before["unknown"], F.lit(False)) | F.coalesce(now["unknown"], F.lit(False))
        return F.struct(
            before["units"].alias("u0"),
            now["units"].alias("u1"),
            F.coalesce(before["value"], none).alias("v0"),
            F.coalesce(now["value"], none).alias("v1"),
            before.isNotNull().alias("was_held"),
            now.isNotNull().alias("is_held"),
            unknown.alias("unknown"),
        )

    change_keys = [*ACCOUNT, "previous_date", "file_date", "equity_change", "loan_effect", "previous_equity"]
    codes = days.select(
        *ACCOUNT,
        "file_date",
        F.col("bank.equity_diff_1").alias("equity_change"),
        (F.col("previous.bank.loan_value") - F.col("bank.loan_value")).cast(MONEY).alias("loan_effect"),
        F.col("previous.file_date").alias("previous_date"),
        F.col("previous.bank.equity").alias("previous_equity"),
        F.inline_outer(F.map_values(F.map_zip_with("previous.book", "book", both))),
    )
    change = F.col("v1") - F.col("v0")
    # What the units held before are worth now.
    now = (F.col("v1").cast("decimal(18,2)") * F.col("u0").cast(UNITS)).try_cast("decimal(30,6)") / F.nullif("u1", F.lit(0)).cast(UNITS)
    priced = ~F.col("unknown") & F.col("was_held") & F.col("is_held") & (F.col("u1") != 0)
    effects = codes.groupBy(*change_keys).agg(*[
        F.sum(effect).cast(MONEY).alias(name)
        for name, effect in {
            "price_effect": F.when(priced, now - F.col("v0")),
            "trade_effect": F.when(priced, F.col("v1") - now).when(~F.col("unknown"), change),
            "unexplained": F.when(F.col("unknown"), change),
        }.items()
    ])
    none = F.lit(0).cast(MONEY)
    return effects.select(
        *ACCOUNT,
        "file_date",
        "equity_change",
        F.coalesce("price_effect", none).alias("price_effect"),
        F.coalesce("trade_effect", none).alias("trade_effect"),
        "loan_effect",
        F.coalesce("unexplained", none).alias("unexplained"),
        "previous_date",
        "previous_equity",
    )


def time_weighted_return(attribution: DataFrame, as_of) -> DataFrame:
    """Each platform's return free of deposits and withdrawals, and its deepest fall, up to ``as_of``.

    A change's return is its price effect over the equity before it, -1 at
    least.  Changes from a missing or non-positive equity return 0 and are
    counted in ``skipped``.
    """
    skipped = F.coalesce(F.col("previous_equity") <= 0, F.lit(True))
    gain = F.greatest(F.lit(-1.0), F.try_divide(F.col("price_effect").cast("double"), F.col("previous_equity").cast("double")))
    so_far = Window.partitionBy(*ACCOUNT).orderBy("file_date").rowsBetween(Window.unboundedPreceding, 0)
    rows = attribution.where(F.col("file_date") <= F.lit(as_of)).withColumn("skipped", skipped)
    rows = rows.withColumn("index", F.product(1 + F.when(F.col("skipped"), 0.0).otherwise(gain)).over(so_far))
    rows = rows.withColumn("fall", 1 - F.col("index") / F.greatest(F.lit(1.0), F.max("index").over(so_far)))
    out = rows.groupBy(*ACCOUNT).agg(
        F.min("previous_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
        F.count_if(F.col("skipped")).alias("skipped"),
        F.max_by("index", "file_date").alias("growth_index"),
        F.max("fall").alias("max_drawdown"),
    )
    yearly = F.pow("growth_index", 365 / F.date_diff("last_date", "first_date")) - 1
    return out.select(*ACCOUNT, "first_date", "last_date", "skipped", "growth_index", yearly.alias("annualised_return"), "max_drawdown")


def interest_check(interest: DataFrame, loans: DataFrame, rates: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Month-to-date interest of each capture beside what loan and rate give for the same days.

    Loans and rates hold from their date on until the next one that is known.
    Per portfolio, all dates that matter stand in one series with a running
    total of interest up to each; the month's part is the difference between
    two of them, so no row is made per calendar day.
    """
    nothing = F.lit(None).cast("decimal(18,4)")
    month_start = F.trunc("file_date", "month")
    asked = interest.where("file_date is not null").select("portfolio_id", F.explode(F.array("file_date", month_start)).alias("file_date"))
    points = (
        loans.select("portfolio_id", "file_date", "loan_value", nothing.alias("interest_rate"))
        .unionByName(rates.select("portfolio_id", "file_date", nothing.alias("loan_value"), "interest_rate"))
        .unionByName(asked.select("*", nothing.alias("loan_value"), nothing.alias("interest_rate")))
        .groupBy("portfolio_id", "file_date")
        .agg(F.max("loan_value").cast(MONEY).alias("loan_value"), F.max("interest_rate").cast("decimal(9,4)").alias("interest_rate"))
    )
    in_order = Window.partitionBy("portfolio_id").orderBy("file_date")
    known = [F.last(c, ignorenulls=True).over(in_order) for c in ("loan_value", "interest_rate")]
    per_day = points.select("portfolio_id", "file_date", (known[0] * known[1]).alias("daily"))
    days = F.date_diff(F.lead("file_date").over(in_order), "file_date")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    totals = per_day.withColumn("until_next", F.coalesce("daily", F.lit(0)) * days)
    totals = totals.withColumn("before", F.coalesce(F.sum("until_next").over(earlier), F.lit(0)))
    start = F.when(F.col("file_date") == month_start, F.struct("before", "daily"))
    totals = totals.withColumn("start", F.last(start, ignorenulls=True).over(in_order))
    # The rate is in per cent, and a missing loan or rate on the first day leaves the month unknown.
    owed = F.when(F.col("start.daily").isNotNull(), F.col("before") + F.col("daily") - F.col("start.before"))
    expected = totals.select("portfolio_id", "file_date", F.round(owed.cast("decimal(32,6)") / 36500, 2).cast(MONEY).alias("expected_interest"))
    difference = (F.col("interest_charged") - F.col("expected_interest")).cast(MONEY)
    out = interest.join(expected, ["portfolio_id", "file_date"], "left").withColumn("difference", difference)
    mismatch = F.abs("difference") > F.abs("expected_interest") * F.lit(Decimal(str(tolerance)))
    return out.select(
        "portfolio_id", "file_name", "row_no", "file_date", "interest_charged", "expected_interest", "difference", mismatch.alias("mismatch")
    )


def price_moves(marketdata: DataFrame) -> DataFrame:
    """Each code's move per date from the last date with a price: ``code``, ``file_date``, ``move``.

    A code's price is the one above 0 that most rows of the date show, the lower on ties.
    """
    seen = marketdata.where("code is not null and price > 0 and file_date is not null").groupBy("code", "file_date", "price").count()
    prices = seen.groupBy("code", "file_date").agg(F.max_by("price", F.struct("count", -F.col("price"))).cast("double").alias("price"))
    before = F.lag("price").over(Window.partitionBy("code").orderBy("file_date"))
    return prices.select("code", "file_date", (F.col("price") / before - 1).alias("move")).where("move is not null")


def market_shock_test(marketdata: DataFrame, loans: DataFrame) -> DataFrame:
    """What every past date's price moves would do to each portfolio's present loan-funded holdings.

    ``marketdata`` are curated holdings up to the report date.  A code's moves
    are one array over all replay dates, so a portfolio is one row with the
    arrays of its codes, and no row is made per portfolio, date and code.
    """
    moves = price_moves(marketdata).checkpoint()
    dates = sorted(r.file_date for r in moves.select("file_date").distinct().collect())  # at most one per calendar day
    replay = F.lit(dates).cast("array<date>") if dates else F.array().cast("array<date>")
    by_date = F.map_from_entries(F.collect_list(F.struct("file_date", "move")))
    series = moves.groupBy("code").agg(by_date.alias("by_date"))
    series = series.select("code", F.transform(replay, lambda day: F.coalesce(F.try_element_at("by_date", day), F.lit(0.0))).alias("moves"))

    held = drop_closed(latest_capture_per_date(marketdata.where("file_date is not null")))
    last = held.groupBy("portfolio_id").agg(F.max("file_date").alias("file_date"))
    held = held.join(last, ["portfolio_id", "file_date"]).join(series, "code", "left")
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("market_value", "security_value")]
    books = held.groupBy("portfolio_id", "file_date").agg(F.array_sort(F.collect_list(F.struct("row_no", *values, "moves"))).alias("book"))
    books = books.join(loans, ["portfolio_id", "file_date"], "left")

    def total(amount) -> Column:
        return F.transform(replay, lambda _, i: F.aggregate("book", F.lit(0.0), lambda sum_, row: sum_ + amount(row, F.coalesce(F.get(row["moves"], i), F.lit(0.0)))))

    books = books.withColumn("changes", F.sort_array(total(lambda row, move: row["market_value"] * move)))
    security = total(lambda row, move: row["security_value"] * (1 + move))
    short = F.size(F.filter(security, lambda value: value < F.col("loan_value").cast("double"))).cast("long")
    return books.select(
        "portfolio_id",
        "file_date",
        F.lit(len(dates)).cast("long").alias("days"),
        F.get("changes", F.lit(0)).alias("worst_change"),
        F.get("changes", F.lit(-(-len(dates) // 20) - 1)).alias("p05_change"),
        "loan_value",
        F.when(F.col("loan_value").isNotNull(), short).alias("shortfall_days"),
    )
