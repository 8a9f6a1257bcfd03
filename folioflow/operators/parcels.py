"""Parcels of shares and the gains realised when they are sold.

The captures show how many units of each code an account holds.  A rise is a
parcel bought at that date's price, a fall a sale.  Sales use up the oldest
parcels first: counted from the account's start, the n-th unit sold is the
n-th unit bought.  So both are laid on one line by their running totals, and
every stretch between two marks belongs to one parcel and one sale.  This takes
two sorts and lists no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.parsing import FX_RATE, MONEY, PRICE, UNITS, parse_decimal
from folioflow.operators.curate import dated, distinct_cells, latest_capture_per_date
from folioflow.operators.holdings import BROKER_PLATFORM, LOAN_PLATFORM, loan_positions

SERIES = ["portfolio_id", "platform", "code"]
#: Wide enough for a price in a foreign currency times its rate, and narrow enough to stay exact times units.
EXACT_PRICE = "decimal(19,10)"


def captured_units(market_rows: DataFrame, broker_rows: DataFrame) -> DataFrame:
    """Units and price of every code on each date that lists it, and on the first date that no longer does.

    Adds ``first_date``, the platform's first capture.  Units are null where a
    row's are missing; a code no longer listed has 0 units and a null price.
    """
    broker = latest_capture_per_date(distinct_cells(broker_rows, ["code", "chess_holdings", "last", "fx_rate"]))
    price = parse_decimal("last", PRICE, strip="") * parse_decimal("fx_rate", FX_RATE, strip="")
    rows = loan_positions(market_rows).select(*SERIES, "file_date", "units", F.col("price").try_cast(EXACT_PRICE).alias("price")).unionByName(
        broker.select(
            "portfolio_id",
            F.lit(BROKER_PLATFORM).alias("platform"),
            "code",
            "file_date",
            parse_decimal("chess_holdings", UNITS, strip="").alias("units"),
            price.try_cast(EXACT_PRICE).alias("price"),
        )
    )
    listed = rows.where("code is not null and file_date is not null").groupBy(*SERIES, "file_date").agg(
        F.when(F.count_if(F.col("units").isNull()) == 0, F.greatest(F.sum("units"), F.lit(0))).cast(UNITS).alias("units"),
        F.max("price").alias("price"),
    )
    captures = [
        dated(cells.select("portfolio_id", "file_name")).select("portfolio_id", F.lit(platform).alias("platform"), "file_date").distinct()
        for cells, platform in ((market_rows, LOAN_PLATFORM), (broker_rows, BROKER_PLATFORM))
    ]
    account = Window.partitionBy("portfolio_id", "platform").orderBy("file_date")
    dates = captures[0].unionByName(captures[1]).where("file_date is not null")
    dates = dates.select("*", F.lead("file_date").over(account).alias("next_date"), F.min("file_date").over(account).alias("first_date"))
    series = Window.partitionBy(*SERIES).orderBy("file_date")
    listed = listed.join(dates, ["portfolio_id", "platform", "file_date"]).withColumn("next_listed", F.lead("file_date").over(series))
    sold_out = F.col("next_date").isNotNull() & ~F.col("next_listed").eqNullSafe(F.col("next_date"))
    here = F.struct("file_date", "units", "price")
    gone = F.struct(F.col("next_date").alias("file_date"), F.lit(0).cast(UNITS).alias("units"), F.lit(None).cast(EXACT_PRICE).alias("price"))
    days = F.explode(F.when(sold_out, F.array(here, gone)).otherwise(F.array(here)))
    return listed.select(*SERIES, "first_date", days.alias("day")).select(*SERIES, "first_date", "day.*")


def realised_gains(units: DataFrame) -> DataFrame:
    """Gain of each sale per parcel it drew on, from ``captured_units``.

    Dates with unknown units are passed over, and negative units count as none.
    A date without a price has the code's latest earlier one.  Amounts without
    any price are null.  ``opening`` marks parcels that the platform's first
    capture already showed, whose true cost is unknown.
    """
    series = Window.partitionBy(*SERIES).orderBy("file_date")
    priced = units.withColumn("price", F.last("price", ignorenulls=True).over(series)).where("units is not null")
    change = F.col("units") - F.coalesce(F.lag("units").over(series), F.lit(0))
    moved = priced.withColumn("change", change).where("change != 0").withColumn("bought", F.col("change") > 0)
    same_kind = Window.partitionBy(*SERIES, "bought").orderBy("file_date")
    marks = moved.withColumn("total", F.sum(F.abs("change")).over(same_kind))

    # From the far end, the latest mark of either kind names the parcel or sale that a stretch belongs to.
    line = Window.partitionBy(*SERIES).orderBy(F.desc("total"), "bought")
    day = F.struct("file_date", "price")
    parts = marks.select(
        *SERIES,
        "first_date",
        F.last(F.when(F.col("bought"), day), ignorenulls=True).over(line).alias("parcel"),
        F.last(F.when(~F.col("bought"), day), ignorenulls=True).over(line).alias("sale"),
        (F.col("total") - F.coalesce(F.lead("total").over(line), F.lit(0))).cast(UNITS).alias("units"),
    ).where("units > 0 and parcel is not null and sale is not null")
    cost, proceeds = (F.round(F.col("units") * F.col(f"{side}.price"), 2).cast(MONEY) for side in ("parcel", "sale"))
    return parts.select(
        *SERIES,
        F.col("sale.file_date").alias("sale_date"),
        F.col("parcel.file_date").alias("bought_date"),
        "units",
        cost.alias("cost"),
        proceeds.alias("proceeds"),
        (proceeds - cost).cast(MONEY).alias("gain"),
        (F.col("parcel.file_date") == F.col("first_date")).alias("opening"),
    )
