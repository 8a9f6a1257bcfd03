"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two long columns, in either direction and with repeats as
    they come.  Returns ``node`` and ``root``, one row for every id that
    reaches a smaller one.  Each round points all neighbours of an id at the
    smallest of them, once for larger and once for smaller neighbours, so long
    chains fold up in a logarithmic number of rounds.  Rounds are checkpointed
    in the shared folder.
    """
    a, b = links.columns
    stars = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before or not now[0]:
            return stars
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        up = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(least, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root")
        )
        stars = down.distinct().checkpoint()
