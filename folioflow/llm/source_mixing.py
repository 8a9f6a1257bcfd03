"""Mixing sources of documents to target shares, by Pareto order sampling.

A source's target in words decides how many copies of its documents the mix
holds on average.  The whole part of that number is certain: every document
is taken so many times.  The rest is a chance of one more copy, and which
documents get it is settled by order sampling: each draws a random number u,
and they are ranked by the odds of u over the odds of their chance.  The
first ones in that order are taken until the source's target is filled, so
the size of the sample is fixed and only its members are random.  The random
numbers are hashes of the document ids: a second run takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioflow.session import run_dir

#: Cells per source in which one pass adds up words by rank.
_CELLS = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words, which ASCII white space divides; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Adds each source's target words to rows (source, source_size, ...).

    Sources in code-point order, null last, get the weights in turn, and share
    the words of all sources by weight.  A target stops at ``most_copies``
    times its source; the excess goes to the others by weight, until none is
    above.  So there is one level: a source gets level times weight, or all it
    may have.  With the sources sorted by when they are full, the level if
    just the first k are full is greatest for the right k.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.lit(float(most_copies)) * F.col("source_size"))
        .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(full, F.lit(0.0))) / open_weight)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
        .drop("weight", "most", "level")
    )


def _copies(rate: Column, most_copies: int) -> tuple[Column, Column]:
    """Certain copies and the chance of one more, from the expected number of copies."""
    expected = F.least(F.coalesce(rate, F.lit(0.0)), F.lit(float(most_copies)))
    certain = F.floor(expected)
    return certain, expected - certain


def _draw(doc_id: Column, chance: Column, seed: int) -> Column:
    """A row's place in the order of its source, between 0 and 1: less is taken earlier."""
    u = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return u * (1 - chance) / (u * (1 - chance) + (1 - u) * chance)


def plan_mix(
    rows: DataFrame, path: str, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 17
) -> DataFrame:
    """One row per source: its size, its target, and where its order is cut.

    ``rows`` has doc_id, source, size in words and liked (see ``mix``); it is
    read several times, so it should be a stored table.  The cut is found by
    adding up words in cells of the order, then in cells of the cell where the
    target falls, and only then row by row, so no task gets a whole source.
    The row per source is stored under ``path`` after each step: Spark then
    knows its size, and brings it to the documents as long as it is small.
    """

    def stored(plan: DataFrame, step: str) -> DataFrame:
        plan.write.parquet(f"{path}/{step}")
        return rows.sparkSession.read.parquet(f"{path}/{step}")

    liked = F.col("size") * F.col("liked")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(liked).alias("liked_size"))
    plan = source_targets(sizes, weights, most_copies).select(
        F.col("source").alias("of"), "source_size", "target", F.try_divide("target", "liked_size").alias("rate")
    )
    plan = stored(plan, "targets")
    certain, chance = _copies(F.col("rate") * F.col("liked"), most_copies)
    drawn = rows.join(plan.select("of", "rate"), F.expr("source <=> of")).select(
        "of", "doc_id", "size", certain.alias("certain"), chance.alias("chance")
    )
    taken = drawn.groupBy("of").agg(F.sum(F.col("certain") * F.col("size")).alias("taken"))
    plan = plan.join(taken.withColumnRenamed("of", "o"), F.expr("of <=> o")).select(
        "of", "source_size", "target", "rate", (F.col("target") - F.col("taken")).alias("room"), F.lit(0).cast("long").alias("cell")
    )
    plan = stored(plan, "rooms")
    drawn = drawn.where("chance > 0").select("of", "doc_id", "size", _draw(F.col("doc_id"), F.col("chance"), seed).alias("draw"))
    order = Window.partitionBy("of")
    for depth in (1, 2):
        cells = drawn.select(F.col("of").alias("o"), "size", F.floor(F.col("draw") * float(_CELLS**depth)).alias("c"))
        here = cells.join(plan.select("of", "cell", "room"), F.expr(f"o <=> of and c div {_CELLS} = cell"))
        sums = here.groupBy("of", "c").agg(F.sum("size").alias("words"), F.max("room").alias("room"))
        upto = F.sum("words").over(order.orderBy("c"))
        cut = sums.withColumn("upto", upto).where("upto > room and upto - words <= room")
        cut = cut.select(F.col("of").alias("o"), F.col("c"), (F.col("room") - F.col("upto") + F.col("words")).alias("rest"))
        # Without a cut all rows fit: the cell after the last stands for the end of the order.
        plan = plan.join(cut, F.expr("of <=> o"), "left").select(
            "of", "source_size", "target", "rate",
            F.coalesce("rest", F.lit(0.0)).alias("room"), F.coalesce("c", F.lit(_CELLS**depth)).alias("cell"),
        )
        plan = stored(plan, f"cells-{depth}")
    last = drawn.withColumnRenamed("of", "o").join(
        plan.select("of", "cell", "room"), F.expr(f"o <=> of and floor(draw * {float(_CELLS**2)}D) = cell")
    )
    before = F.sum("size").over(order.orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    last = last.withColumn("before", F.coalesce(before, F.lit(0))).where("before + size / 2 <= room")
    last = last.groupBy("of").agg(F.max(F.struct("draw", "doc_id")).alias("last")).withColumnRenamed("of", "o")
    return stored(plan.join(last, F.expr("of <=> o"), "left").select("of", "source_size", "target", "rate", "cell", "last"), "plan")


def mix(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most_copies: int = 3,
    preference: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """The columns of ``docs`` and a struct ``mix``: how often the mix takes each row.

    A column ``mix`` of ``docs`` gives way to it.  The struct holds ``size`` (words), ``source_size``, ``target`` (words of
    its source in the mix) and ``copies``.  ``preference`` is a positive number
    per row, 1 by default: a document's expected copies are in proportion to
    it, up to ``most_copies``.  What a source's copies hold differs from its
    target by at most half a document, unless preferences leave too few to take.

    Null is a source of its own.  A row without words has size 0 and counts
    for nothing, however often it is taken.  Repeated rows are drawn alike.
    """
    liked = F.lit(1.0) if preference is None else preference.cast("double")
    path = run_dir(spark, "source-mixing")
    docs.select("doc_id", "source", word_count().alias("size"), liked.alias("liked")).write.parquet(f"{path}/sizes")
    plan = plan_mix(spark.read.parquet(f"{path}/sizes"), path, weights, most_copies, seed).select("of", F.struct("*").alias("mix"))
    certain, chance = _copies(F.col("mix.rate") * F.col("liked"), most_copies)
    draw = _draw(F.col("row.doc_id"), chance, seed)
    earlier = F.floor(draw * float(_CELLS**2)) < F.col("mix.cell")
    one_more = (chance > 0) & (earlier | F.coalesce(F.struct(draw, F.col("row.doc_id")) <= F.col("mix.last"), F.lit(False)))
    row = F.struct(*[docs[c] for c in docs.columns if c != "mix"])
    joined = docs.select(row.alias("row"), word_count().alias("size"), liked.alias("liked")).join(plan, F.expr("row.source <=> of"))
    chosen = F.struct(
        "size", "mix.source_size", "mix.target", (certain + one_more.cast("long")).alias("copies")
    )
    return joined.select("row.*", chosen.alias("mix"))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    taken = mix(spark, docs.select("doc_id", "source", "text", F.struct("*").alias("row"))).where("mix.copies > 0")
    repeated = taken.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))))
    return repeated.select("row.*")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes, sources weighing 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mix(spark, docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)
