"""Removing lines that repeat an earlier line, exactly or with one word edited.

Lines of at least ten words are near-equal if one becomes the other by
inserting, deleting or replacing one word; shorter lines must be equal.  Equal
lines are grouped by hash first.  Then every distinct line that shares its
first or last half with another (one edit leaves one of the two as it was)
gives out a hash of itself and of each variant with one word deleted.
Lines that agree after deleting the word at the same place differ in that word
alone; a line that equals a shortened one lacks one word of it.  So whatever
meets by these rules is near-equal, and a line goes unless it is the earliest
in all of its meetings.

Everything is built from DataFrame functions.  No step lists the pairs within
a group, so a line that half the corpus repeats costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioflow.llm.stored import store, store_by
from folioflow.session import run_dir

#: White space that does not count around a line.
_BLANKS = " \t\r\v\f"
#: One edit leaves the first or the last half of a line as it was.  Lines of odd length give out the halves
#: for both ways of rounding, so that lines whose lengths differ by one have halves of the same length.
_HALVES = """
    flatten(transform(array_distinct(array(size(words) div 2, (size(words) + 1) div 2)), half -> array(
        xxhash64('first', slice(words, 1, int(half))),
        xxhash64('last', slice(words, int(size(words) - half + 1), int(half)))
    )))
"""

#: Hashes of a line without its 1st, 2nd, ... last word, and of the whole line.  A hash combines those of
#: all words with their places, so each differs from the one before by two words: ``steps`` holds these
#: differences, and a running total in doubling strides keeps long lines cheap.
_PLACED = "transform(words, (w, i) -> xxhash64(i, w))"
_MOVED = "transform(words, (w, i) -> xxhash64(i - 1, w))"
_STEPS = """
    concat(
        array(aggregate(slice(moved, 2, size(moved)), 0L, (a, b) -> a ^ b)),
        zip_with(slice(placed, 1, size(placed) - 1), slice(moved, 2, size(moved)), (a, b) -> a ^ b),
        array(element_at(placed, -1))
    )
"""
_HASHES = """
    aggregate(sequence(0, length(bin(size(steps))) - 1), steps, (total, k) ->
        transform(total, (t, i) -> t ^ if(i >= shiftleft(1, k), total[i - shiftleft(1, k)], 0L)))
"""


def repeated_lines(spark: SparkSession, docs: DataFrame, least_words: int = 10) -> DataFrame:
    """The lines to remove: ``doc_id`` and ``gone``, the places of its lines that repeat an earlier one.

    Earlier means a smaller doc_id, or the same document and a smaller place.
    Blank lines are never removed; white space around a line does not count.
    Rows without doc_id or text take no part.  Rows that share a doc_id share
    its places.
    """
    place = F.struct("doc_id", "line")
    path = run_dir(spark, "line-dedup")
    lines = docs.where("doc_id is not null and text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.withColumn("text", F.btrim("text", F.lit(_BLANKS))).where("text != ''").withColumn("words", F.split("text", " "))
    ends = F.when(F.size("words") >= least_words, F.expr(_HALVES))
    lines = lines.select("doc_id", "line", F.xxhash64("text").alias("a"), F.hash("text").alias("b"), ends.alias("ends"))
    lines = store(lines, f"{path}/lines")
    groups = lines.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.any_value("ends").alias("ends"))
    groups = store(groups, f"{path}/groups")

    # Distinct lines that may have a near-equal one, with their words.
    ends = groups.select("first", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.count("*").alias("lines")).where("lines > 1").select("end")
    likely = ends.join(shared, "end").select("first.*").distinct().groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    words = docs.select("doc_id", "text").where("text is not null").join(likely, "doc_id")
    words = words.select("doc_id", "wanted", F.posexplode(F.split("text", "\n")).alias("line", "text")).where("array_contains(wanted, line)")
    words = store(words.select(place.alias("place"), F.split(F.btrim("text", F.lit(_BLANKS)), " ").alias("words")).distinct(), f"{path}/words")

    # A line stays if it comes first wherever it meets others: lines without the same word, whole lines against shortened ones.
    keys = words.withColumns({"placed": F.expr(_PLACED), "moved": F.expr(_MOVED)}).withColumn("steps", F.expr(_STEPS))
    keys = keys.select(F.struct("place", F.size("words").alias("n")).alias("row"), F.posexplode(F.expr(_HASHES)).alias("cut", "key"))
    whole = F.col("cut") == F.col("row.n")
    keys = keys.select("row", "key", F.when(~whole, F.col("cut")).alias("cut"))
    firsts = keys.groupBy("key", "cut").agg(F.min("row").alias("row"))
    whole, same_key = F.col("cut").isNull(), Window.partitionBy("key")
    rival = F.when(whole, F.min(F.when(~whole, F.col("row"))).over(same_key)).otherwise(F.min(F.when(whole, F.col("row"))).over(same_key))
    ahead = firsts.withColumn("rival", rival).where("rival is null or row < rival").groupBy("row").count().where("count = row.n + 1")
    near = words.select(F.col("place").alias("first")).join(ahead.select(F.col("row.place").alias("first")), "first", "left_anti")
    checked = near.withColumn("near", F.lit(True))
    again = groups.select("a", "b", "first", "n").join(checked, "first", "left").where("n > 1 or near")
    again = store(again.select("a", "b", "first", "near"), f"{path}/again")
    gone = (
        lines.select("doc_id", "line", "a", "b")
        .join(again, ["a", "b"])
        .where(F.col("near") | (place > F.col("first")))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("gone"))
    )
    return store(gone, f"{path}/gone")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, least_words: int = 10, removed: str | None = None) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all rows and other columns stay.

    A document that consists of repeated lines keeps its row with an empty
    text.  ``removed`` names a column for the number of lines taken out.

    The documents are dealt by doc_id once; looking up words and taking lines
    out then move no texts.
    """
    docs = store_by(docs, "doc_id", f"{run_dir(spark, 'line-dedup-documents')}/documents")
    gone = repeated_lines(spark, docs, least_words).select(F.col("doc_id").alias("of"), "gone")
    kept = F.expr("array_join(filter(split(row.text, '\\n'), (line, i) -> not array_contains(gone, i)), '\\n')")
    joined = docs.select(F.col("doc_id").alias("of"), F.struct("*").alias("row")).join(gone, "of", "left")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept).alias("text")
    columns = [text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size("gone"), F.lit(0)).alias(removed))
    return joined.select(*columns)


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``documents`` without repeated lines, and how many lines went."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(spark, docs, removed="n_removed")
