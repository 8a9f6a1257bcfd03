"""Packing documents into training sequences of a fixed length, by cutting stock.

Every document is encoded and closed with a separator id.  Whatever fills
whole sequences by itself is cut off; what is left has one of at most
``size`` - 1 lengths.  Packing those rests is a cutting-stock problem on the
histogram of their lengths: a linear program chooses how often to use each
pattern of lengths that fills a sequence exactly, and a knapsack program finds
the patterns worth adding.  Rounded down, the patterns are dealt to the rests
by rank within their length.  Rests that no whole pattern takes are laid end
to end and cut where a sequence is full; their last stretch is cut into
powers of two, which need no padding either.

The linear program sees only the histogram, so its size does not depend on
the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioflow.llm.stored import store
from folioflow.llm.tokens import text_encoder
from folioflow.session import run_dir


def cheapest_pattern(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The lengths that add up to ``size`` exactly at the least total price (infinite if none do).

    Returns the price and how often each length is used.
    """
    best = np.full(size + 1, np.inf)
    best[0] = 0
    last = np.zeros(size + 1, np.int64)
    for total in range(1, size + 1):
        usable = np.searchsorted(lengths, total, side="right")
        if usable:
            costs = best[total - lengths[:usable]] + prices[:usable]
            last[total] = costs.argmin()
            best[total] = costs[last[total]]
    pattern = np.zeros(len(lengths), np.int64)
    left = size
    while left and np.isfinite(best[size]):
        pattern[last[left]] += 1
        left -= lengths[last[left]]
    return float(best[size]), pattern


def choose_patterns(lengths: np.ndarray, counts: np.ndarray, size: int, max_columns: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Patterns that fill a sequence exactly, and how often to use each, to fill as many as possible.

    Solves the linear program "fill the most sequences with the counts there
    are" by the simplex method with generated columns, then rounds down and
    uses up what still fits.  ``max_columns`` bounds the columns generated;
    stopping early leaves more to be cut, never a wrong packing.
    """
    n = len(lengths)
    if not n:
        return np.zeros((0, 0), np.int64), np.zeros(0, np.int64)
    inverse, amount = np.eye(n), counts * (1 + 1e-7 * np.arange(1, n + 1))  # uneven amounts avoid ties
    value, basis = np.zeros(n), [None] * n  # None: a length left over
    place = {length: i for i, length in enumerate(lengths.tolist())}
    for i, length in enumerate(lengths.tolist()):  # start from pairs that fill a sequence
        j = place.get(size - length)
        if j is not None and i < j:
            few, many = (i, j) if amount[i] <= amount[j] else (j, i)
            inverse[many, few] = -1
            amount[many] -= amount[few]
            value[few], basis[few] = 1, np.bincount([i, j], minlength=n)
    for _ in range(max_columns):
        prices = value @ inverse
        if prices.min() < -1e-9:  # worth leaving more of one length over
            gain, pattern, column = 0.0, None, inverse[:, int(prices.argmin())].copy()
        else:
            cost, pattern = cheapest_pattern(lengths, np.maximum(prices, 0), size)
            if cost > 1 - 1e-6:
                break
            gain, column = 1.0, inverse @ pattern
        rising = column > 1e-9
        if not rising.any():
            break
        ratios = np.where(rising, amount / np.where(rising, column, 1), np.inf)
        row = int(ratios.argmin())
        step = ratios[row]
        amount = np.maximum(amount - step * column, 0)
        amount[row] = step
        pivot = inverse[row] / column[row]
        inverse -= np.outer(column, pivot)
        inverse[row] = pivot
        value[row], basis[row] = gain, pattern
    used = [(a, p) for a, p in zip(amount, basis) if p is not None]
    if not used:
        return np.zeros((0, n), np.int64), np.zeros(0, np.int64)
    patterns = np.array([p for _, p in used])
    times = np.floor(np.array([a for a, _ in used]) * (1 - 1e-6) + 1e-6).astype(np.int64)
    left = counts - times @ patterns
    for i, pattern in enumerate(patterns):  # rounding down leaves room for a few more
        needs = pattern > 0
        more = max(0, int((left[needs] // pattern[needs]).min()))
        times[i] += more
        left = left - more * pattern
    return patterns[times > 0], times[times > 0]


def layout(histogram: dict[int, int], size: int) -> tuple[list[tuple], list[tuple]]:
    """Where the documents of each length go, by rank within their length.

    Returns rows (length, from_rank, to_rank, sequence, per_sequence, offset):
    documents of these ranks fill sequences from ``sequence`` on, a few to
    each, from ``offset`` on.  Rows with ``per_sequence`` 0 are laid end to
    end instead, from position ``offset`` of the stretch that is cut.  The
    second list has that stretch's last cuts: (from, to, sequence).
    """
    whole = histogram.get(size, 0)
    rows = [(size, 0, whole, 0, 1, 0)] if whole else []
    lengths = np.array(sorted(k for k, v in histogram.items() if v and k < size), np.int64)
    counts = np.array([histogram[k] for k in lengths.tolist()], np.int64)
    rank, sequence = np.zeros(len(lengths), np.int64), whole
    for pattern, times in zip(*choose_patterns(lengths, counts, size)):
        offset = 0
        for i in np.flatnonzero(pattern).tolist():
            each, length = int(pattern[i]), int(lengths[i])
            start = int(rank[i])
            rows.append((length, start, start + each * int(times), sequence, each, offset))
            rank[i] += each * times
            offset += each * length
        sequence += int(times)
    position = 0
    for length, start, count in zip(lengths.tolist(), rank.tolist(), counts.tolist()):
        if count > start:
            rows.append((length, start, count, sequence, 0, position))
            position += (count - start) * length
    cuts, at = [], position // size * size
    sequence += position // size
    for bit in reversed(range(size.bit_length())):
        if (position % size) >> bit & 1:
            cuts.append((at, at + (1 << bit), sequence))
            at, sequence = at + (1 << bit), sequence + 1
    return rows, cuts


def token_rows(docs: DataFrame, path: str, encoder: Broadcast, size: int, separator: int = 0) -> DataFrame:
    """Encode each row's text, add the separator, and count rests of each length within the task.

    The rows are written to ``path``, a new folder, and read from there.

    ``whole_before`` and ``rest_before`` number the row's full sequences and
    its rest among those that the same task wrote earlier.
    """

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, whole, seen = TaskContext.get().partitionId(), 0, 0, [0] * size
        for batch in batches:
            at = 0
            for ids in encoder.value.batches(batch.column(1), separator):
                places = []
                for n in (pc.binary_length(ids).to_numpy() // 4).tolist():
                    full, rest = divmod(n, size)
                    places.append((part, row, n, whole, seen[rest]))
                    row, whole = row + 1, whole + full
                    seen[rest] += 1
                columns = [pa.array(x, kind) for x, kind in zip(zip(*places), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), *columns, ids], names)
                at += len(ids)

    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "part", "row", "doc_tokens", "whole_before", "rest_before", "ids"]
    schema = "doc_id long, part int, row long, doc_tokens long, whole_before long, rest_before long, ids binary"
    return store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode_rows, schema), path)


def pack(spark: SparkSession, docs: DataFrame, encoder: Broadcast, size: int = 1024, separator: int = 0) -> DataFrame:
    """Cut and pack every row of ``docs`` into sequences of at most ``size`` ids.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with
    the separator), ``sequence_id`` and ``offset`` in the sequence.  A null or
    empty text is the separator alone; a repeated row is packed as often as it
    comes; no documents give no pieces.  ``size`` must be a power of two.
    """
    rows = token_rows(docs, run_dir(spark, "sequence-packing"), encoder, size, separator)
    whole, rest = F.expr(f"doc_tokens div {size}"), F.col("doc_tokens") % size
    pieces = rows.select(
        "part",
        "row",
        F.explode(
            F.expr(
                f"transform(sequence(0, (doc_tokens - 1) div {size}), k -> named_struct("
                f"'start', k * {size}, 'length', least({size}, doc_tokens - k * {size}),"
                f" 'nth', if(doc_tokens - k * {size} >= {size}, whole_before + k, rest_before)))"
            )
        ).alias("piece"),
    ).select("part", "row", "piece.*")

    # Rank within a length over all tasks: what earlier tasks hold, plus the rank within the task.
    by_part = (
        rows.groupBy("part", rest.alias("length")).agg(F.count("*").alias("n")).where("length > 0")
        .unionByName(rows.groupBy("part").agg(F.sum(whole).alias("n")).select("part", F.lit(size).cast("long").alias("length"), "n"))
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    places, cuts = layout(counts, size)

    columns = "length long, from_rank long, to_rank long, first long, per_sequence long, at long"
    plan = F.broadcast(spark.createDataFrame(places, columns))  # a few rows per pattern, however many documents
    placed = (
        pieces.join(before, ["part", "length"])
        .withColumn("rank", F.col("before") + F.col("nth"))
        .join(plan, "length")
        .where("rank >= from_rank and rank < to_rank")
        .withColumn("nth", F.expr("rank - from_rank"))
    )
    ends = ", ".join(f"named_struct('low', {a}L, 'high', {b}L, 'sequence', {s}L)" for a, b, s in cuts)
    last = cuts[0][0] if cuts else -1
    stretch = (  # the sequences that a piece laid end to end reaches into
        f"flatten(transform(sequence((at + nth * length) div {size}, (at + nth * length + length - 1) div {size}),"
        f" k -> if(k * {size} = {last}L, array({ends or 'cast(null as struct<low:bigint,high:bigint,sequence:bigint>)'}),"
        f" array(named_struct('low', k * {size}, 'high', k * {size} + {size}, 'sequence', first + k)))))"
    )
    inside = (
        "array(named_struct('skip', 0L, 'length', length, 'sequence_id', first + nth div per_sequence,"
        " 'offset', at + nth % per_sequence * length))"
    )
    across = (
        f"transform(filter({stretch}, c -> c.low < at + nth * length + length and c.high > at + nth * length), c -> named_struct("
        "'skip', greatest(c.low - at - nth * length, 0L),"
        " 'length', least(c.high, at + nth * length + length) - greatest(c.low, at + nth * length),"
        " 'sequence_id', c.sequence, 'offset', greatest(at + nth * length - c.low, 0L)))"
    )
    cut = placed.select(
        "part", "row", "start", F.explode(F.expr(f"if(per_sequence > 0, {inside}, {across})")).alias("cut")
    ).select("part", "row", (F.col("start") + F.col("cut.skip")).alias("start"), "cut.length", "cut.sequence_id", "cut.offset")
    return rows.join(cut, ["part", "row"]).select(
        "doc_id",
        "start",
        "length",
        F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 1024 ids, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    pieces = pack(spark, docs, text_encoder(spark))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
