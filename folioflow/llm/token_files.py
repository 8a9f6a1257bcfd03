"""Token ids of a corpus in grammar-compressed files that can be read at any place.

Documents are encoded in ascending order of id and cut into shards.  In each
shard, frequent pairs of neighbouring ids are replaced by new symbols, again
and again (Re-Pair); the file keeps what is left, the pair behind each new
symbol, and the number of ids each symbol stands for.  With those lengths a
reader finds and decodes any stretch without expanding what lies before it.

The files are a Parquet table with one row per shard, so any store that
Spark writes to can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioflow.llm.tokens import text_encoder
from folioflow.session import run_dir

_SHARD = (
    "part int, shard int, first_id long, n_ids long, doc_ids array<long>, doc_ends array<long>,"
    " first_symbol long, pairs binary, lengths binary, body binary"
)

#: Slots for counting pairs, as a power of two: some ten for each pair that a shard holds often.
_SLOT_BITS = 18


def _disjoint(pairs: np.ndarray, counts: np.ndarray) -> list[int]:
    """The most frequent pairs of which no two can overlap: no symbol both ends one and begins one."""
    begins, ends, chosen = set(), set(), []
    order = np.argsort(-counts, kind="stable")
    for i, pair in zip(order.tolist(), pairs[order].tolist()):
        left, right = pair >> 32, pair & 0xFFFFFFFF
        if left != right and left not in ends and right not in begins:
            begins.add(left)
            ends.add(right)
            chosen.append(i)
        elif left == right and left not in ends and left not in begins:
            begins.add(left)
            ends.add(left)
            chosen.append(i)
    return chosen


def compress(ids: np.ndarray, min_count: int = 16, max_rounds: int = 12) -> tuple[np.ndarray, np.ndarray, int]:
    """The ids as symbols, the pair behind each new symbol, and the number of the first new symbol.

    Each round counts neighbouring pairs and replaces every occurrence of
    those seen ``min_count`` times or more, most frequent first, as long as
    they cannot overlap.  A pair once found to be rarer never gets frequent,
    so later rounds look only at pairs with a new symbol and at those left
    undecided.  Pairs are counted in hashed slots, one pair to a slot; the
    next round hashes differently, so a pair that lost its slot is counted
    then.  It ends when a round saves under one per cent.
    """
    body = ids.astype(np.int64)
    first = int(body.max()) + 1 if len(body) else 0
    pairs = [np.empty((0, 2), np.int64)]
    new = first
    rest = 1 << _SLOT_BITS  # a slot more, for pairs that lost theirs or have to wait
    holder = np.zeros(rest + 1, np.int64)
    at = np.arange(len(body) - 1)  # where the pairs begin that may be frequent
    for nth_round in range(max_rounds):
        if not len(at):
            break
        left, right = body[at], body[at + 1]
        codes = left << 32 | right
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * nth_round)
        slots = (codes.view(np.uint64) * factor >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        same = np.flatnonzero(left == right)
        if len(same):  # in a run of one symbol, only every second pair can be replaced
            nth = np.arange(len(same))
            opens = np.diff(at[same], prepend=-2) != 1
            slots[same[(nth - np.maximum.accumulate(np.where(opens, nth, 0))) % 2 == 1]] = rest
        holder[slots] = codes
        slots[holder[slots] != codes] = rest
        counts = np.bincount(slots, minlength=rest)
        often = np.flatnonzero(counts[:rest] >= min_count)
        if not len(often):
            break
        chosen = often[_disjoint(holder[often], counts[often])]
        fate = np.zeros(rest + 1, np.int64)  # of a slot's pair: its new symbol, 0 if it is rare, -1 if undecided
        fate[often] = fate[rest] = -1
        fate[chosen] = np.arange(new, new + len(chosen))
        made = fate[slots]
        hits = np.flatnonzero(made > 0)
        where = at[hits]
        body[where] = made[hits]
        again = np.zeros(len(body), bool)
        again[at] = made != 0
        again[np.maximum(where - 1, 0)] = True
        keep = np.ones(len(body), bool)
        keep[where + 1] = False
        body = body[keep]
        at = np.flatnonzero(again[keep][:-1])
        pairs.append(np.stack([holder[chosen] >> 32, holder[chosen] & 0xFFFFFFFF], axis=1))
        new += len(chosen)
        if len(where) < 0.01 * len(body):
            break
    return body, np.concatenate(pairs), first


def symbol_lengths(pairs: np.ndarray, first: int) -> np.ndarray:
    """Ids behind each new symbol; a pair holds only symbols made before it."""
    lengths = np.ones(len(pairs), np.int64)
    known = 0
    while known < len(pairs):  # one step per round of the compression
        newest = pairs[known:].max(axis=1) - first
        ready = known + int(np.argmax(np.r_[newest >= known, True]))
        for side in pairs[known:ready].T:
            lengths[known:ready] += np.where(side >= first, lengths[np.maximum(side - first, 0)], 1)
        lengths[known:ready] -= 1
        known = ready
    return lengths


def expand(symbols: np.ndarray, pairs: np.ndarray, first: int) -> np.ndarray:
    """The ids behind a row of symbols.  In a long row, each new symbol is expanded once and copied from there."""
    if len(symbols) > first + len(pairs) > first:
        known = expand(np.arange(first + len(pairs)), pairs, first).astype("<u4")
        ends = 4 * np.cumsum(np.r_[0, np.ones(first, np.int64), symbol_lengths(pairs, first)])
        blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(known)])
        return np.frombuffer(blobs.take(pa.array(symbols)).buffers()[2], "<u4")
    while (made := symbols >= first).any():
        sizes = 1 + made
        starts = np.cumsum(sizes) - sizes
        longer = np.repeat(symbols, sizes)
        both = pairs[symbols[made] - first]
        longer[starts[made]], longer[starts[made] + 1] = both[:, 0], both[:, 1]
        symbols = longer
    return symbols


def read_span(shard: dict, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a shard row, expanding only the symbols that cover them."""
    first = shard["first_symbol"]
    pairs = np.frombuffer(shard["pairs"], "<u4").reshape(-1, 2).astype(np.int64)
    lengths = np.frombuffer(shard["lengths"], "<u4").astype(np.int64)
    body = np.frombuffer(shard["body"], "<u4").astype(np.int64)
    if stop <= start:
        return body[:0]
    made = body >= first
    sizes = np.ones(len(body), np.int64)
    sizes[made] = lengths[body[made] - first]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, [start, stop - 1], side="right")
    skipped = start - (ends[low] - sizes[low])
    return expand(body[low : high + 1], pairs, first)[skipped : skipped + stop - start]


def write_token_files(docs: DataFrame, path: str, encoder: Broadcast, end_id: int = 2, shard_ids: int = 1 << 20) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of doc_id.

    A null or empty text has the end id only; repeated rows are kept, and rows
    without doc_id come first.  A shard is closed at the first document that
    brings it to ``shard_ids`` ids.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        written, shard, size, ids, doc_ids = 0, 0, 0, [], []

        def row() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), "<u4")
            body, pairs, first = compress(flat)
            values = {
                "part": part, "shard": shard, "first_id": written, "n_ids": len(flat), "doc_ids": doc_ids,
                "doc_ends": np.cumsum([len(x) // 4 for x in ids]).tolist(), "first_symbol": first,
                "pairs": pairs.astype("<u4").tobytes(), "lengths": symbol_lengths(pairs, first).astype("<u4").tobytes(),
                "body": body.astype("<u4").tobytes(),
            }
            return pa.RecordBatch.from_pylist([values], schema)

        for batch in batches:
            encoded = (one for some in encoder.value.batches(batch.column(1), end_id) for one in some.to_pylist())
            for doc_id, one in zip(batch.column(0).to_pylist(), encoded):
                ids.append(one)
                doc_ids.append(doc_id)
                size += len(ids[-1]) // 4
                if size >= shard_ids:
                    yield row()
                    written, shard, size, ids, doc_ids = written + size, shard + 1, 0, [], []
        if ids:
            yield row()

    long, blob = pa.int64(), pa.binary()
    schema = pa.schema(
        [("part", pa.int32()), ("shard", pa.int32()), ("first_id", long), ("n_ids", long)]
        + [("doc_ids", pa.list_(long)), ("doc_ends", pa.list_(long)), ("first_symbol", long)]
        + [("pairs", blob), ("lengths", blob), ("body", blob)]
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, _SHARD).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``.

    The ids are little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                flat = read_span(shard, 0, shard["n_ids"]).astype("<u4")
                ends = shard["doc_ends"]
                starts = [0, *ends[:-1]]
                ids = [flat[a:b].tobytes() for a, b in zip(starts, ends)]
                places = pa.array([shard["first_id"] + a for a in starts], pa.int64())
                docs = pa.array(shard["doc_ids"], pa.int64())
                yield pa.RecordBatch.from_arrays([docs, places, pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    shards = spark.read.schema(_SHARD).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per writing task
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = shards.join(F.broadcast(before), "part").withColumn("first_id", F.col("first_id") + F.col("before"))
    return placed.select(shards.columns).mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Write ``documents`` as token files, read them back, and give place, length and checksum of each document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    path = run_dir(spark, "token-files")
    write_token_files(docs, path, text_encoder(spark))
    n_tokens = F.octet_length("ids").cast("long") / 4
    return read_token_files(spark, path).select(
        "doc_id", "start", n_tokens.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
