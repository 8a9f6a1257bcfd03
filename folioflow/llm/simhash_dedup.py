"""Near-duplicate documents by SimHash fingerprints, found exactly with vantage-point trees.

Two documents are linked if their 64-bit fingerprints differ in at most a few
bits.  Equal fingerprints count as one point.  With two bits that may differ,
one of three blocks of bits is equal, so points are dealt by the value of each
block, and every value has a tree of its own.  An inner node holds a vantage
fingerprint and a radius, and points within the radius go one way, the others
the other way.  By the triangle inequality only points whose distance from the
vantage is within the bound of the radius can have partners on the other side,
so only those also visit it, as guests.  Each leaf then links what it holds.
The upper levels of a large tree are grown by Spark, the rest of it and small
trees within a task.  The result is exact: it equals a comparison of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioflow.llm.components import components
from folioflow.session import run_dir


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included.

    A-Z count as a-z; words end at ASCII white space; a shingle's words are
    joined by a space and hashed by XXH64 with seed 42.  A bit is set if more
    than half the hashes have it.  A text of fewer words is one shingle; one
    without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    hashes = [xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of each row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def distances(points: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ one).astype(np.int64)


def grow_tree(points: np.ndarray, leaf_rows: int, bits: int) -> list[tuple]:
    """Nodes (vantage, radius, inner child, outer child); a child below zero is leaf -1 - child.

    A node is split at the median distance while it holds over ``leaf_rows``
    points and a split makes both sides smaller, guests counted.
    """
    nodes, leaves = [], 0

    def grow(own: np.ndarray) -> int:
        nonlocal leaves
        if len(own) > leaf_rows:
            for vantage in own[:: max(1, len(own) // 8)][:8]:
                far = distances(own, vantage)
                radius = int(np.median(far))
                if max((far <= radius + bits).sum(), (far > radius).sum()) < 0.9 * len(own):
                    at = len(nodes)
                    nodes.append(None)
                    nodes[at] = (vantage, radius, grow(own[far <= radius]), grow(own[far > radius]))
                    return at
        leaves += 1
        return -leaves

    grow(points)
    return nodes


def route(points: np.ndarray, nodes: list[tuple], bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves and, for each, the places in ``points`` of what it gets: its own points and guests."""
    todo = [(0 if nodes else -1, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, at, own = todo.pop()
        if node < 0:
            yield -1 - node, at
        elif len(at):
            vantage, radius, inner, outer = nodes[node]
            far = distances(points[at], vantage)
            near = far <= radius + bits  # beyond the radius: as a guest
            todo.append((inner, at[near], own[near] & (far[near] <= radius)))
            rest = np.where(own, far > radius, far > radius - bits)
            todo.append((outer, at[rest], own[rest]))


def link(points: np.ndarray, bits: int) -> np.ndarray:
    """For each point, the place of the first one that it reaches by steps of at most ``bits`` bits."""
    first, rest = np.arange(len(points)), np.arange(len(points))
    while len(rest):
        seed, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for one in front[:64]:
                near |= np.bitwise_count(points[rest] ^ points[one]) <= bits
            front = np.concatenate([front[64:], rest[near]])
            first[rest[near]] = seed
            rest = rest[~near]
    return first


def deal(points: DataFrame, bits: int, task_rows: int) -> DataFrame:
    """Deals (fingerprint, doc_id) to cells where all partners meet: ``cell``, ``fingerprint``, ``doc_id``.

    Points that share a block of bits share a cell.  Cells of more than
    ``task_rows`` points are split at a vantage point, all at once, level by
    level, as long as that makes them smaller.  Cells are named by hashes; two
    that share a name are only searched together.
    """
    edges = [64 * i // (bits + 1) for i in range(bits + 2)]
    blocks = [
        F.xxhash64(F.lit(low), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low))
        for low, high in zip(edges, edges[1:])
    ]
    # ``own`` is false for guests; ``among`` is how many points the cell above held.
    cells = points.select(
        F.explode(F.array(*blocks)).alias("cell"), "fingerprint", "doc_id", F.lit(True).alias("own"), F.lit(None).cast("long").alias("among")
    )
    level = 0
    while True:
        level += 1
        vantage = F.max_by("fingerprint", F.xxhash64(F.lit(level), "fingerprint"))
        sizes = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("among").alias("above"), vantage.alias("vantage"))
        large = sizes.where((F.col("n") > task_rows) & (F.col("above").isNull() | (F.col("n") < 0.9 * F.col("above")))).checkpoint()
        if large.isEmpty():
            return cells.select("cell", "fingerprint", "doc_id")
        far = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
        split = cells.join(large.drop("above"), "cell").withColumn("far", far)
        radius = split.groupBy("cell").agg(F.floor(F.percentile("far", 0.5)).alias("radius"))
        inside = F.col("far") <= F.col("radius")
        beyond = F.when(F.col("own"), ~inside).otherwise(F.col("far") > F.col("radius") - bits)
        sides = F.array(
            F.when(F.col("far") <= F.col("radius") + bits, F.struct(F.lit(0).alias("side"), (F.col("own") & inside).alias("own"))),
            F.when(beyond, F.struct(F.lit(1).alias("side"), "own")),
        )
        children = split.join(radius, "cell").select("cell", "fingerprint", "doc_id", "n", F.explode(F.array_compact(sides)).alias("to"))
        children = children.select(F.xxhash64("cell", "to.side", F.lit(level)).alias("cell"), "fingerprint", "doc_id", "to.own", F.col("n").alias("among"))
        cells = cells.join(large, "cell", "left_anti").unionByName(children).checkpoint()


def links(points: DataFrame, bits: int, task_rows: int = 8192, leaf_rows: int = 256) -> DataFrame:
    """Pairs ``a``, ``b`` of doc_ids that connect all (fingerprint, doc_id) within ``bits`` bits of each other."""

    def link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column(0).offsets.to_numpy()
            prints, ids = (column.values.to_numpy() for column in batch.columns)
            found = [np.zeros((2, 0), np.int64)]
            for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
                order = start + np.argsort(ids[start:end])
                own, names = prints[order].view(np.uint64), ids[order]
                for _, at in route(own, grow_tree(own, leaf_rows, bits), bits):
                    first = at[link(own[at], bits)]
                    linked = first != at
                    if linked.any():
                        found.append(np.stack([names[at[linked]], names[first[linked]]]))
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in np.concatenate(found, axis=1)], ["a", "b"])

    cells = deal(points, bits, task_rows).groupBy("cell").agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("doc_id").alias("ids"))
    return cells.where("size(ids) > 1").select("prints", "ids").mapInArrow(link_cells, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The group of near-duplicates that each row of ``docs`` belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that the row reaches over links,
    itself included.  Null and empty texts have fingerprint zero and are
    linked like any other.  Repeated rows each return; rows without doc_id
    reach the ids that share their fingerprint.
    """
    path = run_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = components(links(points.where("doc_id is not null"), bits))
    groups = points.join(roots, points["doc_id"] == roots["node"], "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("root", "doc_id").alias("component_id")
    )
    return prints.join(groups, prints["fingerprint"] == groups["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id; all columns stay.

    Of rows that share a doc_id one stays.  Rows without doc_id all stay.
    """
    groups = near_duplicates(spark, docs, shingle, bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("of")).distinct()
    nth = F.row_number().over(Window.partitionBy("row.doc_id").orderBy("row.doc_id"))
    rows = docs.select(F.struct("*").alias("row")).join(kept, F.col("row.doc_id") == F.col("of"), "left")
    rows = rows.withColumn("nth", nth).where("row.doc_id is null or (of is not null and nth = 1)")
    return rows.select("row.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: shingles of three words, at most two differing bits."""
    return near_duplicates(spark, spark.read.parquet(f"{tables}/documents.parquet"))
