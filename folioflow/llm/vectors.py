"""What the vector searches share: usable vectors, copies as one, pages of rows, and the final ranking."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered by the smallest vec_id of their copies.
PAGE = "part int, nth int, cell long, nodes binary, asked binary, points binary"


def usable(rows: DataFrame, values: Column) -> DataFrame:
    """``vec_id`` and ``point``: vectors without null or non-finite components, of the commonest length."""
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.select(F.col("vec_id").cast("long"), values.alias("point")).where("vec_id is not null").where(whole & (F.size(values) > 0))
    length = found.groupBy(F.size("point").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("point") == (length["n"] if length else 0))


def distinct_points(vectors: DataFrame, asked: Column, k: int) -> DataFrame:
    """One row per different vector: ``node`` (its smallest id), ``ids``, ``asked`` (whether a query has it).

    A search for k neighbours needs no more than the k + 1 smallest ids of
    equal vectors, so that many are kept.  They are picked before rows move,
    and so a vector that a third of the table repeats is no burden.
    """
    nth = F.row_number().over(Window.partitionBy("point").orderBy("vec_id"))
    few = vectors.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    ids = few.groupBy("point").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    queries = vectors.where(asked).select("point").distinct().withColumn("asked", F.lit(True))
    return ids.join(queries, "point", "left").select(
        F.element_at("ids", 1).alias("node"), "ids", F.coalesce("asked", F.lit(False)).alias("asked"), "point"
    )


def matrix(column: pa.Array, kind: str = "<f8") -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def pages(rows: DataFrame, page_rows: int, finish: Callable = iter, kind: str = PAGE) -> DataFrame:
    """Rows (cell, place, node, asked, point), dealt in order of cell and place, as pages of one cell each.

    A page's ``nodes`` holds the node number of each row, ``asked`` a 1 where a
    query has it, and ``points`` its vectors as doubles.  Pages have at most
    ``page_rows`` rows however many a cell has.  ``finish`` may add to the
    batches of pages in the task that fills them; ``kind`` is what it returns.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth, held = TaskContext.get().partitionId(), 0, []

        def page() -> pa.RecordBatch:
            cell = held[0][0]
            blobs = [np.concatenate([h[i] for h in held]).tobytes() for i in (1, 2, 3)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 3]
            columns = [pa.array([v], k) for v, k in zip((part, nth, cell, *blobs), kinds)]
            return pa.RecordBatch.from_arrays(columns, ["part", "nth", "cell", "nodes", "asked", "points"])

        for batch in batches:
            if not len(batch):
                continue
            cells, node = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            asked = batch.column(3).to_numpy(zero_copy_only=False).astype(np.uint8)
            points = matrix(batch.column(4))
            ends = np.flatnonzero(np.diff(cells)) + 1
            for a, b in zip([0, *ends.tolist()], [*ends.tolist(), len(cells)]):
                while a < b:
                    if held and (held[0][0] != cells[a] or sum(len(h[1]) for h in held) >= page_rows):
                        yield page()
                        nth, held = nth + 1, []
                    room = page_rows - sum(len(h[1]) for h in held)
                    some = slice(a, min(b, a + room))
                    held.append((int(cells[a]), node[some].astype("<i8"), asked[some], points[some]))
                    a += room
        if held:
            yield page()

    order = ["cell", "place", "node"]
    return rows.select(*order, "asked", "point").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda batches: finish(fill(batches)), kind)


def nearest(found: DataFrame, points: DataFrame, vectors: DataFrame, asked: Column, k: int, best: Column) -> DataFrame:
    """The k best neighbours of every query, from scored pairs (query, node, score) of different vectors.

    Pairs may repeat.  Each node stands for all its copies, and a query is no
    neighbour of itself.  ``best`` is the order of scores; ties go to the
    smaller vec_id.
    """
    first = Window.partitionBy("query").orderBy(best, "node")
    few = found.distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k + 1).drop("rank")
    expanded = few.join(points.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("query").orderBy(best, "vec_id")
    few = expanded.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k + 1).drop("rank")
    queries = vectors.where(asked).select(F.col("vec_id").alias("query_id"), "point").join(points.select("point", F.col("node").alias("query")), "point")
    each = queries.select("query_id", "query").join(few, "query").where("query_id != vec_id")
    first = Window.partitionBy("query_id").orderBy(best, "vec_id")
    return each.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def unpack(nodes: bytes, *blobs: bytes) -> list[np.ndarray]:
    """Node numbers of a page or pack, and its matrices of doubles with a row for each."""
    ids = np.frombuffer(nodes, "<i8")
    return [ids, *(np.frombuffer(blob, "<f8").reshape(len(ids), -1) for blob in blobs)]
