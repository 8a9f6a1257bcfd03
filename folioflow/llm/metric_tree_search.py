"""Exact search for the largest inner products with a metric tree (M-tree) of paged nodes.

With one more component, all vectors get the same length, and then the largest
inner product with a query is the smallest distance from it.  The tree has
three levels: routing vectors, pages below them, and the vectors in a page.
Each level stores covering radii and distances to its parent, so that the
triangle inequality can rule out pages and vectors whose distance from the
query was never computed.

A query first searches the page it lies in.  The scores found there bound the
rest: only pages that can still hold a better vector are visited, the most
promising first, and every page visited can tighten the bound.

Queries are sent to the routing vectors, not pages to the queries: a page is
large and the queries from one page are few, so a page passes by all queries
of its routing vector at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.vectors import PAGE, distinct_points, matrix, nearest, pages, unpack, usable
from folioflow.session import run_dir

#: Distances are rounded; bounds give way by this share.
_SLACK = 1e-9
#: So many queries at most, or little more, are held by one task.
_HELD = 1 << 16


def lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component more, which brings all to the length of the longest."""
    return np.column_stack([points, np.sqrt(np.maximum(longest**2 - (points**2).sum(axis=1), 0))])


def away(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two matrices."""
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def reach(queries: np.ndarray, scores: np.ndarray, longest: float) -> np.ndarray:
    """How far from each query a vector with at least the given score can be."""
    far = np.sqrt(np.maximum((queries**2).sum(axis=1) + longest**2 - 2 * scores, 0))
    return far * (1 + _SLACK) + _SLACK * (1 + longest)


def visit(page: dict, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, longest: float, k: int) -> list[tuple]:
    """Search one page for a pack of queries: (query, node, score) of each query's best k + 1 there.

    ``floor`` is the score each query has to reach, and rises as better ones are found.
    """
    nodes, points = unpack(page["nodes"], page["points"])
    lengths = np.frombuffer(page["distances"], "<f8")
    at = np.column_stack([queries, np.zeros(len(queries))])
    limit = reach(queries, floor, longest)
    to_parent = away(at, np.frombuffer(page["parent"], "<f8")[None])[:, 0]
    open_ = np.abs(to_parent - page["to_parent"]) <= page["radius"] + limit
    found = []
    if open_.any():
        to_center = away(at, np.frombuffer(page["center"], "<f8")[None])[:, 0]
        for q in np.flatnonzero(open_ & (to_center <= page["radius"] + limit)):
            near = np.flatnonzero(np.abs(to_center[q] - lengths) <= limit[q])
            scores = points[near].astype(np.int64) @ queries[q].astype(np.int64)
            best = best_rows(scores, nodes[near], k + 1)
            best = best[scores[best] >= floor[q]]
            if len(best) > k:
                floor[q] = max(floor[q], scores[best[-1]])
            found += zip([int(ids[q])] * len(best), nodes[near[best]].tolist(), scores[best].tolist())
    return found


def search(
    spark: SparkSession, rows: DataFrame, asked: Column, k: int = 10, scale: int = 1024, routers: int = 64, page_rows: int = 2048
) -> DataFrame:
    """The k largest inner products with every row of (vec_id, embedding) that ``asked`` selects.

    Components count as floor(``scale`` * x).  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, a whole number; ties go to the smaller
    vec_id.  Null vectors, those with null or non-finite components and those
    of another length than most take no part.  The routing vectors are
    ``routers`` rows, the smallest by hash; every row is in the tree.
    """
    path = run_dir(spark, "metric-tree")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = usable(rows.where(finite), whole)
    distinct_points(vectors, asked, k).write.parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")
    square = F.aggregate("point", F.lit(0.0), lambda a, x: a + x * x)
    most, n_asked = points.agg(F.max(square), F.count_if("asked")).first()
    longest, strips = float(np.sqrt(most or 0.0)), n_asked // _HELD + 1
    sample = points.orderBy(F.xxhash64("node")).limit(routers).select("point").toArrow()
    routing = lifted(matrix(sample.column(0).combine_chunks()), longest) if len(sample) else np.zeros((1, 1))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = away(lifted(matrix(batch.column(2)), longest), routing)
                cell = far.argmin(axis=1)
                place = pa.array(far[np.arange(len(far)), cell].astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(cell), place, *batch.columns], ["cell", "place", "node", "asked", "point"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = []
            for page in batch.to_pylist():
                _, own = unpack(page["nodes"], page["points"])
                own, parent = lifted(own, longest), routing[page["cell"]]
                center = own[away(own, own.mean(axis=0)[None])[:, 0].argmin()]
                far = away(own, center[None])[:, 0]
                to_parent = float(away(center[None], parent[None])[0, 0])
                measured.append(
                    page
                    | {"parent": parent.tobytes(), "to_parent": to_parent, "center": center.tobytes()}
                    | {"radius": float(far.max()), "distances": far.tobytes()}
                )
            if measured:
                yield pa.RecordBatch.from_pylist(measured, pa.schema([(n, kinds[n]) for n in measured[0]]))

    kinds = {n: pa.int32() for n in ("part", "nth")} | {"cell": pa.int64(), "to_parent": pa.float64(), "radius": pa.float64()}
    kinds |= {n: pa.binary() for n in ("nodes", "asked", "points", "parent", "center", "distances")}
    placed = points.select("node", "asked", "point").mapInArrow(
        route, "cell long, place long, node long, asked boolean, point array<double>"
    )
    tree = f"{PAGE}, parent binary, to_parent double, center binary, radius double, distances binary"
    pages(placed, page_rows, measure, tree).write.parquet(f"{path}/pages")
    stored = spark.read.parquet(f"{path}/pages")
    extent = stored.groupBy("cell").agg(F.max(F.col("to_parent") + F.col("radius")).alias("radius")).collect()  # a row per routing vector

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each query's own page, then send it to every routing vector that can still matter."""
        for batch in batches:
            for page in batch.to_pylist():
                flags = np.frombuffer(page["asked"], np.uint8) == 1
                if not flags.any():
                    continue
                ids, queries = (x[flags] for x in unpack(page["nodes"], page["points"]))
                floor = np.full(len(ids), -float(longest**2) - 1)
                visit(page, ids, queries, floor, longest, k)
                limit = reach(queries, floor, longest)
                at, packs = np.column_stack([queries, np.zeros(len(queries))]), []
                for cell, radius in extent:
                    some = away(at, routing[cell][None])[:, 0] <= radius * (1 + _SLACK) + limit
                    if some.any():
                        packs.append((cell, *(x[some].tobytes() for x in (ids, queries, floor))))
                if packs:
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*packs), [pa.int64(), *[pa.binary()] * 3])]
                    yield pa.RecordBatch.from_arrays(columns, ["cell", "queries", "wanted", "floor"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the queries of a cell, which come first, and search its pages for them as these pass by."""
        place, packs = None, []
        for batch in batches:
            found = []
            for here, rows in groupby(batch.to_pylist(), lambda row: (row["cell"], row["strip"])):
                if here != place:
                    place, packs = here, []
                there = []
                for row in rows:
                    if row["queries"] is None:
                        there.append(row)
                    else:
                        packs.append((*unpack(row["queries"], row["wanted"]), np.frombuffer(row["floor"], "<f8").copy()))
                if not there:
                    continue
                centers = np.stack([np.frombuffer(page["center"], "<f8") for page in there])
                radii = np.array([page["radius"] for page in there])
                for ids, queries, floor in packs:
                    gaps = away(np.column_stack([queries, np.zeros(len(queries))]), centers) - radii
                    for nth in gaps.min(axis=0).argsort():
                        found += visit(there[nth], ids, queries, floor, longest, k)
            if found:
                columns = [pa.array(x, pa.int64()) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "node", "score"])

    packs = stored.mapInArrow(start, "cell long, queries binary, wanted binary, floor binary")
    packs = packs.withColumn("strip", F.pmod(F.xxhash64("queries"), F.lit(strips)))
    pairs = (
        stored.drop("part", "nth", "asked")
        .withColumn("strip", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(strips - 1).cast("long"))))
        .unionByName(packs, allowMissingColumns=True)
        .repartition("cell", "strip")
        .sortWithinPartitions("cell", "strip", F.col("queries").isNull())
    )
    found = pairs.mapInArrow(compare, "query long, node long, score long")
    return nearest(found, points, vectors, asked, k, F.desc("score"))


def largest_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 largest inner products in ``embeddings`` with every hundredth vector."""
    return search(spark, spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
