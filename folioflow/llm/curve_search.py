"""Approximate nearest neighbours along several shifted Hilbert curves.

Vectors are projected to their main axes, turned and shifted at random, and
put in the order of a Hilbert curve, once for each of several curves.  Near
vectors tend to be near on some curve.  Each curve is stored as pages of rows
in order; a query is compared, on the original vectors, with the pages around
its own on every curve, and the best of all curves make the answer.

A window is a share of the curve, not a number of rows: for vectors without
much structure, the neighbours found in a window of fixed length would thin
out as the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioflow.llm.vectors import distinct_points, matrix, nearest, pages, unpack, usable
from folioflow.session import run_dir


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on a Hilbert curve of each row of whole numbers below 2 ** bits.

    Walks down the levels of the curve: at each, the orientation of the cube
    is undone by exchanging or mirroring the lower bits of the axes, and the
    Gray code of the corner gives the next digits of the key.
    """
    axes = cells.astype(np.int64).T.copy()
    n = len(axes)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(n):
            high = axes[axis] >> level & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(high, below, swap)
            axes[axis] ^= swap if axis else 0
    for axis in range(1, n):
        axes[axis] ^= axes[axis - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


def fit_curves(sample: np.ndarray, curves: int, axes: int, bits: int, seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each curve, a matrix and a shift that bring vectors into the cube of side 2 ** bits."""
    rng = np.random.default_rng(seed)
    middle = sample.mean(axis=0)
    spread, main = np.linalg.eigh(np.cov((sample - middle).T, bias=True).reshape(sample.shape[1], -1))
    main = main[:, np.argsort(-spread)[:axes]]
    fitted = []
    for _ in range(curves):
        turned = main @ np.linalg.qr(rng.normal(size=(main.shape[1],) * 2))[0]
        placed = (sample - middle) @ turned
        low, width = placed.min(axis=0), np.maximum(np.ptp(placed, axis=0), 1e-12)
        scale = 2**bits / 2 / width
        fitted.append((turned * scale, (rng.uniform(0, width) - low - middle @ turned) * scale))
    return fitted


def search(
    spark: SparkSession,
    rows: DataFrame,
    asked: Column,
    k: int = 10,
    curves: int = 8,
    share: float = 0.2,
    axes: int = 12,
    bits: int = 4,
    page_rows: int = 2048,
    sample_rows: int = 16384,
) -> DataFrame:
    """The k nearest neighbours found for every row of (vec_id, embedding) that ``asked`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance.  Null and zero vectors, those with null or non-finite
    components, and those of another length than most take no part; rows with
    equal vectors are neighbours at distance 0.  Each query sees ``share`` of
    every curve.  The curves are fitted on at most ``sample_rows`` vectors;
    all vectors are on them.
    """
    path = run_dir(spark, "curve-search")
    vectors = usable(rows, F.col("embedding").cast("array<double>")).where(F.exists("point", lambda x: x != 0))
    distinct_points(vectors, asked, k).write.parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")
    sample = points.orderBy(F.xxhash64("node")).limit(sample_rows).select("point").toArrow()
    fitted = fit_curves(matrix(sample.column(0).combine_chunks()), curves, axes, bits) if len(sample) else []

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column(2)) if len(batch) else None
            for curve, (turn, shift) in enumerate(fitted if len(batch) else []):
                keys = hilbert_keys(np.clip(own @ turn + shift, 0, 2**bits - 1).astype(np.int64), bits)
                on = pa.array(np.full(len(batch), curve))
                yield pa.RecordBatch.from_arrays([on, pa.array(keys), *batch.columns], ["cell", "place", "node", "asked", "point"])

    placed = points.select("node", "asked", "point").mapInArrow(
        place, "cell long, place long, node long, asked boolean, point array<double>"
    )
    pages(placed, page_rows).write.parquet(f"{path}/pages")
    stored = spark.read.parquet(f"{path}/pages")
    number = F.row_number().over(Window.partitionBy("cell").orderBy("part", "nth"))
    numbers = stored.select("part", "nth", "cell").withColumn("page", number)
    reach = numbers.groupBy("cell").agg(F.ceil(F.count("*") * share / 2).alias("reach"))

    def queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, own = [], []
            for page in batch.to_pylist():
                ids, points = unpack(page["nodes"], page["points"])
                asked = np.frombuffer(page["asked"], np.uint8) == 1
                nodes.append(ids[asked].tobytes())
                own.append(points[asked].tobytes())
            blobs = [pa.array(x, pa.binary()) for x in (nodes, own)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *blobs], ["part", "nth", "queries", "wanted"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, there = unpack(pair["nodes"], pair["points"])
                near, here = unpack(pair["queries"], pair["wanted"])
                squares = (here**2).sum(axis=1)[:, None] + (there**2).sum(axis=1) - 2 * here @ there.T
                last = np.partition(squares, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
                a, b = np.nonzero(squares <= last[:, None] + 1e-9 * (1 + np.abs(last[:, None])))
                scores = np.sqrt(((here[a] - there[b]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(near[a]), pa.array(ids[b]), pa.array(scores)], ["query", "node", "score"])

    packs = stored.select("part", "nth", "nodes", "asked", "points").mapInArrow(queries, "part int, nth int, queries binary, wanted binary")
    visits = (
        packs.where("octet_length(queries) > 0")
        .join(numbers, ["part", "nth"])
        .join(reach, "cell")
        .select("cell", F.explode(F.sequence(F.col("page") - F.col("reach"), F.col("page") + F.col("reach"))).alias("page"), "queries", "wanted")
    )
    pairs = stored.join(numbers.drop("cell"), ["part", "nth"]).join(visits, ["cell", "page"])
    found = pairs.select("nodes", "points", "queries", "wanted").mapInArrow(compare, "query long, node long, score double")
    return nearest(found, points, vectors, asked, k, F.col("score"))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest neighbours in ``embeddings`` of every hundredth vector."""
    return search(spark, spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
