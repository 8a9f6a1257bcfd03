"""Vector searches against a comparison with every vector."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from folioflow.llm.curve_search import hilbert_keys, near_vectors, search
from folioflow.llm.metric_tree_search import search as products

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, k, score, best):
    """(query, vec_id, score) of the k best, ties to the smaller id."""
    out = []
    for q, a in rows:
        if q % 100 == 0:
            ranked = sorted(((best * score(a, b), v) for v, b in rows if v != q))[:k]
            out += [(q, i + 1, v, best * s) for i, (s, v) in enumerate(ranked)]
    return out


def odd_vectors(seed=3, n=400):
    """Vectors in groups, with copies, and unusable ones."""
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(8, 6))
    rows = [(i * 7, (middle[i % 8] + rng.normal(size=6) / 5).astype("f4").tolist()) for i in range(n)]
    same = rows[0][1]
    good = rows + [(10_000 + i * 50, same) for i in range(60)]
    bad = [(1, None), (100, []), (200, [None] * 6), (300, [float("nan")] * 6), (500, [float("inf")] + same[1:]), (600, same[:3])]
    return good, bad


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * axes), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_whole_curve_is_exact_on_odd_rows(spark):
    good, bad = odd_vectors()
    rows = spark.createDataFrame([(i, v, 0) for i, v in good + bad + [(400, [0.0] * 6)]], SCHEMA)
    got = search(spark, rows, F.col("vec_id") % 100 == 0, k=5, share=2.0, page_rows=64).collect()
    want = plain(good, 5, lambda a, b: float(np.sqrt(((np.array(a) - np.array(b)) ** 2).sum())), 1)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == sorted(w[:3] for w in want)
    scores = {w[:2]: w[3] for w in want}
    assert all(r.score == pytest.approx(scores[r.query_id, r["rank"]]) for r in got)
    assert search(spark, rows.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_recall(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    rows = spark.read.parquet(os.path.join(tables, "embeddings.parquet")).toPandas()
    points = np.stack(rows.embedding).astype(float)
    got = {(r.query_id, r.vec_id) for r in near_vectors(spark, tables).collect()}
    hits = total = 0
    for at in np.flatnonzero(rows.vec_id % 100 == 0):
        far = ((points - points[at]) ** 2).sum(axis=1)
        far[at] = np.inf
        best = rows.vec_id.to_numpy()[np.argsort(far)[:10]]
        hits += sum((rows.vec_id[at], v) in got for v in best)
        total += 10
    assert hits >= 0.9 * total


@pytest.mark.parametrize("routers, page_rows", [(1, 1000), (9, 16)])
def test_products_are_exact_on_odd_rows(spark, routers, page_rows):
    good, bad = odd_vectors()
    good = [*good, (400, [0.0] * 6), (401, [0.0001] * 6), (800, [50.0] + good[5][1][1:])]
    rows = spark.createDataFrame([(i, v, 0) for i, v in good + bad], SCHEMA)
    got = products(spark, rows, F.col("vec_id") % 100 == 0, k=5, routers=routers, page_rows=page_rows).collect()
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in good]
    want = plain(whole, 5, lambda a, b: sum(x * y for x, y in zip(a, b)), -1)
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == sorted(want)
    assert products(spark, rows.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def sent_to_python(plan):
    """Bytes that a finished plan passed to Python tasks."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return sent_to_python(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return sent_to_python(plan.plan())
    sent = plan.metrics().get("pythonDataSent")
    own = sent.get().value() if sent.isDefined() else 0
    return own + sum(sent_to_python(plan.children().apply(i)) for i in range(plan.children().size()))


def test_pages_are_not_copied_for_each_page_of_queries(spark):
    points = np.random.default_rng(1).normal(size=(2000, 16))
    rows = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], SCHEMA)
    found = products(spark, rows, F.col("vec_id") % 10 == 0, k=3, routers=4, page_rows=20)
    assert len(found.collect()) == 600
    assert 0 < sent_to_python(found._jdf.queryExecution().executedPlan()) < 10 * points.nbytes
