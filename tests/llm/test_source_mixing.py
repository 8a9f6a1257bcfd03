"""Targets against sharing step by step, and what the mix takes against the targets."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from folioflow.llm.source_mixing import mix


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; whatever is above its limit goes back and is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += share * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def by_source(rows):
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r["mix"].size * r["mix"].copies
    return taken


def test_taken_words_meet_the_targets(spark, make_docs):
    rng = random.Random(2)
    rows = [(i, "w \t" * rng.randint(0, 60), rng.choice(["a", "a", "a", "a", "b", "é", "Z", None])) for i in range(800)]
    rows += [(900, None, "a"), (901, "", "only empty"), (902, "one", "tiny")]
    docs = make_docs(rows)
    got = mix(spark, docs).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes)
    for r in got:
        assert r["mix"].target == pytest.approx(targets[r.source])
        assert r["mix"].source_size == sizes[r.source]
        assert r["mix"].copies <= 3 and r.value == "kept as it is"
    for source, taken in by_source(got).items():
        assert abs(taken - targets[source]) <= 30.5, source  # half of the longest document
    again = mix(spark, docs.repartition(5)).collect()
    assert sorted((r.doc_id, r["mix"].copies) for r in again) == sorted((r.doc_id, r["mix"].copies) for r in got)
    assert mix(spark, docs.limit(0)).count() == 0


def test_preferred_documents_come_more_often(spark, make_docs):
    docs = make_docs([(i, "w " * 10, "a" if i % 4 else "b") for i in range(4000)])
    got = mix(spark, docs, preference=F.when(F.col("doc_id") % 2 == 1, 3).otherwise(1)).collect()
    odd, even = (sum(r["mix"].copies for r in got if r.source == "a" and r.doc_id % 2 == k) for k in (1, 0))
    assert 2.5 < odd / 2 / even < 3.5  # of source a, two in three have odd ids
    assert abs(by_source(got)["a"] - got[1]["mix"].target) < 12 or got[1].source != "a"
