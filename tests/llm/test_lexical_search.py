"""Ranked word search against a plain score of every document."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from folioflow.llm.lexical_search import benchmark_matches, best_documents, ranked_documents, words


def plain_ranking(docs, items, top=10):
    """All documents scored for all items: {(item_id, rank): (doc_id, score)}."""
    held = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    number, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    in_docs = Counter(word for _, c in held for word in c)
    ranked = {}
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            norm = 10 + 90 * counts.total() * number // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * in_docs[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * norm))
                for w in set(words(text)) & counts.keys()
            )
            scores += [(-score, doc_id)] if score > 0 else []
        ranked |= {(item_id, i): (doc_id, -less) for i, (less, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return ranked


def found(frame):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in frame.collect()}


def test_words():
    assert words("Élan ÉLAN a_b-C3\n漢字, x") == ["Élan", "Élan", "a", "b", "c3", "漢字", "x"]
    assert words(None) == words("") == words(" .") == []


@pytest.mark.parametrize("seed", range(30))
def test_reading_lists_from_the_top_finds_the_best(seed):
    rng = np.random.default_rng(seed)
    size, top = int(rng.integers(1, 400)), int(rng.integers(1, 12))
    lists, full = [], np.zeros(size, np.int64)
    for _ in range(int(rng.integers(1, 7))):
        docs = rng.permutation(size)[: rng.integers(1, size + 1)]
        scores = np.sort(rng.integers(1, 30, len(docs)))[::-1]  # few values, many ties
        full[docs] += scores
        lists.append((docs, scores))
    docs, scores = best_documents(lists, size, top, page=2)
    assert (full[docs] == scores).all()
    bar = np.sort(full)[-min(top, size)]
    assert set(np.flatnonzero(full >= max(bar, 1))) <= set(docs.tolist())


def test_reading_stops_early():
    class Counted(np.ndarray):
        longest = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Counted.longest = max(Counted.longest, key.stop)
            return super().__getitem__(key)

    docs = np.arange(100_000)
    scores = np.concatenate([[1000] * 5, np.full(99_995, 3)])
    found, full = best_documents([(docs, scores.view(Counted)), (docs, scores)], 100_000, 5)
    assert sorted(found.tolist()) == [0, 1, 2, 3, 4] and (full == 2000).all()
    assert Counted.longest < 1000


def test_equals_scoring_every_document(spark, make_docs):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab cd ef gh ij kl mn op qr st".split(), k=rng.randrange(30))) for _ in range(300)]
    docs = [*enumerate(texts), (400, None), (401, ""), (402, "ab " * 20_000), (403, texts[0]), (404, texts[0])]
    items = [(1, "ab CD ab"), (2, "qr st zz"), (3, None), (4, "zz"), (5, ""), (None, "ij"), (7, "ab cd ef gh ij kl mn op qr st")]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = plain_ranking(docs, items)
    frame = make_docs(docs).repartition(7)
    assert found(ranked_documents(spark, frame, queries)) == want
    assert found(ranked_documents(spark, frame, queries, block_chars=10)) == want
    for empty in (ranked_documents(spark, frame.limit(0), queries), ranked_documents(spark, frame, queries.limit(0))):
        assert empty.count() == 0


def test_benchmark_texts(spark, odd):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").select(key, "text").collect()]
    assert found(benchmark_matches(spark, odd)) == plain_ranking(read("documents", "doc_id"), read("benchmark", "item_id"))
