"""Ranked search by words: the documents that fit each query text best.

Each word of a query scores the documents that hold it by how rare it is, how
often it occurs there and how long the document is.  Documents are dealt to
blocks, and in each block the no-random-access algorithm ranks them: every
query word has a list of its documents, highest score first, and the lists are
read from the top, side by side.  What has been read gives a document's least
score, and the next entries of the lists still to come give its greatest.
Reading ends when no other document can reach the best ones, equal scores
included, and the scores of these are complete.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioflow.llm.stored import store
from folioflow.session import run_dir

#: A word is a run of digits, ASCII letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    """The words of a text in order, A-Z in lower case; none for a null text."""
    return re.findall(WORD, text.encode().lower().decode()) if text else []


def word_postings(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """How often each document has the words in ``numbers``.

    Columns: ``doc_id``, ``length`` (all words of the text, repeats included),
    ``words`` (their numbers) and ``times``.
    """
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = known.value
        for batch in batches:
            lengths, held, times = [], [], []
            for text in batch.column(1).to_pylist():
                found = words(text)
                seen = Counter(found)
                hits = seen.keys() & number_of.keys()
                lengths.append(len(found))
                held.append([number_of[word] for word in hits])
                times.append([seen[word] for word in hits])
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "words", "times"])

    kept = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return kept.mapInArrow(count, "doc_id long, length long, words array<int>, times array<int>")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: int, least: int = 0, page: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``top`` highest scores, and their full scores.

    ``lists`` has one pair (documents from 0 to ``size`` - 1, positive scores
    from high to low) per query word.  Documents below the score ``least`` are
    of no interest.  Every document that ties with the last place is returned.
    """
    low, read = np.zeros(size, np.int64), np.zeros((size, len(lists)), bool)
    start = 0
    while True:
        for k, (docs, scores) in enumerate(lists):
            now = docs[start : start + page]
            low[now] += scores[start : start + page]
            read[now, k] = True
        start, page = start + page, 2 * page
        ahead = np.array([scores[start] if start < len(scores) else 0 for _, scores in lists], np.int64)
        high = low + np.where(read, 0, ahead).sum(axis=1) if ahead.any() else low
        bar = max(1, least, np.partition(low, -top)[-top] if size > top else 0)
        likely = np.flatnonzero(high >= bar)
        if (high[likely] == low[likely]).all():
            return likely, low[likely]


def _search(rows: DataFrame, queries: list[list[int]], weights: np.ndarray, mean: tuple[int, int], top: int) -> DataFrame:
    """The best documents of every partition: ``query`` (its place in ``queries``), ``doc_id``, ``score``."""
    shared = rows.sparkSession.sparkContext.broadcast((queries, weights))
    total, number = mean

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_ids = batch.column(0).to_numpy()
            norm = 10 + 90 * batch.column(1).to_numpy() * number // max(total, 1)
            doc = np.repeat(np.arange(len(doc_ids)), np.diff(batch.column(2).offsets.to_numpy()))
            word, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            score = weights[word] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
            order = np.lexsort((-score, word))
            order = order[score[order] > 0]
            word, doc, score = word[order], doc[order], score[order]
            starts = np.searchsorted(word, np.arange(len(weights) + 1))
            for q, own in enumerate(queries):
                lists = [(doc[a:b], score[a:b]) for a, b in ((starts[w], starts[w + 1]) for w in own) if a < b]
                if not lists:
                    continue
                ids, scores = best[q]
                least = scores[-1] if len(scores) == top else 0
                found, full = best_documents(lists, len(doc_ids), top, least)
                ids, scores = np.concatenate([ids, doc_ids[found]]), np.concatenate([scores, full])
                first = np.lexsort((ids, -scores))[:top]
                best[q] = ids[first], scores[first]
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [query, *(np.concatenate([b[i] for b in best]) if best else np.empty(0, np.int64) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return rows.mapInArrow(rank, "query long, doc_id long, score long")


def ranked_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """The ``top`` documents for each row of ``items``, which has the columns ``item_id`` and ``text``.

    Columns: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``; equal scores
    go by ``doc_id``.  A document needs a score above 0, so an item without
    known words has no rows, nor has one with a null text.  Repeated items count
    once; texts that share an ``item_id`` are searched as one text.  Documents
    without ``doc_id`` take no part, and those that share one are ranked apart.

    Items are searched in blocks of about ``block_chars`` characters, which is
    what the driver and each task hold of them at a time.
    """
    path, found = run_dir(spark, "lexical-search"), []
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    for block in range(blocks):
        texts: dict = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect():
            texts.setdefault(item_id, set()).update(words(text))
        numbers = {word: i for i, word in enumerate(sorted(set().union(*texts.values())))}
        rows = store(word_postings(docs, numbers), f"{path}/postings-{block}")
        number, total = rows.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        weights = np.zeros(len(numbers), np.int64)
        for word, held in rows.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # one row per word of the block
            weights[word] = math.floor(1000 * math.log((2 * number + 2) / (2 * held + 1)))
        queries = [sorted(numbers[word] for word in own) for own in texts.values()]
        best = _search(rows, queries, weights, (total, number), top)
        names = spark.createDataFrame([*enumerate(texts)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(best.join(names, "query"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    place = F.row_number().over(Window.partitionBy("query", "item_id").orderBy(F.desc("score"), "doc_id"))
    return every.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents most like each ``benchmark`` text, to find test passages that leaked into the corpus."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return ranked_documents(spark, docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
