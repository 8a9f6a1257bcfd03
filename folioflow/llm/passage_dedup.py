"""Removing passages that occurred before, with Aho-Corasick automata over recurring phrases.

A window of ``window`` words is removed if the same words also start earlier
in the corpus.  To find such windows without sorting every window there is,
each one is represented by its least phrase by hash, as two equal windows have
the same.  Phrases that represent windows in one place only cannot be in a
repeated window; the others recur.

Documents are dealt to blocks.  Each block compiles the recurring phrases that
concern it into an automaton and streams its documents through it once, which
locates every occurrence.  Only windows around an occurrence are compared over
the corpus, first in runs and then one by one: a run whose windows all came
before in the same company is a copy, and of every other window the earliest
place is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.shipping import Shipped
from folioflow.llm.stored import store
from folioflow.session import run_dir

_BASE = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, which ASCII white space divides."""
    return (text or "").encode("utf-8", "replace").split()


class WordHashes(Shipped, dict):
    """64-bit hashes of words, kept for the next texts."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        value = xxh3_64_intdigest(word)
        if len(self) > 500_000:
            self.clear()
        if len(word) <= 40:
            self[word] = value
        return value

    def read(self, text: str | None) -> np.ndarray:
        """The hashes of a text's words."""
        words = split_words(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolled(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, put together from stretches of 1, 2, 4, ... words."""
    if len(hashes) < length:
        return hashes[:0]
    out, done, part, size = None, 0, hashes, 1
    while True:
        shift = np.uint64(pow(_BASE, size, 2**64))
        if length & size:
            n = len(hashes) - done - size + 1
            out = part if out is None else out[:n] * shift + part[done : done + n]
            done += size
            if done == length:
                break
        part = part[:-size] * shift + part[size:]
        size *= 2
    out = (out ^ out >> np.uint64(32)) * np.uint64(_BASE)
    return out ^ out >> np.uint64(29)


def _slide(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The least or greatest of every ``span`` consecutive values."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def least_in_each(values: np.ndarray, span: int) -> np.ndarray:
    """Places of the least value in every ``span`` consecutive ones, each place once; of equal ones, all."""
    if len(values) < span:
        return np.empty(0, np.int64)
    least = np.pad(_slide(np.minimum, values, span), span - 1)
    return np.flatnonzero(_slide(np.maximum, least, span) == values)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie in a stretch of ``length`` from one of the starts."""
    edges = np.zeros(n + length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges)[:n] > 0


def runs_of(starts: np.ndarray, windows: np.ndarray, mean: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring windows in runs: where each run begins among them, and its key.

    A run ends where the next window is no neighbour, or where that window's
    hash says so, which cuts equal passages alike.  Runs with the same key hold
    the same windows.
    """
    begins = np.flatnonzero((windows % np.uint64(mean) == 0) | (np.diff(starts, prepend=-2) != 1))
    mixed = (windows ^ windows >> np.uint64(31)) * np.uint64(_BASE)
    return begins, np.add.reduceat(mixed ^ mixed >> np.uint64(32), begins)


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def spelled(numbers: np.ndarray, letters: int) -> str:
    """Word numbers as text of ``letters`` characters each, of 32 kinds, so that an automaton's nodes stay narrow.

    The first letter of a word has an alphabet of its own: no match begins inside a word.
    """
    digits = numbers[:, None] >> 5 * np.arange(letters) & 31
    digits[:, 0] += 32
    return (digits + 64).astype(np.uint8).tobytes().decode("latin-1")


def locate(texts: list[str | None], recurring: np.ndarray, phrase: int, window: int) -> Iterator[tuple]:
    """For each text: its words' hashes, and the starts of windows that hold a recurring phrase."""
    from ahocorasick import STORE_LENGTH, Automaton
    from xxhash import xxh3_64_intdigest

    numbers = WordNumbers()
    lines = [np.array([numbers[word] for word in split_words(text)], np.int64) for text in texts]
    table = np.fromiter(map(xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    letters = max(1, -(-len(numbers).bit_length() // 5))
    recurring, automaton = np.unique(recurring), Automaton(STORE_LENGTH)
    added, concerned = np.zeros(len(recurring), bool), []
    for line in lines:
        concerned.append(False)
        if len(recurring) and len(line) >= window:
            phrases = rolled(table[line], phrase)
            places = np.minimum(np.searchsorted(recurring, phrases), len(recurring) - 1)
            found = np.flatnonzero(recurring[places] == phrases)
            concerned[-1] = len(found) > 0
            for at in found[~added[places[found]]].tolist():
                automaton.add_word(spelled(line[at : at + phrase], letters))
            added[places[found]] = True
    if len(automaton):
        automaton.make_automaton()
    for line, some in zip(lines, concerned):
        starts = np.empty(0, np.int64)
        if some:  # a window that ends with the phrase, up to one that starts with it
            ends = np.fromiter((end for end, _ in automaton.iter(spelled(line, letters))), np.int64) // letters
            n = len(line) - window + 1
            starts = np.flatnonzero(covered(np.maximum(ends - window + 1, 0), window - phrase + 1, n + window)[:n])
        yield table[line], starts


def repeated_passages(
    spark: SparkSession, docs: DataFrame, window: int = 20, phrase: int = 6, block_bytes: int = 4 << 20
) -> DataFrame:
    """What each row of ``docs`` keeps once windows that also start earlier are removed.

    Earlier means a smaller doc_id, or the same document and an earlier word.
    Windows are judged on the texts as given.  Returns ``doc_id``,
    ``n_words``, ``removed`` (stretches of words: start and length) and
    ``kept_sha256``, of the kept words joined by a space.  Null texts have no
    words.  Rows that share a doc_id count as one document; rows without
    doc_id keep everything and are compared with none.
    """
    path = run_dir(spark, "passage-dedup")
    hashes = spark.sparkContext.broadcast(WordHashes())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long"), "text")

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts, of = [], [], []
            for block, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                phrases = rolled(hashes.value.read(text), phrase)
                if doc_id is not None and len(phrases) > window - phrase:
                    values, n = np.unique(phrases[least_in_each(phrases, window - phrase + 1)], return_counts=True)
                    found.append(values.view(np.int64))
                    counts.append(np.minimum(n, 2).astype(np.int32))
                    of.append(np.full(len(n), block))
            if found:
                columns = [pa.array(np.concatenate(x)) for x in (of, found, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "phrase", "n"])

    phrases = store(dealt.mapInArrow(represent, "block long, phrase long, n int"), f"{path}/phrases")
    recurring = phrases.groupBy("phrase").agg(F.sum("n").alias("n")).where("n > 1").select("phrase")
    concerned = phrases.select("block", "phrase").join(recurring, "phrase")

    def search(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        texts, ids = docs.column("text").to_pylist(), docs.column("doc_id").to_pylist()
        known = phrases.column("phrase").to_numpy().view(np.uint64)
        rows = []
        for doc_id, text, (own, starts) in zip(ids, texts, locate(texts, known, phrase, window)):
            row = dict.fromkeys(located.names) | {"doc_id": doc_id, "n_words": len(own)}
            if len(starts) and doc_id is not None:
                windows = rolled(own, window)[starts]
                begins, keys = runs_of(starts, windows)
                row |= {"text": text, "starts": starts[begins], "sizes": np.diff(np.r_[begins, len(starts)])}
                row |= {"keys": keys.view(np.int64), "windows": np.split(windows.view(np.int64), begins[1:])}
            else:
                row["kept_sha256"] = hashlib.sha256(b" ".join(split_words(text))).hexdigest()
            rows.append(row)
        return pa.Table.from_pylist(rows, located)

    long, text = pa.int64(), pa.string()
    located = pa.schema(
        {"doc_id": long, "n_words": long, "text": text, "starts": pa.list_(long), "sizes": pa.list_(long)}
        | {"keys": pa.list_(long), "windows": pa.list_(pa.list_(long)), "kept_sha256": text}
    )
    schema = (
        "doc_id long, n_words long, text string, starts array<long>, sizes array<long>,"
        " keys array<long>, windows array<array<long>>, kept_sha256 string"
    )
    rows = store(dealt.groupBy("block").cogroup(concerned.groupBy("block")).applyInArrow(search, schema), f"{path}/located")

    # The earliest place of a window lies in the earliest run with its key, so later runs need no look inside.
    runs = rows.where("starts is not null").select("doc_id", F.explode(F.arrays_zip("starts", "keys", "windows")).alias("run"))
    runs = runs.select("doc_id", F.col("run.starts").alias("start"), "run.keys", "run.windows")
    firsts = runs.groupBy("keys").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("keys", "first.*")
    each = runs.join(firsts, ["keys", "doc_id", "start"]).select("doc_id", "start", F.posexplode("windows").alias("nth", "window"))
    earliest = each.groupBy("window").agg(F.min(F.struct("doc_id", (F.col("start") + F.col("nth")).alias("start"))).alias("first"))
    kept = earliest.groupBy(F.col("first.doc_id").alias("of")).agg(F.collect_list("first.start").alias("firsts"))  # a document's own windows
    kept = store(kept, f"{path}/kept")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                removed, digest = [], row["kept_sha256"]
                if row["starts"] is not None:
                    words = split_words(row["text"])
                    starts = np.concatenate([np.arange(a, a + n) for a, n in zip(row["starts"], row["sizes"])])
                    later = np.setdiff1d(starts, np.array(row["firsts"] or [], np.int64))
                    gone = covered(later, window, len(words))
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
                    removed = [{"start": a, "length": b - a} for a, b in edges.tolist()]
                    digest = hashlib.sha256(b" ".join(w for w, x in zip(words, gone.tolist()) if not x)).hexdigest()
                out.append({"doc_id": row["doc_id"], "n_words": row["n_words"], "removed": removed, "kept_sha256": digest})
            yield pa.RecordBatch.from_pylist(out, result)

    stretch = pa.struct({"start": long, "length": long})
    result = pa.schema({"doc_id": long, "n_words": long, "removed": pa.list_(stretch), "kept_sha256": text})
    return (
        rows.drop("keys", "windows")
        .join(kept, rows["doc_id"] == kept["of"], "left")
        .drop("of")
        .mapInArrow(cut, "doc_id long, n_words long, removed array<struct<start: long, length: long>>, kept_sha256 string")
    )


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document of ``documents`` repeat an earlier passage of 20 words or more."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, part: n + part["length"])
    return repeated_passages(spark, docs).select("doc_id", "n_words", n_removed.alias("n_removed"), "kept_sha256")
