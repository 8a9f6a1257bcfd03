"""A document quality classifier that needs no labels.

Several rules of thumb look at a text's words and vote good, bad, or not at
all.  They overlap, and none is right always.  Expectation-maximisation over
the counts of all vote patterns in the corpus estimates how often each rule
votes bad on bad and on good documents, and from that how likely each document
is good.  These posteriors then train a linear scorer on hashed word shapes,
which also sees what no single rule looks at.  The scorer decides.

The vote patterns are counted over the whole corpus; their number is bounded
by the number of rules.  The scorer is fitted on a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.shipping import Shipped

#: Marks of a word, as bits.
_ODD, _CAPITALS, _TITLE, _BARE, _LOUD, _ROUGH = (1 << i for i in range(6))
#: Shares of a text's words that rules look at, and where each speaks for a good or a bad text.
RULES = {
    "words with symbols": (_ODD, 0.02, 0.2),
    "words in capitals": (_CAPITALS, 0.1, 0.5),
    "words with a capital first": (_TITLE, 0.3, 0.6),
    "marks without a letter or digit": (_BARE, 0.05, 0.25),
    "words that end in an exclamation mark": (_LOUD, 0.05, 0.4),
    "words that are not letters with at most one mark after": (_ROUGH, 0.15, 0.4),
    "words equal to the one before": ("repeats", 0.05, 0.3),
    "words that occurred before": ("known", 0.8, 0.95),
}
#: Texts with fewer words get no votes: shares say little there.
_FEW = 8
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
#: Marks that may stand around a word, with the ends of sentences and clauses in Indic and Arabic scripts.
_AROUND = ".,;:!?'\"()-।॥،؛؟۔"


#: The ASCII mark that stands for each kind of punctuation of other scripts.
_PLAIN = {"Ps": '"', "Pe": '"', "Pi": '"', "Pf": '"', "Pd": "-", "Po": "."}
#: Scripts that write words without spaces between them, and the marks that belong to these.
_SPACELESS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}ー]"
#: Two letters of such a script are taken as a word, with the punctuation around them.
_WORDS = regex.compile(rf"[\p{{Ps}}\p{{Pi}}]*(?:{_SPACELESS}\p{{M}}*){{1,2}}[^\w\s\p{{Ps}}\p{{Pi}}]*|(?:(?!{_SPACELESS})\S)+")


def _plain_marks(word: str) -> str:
    """``word`` with ASCII punctuation in place of other kinds.

    Vowel signs, accents and joiners that follow a letter are part of it and
    left out.
    """
    kept = []
    for c in word:
        kind = category(c)
        if kept and kept[-1].isalpha() and (kind in ("Mn", "Mc") or c in "\u200c\u200d"):
            continue
        if not c.isascii() and kind in _PLAIN:
            same = normalize("NFKC", c)
            c = "'" if c in "‘’" else same if len(same) == 1 and same.isascii() else _PLAIN[kind]
        kept.append(c)
    return "".join(kept)


def split_words(text: str | None) -> list[str]:
    """What stands between spaces; in scripts without them, every two letters."""
    words = (text or "").split()
    if text and max(text) >= "\u0e00":
        words = [part for word in words for part in (_WORDS.findall(word) if max(word) >= "\u0e00" else (word,))]
    return words


class WordShapes(Shipped, dict):
    """Bucket and marks of each word, kept for the next texts: bucket * 64 + marks."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def arguments(self) -> tuple:
        return (self.buckets,)

    def __missing__(self, word: str) -> int:
        import xxhash

        def letters(part: re.Match) -> str:
            run = part[0]
            return "A" if len(run) > 1 and run.isupper() else "Aa" if run[0].isupper() else "a"

        seen, word = word, word if word.isascii() or word.isalnum() else _plain_marks(word)
        shape = _DIGITS.sub("0", _LETTERS.sub(letters, word))
        core, quoted = word.strip(_AROUND), word.strip('"')
        marks = (
            _ODD * (not core.isalnum() and any(not c.isalnum() and c not in "'-.,@/:_’" for c in core))
            | _CAPITALS * (len(core) > 1 and core.isupper())
            | _TITLE * word[0].isupper()
            | _BARE * (not any(map(str.isalnum, word)))
            | _LOUD * word.endswith("!")
            | _ROUGH * (not (quoted.isalpha() or quoted[:-1].isalpha()))
        )
        code = xxhash.xxh3_64_intdigest(shape.encode("utf-8", "replace")) % self.buckets * 64 | marks
        if len(self) > 500_000:
            self.clear()
        if len(seen) <= 40:
            self[seen] = code
        return code

    def read(self, text: str | None) -> tuple[np.ndarray, dict[str, int]]:
        """Codes of a text's words; how many equal the one before, and how many any before."""
        words = split_words(text)
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return codes, {"repeats": sum(map(eq, words, words[1:])), "known": len(words) - len(set(words))}


def votes(codes: np.ndarray, again: dict[str, int]) -> str:
    """One letter per rule: g(ood), b(ad) or - (no vote)."""
    if len(codes) < _FEW:
        return "-" * len(RULES)
    found = []
    for mark, good, bad in RULES.values():
        share = (again[mark] if isinstance(mark, str) else np.count_nonzero(codes & mark)) / len(codes)
        found.append("b" if share >= bad else "g" if share <= good else "-")
    return "".join(found)


def features(codes: np.ndarray, again: dict[str, int], buckets: int) -> np.ndarray:
    """Shares of a text's word shapes and of neighbouring shapes, hashed, and of repeated words."""
    row = np.zeros(buckets + 1, np.float32)
    if len(codes):
        shapes = codes >> 6
        pairs = (shapes[:-1] * 31 + shapes[1:] * 17 + 7) % buckets
        row[:buckets] = np.bincount(shapes, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        row[buckets] = again["repeats"]
        row /= len(codes)
    return row


def rule_posteriors(patterns: dict[str, int], rounds: int = 200, false_alarms: float = 0.002) -> dict[str, float]:
    """How likely a document with each vote pattern is good, by expectation-maximisation.

    Rules are taken as independent given the quality.  The first guess calls a
    document bad if any rule does.  A rule votes bad on at most a share of
    ``false_alarms`` of the good documents; without that bound, a kind of bad
    text that few rules see would pass for a second kind of good text.
    """
    names = list(patterns)
    weight = np.array([patterns[p] for p in names], float)
    cast = np.array([[c != "-" for c in p] for p in names], float)
    bad = np.array([[c == "b" for c in p] for p in names], float)
    good_now = np.where(bad.any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        rates = []
        for belief in (weight * good_now, weight * (1 - good_now)):
            rates.append((belief @ bad + 0.01) / (belief @ cast + 1))
        rates[0] = np.minimum(rates[0], false_alarms)
        good_share = np.clip((weight @ good_now) / weight.sum(), 0.01, 0.99)
        logs = [bad @ np.log(r) + (cast - bad) @ np.log1p(-r) for r in rates]
        good_now = 1 / (1 + np.exp(np.clip(np.log(1 / good_share - 1) + logs[1] - logs[0], -50, 50)))
    return dict(zip(names, good_now.tolist()))


def fit_scorer(rows: np.ndarray, good: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; both classes weigh the same."""
    scale = np.maximum(rows.std(axis=0), 0.01)
    x = rows / scale
    balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    weights, bias = np.zeros(x.shape[1], np.float32), 0.0
    speed, bias_speed = np.zeros_like(weights), 0.0
    rate = 2.0 / (1 + float((balance[:, None] * x * x).sum()))
    for _ in range(steps):
        slope = balance * (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - good)
        speed = 0.9 * speed - rate * (slope.astype(np.float32) @ x + penalty * weights)
        bias_speed = 0.9 * bias_speed - rate * slope.sum()
        weights, bias = weights + speed, bias + bias_speed
    return (weights / scale).astype(np.float32), float(bias)


def fit_quality(spark: SparkSession, docs: DataFrame, buckets: int = 1024, sample_rows: int = 8000) -> tuple | None:
    """Learn from ``docs`` alone; returns what ``with_quality`` needs, or None if no text has words.

    The scorer is fitted on about ``sample_rows`` documents, chosen by hash of
    their ids; the rules' votes are counted on all of them.
    """
    shapes = spark.sparkContext.broadcast(WordShapes(buckets))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast = [votes(*shapes.value.read(text)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(cast, pa.string())], ["votes"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [shapes.value.read(text) for text in batch.column(0).to_pylist()]
            rows = [features(*one, buckets).tobytes() for one in seen]
            cast = [votes(*one) for one in seen]
            yield pa.RecordBatch.from_arrays([pa.array(cast, pa.string()), pa.array(rows, pa.binary())], ["votes", "row"])

    counted = docs.select("text").mapInArrow(vote, "votes string").groupBy("votes").count().collect()  # 3 ** rules at most
    patterns = {r["votes"]: r["count"] for r in counted if r["votes"].strip("-")}
    if not patterns:
        return None
    posteriors = rule_posteriors(patterns)
    share = min(1.0, sample_rows / sum(patterns.values()))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = docs.where(chosen).select("text").mapInArrow(describe, "votes string, row binary").collect()
    sample = [r for r in sample if r["votes"] in posteriors]
    if not sample:
        return None
    rows = np.stack([np.frombuffer(r["row"], np.float32) for r in sample])
    return shapes, *fit_scorer(rows, np.array([posteriors[r["votes"]] for r in sample]))


def with_quality(docs: DataFrame, model: tuple | None, name: str = "quality") -> DataFrame:
    """``docs`` with a column from 0 (bad) to 1 (good); texts without words get 0."""
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shapes, weights, bias = model

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        seen = [shapes.value.read(text) for text in texts]
        logits = [features(*one, len(weights) - 1) @ weights + bias if len(one[0]) else -50.0 for one in seen]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -50, 50))))

    return docs.withColumn(name, score("text"))


def good_documents(spark: SparkSession, docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, unchanged.

    Null texts and texts without words are rejected.  Repeated rows share a
    fate.  An empty table stays empty.
    """
    scored = with_quality(docs.select(F.struct("*").alias("row"), "text"), fit_quality(spark, docs))
    return scored.where(F.col("quality") >= least).select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document of ``documents``, and whether the classifier accepts it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scored = with_quality(docs, fit_quality(spark, docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("accepted"))
