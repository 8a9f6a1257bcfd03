"""Grouping spelling variants: each word's near words, the form it probably stands for, and that form's root.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such an edit leaves the first or the last half of a word as it was,
so only words that share a half are compared.  Each group of these gets a
bit-sliced position index: for every place and letter, one bit set of the words
with that letter there.  Reading a word letter by letter then narrows the set
of all words that agree so far, and the sets that have had one edit, whose
letters are looked up one place further on or back.  One operation on a bit set
moves the comparison with every word of the group.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.stored import store
from folioflow.session import run_dir

#: Runs of Latin letters, after A-Z have become a-z.
LETTERS = "[a-zÀ-ÿ]"


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Columns ``word`` and ``n``: the words of all texts with enough letters and occurrences.

    A word is a maximal run of letters A-Z, a-z and U+00C0 to U+00FF, of which
    only A-Z are put in lower case.  Null texts have none.
    """
    find = re.compile(LETTERS + "{%d,}" % least_letters).findall

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in batch.column(0).drop_null().to_pylist():
                seen.update(find(text.encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    tallies = docs.select("text").mapInArrow(tally, "word string, n long")
    return tallies.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Bit sets over ``words``: bit i stands for the i-th word."""

    def __init__(self, words: list[str]):
        self._all, self._at, self._long = (1 << len(words)) - 1, defaultdict(int), defaultdict(int)
        for i, word in enumerate(words):
            self._long[len(word)] |= 1 << i
            for place in enumerate(word):
                self._at[place] |= 1 << i

    def near(self, word: str, shorter: int) -> tuple[int, int]:
        """The words one edit from ``word``, if the shorter one of the two has ``shorter`` letters.

        Also returns the words that agree with it in the first half of so many
        letters.
        """
        at, same_half = self._at.get, 0
        exact, replaced, longer, lacking = self._all, 0, 0, 0
        for i, letter in enumerate(word):
            if i == shorter // 2:
                same_half = exact
            here = exact & at((i, letter), 0)
            longer = (longer | exact) & at((i + 1, letter), 0)
            lacking = lacking & at((i - 1, letter), 0) | exact
            replaced = replaced & at((i, letter), 0) | exact ^ here
            exact = here
        if len(word) > shorter:
            return lacking & self._long[shorter], same_half
        return replaced & self._long[shorter] | (longer | exact) & self._long[shorter + 1], same_half


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each row's group; the first of ``members`` has the largest count."""
    best_type = pa.struct([("less", pa.int64()), ("word", pa.string())])
    for batch in batches:
        found = []
        for group in batch.to_pylist():
            words = [m["word"] for m in group["members"]]
            index, sides = PositionIndex(words), defaultdict(int)
            for i, member in enumerate(group["members"]):
                sides[member["own"]] |= 1 << i
            for member in group["members"]:
                word = member["word"]
                if len(word) - group["shorter"] not in (0, 1):
                    continue
                near, same_half = index.near(word, group["shorter"])
                if group["last"]:
                    near &= ~same_half  # these meet in the group of their first half
                if group["a"] != group["b"]:
                    near &= ~sides[member["own"]]  # these meet in their own block
                if near:
                    best = group["members"][(near & -near).bit_length() - 1]
                    found.append({"word": word, "n_near": near.bit_count(), "best": {"less": best["less"], "word": best["word"]}})
        yield pa.RecordBatch.from_pylist(found, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", best_type)]))



def near_words(words: DataFrame, block: int = 4096) -> DataFrame:
    """Every word that has near words: ``word``, their number ``n_near``, and ``best``, the one with the largest count.

    ``best`` is a struct of ``less`` (the count, negative) and ``word``; ties go
    to the first in code-point order.  ``words`` has unique words of two letters
    or more, and counts ``n``.  Words that share a half are dealt to blocks of
    about ``block``, and two blocks at a time are compared, so a half that very
    many words share makes more groups and not a larger one.
    """
    key = ["shorter", "last", "half"]
    halves = F.explode(F.expr("""array(
        struct(false as last, left(word, shorter div 2) as half),
        struct(true as last, right(word, shorter - shorter div 2) as half)
    )"""))
    keyed = (
        words.select("word", (-F.col("n")).alias("less"), F.explode(F.expr("array(length(word) - 1, length(word))")).alias("shorter"))
        .select("word", "less", "shorter", halves.alias("side"))
        .select("word", "less", "shorter", "side.*")
    )
    sizes = keyed.groupBy(*key).agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    dealt = keyed.join(sizes, key).withColumn("own", F.expr("pmod(xxhash64(word), blocks)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pairs = dealt.groupBy(*key, F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    groups = pairs.agg(F.sort_array(F.collect_list(F.struct("less", "word", "own"))).alias("members"))
    near = groups.mapInArrow(_compare, "word string, n_near long, best struct<less: long, word: string>")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(
    spark: SparkSession, docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """The words of ``docs`` and what each is probably a variant of.

    Columns: ``word``, its count ``n``, ``n_near`` (words one edit away),
    ``form`` (the most frequent of these, first in code-point order among
    equals, if it occurs at least ``ratio`` times as often; else null), its
    count ``form_n``, and ``root``, which following the forms leads to (the
    word itself if it has none).  Only the column ``text`` of ``docs`` is read;
    null and empty texts add no words, and repeated rows count each time.
    """
    path = run_dir(spark, "spelling-variants")
    words = store(word_counts(docs, least_letters, least_count), f"{path}/words")
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    variants = words.join(near_words(words), "word", "left").withColumn("form", form)
    variants = variants.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form.word", (-F.col("form.less")).alias("form_n"))
    variants = store(variants.toDF("word", "n", "n_near", "form", "form_n"), f"{path}/variants")

    # Counts grow ``ratio`` times with each form, which bounds the steps to the root.  Each join doubles those taken.
    roots, steps = variants.where("form is not null").select("word", F.col("form").alias("root")), 1
    most = words.agg(F.max("n")).first()[0] or 0
    while ratio**steps <= most:
        beyond = roots.toDF("root", "next")
        roots = roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots, steps = store(roots, f"{path}/roots-{steps}"), 2 * steps
    return variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
